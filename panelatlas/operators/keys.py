"""Matching keys of panel rows and boundary features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.functions.names import clean_name
from panelatlas.settings import Columns


def normalize_names(panel: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Add the matching key ``geo_name_clean`` and the cleaned display name
    ``wilayah_clean`` to every panel row."""
    return panel.withColumns(
        {cols.key: clean_name(cols.name), cols.label_clean: clean_name(cols.label)}
    )


def derive_feature_keys(loaded: DataFrame) -> DataFrame:
    """Stage-one keys of each feature.

    ``name_clean`` is the cleaned ``name`` (a preset ``name_clean`` property
    is ignored). ``alt_name_clean`` cleans ``alt_name`` when that member
    exists, even if null, and falls back to the name when it is absent.
    """
    return loaded.select(
        "feature_id",
        clean_name("name").alias("name_clean"),
        F.when(F.col("has_alt_name"), clean_name("alt_name"))
        .otherwise(clean_name("name"))
        .alias("alt_name_clean"),
    )


def feature_key(loaded: DataFrame) -> DataFrame:
    """Add the stage-two key ``name_clean``: the preset property when the
    member exists (unchanged, even null), otherwise the cleaned name."""
    return loaded.withColumn(
        "name_clean",
        F.when(F.col("has_name_clean"), F.col("preset_name_clean")).otherwise(clean_name("name")),
    )


def ensure_feature_key(loaded: DataFrame) -> DataFrame:
    """Each feature with the key that decides which profile it shows."""
    return feature_key(loaded).select("feature_id", "name_clean")


def boundary_keys(loaded: DataFrame) -> DataFrame:
    """Distinct non-null stage-one keys of the features: the set panel rows
    must match. Its size is bounded by the feature count."""
    return (
        loaded.select(clean_name("name").alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )
