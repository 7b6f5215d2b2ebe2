"""The three input tables of a run, read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelatlas.sources.boundaries import read_collections, read_features
from panelatlas.sources.panel import read_panel


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Inputs:
    """Raw panel rows, boundary features and collection headers."""

    panel: DataFrame
    features: DataFrame
    collections: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str, panel: str = "indicator_panel") -> Inputs:
    """Read the table ``panel``, ``boundary_features`` and
    ``boundary_collections`` from ``tables_dir`` with declared schemas."""
    return Inputs(
        panel=read_panel(spark, table_path(tables_dir, panel)),
        features=read_features(spark, table_path(tables_dir, "boundary_features")),
        collections=read_collections(spark, table_path(tables_dir, "boundary_collections")),
    )
