"""Boundary features: one GeoJSON Feature per row, parsed without inference.

Geometry is carried as JSON text from end to end and never turned into
typed columns, so Polygon and MultiPolygon features mix freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("collection_id", T.IntegerType()),
        T.StructField("feature_json", T.StringType()),
    ]
)

COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("collection_id", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header_json", T.StringType()),
    ]
)

_OBJECT = "map<string,variant>"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of features (feature_id, collection_id, feature_json)."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path)


def read_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of FeatureCollection headers."""
    return spark.read.schema(COLLECTION_SCHEMA).parquet(path)


def read_geojson(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read GeoJSON FeatureCollection files into (features, collections).

    Each file becomes one collection, numbered in path order; its
    features keep their order, with ``feature_id`` = collection_id * 2^32 +
    position. Header members other than ``features`` are kept as
    ``header_json``. A multi-line file is read by one task, so large inputs
    should arrive as many files.
    """
    docs = _read_documents(spark, path)
    numbered = docs.select("path").distinct().withColumn(
        "collection_id", F.dense_rank().over(Window.orderBy("path")).cast("int")
    )
    docs = docs.join(numbered, "path")
    features = _document_features(docs).select(
        (F.col("collection_id").cast("long") * F.lit(1 << 32) + F.col("pos")).alias("feature_id"), "collection_id", "feature_json")
    return features, _document_headers(docs)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each file below ``path`` as one parsed JSON document."""
    return (
        spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), F.parse_json("value").alias("doc"))
    )


def _document_headers(docs: DataFrame) -> DataFrame:
    members = F.map_filter(F.col("doc").cast(_OBJECT), lambda k, v: k != "features")
    return docs.select("collection_id", "file_name", F.to_json(members, {"ignoreNullFields": "false"}).alias("header_json"))


def _document_features(docs: DataFrame) -> DataFrame:
    return docs.select(
        "collection_id", F.posexplode(F.variant_get("doc", "$.features", "array<variant>")).alias("pos", "feature")
    ).select("collection_id", "pos", F.to_json("feature").alias("feature_json"))


def import_collections(spark: SparkSession, path: str, headers_path: str) -> DataFrame:
    """Read GeoJSON FeatureCollection files, each in a folder that ends in the
    number of its collection.

    Returns one row per feature with its place in the file from 1, its name and
    geometry type (null if it has none) and the whole feature as JSON. Writes
    one row per file with its other members to the new folder ``headers_path``,
    also for files without features.
    """
    docs = _read_documents(spark, path).withColumn("collection_id", F.regexp_extract("path", r"([0-9]+)/[^/]+$", 1).try_cast("int"))
    _document_headers(docs).write.parquet(headers_path)
    numbered = _document_features(docs).withColumn("feature_id", F.col("pos") + F.lit(1).cast("long"))
    return parse_features(numbered).select("collection_id", F.col("feature_id").alias("feature_no"), "name", "geometry_type", "feature_json")


def parse_features(features: DataFrame) -> DataFrame:
    """Parse each feature once and derive its naming properties and status.

    Adds ``problem`` (null for a usable feature; otherwise the first failing
    check: ``invalid_json``, ``no_properties`` or ``no_name``) and the
    naming columns of :func:`load_boundaries`.
    """
    # Parsed as an array: text after the object, or a second object, is not valid.
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "feature_json", F.lit("]"))), "$", "array<variant>")
    # Exploding the one document makes a row of it: conditions on its members then read the parsed document,
    # where otherwise each of them would parse the text again.
    v = features.withColumn("_all", parsed).select("*", F.explode_outer(F.when(F.size("_all") == 1, F.col("_all"))).alias("_doc"))
    v = v.withColumns(
        {
            "_obj": F.try_variant_get("_doc", "$", _OBJECT),
            "_props": F.try_variant_get("_doc", "$.properties", _OBJECT),
        }
    )
    problem = (
        F.when(F.col("_obj").isNull(), F.lit("invalid_json"))
        .when(F.col("_props").isNull(), F.lit("no_properties"))
        .when(~F.map_contains_key("_props", "name"), F.lit("no_name"))
    )
    return v.select(
        "feature_id",
        "collection_id",
        problem.alias("problem"),
        F.try_variant_get("_doc", "$.properties.name", "string").alias("name"),
        F.try_variant_get("_doc", "$.properties.alt_name", "string").alias("alt_name"),
        F.coalesce(F.map_contains_key("_props", "alt_name"), F.lit(False)).alias("has_alt_name"),
        F.try_variant_get("_doc", "$.properties.name_clean", "string").alias("preset_name_clean"),
        F.coalesce(F.map_contains_key("_props", "name_clean"), F.lit(False)).alias("has_name_clean"),
        F.try_variant_get("_doc", "$.geometry.type", "string").alias("geometry_type"),
        "feature_json",
    )


LOADED_COLUMNS = (
    "feature_id",
    "collection_id",
    "name",
    "alt_name",
    "has_alt_name",
    "preset_name_clean",
    "has_name_clean",
    "geometry_type",
    "feature_json",
)


def load_boundaries(features: DataFrame) -> DataFrame:
    """Usable features with their naming properties and full JSON.

    A feature is usable when its JSON is an object whose ``properties`` is an
    object with a ``name`` member (the value may be null). ``name``,
    ``alt_name`` and ``preset_name_clean`` are the property values as text;
    ``has_*`` tell whether the member exists at all. Names may repeat.
    """
    return parse_features(features).where(F.col("problem").isNull()).select(*LOADED_COLUMNS)


def validate_boundaries(features: DataFrame) -> DataFrame:
    """Features that cannot be keyed, with the first failing check."""
    return (
        parse_features(features)
        .where(F.col("problem").isNotNull())
        .select("feature_id", "collection_id", "problem")
    )
