"""Writers of the five dashboard datasets.

Tables are written as headed CSV; map features as one GeoJSON
FeatureCollection per collection; the series and the statistics card as
JSON objects. Writers take a new folder and fail if it exists: they never
delete what stands there. Every JSON object, be it a collection, a map tile or a
series shard, is one valid file: one task writes it line by line from a sorted
partition, without holding it in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# CSV dialect of the exports: doubled quotes, padding kept, nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}
_KEEP_NULLS = {"ignoreNullFields": "false"}


def write_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Headed CSV in global ``order``; part files follow that order."""
    df.orderBy(*order).write.options(**CSV_OPTIONS).csv(path)


def write_panel_csv(panel: DataFrame, path: str, key: str = "geo_name_clean") -> None:
    """The processed panel ordered by key and position."""
    write_csv(panel, path, [key, "pos"])


def write_cluster_summary(tiers: DataFrame, path: str, key: str = "geo_name_clean") -> None:
    """The tier table ordered by key, without the raw cluster number."""
    cols = [c for c in tiers.columns if c != "cluster_raw"]
    write_csv(tiers.select(*cols), path, [key])


def read_cluster_summary(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written tier table with the columns and types of ``schema``; an empty field is null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)


def _write_objects(heads: DataFrame, members: DataFrame, group: list[str], order: str, tail: str, path: str) -> None:
    """Write one file for each row of ``heads``: its text, the texts of its
    ``members`` in ``order``, separated by commas, and ``tail``.

    ``heads`` has the ``group`` columns, which must be whole numbers, and ``text``;
    ``members`` also has ``order``. A group without members gets a file, too.
    """
    ends = [heads.select(*group, F.lit(k).alias("_k"), text.alias("text")) for k, text in ((0, F.col("text")), (2, F.lit(tail)))]
    body = members.select(*group, F.lit(1).alias("_k"), F.col(order).alias("_ord"), "text")
    lines = ends[0].unionByName(body, allowMissingColumns=True).unionByName(ends[1], allowMissingColumns=True)
    before = F.lag("_k").over(Window.partitionBy(*group).orderBy("_k", "_ord"))
    lines = lines.repartition(*group).withColumn("text", F.when((F.col("_k") == 1) & (before == 1), F.concat(F.lit(","), "text")).otherwise(F.col("text")))
    lines.sortWithinPartitions(*group, "_k", "_ord").select(*group, "text").write.partitionBy(*group).text(path)


def _member_lines(spark: SparkSession, path: str) -> DataFrame:
    """The members of the objects below ``path`` as column ``text``, each as it
    was given to the writer, with the group columns."""
    lines = spark.read.text(path).withColumnRenamed("value", "text")
    return lines.where("text NOT LIKE '%[' AND text NOT IN ('{', '}', ']}')").withColumn("text", F.regexp_replace("text", "^,", ""))


def write_feature_collections(features: DataFrame, collections: DataFrame, path: str) -> None:
    """One GeoJSON FeatureCollection per collection, features in
    ``feature_id`` order, with the collection's header members.

    ``features`` has (feature_id, collection_id, feature_json). Output folders
    are named by ``collection_id``.
    """
    bare = F.regexp_replace("header_json", r"\s*\}\s*$", "")
    comma = F.when(F.trim(bare) == "{", "").otherwise(", ")
    heads = collections.select("collection_id", F.concat(bare, comma, F.lit('"features": [')).alias("text"))
    _write_objects(heads, features.withColumn("text", F.col("feature_json")), ["collection_id"], "feature_id", "]}", path)


def write_map_tiles(tiled: DataFrame, path: str) -> None:
    """One FeatureCollection per map tile, whole features in ``feature_id`` order.
    ``tiled`` has (x, y, feature_id, feature_json)."""
    heads = tiled.select("x", "y").distinct().withColumn("text", F.lit('{"type": "FeatureCollection", "features": ['))
    _write_objects(heads, tiled.withColumn("text", F.col("feature_json")), ["x", "y"], "feature_id", "]}", path)


def read_features_written(spark: SparkSession, path: str) -> DataFrame:
    """The features of written FeatureCollections, one a row, with the numbers of their folders."""
    return _member_lines(spark, path).withColumnRenamed("text", "feature_json")


def write_series_json(series: DataFrame, path: str, key: str = "geo_name_clean",
                      placeholder: str | None = None, shards: int = 1) -> None:
    """A JSON object keyed by region per shard; regions are hashed into
    ``shards`` objects, each ordered by key. Missing values are written as
    ``placeholder`` (JSON null when None)."""
    metric_cols = [c for c in series.columns if c not in (key, "wilayah", "years", "cluster", "cluster_color")]
    fill = F.lit(placeholder).cast("variant") if placeholder is not None else F.lit(None).cast("variant")
    value = F.struct(
        "wilayah", "years",
        *[F.transform(m, lambda x: F.coalesce(x.cast("variant"), fill)).alias(m) for m in metric_cols],
        "cluster", "cluster_color",
    )
    # Each entry is a one-member object without its braces: "KEY":{...}
    entry = F.to_json(F.create_map(F.col(key), value), _KEEP_NULLS)
    body = series.select(
        F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard"),
        F.col(key).alias("_key"),
        entry.substr(F.lit(2), F.length(entry) - 2).alias("text"),
    )
    heads = series.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit("{").alias("text"))
    _write_objects(heads, body, ["shard"], "_key", "}", path)


def read_series_json(spark: SparkSession, path: str, key: str = "geo_name_clean", metrics=("ipm", "kemiskinan")) -> DataFrame:
    """Written series with the number of their shard; missing values are null."""
    fields = ", ".join(["wilayah: string", "years: array<int>", *[f"{m}: array<string>" for m in metrics], "cluster: string", "cluster_color: string"])
    parsed = F.from_json(F.concat(F.lit("{"), "text", F.lit("}")), f"map<string, struct<{fields}>>")
    rows = _member_lines(spark, path).select("shard", F.explode(parsed).alias("k", "v"))
    values = [F.expr(f"transform(v.{m}, x -> try_cast(x AS double))").alias(m) for m in metrics]
    return rows.select(F.col("k").alias(key), "shard", "v.wilayah", "v.years", *values, "v.cluster", "v.cluster_color")


def write_summary_json(summary: DataFrame, path: str) -> None:
    """The one-row statistics card as one JSON object."""
    summary.select(F.to_json(F.struct(*summary.columns), _KEEP_NULLS).alias("value")).coalesce(1) \
        .write.text(path)
