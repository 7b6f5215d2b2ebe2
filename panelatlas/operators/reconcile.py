"""Reconciling panel names with boundary names: matching, key sets, counts.

Panel and features meet only through cleaned names. The feature side is a
key set bounded by the number of features; joins against it are left to
adaptive execution, which broadcasts it only when its measured size is
under the broadcast threshold and otherwise shuffles both sides, splitting a
skewed panel key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelatlas.functions.names import clean_name
from panelatlas.operators.frames import merge_one_row
from panelatlas.operators.keys import boundary_keys, derive_feature_keys
from panelatlas.session import hold
from panelatlas.settings import Columns


def keep_matched(panel: DataFrame, loaded: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Panel rows whose cleaned ``geo_name`` equals the cleaned name of at
    least one usable feature. A semi join: repeated feature names never
    multiply rows and null keys never match."""
    if cols.key not in panel.columns:
        panel = panel.withColumn(cols.key, clean_name(cols.name))
    # Not made distinct first: that would keep a region with very many rows from being split over tasks.
    keys = loaded.select(clean_name("name").alias(cols.key)).where(F.col(cols.key).isNotNull())
    return panel.join(keys, cols.key, "left_semi")


def panel_key_counts(panel: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Rows per cleaned panel key, the null key included."""
    return (
        panel.select(clean_name(cols.name).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def feature_key_counts(loaded: DataFrame) -> DataFrame:
    """Features per cleaned name, the null key included."""
    return (
        loaded.select(clean_name("name").alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_features"))
    )


def distinct_keys(panel: DataFrame, loaded: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Distinct cleaned keys of each side, tagged ``panel`` or ``boundary``."""
    p = panel.select(F.lit("panel").alias("side"), clean_name(cols.name).alias("key")).distinct()
    b = loaded.select(F.lit("boundary").alias("side"), clean_name("name").alias("key")).distinct()
    return p.unionByName(b)


def matched_keys(panel: DataFrame, loaded: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Keys on both sides with their panel row and feature counts."""
    return (
        panel_key_counts(panel, cols)
        .where(F.col("key").isNotNull())
        .join(feature_key_counts(loaded).where(F.col("key").isNotNull()), "key")
        .select("key", "n_rows", "n_features")
    )


def unmatched_keys(panel: DataFrame, loaded: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Panel keys that no usable feature carries, with their row counts.
    The null key is listed once when any row has it."""
    return panel_key_counts(panel, cols).join(boundary_keys(loaded), "key", "left_anti")


def unmatched_sample(
    panel: DataFrame, loaded: DataFrame, n: int = 10, cols: Columns = Columns()
) -> DataFrame:
    """The ``n`` smallest unmatched keys in code point order, null last."""
    top = unmatched_keys(panel, loaded, cols).orderBy(F.asc_nulls_last("key")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.asc_nulls_last("key"))).cast("int").alias("rn"),
        F.col("key").alias(cols.key),
    )


def table_counts(
    panel: DataFrame, loaded: DataFrame, cols: Columns = Columns(), approx_rsd: float | None = None
) -> DataFrame:
    """Rows, regions and features before and after matching, in one row.

    With ``approx_rsd`` the two distinct counts use HyperLogLog++ at that
    relative standard deviation; the other counts stay exact.
    """

    def distinct(c):
        if approx_rsd is None:
            return F.count_distinct(c)
        return F.approx_count_distinct(c, rsd=approx_rsd)

    matched = keep_matched(panel, loaded, cols)
    parts = [
        panel.agg(
            F.count(F.lit(1)).alias("panel_rows"), distinct(F.col(cols.label)).alias("panel_regions")
        ),
        loaded.agg(F.count(F.lit(1)).alias("features")),
        matched.agg(
            F.count(F.lit(1)).alias("matched_rows"), distinct(F.col(cols.key)).alias("matched_keys")
        ),
    ]
    names = ["panel_rows", "panel_regions", "features", "matched_rows", "matched_keys"]
    return merge_one_row(*parts, columns=names).select(
        *[F.col(c).cast("long").alias(c) for c in names]
    )


def reconciliation_report(
    panel: DataFrame, loaded: DataFrame, n_sample: int = 10, cols: Columns = Columns()
) -> DataFrame:
    """One row: the table counts, the number of unmatched keys and a sample
    of them in code point order with the null key last.

    The panel is read once and counted by region and key; all figures follow
    from these counts.
    """
    regions = panel.groupBy(F.col(cols.label).alias("_region"), clean_name(cols.name).alias("key")).agg(F.count("*").alias("_n"))
    regions = hold(regions.join(boundary_keys(loaded).withColumn("_matched", F.lit(True)), "key", "left"))
    counts = regions.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("panel_rows"), F.count_distinct("_region").alias("panel_regions"),
        F.coalesce(F.sum(F.when(F.col("_matched"), F.col("_n"))), F.lit(0)).alias("matched_rows"),
        F.count_distinct(F.when(F.col("_matched"), F.col("key"))).alias("matched_keys"))
    features = loaded.agg(F.count("*").alias("features"))
    unmatched = regions.where("_matched is null").select("key").distinct()
    n_unmatched = unmatched.agg(F.count("*").alias("unmatched_keys"))
    sample = unmatched.orderBy(F.asc_nulls_last("key")).limit(n_sample).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("key").isNull().alias("last"), "key"))), lambda s: s["key"]).alias("unmatched_sample"))
    names = ["panel_rows", "panel_regions", "features", "matched_rows", "matched_keys", "unmatched_keys"]
    merged = merge_one_row(counts, features, n_unmatched, sample, columns=[*names, "unmatched_sample"])
    return merged.select(*[F.col(c).cast("long").alias(c) for c in names], "unmatched_sample")


def key_collisions(panel: DataFrame, loaded: DataFrame, cols: Columns = Columns(),
                   code_col: str = "kode_wilayah") -> DataFrame:
    """Cleaned keys whose rows carry more than one distinct region code, such
    as a regency and a city sharing a base name."""
    per_key = (
        panel.select(clean_name(cols.name).alias("key"), F.col(code_col).alias("_code"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.array_sort(F.collect_set("_code")).alias("codes"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("codes") > 1)
    )
    return (
        per_key.join(feature_key_counts(loaded), "key", "left")
        .select(
            "key",
            F.size("codes").cast("long").alias("n_codes"),
            "codes",
            "n_rows",
            F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
        )
    )


def features_without_data(keyed_features: DataFrame, profiles: DataFrame,
                          cols: Columns = Columns()) -> DataFrame:
    """Usable features whose stage-two key is null or names no profile; the
    map shows them as no-data."""
    prof_keys = profiles.select(F.col(cols.key).alias("name_clean"))
    return keyed_features.join(prof_keys, "name_clean", "left_anti").select(
        "feature_id", "collection_id", "name_clean"
    )


def propose_name_matches(panel: DataFrame, loaded: DataFrame, cols: Columns = Columns(), code_col: str = "kode_wilayah") -> DataFrame:
    """Features that the panel's unmatched names may mean.

    A feature is proposed for a key if its alternate name is that key, or if its
    property ``kode`` is the region code of a row with the key. Each pair comes once
    with both reasons, the key's rows and those among them with the feature's code;
    a key without any proposal comes with nulls.
    """
    unmatched = unmatched_keys(panel, loaded, cols).where(F.col("key").isNotNull())
    kode = F.try_variant_get(F.try_parse_json("feature_json"), "$.properties.kode", "variant")
    codes = loaded.select("feature_id", F.when(F.schema_of_variant(kode) == "STRING", F.try_variant_get(kode, "$", "string")).alias("_code"))
    by_name = unmatched.join(derive_feature_keys(loaded).select("feature_id", F.col("alt_name_clean").alias("key")), "key").select(
        "key", "feature_id", F.lit(True).alias("by_alt_name"), F.lit(0).cast("long").alias("n_code_rows"))
    used = panel.select(clean_name(cols.name).alias("key"), F.col(code_col).alias("_code")).dropna().groupBy("key", "_code").agg(F.count("*").alias("n_code_rows"))
    by_code = used.join(unmatched.select("key"), "key", "left_semi").join(codes, "_code").select(
        "key", "feature_id", F.lit(False).alias("by_alt_name"), "n_code_rows")
    found = by_name.unionByName(by_code).groupBy("key", "feature_id").agg(F.max("by_alt_name").alias("by_alt_name"), F.max("n_code_rows").alias("n_code_rows"))
    names = loaded.select("feature_id", clean_name("name").alias("name_clean"))
    return unmatched.join(found.join(names, "feature_id"), "key", "left").select(
        "key", "feature_id", "name_clean", F.coalesce("by_alt_name", F.lit(False)).alias("by_alt_name"),
        (F.coalesce("n_code_rows", F.lit(0)) > 0).alias("by_code"), "n_rows", F.coalesce("n_code_rows", F.lit(0)).cast("long").alias("n_code_rows"))
