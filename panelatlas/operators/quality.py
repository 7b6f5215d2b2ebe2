"""Data-quality reports over delivered panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.functions.names import clean_name
from panelatlas.functions.numbers import is_missing_token, parse_decimal
from panelatlas.settings import Columns


def repeated_lines(raw: DataFrame, cols: Columns = Columns(), line_col: str = "line_no") -> DataFrame:
    """Rows equal to an earlier row (smaller ``row_id``) in every column but
    ``row_id`` and the line number, nulls counting as equal.

    Copies are grouped by their full content with map-side partial
    aggregation, so a group of many copies is collapsed before the shuffle;
    only groups with copies are joined back.
    """
    content = [c for c in raw.columns if c not in (cols.row_id, line_col)]
    g = raw.select(F.struct(*content).alias("_content"), cols.row_id)
    firsts = (
        g.groupBy("_content")
        .agg(F.min(cols.row_id).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    return (
        g.join(firsts, "_content")
        .where(F.col(cols.row_id) != F.col("_first"))
        .select(cols.row_id)
    )


def _bad_metric(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~is_missing_token(c) & parse_decimal(c).isNull()


def validate_panel(raw: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """One row per raw panel row and problem the jobs cannot use as is.

    ``no_key`` (cleaned name null or empty), ``no_year``, ``bad_<metric>``
    (text that is neither a number nor a missing token, e.g. ``'67,89'``)
    and ``repeated_line``. A side report: the rows still flow into the jobs.
    """
    key = clean_name(cols.name)
    checks = [F.when(key.isNull() | (key == ""), F.lit("no_key")),
              F.when(F.col(cols.time).isNull(), F.lit("no_year"))]
    checks += [F.when(_bad_metric(m), F.lit(f"bad_{m}")) for m in cols.metrics]
    per_row = raw.select(
        cols.row_id,
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("problem"),
    )
    repeated = repeated_lines(raw, cols).withColumn("problem", F.lit("repeated_line"))
    return per_row.unionByName(repeated)


def repeated_key_years(matched: DataFrame, cols: Columns = Columns(),
                       received_col: str = "received_at") -> DataFrame:
    """Region-years delivered more than once, from repeated lines and late
    revisions, with how many files and distinct HDI values they carry.

    ``matched`` holds matched rows with raw indicator text or parsed values.
    """
    ipm = cols.good_metric
    value = F.col(ipm) if dict(matched.dtypes)[ipm] == "double" else parse_decimal(ipm)
    return (
        matched.where(F.col(cols.time).isNotNull())
        .select(cols.key, cols.time, cols.upload_id, received_col, value.alias("_v"))
        .groupBy(cols.key, cols.time)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(cols.upload_id).alias("n_files"),
            F.min(received_col).alias("first_received"),
            F.max(received_col).alias("last_received"),
            F.count_distinct("_v").alias("n_ipm_values"),
        )
        .where(F.col("n_rows") > 1)
    )


def missing_counts(matched_num: DataFrame, kept_text: DataFrame, imputed: DataFrame,
                   cols: Columns = Columns(), token: str = "-") -> DataFrame:
    """Missing indicator cells among matched rows, before and after filling.

    ``matched_num`` has parsed values, ``kept_text`` the keep variant's text
    output and ``imputed`` the impute variant's output.
    """
    def stacked(df, cond, name):
        return df.agg(*[F.count_if(cond(m)).alias(m) for m in cols.metrics]).select(
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias(name))
                                for m in cols.metrics])).alias("s")
        ).select("s.*")

    a = stacked(matched_num, lambda m: F.col(m).isNull(), "missing")
    b = stacked(kept_text, lambda m: F.col(m) == token, "sentinel")
    c = stacked(imputed, lambda m: F.col(m).isNull(), "after_impute")
    return (
        a.join(b, "metric").join(c, "metric")
        .select("metric", *[F.col(x).cast("long").alias(x) for x in ("missing", "sentinel", "after_impute")])
    )
