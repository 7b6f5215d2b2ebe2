"""Region profiles: display name, mean, latest value and trend per indicator.

All measures of a profile come from one group-by with map-side partial
aggregation, so a region holding many rows is combined in every task before
the shuffle. First and latest values are chosen by ``min_by``/``max_by`` on
the series order, never by row arrival, because order does not survive a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelatlas.settings import Columns

PROFILE_MEASURES = ("mean", "latest", "trend")


def series_order(df: DataFrame, cols: Columns = Columns()) -> str:
    """SQL sort key of a row within its region: ``pos`` when present,
    otherwise (null year last, year, row_id), which orders rows the same."""
    if "pos" in df.columns:
        return "pos"
    return f"named_struct('n', `{cols.time}` IS NULL, 't', `{cols.time}`, 'r', `{cols.row_id}`)"


def profile_columns(cols: Columns = Columns()) -> list[str]:
    out = [cols.key, cols.label]
    for m in cols.metrics:
        out += [f"{m}_mean", f"{m}_latest"]
    out += [f"{m}_trend" for m in cols.metrics]
    return out


def profile_aggregates(order: str, cols: Columns = Columns()) -> list[str]:
    """SQL of the mergeable aggregates behind a profile: label, and per
    indicator the mean, latest and first observed value and the count."""
    lab = f"`{cols.label}`"
    aggs = [f"min_by({lab}, CASE WHEN {lab} IS NOT NULL THEN {order} END) AS {lab}"]
    for m in cols.metrics:
        v = f"`{m}`"
        seen = f"CASE WHEN {v} IS NOT NULL THEN {order} END"
        aggs += [f"avg({v}) AS {m}_mean", f"max_by({v}, {seen}) AS {m}_latest",
                 f"min_by({v}, {seen}) AS _{m}_first", f"count({v}) AS _{m}_n"]
    return aggs


def finish_profile(agg: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Trends from first and last observations: last minus first rounded as
    trends are, 0 with fewer than two values."""
    trends = [f"CASE WHEN _{m}_n > 1 THEN rint((`{m}_latest` - _{m}_first) * 100) / 100 "
              f"ELSE 0.0D END AS {m}_trend" for m in cols.metrics]
    return agg.selectExpr("*", *trends).select(*profile_columns(cols))


def entity_profile(panel: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """One row per non-null key: first non-null display name, and for each
    indicator the mean of observed values, the latest observed value and the
    trend, last minus first observed value rounded as trends are (0 with
    fewer than two values)."""
    aggs = profile_aggregates(series_order(panel, cols), cols)
    grouped = panel.where(F.col(cols.key).isNotNull()).groupBy(cols.key)
    return finish_profile(grouped.agg(*[F.expr(a) for a in aggs]), cols)


def entity_label(panel: DataFrame, cols: Columns = Columns()) -> DataFrame:
    return entity_profile(panel, cols).select(cols.key, cols.label)


def entity_mean(panel: DataFrame, cols: Columns = Columns()) -> DataFrame:
    return entity_profile(panel, cols).select(cols.key, *[f"{m}_mean" for m in cols.metrics])


def entity_latest(panel: DataFrame, cols: Columns = Columns()) -> DataFrame:
    return entity_profile(panel, cols).select(cols.key, *[f"{m}_latest" for m in cols.metrics])


def entity_trend(panel: DataFrame, cols: Columns = Columns()) -> DataFrame:
    return entity_profile(panel, cols).select(cols.key, *[f"{m}_trend" for m in cols.metrics])


def complete_cases(profile: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Profiles with every indicator mean present; trends are never null."""
    cond = F.lit(True)
    for m in cols.metrics:
        cond = cond & F.col(f"{m}_mean").isNotNull()
    return profile.where(cond)


def imputation_effect(kept: DataFrame, imputed: DataFrame, cols: Columns = Columns(),
                      rel_tol: float = 1e-9) -> DataFrame:
    """Per key and measure, the kept and imputed values where they differ.

    A null against a number differs, two nulls agree, and numbers within
    ``rel_tol`` relative difference agree.
    """
    measures = [c for c in profile_columns(cols) if c not in (cols.key, cols.label)]
    k = kept.select(cols.key, *[F.col(c).alias(f"k_{c}") for c in measures])
    i = imputed.select(cols.key, *[F.col(c).alias(f"i_{c}") for c in measures])
    j = k.join(i, cols.key, "full")

    def differs(a: Column, b: Column) -> Column:
        both = a.isNotNull() & b.isNotNull()
        close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
        return F.when(both, ~close).otherwise(a.isNull() != b.isNull())

    rows = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"k_{c}").alias("kept"),
                 F.col(f"i_{c}").alias("imputed"))
        for c in measures
    ])
    return (
        j.select(cols.key, F.explode(rows).alias("r"))
        .where(differs(F.col("r.kept"), F.col("r.imputed")))
        .select(cols.key, "r.measure", "r.kept", "r.imputed")
    )
