"""Global medians for the last imputation step.

An exact median over a whole panel cannot use one aggregate buffer: Spark's
``median`` keeps every distinct value of the column in a single final task.
:func:`exact_median` instead narrows the value range with histogram passes:
each pass counts the values in equal-width buckets of the current range
(a tiny aggregate of at most ``buckets`` rows), keeps the bucket that holds
the wanted rank, and stops once that bucket's values are few enough to
fetch. Only bucket counts and at most ``max_fetch`` values reach the driver,
and each pass shrinks the range by about ``buckets``, so a handful of passes
suffice even for billions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.settings import Columns


def _middle_pair(values: DataFrame, rank: int, n: int, lo: float, hi: float,
                 buckets: int, max_fetch: int) -> tuple[float, float | None]:
    """Values of 0-based ``rank`` and ``rank + 1`` among the values ``v``.

    The second is None when ``rank`` is the last. Bucket statistics carry
    the smallest value above the current range, which is the second value
    whenever the first ends its range.
    """
    below, count, above = 0, n, None
    while True:
        if lo == hi:
            second = lo if rank + 1 < below + count else above
            return lo, second
        in_range = values.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        if count <= max_fetch:
            got = sorted(r.v for r in in_range.collect())
            i = rank - below
            return got[i], (got[i + 1] if i + 1 < len(got) else above)
        width = hi / 2 - lo / 2
        idx = F.least(
            F.floor((F.col("v") / 2 - F.lit(lo / 2)) / F.lit(width) * buckets),
            F.lit(buckets - 1),
        )
        stats = (
            in_range.groupBy(idx.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("b")
            .collect()
        )
        for i, st in enumerate(stats):
            if rank < below + st.c:
                if i + 1 < len(stats):
                    above = stats[i + 1].lo
                lo, hi, count = st.lo, st.hi, st.c
                break
            below += st.c


def exact_median(df: DataFrame, col: str, buckets: int = 4096, max_fetch: int = 20_000,
                 stats: tuple | None = None):
    """Exact median of the non-null values of ``col``: the middle value, or
    the mean of the two middle values for an even count; None if empty.

    ``stats`` may give (count, min, max) of the column when already known.
    Runs a few small Spark jobs over ``df``; persist ``df`` when it is
    expensive to compute.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    if stats is None:
        row = values.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
        stats = (row[0], row[1], row[2])
    n, lo, hi = stats
    if n == 0:
        return None
    a, b = _middle_pair(values, (n - 1) // 2, n, lo, hi, buckets, max_fetch)
    return a if n % 2 else (a + b) / 2


def approx_median(df: DataFrame, col: str, accuracy: int = 10_000):
    """Approximate median (one of the values, rank error about n/accuracy)."""
    row = df.agg(F.percentile_approx(col, 0.5, accuracy).alias("m")).first()
    return row.m


def global_medians(interpolated: DataFrame, cols: Columns = Columns(), method: str = "exact") -> dict:
    """Median of each metric over all rows after interpolation. For exact
    medians, one job gathers every metric's count and range first."""
    if method != "exact":
        return {m: approx_median(interpolated, m) for m in cols.metrics}
    row = interpolated.agg(*[x for m in cols.metrics for x in (
        F.count(m).alias(f"n_{m}"), F.min(m).alias(f"lo_{m}"), F.max(m).alias(f"hi_{m}"))]).first()
    return {m: exact_median(interpolated, m, stats=(row[f"n_{m}"], row[f"lo_{m}"], row[f"hi_{m}"]))
            for m in cols.metrics}


def fill_with(df: DataFrame, medians: dict) -> DataFrame:
    """Fill the nulls left after interpolation with the given constants."""
    return df.withColumns(
        {m: F.coalesce(F.col(m), F.lit(v).cast("double")) for m, v in medians.items()}
    )


def fill_median_report(interpolated: DataFrame, medians: dict, cols: Columns = Columns()) -> DataFrame:
    """One row per metric: the median and how many rows it fills."""
    counts = interpolated.agg(*[F.count_if(F.col(m).isNull()).alias(m) for m in cols.metrics])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"),
                               F.lit(medians[m]).cast("double").alias("median"),
                               F.col(m).cast("long").alias("filled")) for m in cols.metrics])
        ).alias("s")
    ).select("s.*")
