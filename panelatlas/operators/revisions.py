"""One current row per region and year out of repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.settings import Columns

CODE = "kode_wilayah"


def without_code_or_year(ingested: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """The rows that :func:`current_region_years` cannot place."""
    return ingested.where(F.col(CODE).isNull() | F.col(cols.time).isNull())


def current_region_years(ingested: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Merge the rows of each region code and year, column by column.

    Names and indicators take the latest value that is not null, by arrival and
    then ``row_id``, so a revision with a gap does not erase an earlier value;
    ``*_first`` hold the earliest values. Also counts the rows and the deliveries
    and gives the time of the last one. Everything is one aggregation that tasks
    begin before the shuffle, so often repeated regions stay cheap.
    """
    order = f"named_struct('t', received_at, 'r', `{cols.row_id}`)"
    latest = [F.expr(f"max_by(`{c}`, CASE WHEN `{c}` IS NOT NULL THEN {order} END)").alias(c) for c in (cols.label, cols.name, "provinsi", *cols.metrics)]
    first = [F.expr(f"min_by(`{m}`, CASE WHEN `{m}` IS NOT NULL THEN {order} END)").alias(f"{m}_first") for m in cols.metrics]
    return ingested.dropna(subset=[CODE, cols.time]).groupBy(CODE, cols.time).agg(
        *latest, *first, F.count("*").alias("n_rows"), F.count_distinct(cols.upload_id).alias("n_deliveries"), F.max("received_at").alias("revised_at"))


def compare_releases(old: DataFrame, new: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """What changes from one set of current region-years to another, as numbers.

    ``status`` is ``added``, ``removed``, ``changed`` (also from or to a missing
    value) or ``same``.
    """
    keys = [CODE, cols.time]
    sides = [df.select(*keys, F.lit(True).alias(f"in_{side}"), *[F.col(m).alias(f"{m}_{side}") for m in cols.metrics]) for df, side in ((old, "old"), (new, "new"))]
    differs = " OR ".join(f"NOT ({m}_old <=> {m}_new)" for m in cols.metrics)
    status = f"CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' WHEN {differs} THEN 'changed' ELSE 'same' END AS status"
    values = [x for m in cols.metrics for x in (f"{m}_old", f"{m}_new", f"{m}_new - {m}_old AS {m}_change")]
    return sides[0].join(sides[1], keys, "full").selectExpr(*keys, status, *values)
