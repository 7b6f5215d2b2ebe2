"""Indicators over time: by province, by tier and into the coming years.

All of these first reduce the panel to one row per region and year, with tasks
adding up before the shuffle; windows then run over the few years of a region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.operators.cluster import FEATURES, _nearest_sql
from panelatlas.operators.profile import series_order
from panelatlas.operators.reconcile import keep_matched
from panelatlas.settings import Columns, Settings

#: Both indicators are shares or indexes between these.
LEAST, GREATEST = 0, 100


def province_report(panel: DataFrame, cols: Columns = Columns(), province: str = "provinsi") -> DataFrame:
    """Means of both indicators by year, for every province and the whole nation.

    Means are over rows. A null province is one of its own; the nation has level
    ``nation`` and a null province. Changes are from the year before, null after a
    skipped year. Rows without a year are left out.
    """
    t = cols.time
    sums = [x for m in cols.metrics for x in (F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"c_{m}"))]
    regions = panel.where(F.col(t).isNotNull()).groupBy(cols.key, province, t).agg(*sums)
    totals = [x for m in cols.metrics for x in (F.sum(f"s_{m}").alias(f"s_{m}"), F.sum(f"c_{m}").alias(f"c_{m}"))]
    n = F.count_distinct(cols.key).alias("n_regions")
    levels = regions.groupBy(F.lit("province").alias("level"), province, t).agg(n, *totals).unionByName(
        regions.groupBy(F.lit("nation").alias("level"), F.lit(None).cast("string").alias(province), t).agg(n, *totals))
    means = levels.selectExpr("level", province, t, "n_regions", *[f"CASE WHEN c_{m} > 0 THEN s_{m} / c_{m} END AS {m}" for m in cols.metrics])
    before = "OVER (PARTITION BY level, {p} ORDER BY {t} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)".format(p=province, t=t)
    return means.selectExpr("level", province, t, "n_regions", *[f"round({m}, 6) AS {m}_mean" for m in cols.metrics],
                            *[f"round({m} - first({m}) {before}, 6) AS {m}_change" for m in cols.metrics])


def project_indicators(panel: DataFrame, horizon: int = 5, cols: Columns = Columns(), features: DataFrame | None = None) -> DataFrame:
    """Continue each region's straight line through its values by ``horizon`` years.

    Repeated rows count; a region seen in one year only stays flat, one without
    values gets nulls. ``past_error`` is how far, as a root mean square, the last
    ``horizon`` years lie from the line through the years before them. With boundary
    ``features`` only regions that match one count; they are matched once their rows
    are added up, so that no task sorts all rows of a large region.
    """
    key, t = cols.key, cols.time
    panel = panel.where(F.col(t).isNotNull())

    def matched(regions: DataFrame) -> DataFrame:
        return regions if features is None else keep_matched(regions, features, cols)

    last = matched(panel.groupBy(key).agg(F.max(t).alias(t))).agg(F.max(t)).first()[0] or 0
    stats = matched(panel.groupBy(key, t).agg(*[F.expr(f"named_struct('n', count({m}), 'v', avg({m}), 'spread', var_pop({m})) AS {m}") for m in cols.metrics]))
    names = ", ".join(f"'{m}', {m}" for m in cols.metrics)
    years = stats.selectExpr(key, f"{t} - {last} AS t", f"stack({len(cols.metrics)}, {names}) AS (metric, s)").selectExpr(key, "t", "metric", "s.n", "coalesce(s.v, 0) AS v", "coalesce(s.spread, 0) AS spread")

    def line(only: str, name: str) -> list[str]:
        over = f"OVER (PARTITION BY {key}, metric)"
        n, st, stt, sv, stv = (f"sum(if({only}, n{x}, 0)) {over}" for x in ("", " * t", " * t * t", " * v", " * t * v"))
        return [f"{n} AS {name}_n", f"{st} AS {name}_st", f"{stt} AS {name}_stt", f"{sv} AS {name}_sv", f"{stv} AS {name}_stv"]

    def at(name: str, t: str) -> str:
        n, st, stt, sv, stv = (f"{name}_{x}" for x in ("n", "st", "stt", "sv", "stv"))
        slope = f"coalesce(({n} * {stv} - {st} * {sv}) / nullif({n} * {stt} - {st} * {st}, 0), 0)"
        return f"CASE WHEN {n} > 0 THEN greatest({LEAST}D, least({GREATEST}D, {sv} / {n} + {slope} * ({t} - {st} / {n}))) END"

    lines = years.selectExpr("*", *line("true", "a"), *line(f"t <= {-horizon}", "e"))
    missed = f"CASE WHEN t > {-horizon} AND n > 0 THEN n * (spread + power(v - ({at('e', 't')}), 2)) END"
    late = f"sum(if(t > {-horizon}, n, 0))"
    found = lines.groupBy(key, "metric").agg(
        *[F.first(f"a_{x}").alias(f"a_{x}") for x in ("n", "st", "stt", "sv", "stv")], F.expr(f"round(sqrt(sum({missed}) / nullif({late}, 0)), 6) AS past_error"))
    return found.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).selectExpr(
        key, "metric", f"int(t + {last}) AS {t}", f"round({at('a', 't')}, 6) AS value", "past_error", "a_n AS n_values")


def tier_history(panel: DataFrame, profiles: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Each region's tier year by year, on the scale of a tiering.

    ``panel`` holds rows with their observed values, ``profiles`` the tiered regions.
    A region's measures up to a year are standardised as the tiered profiles were
    and get the tier whose centre is nearest. Rows without a year are left out.
    """
    c = s.cols
    key, t, order = c.key, c.time, series_order(panel, c)
    aggs = []
    for m in c.metrics:
        seen = f"CASE WHEN {m} IS NOT NULL THEN {order} END"
        aggs += [f"sum({m}) AS s_{m}", f"count({m}) AS c_{m}", f"min_by({m}, {seen}) AS f_{m}", f"max_by({m}, {seen}) AS l_{m}"]
    years = panel.where(F.col(t).isNotNull() & F.col(key).isNotNull()).groupBy(key, t).agg(*[F.expr(a) for a in aggs])
    upto = f"OVER (PARTITION BY {key} ORDER BY {t} ROWS UNBOUNDED PRECEDING)"
    years = years.selectExpr(key, t, *[x for m in c.metrics for x in (
        f"sum(s_{m}) {upto} AS s_{m}", f"sum(c_{m}) {upto} AS c_{m}", f"first(f_{m}, true) {upto} AS f_{m}", f"last(l_{m}, true) {upto} AS l_{m}")])
    years = years.selectExpr(key, t, *[f"CASE WHEN c_{m} > 0 THEN s_{m} / c_{m} END AS {m}_mean" for m in c.metrics],
                             *[f"CASE WHEN c_{m} > 1 THEN rint((l_{m} - f_{m}) * 100) / 100 ELSE 0D END AS {m}_trend" for m in c.metrics])

    tiered = profiles.where(F.col("cluster") != s.no_data_label)
    scale = tiered.agg(*[F.struct(F.avg(f), F.stddev_pop(f)).alias(f) for f in FEATURES]).first()
    tiers = tiered.groupBy("cluster", "cluster_color").agg(*[F.avg(f).alias(f) for f in FEATURES]).orderBy("cluster").collect()
    centres = [[(r[f] - scale[f][0]) / scale[f][1] if scale[f][1] else 0.0 for f in FEATURES] for r in tiers]
    z = "array(" + ", ".join(f"({f} - {scale[f][0]!r}D) / {scale[f][1]!r}D" if scale[f][1] else "0D" for f in FEATURES) + ")"
    known = " AND ".join(f"{m}_mean IS NOT NULL" for m in c.metrics)
    near = f"CASE WHEN {known} THEN ({_nearest_sql('z', centres, len(FEATURES))}).j END"

    def pick(column: str, other: str) -> str:
        return f"coalesce(get(array({', '.join(repr(r[column]) for r in tiers)}), near), '{other}') AS {column}"

    shown = years.selectExpr("*", f"{z} AS z").selectExpr("*", f"{near} AS near")
    now = profiles.select(key, F.col("cluster").alias("cluster_now"))
    return shown.selectExpr(key, t, *FEATURES, pick("cluster", s.no_data_label), pick("cluster_color", s.no_data_color)).join(now, key)
