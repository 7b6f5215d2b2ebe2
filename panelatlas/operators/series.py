"""Row order within each region and gap filling along it.

Later steps depend on the order of a region's rows: year ascending, null
years last, then file order (``row_id``). The position ``pos`` numbers the
rows 1..n in that order, and interpolation treats rows as equally spaced.

One shuffle by region and windows along it do for all regions of at most
``block_rows`` rows; rows that a join has already brought together by region need none. A region with more, which may hold a large share of the
panel, would keep one task busy, so its rows are cut into segments (region, year,
row_id block): segments are contiguous in series order and hold at most
``block_rows`` rows each. A summary of these segments carries offsets and the
nearest observations across their borders, and is joined back on the segment.
There are few such regions, so the summary is small, and only their rows are joined.

Expressions are written as SQL text, so a plan costs a few calls to build
whatever the number of metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.settings import Columns


def _q(name: str) -> str:
    return f"`{name}`"


def crowded_keys(counts: DataFrame, block_rows: int) -> list[str]:
    """The keys of more than ``block_rows`` rows, by a table of (key, n) that may
    hold a key several times. They are fewer than the panel has blocks of rows."""
    totals = counts.groupBy(F.coalesce("key", F.lit("")).alias("key")).agg(F.sum("n").alias("n"))
    return [r.key for r in totals.where(F.col("n") > block_rows).select("key").collect()]


def order_and_fill(
    matched: DataFrame,
    cols: Columns = Columns(),
    fill: tuple[str, ...] = (),
    block_rows: int = 1 << 20,
    crowded: list[str] | None = None,
) -> DataFrame:
    """Add ``pos`` to every row and interpolate the ``fill`` metrics.

    ``pos`` is the 1-based position within ``cols.key`` by year ascending
    (nulls last), then ``row_id``. For each metric in ``fill``, a null between
    observed values v0 at p0 and v1 at p1 becomes
    v0 + (v1 - v0) / (p1 - p0) * (pos - p0); nulls before the first or after
    the last observation take the nearest observed value; a region without
    observations keeps its nulls. Observed values never change. ``crowded`` may
    name the regions of more than ``block_rows`` rows when they are known.
    """
    if crowded is None:
        crowded = crowded_keys(matched.groupBy(F.col(cols.key).alias("key")).agg(F.count("*").alias("n")), block_rows)
    if not crowded:
        return _follow(matched, cols, fill)
    # Apart from the others, crowded regions cost these no second shuffle and no join.
    large = F.coalesce(cols.key, F.lit("")).isin(crowded)
    return _follow(matched.where(~large), cols, fill).unionAll(_follow(matched.where(large), cols, fill, block_rows))


def _follow(matched: DataFrame, cols: Columns, fill: tuple[str, ...], block_rows: int | None = None) -> DataFrame:
    """:func:`order_and_fill` with each region in one task or, with ``block_rows``, cut into segments."""
    rid, t = _q(cols.row_id), _q(cols.time)
    original = matched.columns
    df = matched
    # Partitioned by the plain key, rows that were joined on it stay where they are.
    seg = _q(cols.key)
    if block_rows:
        # Null keys form their own region: (_k, _kn) is a join-safe form of the key.
        seg_cols = ["_k", "_kn", "_tn", "_t", "_blk"]
        seg = ", ".join(seg_cols)
        df = df.selectExpr(
            "*", f"coalesce({_q(cols.key)}, '') AS _k", f"{_q(cols.key)} IS NULL AS _kn",
            f"{t} IS NULL AS _tn", f"coalesce({t}, 0) AS _t", f"{rid} div {int(block_rows)} AS _blk"
        )
    up = f"PARTITION BY {seg} ORDER BY {t} IS NULL, {t}, {rid}"
    down = f"PARTITION BY {seg} ORDER BY {t} IS NULL DESC, {t} DESC, {rid} DESC"
    df = df.selectExpr("*", f"row_number() OVER ({up}) AS _lrn")
    obs = {m: f"CASE WHEN {_q(m)} IS NOT NULL THEN named_struct('p', _lrn, 'v', {_q(m)}) END"
           for m in fill}
    if fill:
        so_far = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        df = df.selectExpr("*", *[f"last({o}, true) OVER ({up} {so_far}) AS _up_{m}" for m, o in obs.items()])
        df = df.selectExpr("*", *[f"last({o}, true) OVER ({down} {so_far}) AS _dn_{m}" for m, o in obs.items()])

    if block_rows:
        summary = _segment_summary(df, seg_cols, obs)
        out = df.join(summary, seg_cols, "left")
    else:
        nothing = "CAST(NULL AS struct<p: bigint, v: double>)"
        out = df.selectExpr("*", "0L AS _off", *[f"{nothing} AS _{side}_{m}" for side in ("pv", "nx") for m in fill])

    exprs = []
    for c in original:
        if c in fill:
            continue
        exprs.append(_q(c))
    exprs.append("CAST(_off + _lrn AS INT) AS pos")
    for m in fill:
        prev = f"coalesce(CASE WHEN _up_{m} IS NOT NULL THEN named_struct('p', _off + _up_{m}.p, 'v', _up_{m}.v) END, _pv_{m})"
        nxt = f"coalesce(CASE WHEN _dn_{m} IS NOT NULL THEN named_struct('p', _off + _dn_{m}.p, 'v', _dn_{m}.v) END, _nx_{m})"
        exprs += [f"{prev} AS _P_{m}", f"{nxt} AS _N_{m}"]
    out = out.selectExpr(*exprs, *[_q(m) for m in fill], "_off", "_lrn") if fill else out.selectExpr(*exprs)
    if not fill:
        return out.select(*original, "pos")
    filled = []
    for m in fill:
        p, n, v = f"_P_{m}", f"_N_{m}", _q(m)
        interp = (f"{p}.v + ({n}.v - {p}.v) / CAST({n}.p - {p}.p AS DOUBLE) "
                  f"* CAST(pos - {p}.p AS DOUBLE)")
        filled.append(
            f"CASE WHEN {v} IS NOT NULL THEN {v} "
            f"WHEN {p} IS NOT NULL AND {n} IS NOT NULL THEN {interp} "
            f"ELSE coalesce({p}.v, {n}.v) END AS {v}"
        )
    keep = [_q(c) for c in original if c not in fill]
    return out.selectExpr(*keep, "pos", *filled).select(*original, "pos")


def _segment_summary(df: DataFrame, seg_cols: list[str], obs: dict[str, str]) -> DataFrame:
    """For each segment the rows of its region before it, and for each metric in
    ``obs`` the nearest observations before and after it."""
    summary = df.groupBy(*seg_cols).agg(
        F.expr("count(1) AS _n"),
        *[F.expr(f"min({o}) AS _first_{m}") for m, o in obs.items()],
        *[F.expr(f"max({o}) AS _last_{m}") for m, o in obs.items()],
    )
    by_key = "PARTITION BY _k, _kn ORDER BY _tn, _t, _blk"
    before = f"{by_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    after = "PARTITION BY _k, _kn ORDER BY _tn DESC, _t DESC, _blk DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    summary = summary.selectExpr("*", f"coalesce(sum(_n) OVER ({before}), 0) AS _off")

    def glob(s):
        return f"CASE WHEN {s} IS NOT NULL THEN named_struct('p', _off + {s}.p, 'v', {s}.v) END"

    return summary.selectExpr(
        *seg_cols, "_off",
        *[f"last({glob(f'_last_{m}')}, true) OVER ({before}) AS _pv_{m}" for m in obs],
        *[f"last({glob(f'_first_{m}')}, true) OVER ({after}) AS _nx_{m}" for m in obs],
    )


def order_panel(matched: DataFrame, cols: Columns = Columns(), block_rows: int = 1 << 20) -> DataFrame:
    """Matched rows with their 1-based position ``pos`` within the region."""
    return order_and_fill(matched, cols, (), block_rows)


def interpolate_linear(matched: DataFrame, cols: Columns = Columns(),
                       block_rows: int = 1 << 20) -> DataFrame:
    """Matched rows with ``pos`` and both indicators interpolated along it."""
    return order_and_fill(matched, cols, tuple(cols.metrics), block_rows)
