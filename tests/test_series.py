"""Segmented ordering and interpolation against a direct per-region
computation, with blocks small enough that regions span many segments."""

import math
import random

import pytest

from panelatlas.operators.series import order_and_fill
from panelatlas.settings import Columns

COLS = Columns()


def random_rows(seed: int, n: int = 160):
    """Invented rows: a few regions, one holding most rows, with repeated and
    missing years and gaps in both indicators."""
    rnd = random.Random(seed)
    keys = ["HOT"] * 6 + ["A", "B", "C", "EMPTY", None]
    rows, used = [], set()
    for _ in range(n):
        rid = rnd.randrange(0, 10_000)
        while rid in used:
            rid = rnd.randrange(0, 10_000)
        used.add(rid)
        key = rnd.choice(keys)
        year = rnd.choice([2010, 2011, 2011, 2013, 2015, None])
        ipm = None if key == "EMPTY" or rnd.random() < 0.35 else round(rnd.uniform(40, 90), 2)
        kem = None if rnd.random() < 0.3 else round(rnd.uniform(0, 40), 2)
        rows.append((rid, key, year, ipm, kem))
    return rows


def interp(values):
    """Linear interpolation over equally spaced positions, ends held flat."""
    seen = [(i, v) for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        if v is not None or not seen:
            out.append(v)
            continue
        before = [s for s in seen if s[0] < i]
        after = [s for s in seen if s[0] > i]
        if before and after:
            (p0, v0), (p1, v1) = before[-1], after[0]
            out.append(v0 + (v1 - v0) / (p1 - p0) * (i - p0))
        else:
            out.append((before[-1] if before else after[0])[1])
    return out


def expected(rows):
    out = {}
    for key in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == key),
                      key=lambda r: (r[2] is None, r[2] or 0, r[0]))
        ipm = interp([r[3] for r in mine])
        kem = interp([r[4] for r in mine])
        for pos, (r, a, b) in enumerate(zip(mine, ipm, kem), start=1):
            out[r[0]] = (pos, a, b)
    return out


@pytest.mark.parametrize("seed,block", [(1, 3), (2, 7), (3, 1 << 20), (4, 1)])
def test_segments_match_direct_computation(spark, seed, block):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "row_id bigint, geo_name_clean string, tahun int, ipm double, kemiskinan double")
    got = {r.row_id: (r.pos, r.ipm, r.kemiskinan)
           for r in order_and_fill(df, COLS, ("ipm", "kemiskinan"), block_rows=block).collect()}
    want = expected(rows)
    assert set(got) == set(want)
    for rid, (pos, a, b) in want.items():
        gp, ga, gb = got[rid]
        assert gp == pos
        for x, y in ((ga, a), (gb, b)):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)


def test_regions_of_usual_size_are_shuffled_once(spark):
    df = spark.createDataFrame(random_rows(5), "row_id bigint, geo_name_clean string, tahun int, ipm double, kemiskinan double")
    plan = order_and_fill(df, COLS, ("ipm", "kemiskinan"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_rows_joined_on_their_region_are_not_shuffled_again(spark):
    df = spark.createDataFrame(random_rows(6), "row_id bigint, geo_name_clean string, tahun int, ipm double, kemiskinan double")
    names = spark.createDataFrame([("HOT",), ("A",)], "geo_name_clean string")
    matched = df.join(names.hint("merge"), "geo_name_clean", "left_semi")
    plan = order_and_fill(matched, COLS, ("ipm", "kemiskinan"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # One for each side of the join.
