"""Approximate jobs within their stated bounds, and plan shape: no Python
evaluation and no window without a partition over panel rows."""

import math

from panelatlas.plans import jobs
from panelatlas.operators.series import interpolate_linear

from .conftest import tables


def test_approx_fill_median_bounds(spark):
    folder = tables("sf0.01")
    interp = {r.row_id: r for r in jobs.interpolate_linear(spark, folder).collect()}
    approx = {r.row_id: r for r in jobs.approx_fill_median(spark, folder).collect()}
    assert set(approx) == set(interp)
    for m in ("ipm", "kemiskinan"):
        values = sorted(getattr(r, m) for r in interp.values() if getattr(r, m) is not None)
        filled = {getattr(approx[k], m) for k, r in interp.items() if getattr(r, m) is None}
        for k, r in interp.items():
            if getattr(r, m) is not None:
                assert getattr(approx[k], m) == getattr(r, m)
        assert len(filled) <= 1
        if filled:
            [med] = filled
            n = len(values)
            assert med in values
            assert sum(v < med for v in values) <= n / 2 + 0.01 * n
            assert sum(v > med for v in values) <= n / 2 + 0.01 * n


def test_approx_table_counts_within_five_percent(spark):
    folder = tables("sf0.01")
    exact = jobs.table_counts(spark, folder).first()
    approx = jobs.approx_table_counts(spark, folder).first()
    for c in ("panel_rows", "features", "matched_rows"):
        assert approx[c] == exact[c]
    for c in ("panel_regions", "matched_keys"):
        assert math.isclose(approx[c], exact[c], rel_tol=0.05)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_partition_windows(spark):
    folder = tables("sf0.001")
    for df in (interpolate_linear(jobs._matched(spark, folder)), jobs.entity_profile(spark, folder),
               jobs.validate_panel(spark, folder)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        for line in plan.splitlines():
            if "Window [" in line:
                # An empty partition list would put every row in one task.
                assert "], [], [" not in line
