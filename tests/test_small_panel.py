"""The small invented panel end to end: matching, order, filling, profiles,
tiers, reports and the five written datasets."""

import glob
import json

import pytest

from panelatlas.operators.cluster import ClusteringError
from panelatlas.operators.keys import normalize_names
from panelatlas.operators.outlook import project_indicators
from panelatlas.operators.profile import entity_profile
from panelatlas.operators.reconcile import keep_matched
from panelatlas.plans.prepare import measured_columns, prepare_panel
from panelatlas.plans.segment import segment_regions
from panelatlas.settings import IMPUTE, KEEP, KEEP_STRICT
from panelatlas.sources.boundaries import load_boundaries
from panelatlas.sources.panel import ingest_panel
from panelatlas.sources.tables import Inputs

from .fixtures import SMALL_FEATURE_NAMES, SMALL_PANEL, collections, features, raw_panel


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(raw_panel(spark, SMALL_PANEL), features(spark, SMALL_FEATURE_NAMES), collections(spark))


@pytest.fixture(scope="module")
def loaded(inputs):
    return load_boundaries(inputs.features)


def by_key(df, key="geo_name_clean"):
    return {r[key]: r for r in df.collect()}


def test_matching_and_order(inputs, loaded):
    kept = prepare_panel(inputs.panel, loaded, KEEP)
    rows = kept.orderBy("geo_name_clean", "pos").collect()
    assert len(rows) == 15
    assert sum(r.ipm is None for r in rows) == 4 and sum(r.kemiskinan is None for r in rows) == 1
    alfa = [r.row_id for r in rows if r.geo_name_clean == "ALFA"]
    beta = [r.row_id for r in rows if r.geo_name_clean == "BETA"]
    assert alfa == [2, 3, 1] and beta == [4, 6, 5, 7]


def test_imputation(inputs, loaded):
    imp = {r.row_id: r for r in prepare_panel(inputs.panel, loaded, IMPUTE).collect()}
    assert imp[3].ipm == 82 and imp[8].ipm == 60 and imp[10].kemiskinan == 19
    assert imp[14].ipm == 70 and imp[15].ipm == 70
    assert imp[1].ipm == 84  # observed values never change


def test_measures_need_no_other_columns(inputs, loaded):
    narrow = prepare_panel(inputs.panel, loaded, IMPUTE, columns=measured_columns(IMPUTE))
    assert narrow.columns == ["geo_name_clean", "pos", "wilayah", "tahun", "ipm", "kemiskinan"]
    assert by_key(entity_profile(narrow)) == by_key(entity_profile(prepare_panel(inputs.panel, loaded, IMPUTE)))


def test_kept_profiles(inputs, loaded):
    p = by_key(entity_profile(prepare_panel(inputs.panel, loaded, KEEP)))
    assert (p["ALFA"].ipm_mean, p["ALFA"].ipm_latest, p["ALFA"].ipm_trend) == (82, 84, 4)
    assert (p["ALFA"].kemiskinan_mean, p["ALFA"].kemiskinan_latest, p["ALFA"].kemiskinan_trend) == (4.5, 4, -1)
    assert (p["BETA"].wilayah, p["BETA"].ipm_mean, p["BETA"].ipm_latest, p["BETA"].ipm_trend) == ("Beta", 74, 78, 8)
    assert (p["GAMA"].ipm_mean, p["GAMA"].kemiskinan_mean, p["GAMA"].kemiskinan_trend) == (61.5, 19.5, -1)
    assert (p["ZETA"].ipm_mean, p["ZETA"].ipm_latest, p["ZETA"].ipm_trend) == (None, None, 0)
    assert set(p) == {"ALFA", "BETA", "DELTA", "EPSILON", "GAMA", "ZETA"}


def test_tiers_kept_panel_find_the_optimum(inputs, loaded):
    seg = segment_regions(prepare_panel(inputs.panel, loaded, KEEP), KEEP)
    t = by_key(seg.tiers)
    assert {k: t[k].cluster for k in t} == {"ALFA": "Klaster 1", "BETA": "Klaster 2", "DELTA": "Klaster 4",
                                            "EPSILON": "Klaster 3", "GAMA": "Klaster 3", "ZETA": "No Data"}
    assert t["ZETA"].cluster_color == "#000000" and t["ALFA"].cluster_color == "#22c55e"
    assert seg.inertia == pytest.approx(0.809614, abs=1e-6)


def test_tiers_imputed_panel(inputs, loaded):
    seg = segment_regions(prepare_panel(inputs.panel, loaded, IMPUTE), IMPUTE)
    t = by_key(seg.tiers)
    assert t["ZETA"].cluster == "Klaster 3" and t["ZETA"].ipm_mean == 70
    assert t["GAMA"].kemiskinan_mean == pytest.approx(19.333333, abs=1e-6)
    assert seg.inertia == pytest.approx(1.732793, abs=1e-6)


def test_strict_clustering_fails_on_incomplete_profile(inputs, loaded):
    with pytest.raises(ClusteringError):
        segment_regions(prepare_panel(inputs.panel, loaded, KEEP_STRICT), KEEP_STRICT)


def _read_text(folder):
    """The one text file a folder holds (a FeatureCollection, a series shard
    or the statistics card)."""
    [path] = glob.glob(f"{folder}/*.txt")
    return open(path, encoding="utf-8").read()


def test_projections_add_up_rows_before_regions_are_matched(spark):
    panel = normalize_names(ingest_panel(raw_panel(spark, SMALL_PANEL)))
    loaded = load_boundaries(features(spark, SMALL_FEATURE_NAMES))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As if there were many features.
    try:
        got = project_indicators(panel, features=loaded)
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" in plan[plan.index("LeftSemi"):]
        assert sorted(got.collect(), key=str) == sorted(project_indicators(keep_matched(panel, loaded)).collect(), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
