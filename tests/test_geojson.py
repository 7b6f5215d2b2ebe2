"""Boundary features with edge cases: keys, quarantine and enrichment."""

import json
from panelatlas.operators.keys import derive_feature_keys, ensure_feature_key
from panelatlas.sources.boundaries import FEATURE_SCHEMA, load_boundaries, validate_boundaries

# Invented features: a null alt_name, extra members (id, bbox, code, stale
# cluster), a MultiPolygon, a preset name_clean and a null geometry.
EDGE = [
    {"type": "Feature", "id": 7,
     "properties": {"name": "Kota Alfa", "alt_name": None, "code": 1, "cluster": "old"},
     "geometry": {"type": "Polygon", "coordinates": [[[106.125, -6.1], [107, -6.1], [107, -6], [106.125, -6.1]]]}},
    {"type": "Feature", "bbox": [0, 0, 1, 1], "properties": {"name": "Kab. Beta"},
     "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]}},
    {"type": "Feature", "properties": {"name": "Gama", "alt_name": "Kota Gamé", "name_clean": "DELTA"},
     "geometry": None},
]
BROKEN = ['{"type": "Feature", "properties": {"name": "Cut', '{"type": "Feature", "properties": null}',
          '{"type": "Feature", "properties": {"nama": "X"}}', '{"type": "Feature", "properties": {"name": null}}']


def frame(spark):
    rows = [(i + 1, 1, json.dumps(f, ensure_ascii=False)) for i, f in enumerate(EDGE)]
    rows += [(10 + i, 2, t) for i, t in enumerate(BROKEN)]
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_keys_and_quarantine(spark):
    feats = frame(spark)
    loaded = load_boundaries(feats)
    k1 = {r.feature_id: (r.name_clean, r.alt_name_clean) for r in derive_feature_keys(loaded).collect()}
    assert k1[1] == ("ALFA", None) and k1[2] == ("BETA", "BETA") and k1[3] == ("GAMA", "GAMÉ")
    assert k1[13] == (None, None)
    k2 = {r.feature_id: r.name_clean for r in ensure_feature_key(loaded).collect()}
    assert k2[1] == "ALFA" and k2[3] == "DELTA"
    bad = {r.feature_id: r.problem for r in validate_boundaries(feats).collect()}
    assert bad == {10: "invalid_json", 11: "no_properties", 12: "no_name"}
    geo = {r.feature_id: r.geometry_type for r in loaded.collect()}
    assert geo[1] == "Polygon" and geo[2] == "MultiPolygon" and geo[3] is None


def test_text_beside_the_object_is_invalid(spark):
    from panelatlas.sources.boundaries import parse_features

    good = '{"type":"Feature","properties":{"name":"A"}}'
    rows = [(1, 1, good), (2, 1, good + " trailing"), (3, 1, f"{good} {good}"), (4, 1, f"{good}, {good}"), (5, 1, "")]
    got = parse_features(spark.createDataFrame(rows, "feature_id long, collection_id int, feature_json string")).collect()
    assert {r.feature_id: r.problem for r in got} == {1: None, 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json"}


def test_conditions_on_features_do_not_parse_them_again(spark):
    features = spark.createDataFrame([(1, 1, '{"properties": {"name": "A"}}')], "feature_id long, collection_id int, feature_json string")
    named = load_boundaries(features).where("name IS NOT NULL").select("name")
    assert named._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
    assert [r.name for r in named.collect()] == ["A"]
