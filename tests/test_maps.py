"""Map tiles and hotspots against plain versions, tiers through time."""

import glob
import json
import math
import random

from panelatlas.operators.hotspots import find_hotspots
from panelatlas.operators.outlook import tier_history
from panelatlas.operators.profile import entity_profile
from panelatlas.operators.tiles import map_tiles
from panelatlas.plans import jobs
from panelatlas.plans.prepare import prepare_panel
from panelatlas.plans.segment import segment_regions, tier_changes
from panelatlas.settings import IMPUTE, KEEP
from panelatlas.sources.boundaries import load_boundaries
from panelatlas.sources.sinks import write_map_tiles

from .conftest import tables
from .fixtures import SMALL_FEATURE_NAMES, SMALL_PANEL, features, raw_panel

GEOMETRIES = [
    {"type": "Point", "coordinates": [106.8, -6.2]},
    {"type": "Polygon", "coordinates": [[[100, 1e0], [103.5, 1.5, 7], [102, -2.25], [100, 1]]]},
    {"type": "MultiPolygon", "coordinates": [[[[179.9, 89], [180, 90]]], [[[-180, -90.0], [-179, -89]]]]},
    {"type": "Polygon", "coordinates": []}, None, {"type": "GeometryCollection", "geometries": []},
]


def positions(x):
    if x and isinstance(x[0], (int, float)):
        yield x
    elif x:
        for part in x:
            yield from positions(part)


def test_tiles_match_a_plain_walk(spark, tmp_path):
    rows = [(i, json.dumps({"type": "Feature", "bbox": [0, 0, 1, 1], "properties": {"a": "[5,5"}, "geometry": g})) for i, g in enumerate(GEOMETRIES)]
    want, z = set(), 4
    for i, g in enumerate(GEOMETRIES):
        found = list(positions((g or {}).get("coordinates")))
        if found:
            xs = [min(2**z - 1, math.floor((p[0] + 180) / 360 * 2**z)) for p in found]
            lats = [math.radians(max(-85.0511, min(85.0511, p[1]))) for p in found]
            ys = [max(0, min(2**z - 1, math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * 2**z))) for p in lats]
            want |= {(x, y, i) for x in range(min(xs), max(xs) + 1) for y in range(min(ys), max(ys) + 1)}
    tiled = map_tiles(spark.createDataFrame(rows, "feature_id long, feature_json string"), z)
    assert {(r.x, r.y, r.feature_id) for r in tiled.collect()} == want
    write_map_tiles(tiled, str(tmp_path / "tiles"))
    written = {}
    for path in glob.glob(f"{tmp_path}/tiles/x=*/y=*/*.txt"):
        x, y = (int(part.split("=")[1]) for part in path.split("/")[-3:-1])
        assert (x, y) not in written
        written[x, y] = json.load(open(path))["features"]
    assert {(x, y): len(f) for (x, y), f in written.items()} == {(x, y): sum(w[:2] == (x, y) for w in want) for x, y, _ in want}


def test_hotspots_match_all_pairs(spark):
    rng = random.Random(9)
    places = [(rng.uniform(95, 96), rng.uniform(-1, 1)) for _ in range(150)] + [(100.0, 0.0)] * 14 + [(-170.0, 80.0), (179.0, -60.0)]
    values = {f"K{i}": rng.random() for i in range(40)}
    rows = [(i, f"K{i % 41}", json.dumps({"geometry": {"type": "Point", "coordinates": p}})) for i, p in enumerate(places)]
    profiles = spark.createDataFrame(list(values.items()) + [("K40", None)], "geo_name_clean string, kemiskinan_latest double")
    feats = spark.createDataFrame(rows, "feature_id long, name_clean string, feature_json string")
    got = {r.feature_id: r for r in find_hotspots(feats, profiles).collect()}

    def apart(a, b):
        (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
        return math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    known = {i: values[k] for i, k, _ in rows if k in values}
    mean = sum(known.values()) / len(known)
    assert set(got) == set(known)
    for i, value in known.items():
        near = sorted((j for j in known if j != i), key=lambda j: (round(apart(places[i], places[j]), 12), j))[:8]
        around = sum(known[j] for j in near) / 8
        assert got[i].neighbours == near and abs(got[i].neighbour_mean - around) < 1e-9
        assert got[i].kind == f"{'high' if value > mean else 'low'}-{'high' if around > mean else 'low'}"
    alone = find_hotspots(feats.limit(1), profiles).first()
    assert (alone.neighbours, alone.neighbour_mean, alone.kind) == ([], None, None)


def test_exported_tiles_hold_every_feature(spark):
    got = jobs.export_map_tiles(spark, tables("sf0.001")).collect()
    assert len({(r.x, r.y, r.feature_id) for r in got}) == len(got)
    enriched = {f.feature_id: json.loads(f.feature_json) for f in jobs.export_enriched_boundaries(spark, tables("sf0.001")).collect()}
    assert {r.feature_id for r in got} == {i for i, f in enriched.items() if list(positions((f["geometry"] or {}).get("coordinates")))}
    assert all(r.cluster == enriched[r.feature_id]["properties"]["cluster"] for r in got)


def test_tiers_through_time(spark):
    panel, loaded = raw_panel(spark, SMALL_PANEL), load_boundaries(features(spark, SMALL_FEATURE_NAMES))
    kept = prepare_panel(panel, loaded, KEEP)
    tiers = segment_regions(kept, KEEP).tiers
    got = {(r.geo_name_clean, r.tahun): r for r in tier_history(kept, tiers, KEEP).collect()}
    assert set(got) == {(r.geo_name_clean, r.tahun) for r in kept.collect()}
    for (key, year), row in got.items():
        want = {r.geo_name_clean: r for r in entity_profile(kept.where(kept.tahun <= year)).collect()}[key]
        assert (row.ipm_mean, row.ipm_trend, row.kemiskinan_trend) == (want.ipm_mean, want.ipm_trend, want.kemiskinan_trend)
        if year == max(y for k, y in got if k == key):
            assert row.cluster == row.cluster_now
    assert got["GAMA", 2020].cluster == "No Data" and got["GAMA", 2020].cluster_color == "#000000"


def test_tier_changes_compare_two_tierings(spark):
    schema = "geo_name_clean string, cluster string, ipm_mean double, kemiskinan_mean double"
    before = spark.createDataFrame([("A", "Klaster 3", 1.0, 2.0), ("B", "No Data", None, 2.0)], schema)
    after = spark.createDataFrame([("A", "Klaster 1", 1.5, 2.0), ("B", "Klaster 2", 1.0, 2.0), ("C", "Klaster 4", 3.0, 4.0)], schema)
    assert {tuple(r) for r in tier_changes(before, after, IMPUTE).collect()} == {
        ("A", "Klaster 3", "Klaster 1", 2, 1.0, 1.5, 2.0, 2.0), ("B", "No Data", "Klaster 2", None, None, 1.0, 2.0, 2.0), ("C", None, "Klaster 4", None, None, 3.0, None, 4.0)}
