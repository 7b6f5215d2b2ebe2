"""Readers and writers round trip: headed CSV panels and GeoJSON
FeatureCollection files."""

import json

from panelatlas.sources.boundaries import load_boundaries, read_geojson
from panelatlas.sources.panel import MissingColumnsError, ingest_panel, read_panel
from panelatlas.sources.sinks import CSV_OPTIONS, write_feature_collections

from .fixtures import SMALL_FEATURE_NAMES, SMALL_PANEL, collections, features, raw_panel

import pytest


def test_csv_panel_round_trip(spark, tmp_path):
    panel = raw_panel(spark, SMALL_PANEL)
    path = str(tmp_path / "panel_csv")
    panel.drop("received_at").write.options(**CSV_OPTIONS).csv(path)
    back = ingest_panel(read_panel(spark, path, "csv"))
    want = {r.row_id: (r.geo_name, r.tahun, r.ipm) for r in ingest_panel(panel).collect()}
    got = {r.row_id: (r.geo_name, r.tahun, r.ipm) for r in back.collect()}
    assert got == want


def test_csv_panel_without_required_column_fails(spark, tmp_path):
    path = str(tmp_path / "bad_csv")
    raw_panel(spark, SMALL_PANEL).drop("received_at", "ipm").write.options(**CSV_OPTIONS).csv(path)
    with pytest.raises(MissingColumnsError):
        read_panel(spark, path, "csv")


def test_feature_collections_round_trip(spark, tmp_path):
    feats = features(spark, SMALL_FEATURE_NAMES)
    out = str(tmp_path / "fc")
    write_feature_collections(feats, collections(spark), out)
    folder = str(tmp_path / "fc_files")
    import glob
    import os
    os.makedirs(folder)
    for i, d in enumerate(sorted(glob.glob(f"{out}/collection_id=*"))):
        [part] = glob.glob(f"{d}/*.txt")
        text = open(part, encoding="utf-8").read()
        json.loads(text)
        with open(f"{folder}/c{i}.geojson", "w", encoding="utf-8") as fh:
            fh.write(text)
    back, heads = read_geojson(spark, folder)
    names = [r.name for r in load_boundaries(back).orderBy("feature_id").collect()]
    assert names == SMALL_FEATURE_NAMES
    assert json.loads(heads.first().header_json)["name"] == "batas_01"


def test_csv_with_line_breaks_and_decimal_years(spark, tmp_path):
    from panelatlas.sources.panel import read_panel

    (tmp_path / "p.csv").write_text('row_id,wilayah,geo_name,tahun,ipm,kemiskinan\n1,A,"Kab.\nA",2019.0,70.5,\n2,B,B,soon,1,2\n')
    got = sorted((r.row_id, r.geo_name, r.tahun) for r in read_panel(spark, str(tmp_path), "csv").collect())
    assert got == [(1, "Kab.\nA", 2019), (2, "B", None)]


def test_delivered_files_count_records_and_keep_uploads_apart(spark, tmp_path):
    from panelatlas.sources.panel import read_delivered_files

    head = "wilayah,geo_name,tahun,ipm,kemiskinan\n"
    for upload, rows in ((7, 'A,"Kab.\nA",2019.0,70.5,\nA,,,x,1\n'), (8, "B, B,2020,71,2\n")):
        (tmp_path / str(upload)).mkdir()
        (tmp_path / str(upload) / "panel.csv").write_text(head + rows)
    got = read_delivered_files(spark, str(tmp_path)).orderBy("upload_id", "record_no").collect()
    assert [(r.upload_id, r.record_no, r.geo_name, r.tahun, r.ipm, r.kemiskinan) for r in got] == [
        (7, 1, "Kab.\nA", 2019, 70.5, None), (7, 2, None, None, None, 1.0), (8, 1, " B", 2020, 71.0, 2.0)]


def test_delivered_file_without_year_fails(spark, tmp_path):
    from panelatlas.sources.panel import read_delivered_files

    (tmp_path / "1").mkdir()
    (tmp_path / "1" / "panel.csv").write_text("wilayah,geo_name,ipm,kemiskinan\nA,A,1,2\n")
    with pytest.raises(MissingColumnsError):
        read_delivered_files(spark, str(tmp_path))


def test_collections_with_equal_file_names_stay_apart(spark, tmp_path):
    from panelatlas.sources.boundaries import import_collections

    feature = {"type": "Feature", "properties": {"name": "A"}, "geometry": {"type": "Polygon", "coordinates": [[[1.5, 2]]]}}
    for n, features in ((1, [feature, {"type": "Feature"}]), (2, [feature]), (3, [])):
        (tmp_path / "in" / str(n)).mkdir(parents=True)
        (tmp_path / "in" / str(n) / "batas.geojson").write_text(json.dumps({"type": "FeatureCollection", "crs": None, "features": features}))
    got = import_collections(spark, str(tmp_path / "in"), str(tmp_path / "heads")).orderBy("collection_id", "feature_no").collect()
    assert [(r.collection_id, r.feature_no, r.name, r.geometry_type) for r in got] == [(1, 1, "A", "Polygon"), (1, 2, None, None), (2, 1, "A", "Polygon")]
    assert json.loads(got[0].feature_json) == feature
    heads = {r.collection_id: json.loads(r.header_json) for r in spark.read.parquet(str(tmp_path / "heads")).collect()}
    assert heads == {n: {"type": "FeatureCollection", "crs": None} for n in (1, 2, 3)}


def test_writers_leave_existing_folders_alone(spark, tmp_path):
    from panelatlas.sources.sinks import write_csv

    (tmp_path / "kept").write_text("x")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_csv(spark.range(2), str(tmp_path), ["id"])
    assert (tmp_path / "kept").read_text() == "x"


def test_every_object_is_one_valid_file(spark, tmp_path):
    import glob

    from pyspark.sql import functions as F

    from panelatlas.sources.boundaries import COLLECTION_SCHEMA
    from panelatlas.sources.sinks import read_features_written, read_series_json, write_series_json

    heads = spark.createDataFrame([(1, "a", '{"type": "FeatureCollection"} '), (2, "a", "{}"), (3, "b", '{"name": "}"}'), (4, "c", "{ }")], COLLECTION_SCHEMA)
    feats = spark.range(5000).selectExpr("id AS feature_id", "int(if(id < 4000, 1, 2 + id % 2)) AS collection_id", """concat('{"n": ', id, ', "note": "', repeat('x', 500), '"}') AS feature_json""")
    out = str(tmp_path / "fc")
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all eight shuffle partitions
    try:
        write_feature_collections(feats.repartition(7), heads, out)
        series = spark.range(3000).select(F.concat(F.lit('K"'), "id").alias("geo_name_clean"), F.lit(None).cast("string").alias("wilayah"), F.array(F.lit(2020)).alias("years"), F.array(F.lit(None).cast("double")).alias("ipm"), F.array(F.lit(1.5)).alias("kemiskinan"), F.lit("c").alias("cluster"), F.lit("#1").alias("cluster_color"))
        write_series_json(series.repartition(5), str(tmp_path / "series"), placeholder="-", shards=16)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    got = {}
    for n in (1, 2, 3, 4):
        [path] = glob.glob(f"{out}/collection_id={n}/*.txt")
        got[n] = [f["n"] for f in json.load(open(path))["features"]]
    assert got == {1: list(range(4000)), 2: list(range(4000, 5000, 2)), 3: list(range(4001, 5000, 2)), 4: []}
    assert read_features_written(spark, out).count() == 5000
    sizes = []
    for n in range(16):
        [path] = glob.glob(f"{tmp_path}/series/shard={n}/*.txt")
        sizes.append(len(json.load(open(path))))
    assert sum(sizes) == 3000 and max(sizes) <= 2 * 3000 / 16
    back = read_series_json(spark, str(tmp_path / "series"))
    assert back.count() == 3000 and back.first().ipm == [None] and back.first().kemiskinan == [1.5]
