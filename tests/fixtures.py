"""Small invented panels and features used by the unit tests."""

import json

from pyspark.sql import functions as F

from panelatlas.sources.boundaries import COLLECTION_SCHEMA, FEATURE_SCHEMA
from panelatlas.sources.panel import RAW_PANEL_SCHEMA

# Invented rows: row_id, wilayah, geo_name, tahun, ipm text, kemiskinan text.
SMALL_PANEL = [
    (1, "Kota Alfa", "KOTA ALFA", 2024, "84", "4"),
    (2, "Kota Alfa", "KOTA ALFA", 2020, "80", "5"),
    (3, "Kota Alfa", "KOTA ALFA", 2021, "", "4.5"),
    (4, "Beta", "Kab. Beta", 2020, "70", "10"),
    (5, "Beta", "Kab. Beta", 2024, "72", "9"),
    (6, "Kota Beta", "Kota Beta", 2020, "76", "6"),
    (7, "Kota Beta", "Kota Beta", 2024, "78", "5"),
    (8, "Gama", "Kabupaten Gama", 2020, "", "20"),
    (9, "Gama", "Kabupaten Gama", 2021, "60", "19"),
    (10, "Gama", "Kabupaten Gama", 2024, "63", ""),
    (11, "Delta", "Delta", 2020, "40", "40"),
    (12, "Delta", "Delta", 2024, "42", "38"),
    (13, "Epsilon", "Epsilon", 2024, "61", "20"),
    (14, "Zeta", "Zeta", 2020, "", "12"),
    (15, "Zeta", "Zeta", 2024, "", "11"),
    (16, "Omega", "Omega", 2024, "99", "1"),
]
SMALL_FEATURE_NAMES = ["Kota Alfa", "Beta", "Kota Beta", "Gama", "Delta", "Epsilon", "Zeta", "Danau Eta"]


def raw_panel(spark, rows):
    """Raw panel rows with the declared schema from (row_id, wilayah,
    geo_name, tahun, ipm, kemiskinan) tuples; one upload per row_id // 100."""
    full = [(r[0], r[0] // 100 + 1, r[0] + 1, f"upload_{r[0] // 100}.csv", None, None,
             r[1], r[2], None, r[3], r[4], r[5], None) for r in rows]
    df = spark.createDataFrame(full, RAW_PANEL_SCHEMA)
    return df.withColumn("received_at", F.timestamp_seconds(F.lit(1_600_000_000) + F.col("upload_id")))


def square(i):
    return {"type": "Polygon", "coordinates": [[[i, 0], [i + 1, 0], [i + 1, 1], [i, 0]]]}


def features(spark, names, collection_id=1):
    rows = [(i + 1, collection_id, json.dumps({"type": "Feature", "properties": {"name": n},
                                               "geometry": square(i)}, ensure_ascii=False))
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def collections(spark, ids=(1,)):
    rows = [(i, f"batas_{i:02d}.geojson", json.dumps({"type": "FeatureCollection", "name": f"batas_{i:02d}"}))
            for i in ids]
    return spark.createDataFrame(rows, COLLECTION_SCHEMA)
