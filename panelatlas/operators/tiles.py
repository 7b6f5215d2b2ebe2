"""Dealing map features to web map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Latitudes beyond these have no place on a web map.
MAX_LATITUDE = 85.0511
_NUMBER = r"(-?[0-9][0-9.eE+-]*)"


def feature_boxes(features: DataFrame) -> DataFrame:
    """Add ``west``, ``east``, ``south`` and ``north``: the extent of all positions
    in the geometry's coordinates, whatever their depth; null without positions.

    A position is an array that begins with two numbers, and no other array does,
    so positions are found in the text without walking through the nesting.
    """
    coordinates = F.to_json(F.try_variant_get(F.try_parse_json("feature_json"), "$.geometry.coordinates", "variant"))
    # Both expressions see the same positions: arrays that begin with two numbers.
    found = features.withColumn("_c", coordinates)
    for name, group in (("_x", 1), ("_y", 2)):
        found = found.withColumn(name, F.expr(f"transform(regexp_extract_all(_c, r'\\[{_NUMBER},{_NUMBER}', {group}), v -> double(v))"))
    return found.withColumns({"west": F.array_min("_x"), "east": F.array_max("_x"), "south": F.array_min("_y"), "north": F.array_max("_y")}).drop("_c", "_x", "_y")


def map_tiles(features: DataFrame, zoom: int = 9) -> DataFrame:
    """Each feature once for every tile that its box touches, as columns ``x`` and
    ``y``. Features without positions are on no tile."""
    n = 2**zoom

    def column(lon: str) -> str:
        return f"int(least({n - 1}, greatest(0, floor(({lon} + 180) / 360 * {n}))))"

    def row(lat: str) -> str:
        p = f"radians(least({MAX_LATITUDE}D, greatest(-{MAX_LATITUDE}D, {lat})))"
        return f"int(least({n - 1}, greatest(0, floor((1 - ln(tan({p}) + 1 / cos({p})) / pi()) / 2 * {n}))))"

    boxes = feature_boxes(features).where("west IS NOT NULL")
    across = boxes.withColumn("x", F.expr(f"explode(sequence({column('west')}, {column('east')}))"))
    return across.withColumn("y", F.expr(f"explode(sequence({row('north')}, {row('south')}))")).drop("west", "east", "south", "north")
