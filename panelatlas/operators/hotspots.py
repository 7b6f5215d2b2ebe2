"""Regions compared with their nearest neighbours on the map.

Points lie on the unit sphere, where the straight distance between two of them
orders them as the great-circle distance does. Space is cut into cubes; a point's
neighbours within half a cube's width are all in the 8 cubes nearest to it. Points that
find enough of them there are done, the others try again with wider cubes, so
crowded places never look far and lonely ones still find everybody.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelatlas.operators.tiles import feature_boxes
from panelatlas.session import materialize

#: Values this close to the mean do not count as high.
SLACK = 1e-9


def feature_points(features: DataFrame) -> DataFrame:
    """Add the middle of each feature's box as a point (px, py, pz) on the unit
    sphere; features without positions are left out."""
    boxes = feature_boxes(features).where("west IS NOT NULL").withColumns({"_lon": F.radians((F.col("west") + F.col("east")) / 2), "_lat": F.radians((F.col("south") + F.col("north")) / 2)})
    return boxes.withColumns({"px": F.cos("_lat") * F.cos("_lon"), "py": F.cos("_lat") * F.sin("_lon"), "pz": F.sin("_lat")}).drop("west", "east", "south", "north", "_lon", "_lat")


def nearest_features(points: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` nearest other features of each, as rows (feature_id, rank,
    other, other_value). ``points`` has feature_id, value and the coordinates;
    ties go to the smaller feature_id, and features in one place stay separate."""
    # Of features in one place only the first ones can be among anybody's nearest.
    place = Window.partitionBy("px", "py", "pz").orderBy("feature_id")
    known = materialize(points.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= k + 1).drop("_n"), reliable=True)
    extent = known.agg(F.count("*").alias("n"), *[(F.max(c) - F.min(c)).alias(c) for c in ("px", "py", "pz")]).first()
    width = max(max((extent[c] or 0) for c in ("px", "py", "pz")) / math.sqrt(max(extent.n, 1)), 1e-6)
    open_, found = points, []
    while True:
        def cube() -> list:
            return [F.floor(F.floor(F.col(c) / width) / 2).alias(f"c{c}") for c in ("px", "py", "pz")]

        # In each direction the own cube and the one beyond its nearer side.
        sides = {f"_{c}": F.array(at, at + F.when(F.pmod(F.floor(F.col(c) / width), F.lit(2)) == 0, -1).otherwise(1)) for c, at in zip(("px", "py", "pz"), cube())}
        around = open_.withColumns(sides)
        for c in ("px", "py", "pz"):
            around = around.withColumn(f"c{c}", F.explode(f"_{c}")).drop(f"_{c}")
        around = around.select("feature_id", "px", "py", "pz", "cpx", "cpy", "cpz")
        others = known.select(*cube(), F.col("feature_id").alias("other"), F.col("value").alias("other_value"), *[F.col(c).alias(f"o{c}") for c in ("px", "py", "pz")])
        pairs = around.join(others, ["cpx", "cpy", "cpz"]).where("feature_id <> other")
        pairs = pairs.withColumn("d2", F.expr("power(px - opx, 2) + power(py - opy, 2) + power(pz - opz, 2)"))
        everybody = width > 2
        if not everybody:
            pairs = pairs.where(F.col("d2") <= width * width)
        ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("feature_id").orderBy("d2", "other"))).where(F.col("rank") <= k)
        ranked = materialize(ranked.select("feature_id", "rank", "other", "other_value"), reliable=True)
        if everybody:
            found.append(ranked)
            break
        done = ranked.where(F.col("rank") == k).select("feature_id")
        found.append(ranked.join(done, "feature_id", "left_semi"))
        open_ = materialize(open_.join(done, "feature_id", "left_anti"), reliable=True)
        if open_.isEmpty():
            break
        width *= 2
    return reduce(DataFrame.unionByName, found)


def find_hotspots(features: DataFrame, profiles: DataFrame, measure: str = "kemiskinan_latest", k: int = 8, key: str = "geo_name_clean") -> DataFrame:
    """Compare every feature's value with that of its ``k`` nearest neighbours.

    ``features`` carry their key as ``name_clean``. Returns ``value``,
    ``neighbours`` (nearest first), ``neighbour_mean`` and ``kind``: whether the
    value and the neighbours' mean are ``high`` or ``low`` against the mean of all,
    as in ``high-high``. A lone feature has neither mean nor kind.
    """
    values = profiles.select(F.col(key).alias("name_clean"), F.col(measure).alias("value")).where("value IS NOT NULL")
    # Geometries become points before the join, which then moves no shapes.
    placed = feature_points(features.select("feature_id", "name_clean", "feature_json")).drop("feature_json")
    points = materialize(placed.join(values, "name_clean").select("feature_id", "value", "px", "py", "pz"), reliable=True)
    mean = points.agg(F.avg("value")).first()[0] or 0.0
    near = nearest_features(points, k).groupBy("feature_id").agg(
        F.expr("transform(sort_array(collect_list(struct(rank, other))), n -> n.other)").alias("neighbours"), F.avg("other_value").alias("neighbour_mean"))

    def level(c: str):
        return F.when(F.col(c) > mean + SLACK, "high").otherwise("low")

    found = points.select("feature_id", "value").join(near, "feature_id", "left")
    return found.select(
        "feature_id", "value", F.coalesce("neighbours", F.array().cast("array<bigint>")).alias("neighbours"), "neighbour_mean",
        F.when(F.col("neighbour_mean").isNotNull(), F.concat_ws("-", level("value"), level("neighbour_mean"))).alias("kind"))
