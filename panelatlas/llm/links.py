"""Connected groups of linked rows, found by repeated joins of small edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.llm.tables import shared


def _stars(edges: DataFrame, smaller: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them: those that
    are larger than the node, or with ``smaller`` the node and the smaller ones."""
    both = edges if smaller else edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if smaller:
        moved = moved.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``edges`` has long columns ``a`` and ``b``; loops, repeats, nulls and either
    direction are allowed. Returns ``id`` and ``component_id`` for every node of
    an edge between different nodes. Alternates between hanging larger
    neighbours and smaller ones on the least, until only stars are left.
    """
    edges = shared(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        edges = shared(_stars(_stars(edges, smaller=False), smaller=True), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
