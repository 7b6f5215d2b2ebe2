"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of up to so many sources is sent to all executors; a larger one is joined by shuffling.
BROADCAST_SOURCES = 100_000
#: Largest mean of one draw; a document with a greater mean gets the sum of several draws.
DRAW_MEAN = 16
#: Counts that one draw can give; more has a chance under 1e-25 at the largest mean.
DRAW_MOST = 80
#: Draws made at once for a document. Those of a source that needs more are dealt to several tasks.
BLOCK_DRAWS = 4096

_CUMULATED = f"""aggregate(sequence(1, {DRAW_MOST}),
    named_struct('p', exp(-mean), 'all', array(exp(-mean))),
    (s, k) -> named_struct('p', s.p * mean / k, 'all', concat(s.all, array(element_at(s.all, -1) + s.p * mean / k))),
    s -> s.all)"""


def source_rates(docs: DataFrame, weights: dict[str, float] | None, source_col: str, text_col: str) -> DataFrame:
    """How often each source must repeat for its share of all characters to be
    its share of the weights, at an unchanged total. Columns ``source``, ``rate``."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.when(F.col("size") > 0, 1.0).otherwise(0.0))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighted = sizes.join(given, "source", "left").fillna(0.0, ["weight"]).withColumn("weight", F.when(F.col("size") > 0, F.col("weight")).otherwise(0.0))
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).otherwise(0.0)
    return weighted.join(F.broadcast(totals)).select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """Repeat or drop documents so that each source gets its weight, and shuffle.

    A document's count is drawn from a Poisson distribution whose mean is its
    source's rate, by inverting the distribution at a hash of the id and the
    seed: a rerun gives the same copies. ``weights`` are relative shares of the
    characters; without them all sources get one share. Sources without a
    weight or without characters are dropped; a null source is a source of its
    own, with a weight only if ``weights`` is None. Equal rows and rows of one
    id get equal counts. Texts of any length are repeated whole. Returns the columns of
    ``docs``, one row per copy, in an order that mixes sources and copies.
    """
    rates = source_rates(docs, weights, source_col, text_col).withColumn("draws", F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1)).cast("long"))
    rates = rates.withColumn("mean", F.col("rate") / F.col("draws")).withColumn("cumulated", F.expr(_CUMULATED)).where("rate > 0")
    n_sources, most_draws = rates.agg(F.count("*"), F.max("draws")).first()
    if n_sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("of"))
    blocks = rows.join(rates, F.col("of").eqNullSafe(F.col("source"))).withColumn("first", F.explode(F.expr(f"sequence(1L, draws, {BLOCK_DRAWS}L)")))
    if (most_draws or 0) > BLOCK_DRAWS:
        blocks = blocks.repartition("id", "first")
    chance = f"shiftrightunsigned(xxhash64(id, {int(seed)}, j), 11) / {float(2**53)}D"
    copies = f"aggregate(sequence(first, least(first + {BLOCK_DRAWS - 1}, draws)), 0, (n, j) -> n + size(filter(cumulated, c -> c <= {chance})))"
    drawn = blocks.withColumn("copies", F.expr(copies)).where("copies > 0")
    dealt = drawn.select("row", "id", "first", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    place = F.xxhash64("id", "first", "copy", F.lit(int(seed) + 1))
    return dealt.withColumn("place", place).repartition("place").sortWithinPartitions(F.xxhash64("place")).select("row.*")
