"""Finding benchmark items in documents, in SQL functions only.

An item is looked for in windows of its own size. Windows are placed where a
document has a word shingle of the item, which every alike window must have.
SimHash fingerprints of windows and items are compared over a multi-index: with
one block more than differing bits are allowed, two fingerprints within that
radius agree in a block. What is left is compared exactly, shingle by shingle,
each weighted by its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.llm.tables import shared

#: Differing bits of 64 that are looked up. At a similarity of 0.8 ten differ on average, and more than 31 with a chance of about 1e-10.
RADIUS = 31
#: An index of up to so many item shingles is sent to all executors; a larger one is joined by shuffling.
BROADCAST_SHINGLES = 1_000_000

_FINGERPRINT = " | ".join(f"if(2 * s{k} > n, shiftleft(1L, {k}), 0L)" for k in range(64))
_CUTS = [b * 64 // (RADIUS + 1) for b in range(RADIUS + 2)]
_BLOCKS = "array(" + ", ".join(
    f"named_struct('block', {b}, 'bits', shiftright(print, {lo}) & {2 ** (hi - lo) - 1})" for b, (lo, hi) in enumerate(zip(_CUTS, _CUTS[1:]))) + ")"


def _hashed_words(rows: DataFrame) -> DataFrame:
    """``words``: a hash of each word, A-Z read as a-z. Rows without words go."""
    words = F.split(F.trim(F.lower("text"), F.lit(" \t\n\v\f\r")), r"[\x20\x09-\x0D]+")
    return rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("words", F.transform(words, lambda w: F.xxhash64(w))).drop("text")


def _shingles(first: str, last: str, size: str) -> str:
    """Hashes of the runs of ``size`` words that begin from word ``first`` to ``last``, counted from 1."""
    return f"if({last} >= {first}, transform(sequence({first}, greatest({first}, {last})), i -> xxhash64(slice(words, i, {size}))), array())"


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each group of shingles ``g``: every bit is that of the majority."""
    ones = [F.expr(f"sum(shiftright(g, {k}) & 1)").alias(f"s{k}") for k in range(64)]
    return shingles.groupBy(*keys).agg(F.count("*").alias("n"), *ones).select(*keys, "n", F.expr(_FINGERPRINT).alias("print"))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    shingle_words: int = 5, similarity: float = 0.8,
) -> DataFrame:
    """Documents that hold a benchmark item, or nearly so.

    A window of as many words as the item matches it if their shingle counts
    have a weighted Jaccard similarity of ``similarity`` or more. Returns the
    best window of each ``doc_id`` and ``item_id``: ``start_word`` (from 0),
    ``n_words`` and ``similarity``. Items shorter than a shingle are compared
    as a whole. Rows without an id or words match nothing; rows with one id
    count as one document or item.
    """
    # Rows with one id but different texts are told apart until the end, and equal rows count once.
    known = _hashed_words(
        items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null")
        .withColumn("item", F.struct("item_id", F.xxhash64("text"))).drop("item_id").dropDuplicates(["item"]))
    known = known.withColumn("n_words", F.size("words")).withColumn("k", F.least("n_words", F.lit(shingle_words)))
    index = known.select("item", "n_words", "k", F.explode(F.expr(_shingles("1", "size(words) - k + 1", "k"))).alias("g"))
    index = shared(index.withColumn("m", F.col("n_words") - F.col("k") + 1), "item-shingles")
    n = index.count()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    texts = texts.withColumn("doc", F.struct("doc_id", F.xxhash64("text"))).drop("doc_id")
    hits = None
    for k in sorted(r.k for r in index.select("k").distinct().collect()) or [shingle_words]:
        of_size = index.where(F.col("k") == k)
        parts = _hashed_words(texts).select("doc", F.posexplode(F.expr(_shingles("1", f"size(words) - {k} + 1", str(k)))).alias("pos", "g"))
        of_size = of_size.select("item", "n_words", "k", "m", "g").distinct()
        found = parts.join(F.broadcast(of_size) if n <= BROADCAST_SHINGLES else of_size, "g")
        hits = found if hits is None else hits.union(found)
    # The best window begins with a shared shingle, and at least this share of the item's shingles are hits in it.
    placed = (
        hits.groupBy("doc", "item", "n_words", "k", "m").agg(F.sort_array(F.collect_set("pos")).alias("pos"))
        .withColumn("need", F.ceil(similarity * F.col("m") - 1e-9).cast("int"))
        .withColumn("starts", F.expr("filter(pos, (p, i) -> i + need <= size(pos) and pos[least(i + need, size(pos)) - 1] < p + m)"))
        .where("size(starts) > 0").groupBy("doc").agg(F.collect_list(F.struct("item", "n_words", "k", "starts")).alias("placed"))
    )
    cut = f"""inline(transform(windows, w -> named_struct('item', w.item, 'start', w.start, 'n_words', w.n_words,
        'shingles', {_shingles("w.start + 1", "least(w.start + w.n_words, size(words)) - w.k + 1", "w.k")})))"""
    windows = (
        _hashed_words(texts.join(placed, "doc").dropDuplicates(["doc"]))
        .withColumn("windows", F.expr("flatten(transform(placed, p -> transform(p.starts, s -> named_struct('item', p.item, 'n_words', p.n_words, 'k', p.k, 'start', s))))"))
        .select("doc", F.expr(cut))
    )
    windows = shared(windows.select("doc", "item", "start", "n_words", F.explode("shingles").alias("g")), "windows")

    key = ["doc", "item", "start", "n_words"]
    probes = _fingerprints(windows, key).select(*key, F.col("n").alias("size"), "print", F.expr(f"inline({_BLOCKS})"))
    targets = _fingerprints(index, ["item"]).select("item", F.col("n").alias("item_size"), "print", F.expr(f"inline({_BLOCKS})")).withColumnRenamed("print", "item_print")
    near = probes.join(targets, ["item", "block", "bits"]).where(F.expr(f"bit_count(print ^ item_print) <= {RADIUS}")).select(*key, "size", "item_size").distinct()

    counted = windows.groupBy(*key, "g").agg(F.count("*").alias("c"))
    common = (
        counted.join(index.groupBy("item", "g").agg(F.count("*").alias("item_c")), ["item", "g"])
        .groupBy(*key).agg(F.sum(F.least("c", "item_c")).alias("common"))
    )
    alike = near.join(common, key).withColumn("similarity", F.col("common") / (F.col("size") + F.col("item_size") - F.col("common"))).where(F.col("similarity") >= similarity)
    best = alike.groupBy("doc.doc_id", "item.item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("s"), "n_words")).alias("b"))
    return best.select("doc_id", "item_id", (-F.col("b.s")).alias("start_word"), "b.n_words", "b.similarity")
