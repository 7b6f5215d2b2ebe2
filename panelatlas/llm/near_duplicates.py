"""Near-duplicate documents by min-max hashing.

One hash of a document's shingles gives two signature values, its least and
its greatest, so a signature needs half the hash evaluations. Signatures are
cut into bands; documents that agree in a band are compared on their full
shingle sets. Documents with one set are a class and are compared once.

In each band's bucket all members are first compared with one leader. Where that
leaves several groups in a bucket, only the members outside its largest group are
compared with the others, once for all buckets that have this largest group, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.llm import tokens
from panelatlas.llm.links import connected_groups
from panelatlas.llm.tables import shared

#: 2 values of each of 96 hashes in 32 bands of 6: a pair at similarity 0.8 is
#: missed with a chance of 6e-5, one at 0.9 with a chance of 1e-10.
BANDS, BAND_SIZE = 32, 6
#: Sets of fewer shingles have twice as many bands: in them the least and the greatest
#: value depend on each other, and 32 bands would miss 4 of 5 common shingles with a
#: chance of 4e-4, 64 with one of 2e-7.
SMALL = 50
#: Sets, and their shingles, of each side that a task compares at a time.
BLOCK, BLOCK_SHINGLES = 1024, 1_000_000


def _shingles(batch: pa.RecordBatch, name: str, size: int) -> Iterator[np.ndarray]:
    """Each text's set of shingle fingerprints, ascending; a text with fewer
    words has its whole word sequence as its only shingle."""
    for _, data, at in tokens.chunks(tokens.column(batch, name)):
        hashes, first = tokens.words(data, at, fold=True)
        nodes, _, text = tokens.windows(hashes, first, size)
        cuts = np.searchsorted(text, np.arange(len(at)))
        for i, n in enumerate(np.diff(first)):
            if 0 < n < size:
                yield tokens.windows(hashes[first[i] : first[i + 1]], np.array([0, n]), int(n))[0]
            else:
                yield np.unique(nodes[cuts[i] : cuts[i + 1]])


def _sign(size: int):
    rng = np.random.default_rng(7)
    n = BANDS * BAND_SIZE
    times, plus = (rng.integers(0, 2**32, (n, 1), dtype=np.uint64).astype(np.uint32) for _ in range(2))
    times |= np.uint32(1)

    def bands(shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        count = BANDS if len(low) >= SMALL else 2 * BANDS
        hashes = count * BAND_SIZE // 2
        least, most = np.full(hashes, 2**32 - 1, np.uint32), np.zeros(hashes, np.uint32)
        for i in range(0, len(low), 4096):
            x = low[i : i + 4096] * times[:hashes]
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            x += plus[:hashes]
            np.minimum(least, x.min(1), out=least)
            np.maximum(most, x.max(1), out=most)
        values = np.stack([least, most], 1).reshape(-1).astype(np.uint64)
        starts = np.arange(count) * BAND_SIZE
        key = np.zeros(count, np.uint64)
        for k in range(BAND_SIZE):
            key = tokens.mix(key + values[starts + k] + np.uint64(k + 1))
        return tokens.mix(key + np.arange(count, dtype=np.uint64)).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingles(batch, "text", size))
            with np.errstate(over="ignore"):
                digest = [int(np.bitwise_xor.reduce(tokens.mix(s))) if len(s) else 0 for s in sets]
                total = [int(s.sum()) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [tokens.column(batch, "doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([f"{a:016x}{b:016x}" if len(s) else None for a, b, s in zip(digest, total, sets)], pa.string()),
                 pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "bands"])

    return run


def _alike(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _confirm(size: int, percent: int):
    """Pairs of texts whose full shingle sets are alike enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [bool(_alike(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent))
                    for x, y in zip(_shingles(batch, "text_a", size), _shingles(batch, "text_b", size))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare_blocks(size: int, percent: int):
    """Compare the texts that stand outside a group with those of a block. Of the
    alike pairs, those that join groups not joined yet are returned."""

    def run(block: pa.Table) -> pa.Table:
        sets = [s for batch in block.to_batches() for s in _shingles(batch, "text", size)]
        ids = block.column("id").to_numpy()
        n = np.array([len(s) for s in sets])
        vocabulary, place = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), n)
        outside = np.flatnonzero(block.column("outside").to_numpy())
        common = np.zeros((len(outside), len(sets)), np.float32)
        for v in range(0, len(vocabulary), 8192):
            part = np.zeros((len(sets), 8192), np.float32)
            here = (place >= v) & (place < v + 8192)
            part[row[here], place[here] - v] = 1
            common += part[outside] @ part.T
        i, j = np.nonzero(_alike(common.astype(np.int64), n[outside, None], n[None, :], percent))
        i = outside[i]
        _, first, part = np.unique(block.column("part").to_numpy(), return_index=True, return_inverse=True)
        root = first[part]

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        for x, y in zip(i.tolist(), j.tolist()):
            if (p := top(x)) != (q := top(y)):
                root[p] = q
                links.append((x, y))
        x, y = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(ids[x], pa.int64()), "b": pa.array(ids[y], pa.int64())})

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by alike texts, directly or over others.

    Two texts are linked if their sets of ``shingle_words``-word shingles, A-Z
    read as a-z, share at least ``percent`` hundredths of their union. Returns
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest id
    of the group) and ``kept`` (whether the row is that one) for every row.
    Null and blank texts have no shingles and stay alone, as do rows without an
    id, which get a null component and are kept. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = shared(rows.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, same string, bands array<long>"), "signatures")
    classes = (
        signed.where("doc_id is not null and same is not null").groupBy("same", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    )
    members = shared(classes.select("id", F.explode("bands").alias("band")), "bands")
    order = F.struct(F.xxhash64("id").alias("h"), "id")
    buckets = members.groupBy("band").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = members.join(buckets.select("band", F.col("first.id").alias("lead")), "band").where("id <> lead")
    pairs = shared(pairs.select("lead", "id").distinct(), "pairs")

    # Only texts that share a bucket are needed from here on. Pairs and ids stand in
    # tables of known size, so that while they are small the texts stay where they are.
    paired = shared(pairs.select(F.explode(F.array("lead", "id")).alias("doc_id")).distinct(), "paired-ids")
    texts = shared(rows.join(paired, "doc_id", "left_semi"), "paired-texts")
    leads = shared(pairs.select("lead").distinct(), "leads")
    lead_texts = texts.select(F.col("doc_id").alias("lead"), F.col("text").alias("text_a")).join(leads, "lead", "left_semi")
    with_texts = texts.select(F.col("doc_id").alias("id"), F.col("text").alias("text_b")).join(pairs, "id").join(lead_texts, "lead")
    links = with_texts.select(F.col("lead").alias("a"), F.col("id").alias("b"), "text_a", "text_b").mapInArrow(_confirm(shingle_words, percent), "a long, b long")
    links = shared(links, "links")
    groups = connected_groups(links)

    # Buckets of three and more that still hold several groups: their leader was compared with all, the others were not.
    large = members.join(buckets.where("n > 2").select("band"), "band").join(groups, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    parts = large.groupBy("band", "part").agg(F.count("*").alias("n"))
    open_ = parts.groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    met = shared(large.join(open_.select("band", "main"), "band").select("main", "part", "id").distinct().join(classes.select("id", "n_shingles"), "id"), "open-groups")
    if not met.isEmpty():
        blocks = "int(ceil(greatest(count({0}) / {1}, coalesce(sum(if({0}, n_shingles, 0)), 0) / {2})))"
        sizes = met.groupBy("main").agg(*[F.expr(blocks.format(which, BLOCK, BLOCK_SHINGLES)).alias(name) for name, which in (("blocks", "true"), ("others", "nullif(part <> main, false)"))])
        dealt = met.join(sizes, "main").withColumns({"block": F.expr("int(pmod(xxhash64(id), blocks))"), "other": F.expr("int(pmod(xxhash64(id, 1), others))")})
        inside = dealt.withColumn("other", F.explode(F.expr("sequence(0, others - 1)"))).withColumn("outside", F.lit(False))
        outside = dealt.where("part <> main").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("outside", F.lit(True))
        more = (
            inside.unionByName(outside).select("id", "main", "part", "block", "other", "outside").join(texts.withColumnRenamed("doc_id", "id"), "id")
            .groupBy("main", "block", "other").applyInArrow(_compare_blocks(shingle_words, percent), "a long, b long")
        )
        groups = connected_groups(links.union(more))

    leaders = classes.select("same", "n_shingles", "id").join(groups, "id", "left").select("same", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "same").join(leaders, ["same", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
