"""Removing passages that documents with a smaller id hold already.

Every word of a text starts a suffix, and the suffixes of all documents form
one suffix tree. The tree is cut below variable-length prefixes: a prefix
shared by few suffixes makes a group at once, a frequent one is followed word
by word until its branches are small (``PREFIX_LENGTHS``). Each group is a
subtree that fits one task. Its nodes at the depth of ``min_words`` are found
by sorting; a node reached from two documents is a repeat, and every longer
repeat is covered by such nodes, start by start. Nodes carry the fingerprint
of the words on their path, so no text is shuffled to find them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.llm import tokens

PREFIX_LENGTHS = (1, 2, 4, 8)
#: Counters of the prefixes of one length; the counts have a fixed size.
PREFIX_BINS = 4096
#: Suffixes that one subtree task holds, on average, and that are sorted together before they are dealt.
GROUP_SUFFIXES = 1 << 20

_COUNTS = "depth int, bin int, n long"
_SUFFIXES = "part int, known boolean, docs binary, counts binary, nodes binary"
_REPEATS = "block long, docs binary, counts binary, nodes binary"


def _bins(hashes: np.ndarray, at: np.ndarray, starts: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """The counter of each suffix's prefix, one array for each length."""
    for n in (*(x for x in PREFIX_LENGTHS if x < longest), longest):
        path, _, _ = tokens.windows(hashes, np.array([0, len(hashes)]), n)
        yield (path[starts] >> np.uint64(17)).astype(np.int64) % PREFIX_BINS


def _count_prefixes(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depths = len([x for x in PREFIX_LENGTHS if x < min_words]) + 1
        total = np.zeros((depths, PREFIX_BINS), np.int64)
        for batch in batches:
            for _, data, at in tokens.chunks(tokens.column(batch, "text")):
                hashes, first = tokens.words(data, at)
                _, starts, _ = tokens.windows(hashes, first, min_words)
                for row, bins in zip(total, _bins(hashes, first, starts, min_words)):
                    row += np.bincount(bins, minlength=PREFIX_BINS)
        depth, bin_ = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(depth, pa.int32()), pa.array(bin_, pa.int32()), pa.array(total[depth, bin_])], ["depth", "bin", "n"])

    return run


def _begins(x: np.ndarray) -> np.ndarray:
    """Where another value begins in a sorted array."""
    return np.r_[True, x[1:] != x[:-1]][: len(x)]


def _pack(key: np.ndarray, docs: np.ndarray, nodes: np.ndarray) -> Iterator[tuple]:
    """For each key its documents, how many nodes each has, and the nodes. The
    bytes of equal weight stand together, as they compress better so."""
    order = np.lexsort((docs, key))
    key, docs, nodes = key[order], docs[order], nodes[order]
    cuts = np.r_[np.flatnonzero(_begins(key)), len(key)]
    for a, b in zip(cuts, cuts[1:]):
        first = np.flatnonzero(_begins(docs[a:b]))
        counts = np.diff(np.r_[first, b - a]).astype(np.int32)
        yield int(key[a]), *(x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in (docs[a:b][first], counts)), nodes[a:b].tobytes()


def _unpack(docs: bytes, counts: bytes, nodes: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = (np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(n, -1).T).view(t).ravel() for x, n, t in ((docs, 8, np.int64), (counts, 4, np.int32)))
    return np.repeat(*values), np.frombuffer(nodes, np.uint64)


def _rows(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], list(types))


_PACKED = {"docs": pa.binary(), "counts": pa.binary(), "nodes": pa.binary()}
_SUFFIX_TYPES = {"part": pa.int32(), "known": pa.bool_()} | _PACKED


def _grow_suffixes(min_words: int, counts: np.ndarray, parts: int):
    """Deal suffixes to subtrees. Of equal paths in one batch only the smallest
    document's goes on; the others are repeats already (``known``)."""
    limit = GROUP_SUFFIXES // 4

    def route(hashes: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
        part, open_ = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
        for depth, bins in enumerate(_bins(hashes, at, starts, min_words)):
            here = open_ & ((counts[depth][bins] <= limit) | (depth == len(counts) - 1))
            part[here] = bins[here] * len(counts) + depth
            open_ &= ~here
        return (tokens.mix(part.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)

    def deal(found: list[tuple]) -> pa.RecordBatch:
        nodes, docs, part = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((docs, nodes))
        nodes, docs, part = nodes[order], docs[order], part[order]
        new = _begins(nodes)
        known = docs > docs[new][np.cumsum(new) - 1]
        part[known] = (tokens.mix(docs[known].astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
        rows = [(p, k, *r) for k, take in ((False, new), (True, known)) for p, *r in _pack(part[take], docs[take], nodes[take])]
        return _rows(rows, _SUFFIX_TYPES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids = tokens.column(batch, "doc_id").to_numpy(zero_copy_only=False)
            for i, data, at in tokens.chunks(tokens.column(batch, "text")):
                hashes, first = tokens.words(data, at)
                nodes, starts, text = tokens.windows(hashes, first, min_words)
                found.append((nodes, ids[i + text], route(hashes, first, starts)))
                held += len(nodes)
                if held >= GROUP_SUFFIXES:
                    yield deal(found)
                    found, held = [], 0
        if held:
            yield deal(found)

    return run


def _find_repeats(blocks: int):
    """The nodes of one subtree that a document shares with a smaller one, by block of documents."""

    def run(subtree: pa.Table) -> pa.Table:
        found = {True: [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], False: [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]}
        for known, *row in zip(*(subtree.column(c).to_pylist() for c in ("known", *_PACKED))):
            found[known].append(_unpack(*row))
        docs, nodes = (np.concatenate(x) for x in zip(*found[False]))
        order = np.lexsort((docs, nodes))
        docs, nodes = docs[order], nodes[order]
        new = _begins(nodes)
        later = docs > docs[new][np.cumsum(new) - 1]
        docs, nodes = (np.concatenate(x) for x in zip((docs[later], nodes[later]), *found[True]))
        return pa.Table.from_batches([_rows(list(_pack(docs % blocks, docs, nodes)), {"block": pa.int64()} | _PACKED)])

    return run


def _cut_texts(min_words: int):
    def cut(text: pa.Array, repeats: np.ndarray) -> tuple[int, int, str]:
        words = (text[0].as_py() or "").encode().split()
        n = len(words)
        if len(repeats):
            (_, data, at), = tokens.chunks(text)
            nodes, starts, _ = tokens.windows(*tokens.words(data, at), min_words)
            hit = starts[np.isin(nodes, repeats)]
            depth = np.zeros(n + 1, np.int64)
            depth[hit] += 1
            depth[hit + min_words] -= 1
            words = list(compress(words, np.cumsum(depth[:-1]) == 0))
        return n, n - len(words), b" ".join(words).decode()

    def run(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        found = [_unpack(*row) for row in zip(*(repeats.column(c).to_pylist() for c in _PACKED))]
        docs, nodes = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *found))
        order = np.argsort(docs, kind="stable")
        docs, nodes = docs[order], nodes[order]
        ids, text = texts.column("doc_id").to_pylist(), texts.column("text").combine_chunks()
        rows = []
        for i, doc in enumerate(ids):
            a, b = (0, 0) if doc is None else np.searchsorted(docs, [doc, doc + 1])
            rows.append((doc, *cut(text.slice(i, 1), nodes[a:b])))
        return pa.Table.from_batches([_rows(rows, {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()})])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13) -> DataFrame:
    """Cut every run of ``min_words`` words or more that also stands in a
    document with a smaller id. Runs are compared in the texts as given.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the kept words joined by one blank. Null and blank texts
    have no words. A row without an id neither loses words nor costs others
    any; rows with one id count as one document. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = rows.where("doc_id is not null")
    depths = len([x for x in PREFIX_LENGTHS if x < min_words]) + 1
    counts = np.zeros((depths, PREFIX_BINS), np.int64)
    for r in known.select("text").mapInArrow(_count_prefixes(min_words), _COUNTS).groupBy("depth", "bin").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.depth, r.bin] = r.n
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(counts[0].sum()) // GROUP_SUFFIXES)) | 1
    repeats = known.mapInArrow(_grow_suffixes(min_words, counts, parts), _SUFFIXES).groupBy("part").applyInArrow(_find_repeats(parts), _REPEATS)
    block = F.coalesce(F.pmod("doc_id", F.lit(parts)), F.pmod(F.xxhash64("text"), F.lit(parts)))
    return rows.withColumn("block", block).groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        _cut_texts(min_words), "doc_id long, n_words long, n_removed long, kept_text string")
