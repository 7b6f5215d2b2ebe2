"""Approximate nearest neighbours over navigable small-world graphs, one per shard.

A shard's distinct vectors form layers, each a sixteenth of the one below.
Every layer links a vector to near ones in different directions, and back. A
search starts at the few vectors of the top layer and follows links downwards.
Graphs are kept as flat arrays of neighbour numbers. Queries travel in blocks
about as large as a shard, so that neither the copies of the graphs nor those of
the queries prevail, and a task holds one shard and one block at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelatlas.llm import tokens
from panelatlas.llm.tables import shared

SHARD_ROWS, QUERY_ROWS = 8192, 4096
#: Queries that are followed through a graph at once.
TOGETHER = 256
#: Links chosen for each vector, candidates they are chosen from, vectors kept in view by a search.
LINKS, CANDIDATES, VIEW = 16, 48, 64
TOP = 32

_NUMBERS = "filter(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(f"id is not null and vector is not null and size({_NUMBERS}) = 0 and exists(vector, x -> x <> 0)").withColumn("size", F.size("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return (x / np.sqrt((x * x).sum(1, keepdims=True))).astype(np.float32)


def _layer(x: np.ndarray, members: np.ndarray, total: int) -> np.ndarray:
    """Neighbour numbers of the members of one layer; rows of others hold -1."""
    v, n = x[members], len(members)
    k = min(CANDIDATES, n - 1)
    links = np.full((total, 2 * LINKS), -1, np.int32)
    if k < 1:
        return links
    source, target, near = [], [], []
    for a in range(0, n, 256):
        s = v[a : a + 256] @ v.T
        s[np.arange(len(s)), np.arange(a, a + len(s))] = -2
        c = np.argpartition(-s, k - 1, axis=1)[:, :k]
        c = np.take_along_axis(c, np.argsort(-np.take_along_axis(s, c, 1), axis=1), 1)
        s = np.take_along_axis(s, c, 1)
        between = np.einsum("nid,njd->nij", v[c], v[c])
        taken, count = np.zeros(c.shape, bool), np.zeros(len(c), int)
        for j in range(k):  # a candidate nearer to a chosen link than to the vector itself adds no direction
            hidden = (taken[:, :j] & (between[:, j, :j] > s[:, j, None])).any(1)
            taken[:, j] = ~hidden & (count < LINKS)
            count += taken[:, j]
        row, j = np.nonzero(taken)
        source.append(a + row)
        target.append(c[row, j])
        near.append(s[row, j])
    source, target, near = (np.concatenate(z) for z in (source, target, near))
    back = np.r_[np.zeros(len(source), bool), np.ones(len(source), bool)]
    source, target, near = np.r_[source, target], np.r_[target, source], np.r_[near, near]
    _, once = np.unique(source * n + target, return_index=True)  # a link chosen from both ends counts once
    order = once[np.lexsort((-near[once], back[once], source[once]))]
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    fits = place < 2 * LINKS
    links[members[source[fits]], place[fits]] = members[target[fits]]
    return links


def _build(k: int):
    def run(shard: pa.Table) -> pa.Table:
        ids = shard.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors, ids = _matrix(shard.column("vector"))[order], ids[order]
        # Copies are one vertex with its smallest ids: no more can be among the nearest, even if one is the query's own.
        _, first, copy = np.unique(np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        by_copy = np.argsort(copy, kind="stable")
        place = np.arange(len(ids)) - np.searchsorted(copy[by_copy], copy[by_copy])
        owners = np.full((len(first), k + 1), -1, np.int64)
        owners[copy[by_copy][place <= k], place[place <= k]] = ids[by_copy][place <= k]
        vectors = vectors[first]
        x, members, layers = _unit(vectors), np.arange(len(first)), []
        while True:
            layers.append(_layer(x, members, len(first)).tobytes())
            if len(members) <= TOP:
                break
            members = np.sort(np.random.default_rng(len(layers)).permutation(members)[: max(TOP // 2, len(members) // 16)])
        return pa.table({"shard": shard.column("shard")[:1], "size": shard.column("size")[:1], "owners": [owners.tobytes()], "vectors": [vectors.tobytes()],
                         "layers": [layers], "top": [members.tolist()]})

    return run


def _search(x: np.ndarray, layers: list[np.ndarray], top: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Vertices in view of each query at the end, -1 where there are fewer."""
    view = np.repeat(top[None, :], len(q), 0)
    rows = np.arange(len(q))[:, None]
    for links in reversed(layers):
        near = np.where(view >= 0, np.einsum("qvd,qd->qv", x[view], q), -9)
        seen = np.zeros((len(q), len(x) + 1), bool)
        seen[rows, view] = True
        done = view < 0
        while True:
            pick = np.argmax(np.where(done, -9, near), 1)
            live = np.flatnonzero(~done[rows[:, 0], pick])
            if not len(live):
                break
            done[live, pick[live]] = True
            found = links[view[live, pick[live]]]
            found = np.where(seen[live[:, None], found], -1, found)
            seen[live[:, None], found] = True
            score = np.where(found >= 0, np.einsum("qvd,qd->qv", x[found], q[live]), -9)
            all_ids, all_near = np.full((len(q), view.shape[1] + found.shape[1]), -1), np.full((len(q), view.shape[1] + found.shape[1]), -9.0)
            all_ids[:, : view.shape[1]], all_near[:, : view.shape[1]] = view, near
            all_ids[live, view.shape[1] :], all_near[live, view.shape[1] :] = found, score
            all_done = np.concatenate([done, np.zeros((len(q), found.shape[1]), bool)], 1) | (all_ids < 0)
            keep = np.argsort(-all_near, 1, kind="stable")[:, :VIEW]
            view, near, done = (np.take_along_axis(z, keep, 1) for z in (all_ids, all_near, all_done))
    return view


def _answer(k: int):
    def run(pair: pa.Table) -> pa.Table:
        row = {c: pair.column(c)[0] for c in pair.column_names}
        vectors = np.frombuffer(row["vectors"].as_py()).reshape(-1, row["size"].as_py())
        owners = np.frombuffer(row["owners"].as_py(), np.int64).reshape(len(vectors), -1)
        layers = [np.frombuffer(b, np.int32).reshape(len(vectors), -1) for b in row["layers"].as_py()]
        all_ids, all_asked = row["ids"].values.to_numpy(), _matrix(row["asked"].values)
        x, top, found = _unit(vectors), np.array(row["top"].as_py()), []
        for at in range(0, len(all_ids), TOGETHER):
            ids, asked = all_ids[at : at + TOGETHER], all_asked[at : at + TOGETHER]
            view = _search(x, layers, top, _unit(asked))
            query, slot = np.nonzero(view >= 0)
            a, b = asked[query], vectors[view[query, slot]]
            score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
            owner = owners[view[query, slot]]
            query, score, owner = np.repeat(query, owner.shape[1]), np.repeat(score, owner.shape[1]), owner.ravel()
            use = (owner >= 0) & (owner != ids[query])
            query, score, owner = query[use], score[use], owner[use]
            order = np.lexsort((owner, -score, query))
            query, score, owner = query[order], score[order], owner[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append(pa.table({"query_id": ids[query[best]], "id": owner[best], "score": score[best]}))
        return pa.concat_tables(found)

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, without the row of the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the cosine in
    double precision; ties go to the smaller id. Rows without an id, and vectors
    that are null, zero or hold a null or non-finite number, take no part.
    Vectors of different lengths are searched apart. Ids are taken as unique.
    """
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    shards = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-rows.count() // SHARD_ROWS))))
    graphs = shared(
        rows.withColumn("shard", shards).groupBy("shard", "size").applyInArrow(
            _build(k), "shard long, size int, owners binary, vectors binary, layers array<binary>, top array<long>"), "graphs")
    blocks = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asked.count() // QUERY_ROWS))))
    dealt = asked.groupBy("size", blocks.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("q")).select("size", "block", "q.id", "q.vector").toDF("size", "block", "ids", "asked")
    pairs = dealt.join(graphs.select("shard", "size"), "size").join(graphs, ["shard", "size"])
    found = pairs.groupBy("size", "shard", "block").applyInArrow(_answer(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
