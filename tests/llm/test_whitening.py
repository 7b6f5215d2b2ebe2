"""Whitened embeddings against one covariance computed in memory."""

import numpy as np
from pyspark.sql import functions as F

from panelatlas.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, x int"


def sample():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1], 0) for i in range(400)]  # copies of one vector
    return rows + [(7, rows[8][1], 0), (None, rows[9][1], 0)]


BROKEN = [(2000, None, 0), (2001, [None] * 6, 0), (2002, [float("nan")] * 6, 0), (2003, [float("inf")] + [0.0] * 5, 0), (2004, [], 0), (2005, [1.0, 2.0], 0)]


def test_matches_one_covariance(spark):
    rows = sample()
    df = spark.createDataFrame(rows + BROKEN, SCHEMA).repartition(5)
    for by_rows in (False, True):
        x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
        fit = x if by_rows else np.unique(x, axis=0)
        values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
        want = ((x - fit.mean(0)) @ directions / np.sqrt(values))[:, ::-1][:, :4]
        got = whiten_embeddings(df, components=4, by_rows=by_rows).collect()
        assert len(got) == len(rows)
        by_vector = {tuple(r.x): r.whitened for r in got}
        white = np.array([by_vector[tuple(v)] for v in x.tolist()])
        assert np.allclose(np.abs(white), np.abs(want), atol=1e-6)
        assert got[0].n == len(fit) and got[0].sums == fit.sum(0).tolist() and got[0].identity_error < 1e-9
        assert np.allclose(got[0].explained, (values / values.sum())[::-1][:4])
    assert sorted(str(r.vec_id) for r in got) == sorted(str(r[0]) for r in rows)


def test_tables_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert [r.whitened for r in whiten_embeddings(df).collect()] == [[], []]
    assert whiten_embeddings(df.limit(0)).count() == 0
    flat = df.union(spark.createDataFrame([(3, [2.0, 2.0], 0)], SCHEMA))
    assert {r.vec_id: round(abs(r.whitened[0]), 9) for r in whiten_embeddings(flat).where(F.size("whitened") == 1).collect()} == {1: 1, 2: 1, 3: 1}
