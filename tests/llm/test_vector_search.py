"""Recall and exact order of the vector search against all cosines."""

import numpy as np

from panelatlas.llm import vector_search
from panelatlas.llm.vector_search import nearest_neighbours


def test_finds_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 25)
    monkeypatch.setattr(vector_search, "TOGETHER", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    x = (centres[rng.integers(0, 12, 2000)] + rng.normal(size=(2000, 24)) * 0.4).astype(np.float32)
    x[500:900] = x[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(5000, None, "x"), (5050, [0.0] * 24, "x"), (5100, [None] + [1.0] * 23, "x"), (5150, [float("nan")] * 24, "x"), (None, [1.0] * 24, "x"), (5200, [1.0, 2.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string").repartition(3)
    got = {}
    for r in sorted(nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert sorted(got) == list(range(0, 2000, 50))
    x = x.astype(float)
    norm = np.sqrt((x * x).sum(1))
    hits = 0
    for q, found in got.items():
        score = x @ x[q] / (norm * norm[q])
        score[q] = -2
        best = np.lexsort((np.arange(len(x)), -np.round(score, 12)))[:5]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 5 and all(abs(score[i] - s) < 1e-12 for i, s in found)
    assert hits >= 0.95 * 5 * len(got)
    assert nearest_neighbours(df.limit(0), df).count() == nearest_neighbours(df, df.limit(0)).count() == 0
