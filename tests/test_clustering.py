"""Properties of the tiers on the smallest tables: k non-empty groups,
every profile nearest its own group's centroid, ranks by score, counts."""

import numpy as np
import pytest

from panelatlas.operators import cluster
from panelatlas.operators.profile import complete_cases
from panelatlas.plans.jobs import _prepared
from panelatlas.plans.segment import segment_regions
from panelatlas.settings import IMPUTE

from .conftest import tables


@pytest.fixture(scope="module")
def seg(spark):
    return segment_regions(_prepared(spark, tables("sf0.001"), IMPUTE), IMPUTE)


def test_nearest_centroid_and_non_empty(spark, seg):
    z = cluster.standardize(cluster.assemble_features(complete_cases(seg.profiles)))
    pts = {r.geo_name_clean: r.z for r in z.collect()}
    groups = {r.geo_name_clean: r.cluster_raw for r in seg.assigned.collect()}
    assert set(groups.values()) == {0, 1, 2, 3}
    cent = {}
    for g in range(4):
        members = [pts[k] for k, c in groups.items() if c == g]
        cent[g] = [sum(v[i] for v in members) / len(members) for i in range(4)]
    for k, v in pts.items():
        d = {g: sum((v[i] - c[i]) ** 2 for i in range(4)) for g, c in cent.items()}
        assert d[groups[k]] <= min(d.values()) + 1e-9


def test_ranks_and_labels(spark, seg):
    ranks = sorted(seg.ranks.collect(), key=lambda r: r["rank"])
    scores = [r.score for r in ranks]
    assert [r["rank"] for r in ranks] == [1, 2, 3, 4] and scores == sorted(scores, reverse=True)
    tiers = seg.tiers.collect()
    n_complete = complete_cases(seg.profiles).count()
    assert sum(r["size"] for r in ranks) == n_complete
    assert sum(t.cluster == "No Data" for t in tiers) == len(tiers) - n_complete
    palette = dict(zip(["Klaster 1", "Klaster 2", "Klaster 3", "Klaster 4", "No Data"],
                       ["#22c55e", "#3b82f6", "#f59e0b", "#ef4444", "#9ca3af"]))
    assert all(palette[t.cluster] == t.cluster_color for t in tiers)


def test_fewer_points_than_clusters_is_an_error(spark):
    z = spark.createDataFrame([("A", [0.0, 0.0, 0.0, 0.0]), ("B", [0.0, 0.0, 0.0, 0.0]),
                               ("C", [1.0, 0.0, 0.0, 0.0])], "geo_name_clean string, z array<double>")
    with pytest.raises(cluster.ClusteringError):
        cluster.kmeans_fit(z, "geo_name_clean")


def test_best_start_is_a_fixed_point_and_unsettled_ones_are_reported(spark):
    points = [(f"P{i}", [float(i % 7), float(i % 5), float(i * i % 11), 0.0]) for i in range(60)]
    z = spark.createDataFrame(points, "geo_name_clean string, z array<double>").cache()
    centres, inertia = cluster.kmeans_fit(z, "geo_name_clean", n_init=3)
    near = [min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centres)) for _, p in points]
    assert inertia == pytest.approx(sum(d for d, _ in near))
    for j, c in enumerate(centres):
        members = [p for (_, p), (_, g) in zip(points, near) if g == j]
        assert c == pytest.approx([sum(x) / len(members) for x in zip(*members)])
    with pytest.warns(UserWarning, match="still moves"):
        cluster.kmeans_fit(z, "geo_name_clean", n_init=2, max_iter=1)


def test_step_over_starts_of_different_sizes_uses_all_tasks(spark):
    points = [[float(i % 97), float(i % 89), float(i * i % 83), float(i % 7)] for i in range(20_000)]
    z = spark.createDataFrame([(p,) for p in points], "z array<double>").coalesce(1)
    blocks = cluster._pack(z, 4)
    assert blocks.rdd.getNumPartitions() == 4
    starts = {"a": points[:3], "b": points[100:105], "c": points[50:51]}
    x = np.array(points)
    for s, groups in cluster._lloyd_step(blocks, starts, 4).items():
        d = ((x[:, None] - np.array(starts[s])) ** 2).sum(2)
        for j, (count, sums, sse) in groups.items():
            members = d.argmin(1) == j
            assert count == members.sum() and sums == pytest.approx(x[members].sum(0)) and sse == pytest.approx(d[members, j].sum())
        assert sum(g[0] for g in groups.values()) == len(points)


def test_cluster_counts_compare_valid_clusterings(spark):
    points = {f"P{i}": [float(i % 7), float(i % 5), float(i * i % 11), 0.0] for i in range(60)}
    z = spark.createDataFrame(list(points.items()), "geo_name_clean string, z array<double>")
    rows = cluster.compare_cluster_counts(z).collect()
    assert [(r.k, r.group_no) for r in rows] == [(k, j) for k in range(2, 9) for j in range(k)]
    mean = [sum(x) / 60 for x in zip(*points.values())]
    total = sum((a - b) ** 2 for p in points.values() for a, b in zip(p, mean))
    for k in range(2, 9):
        groups = [r for r in rows if r.k == k]
        near = [min((sum((a - b) ** 2 for a, b in zip(p, g.centre)), g.group_no) for g in groups) for p in points.values()]
        for g in groups:
            assert g["size"] == sum(j == g.group_no for _, j in near)
            assert g.sse == pytest.approx(sum(d for d, j in near if j == g.group_no))
            assert g.explained == pytest.approx(1 - sum(d for d, _ in near) / total)
    assert rows[-1].explained > rows[0].explained
    with pytest.raises(cluster.ClusteringError):
        cluster.compare_cluster_counts(z.limit(7))
