"""Manifests against trees built in memory."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from panelatlas.llm import merkle
from panelatlas.llm.merkle import fold, merkle_manifest, row_digest, siblings_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def build(nodes):
    """The root of a tree, and of each leaf the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 8 * 8
            path.append((nodes[run : at[i]], nodes[at[i] + 1 : run + 8]))
            at[i] //= 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def manifest(rows):
    def order(r):
        return r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]

    trees = []
    for _, members in groupby(sorted(rows, key=order), key=lambda r: r[1]):
        members = list(members)
        trees.append((members, *build([r[2] for r in members])))
    root, above = build([t[1] for t in trees])
    return [(i, leaf, subroot, root, digest("".join("".join(a + b) for a, b in path + up))) for (members, subroot, paths), up in zip(trees, above) for (i, _, leaf), path in zip(members, paths)]


@pytest.mark.parametrize("levels", [1, 4])
def test_matches_trees_in_memory(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)  # with one level nearly everything goes through the exchange
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    rng = random.Random(2)
    sizes = {None: 1, "": 8, "de": 9, "en": 700, "é": 65, "z": 64, "Z": 3, "fr": 530}
    rows = [(rng.randrange(10**6), lang, digest(str(rng.random()))) for lang, n in sizes.items() for _ in range(n)]
    rows += [(None, "en", digest("a")), (5, "fr", digest("b")), (5, "fr", digest("c"))]
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    got = merkle_manifest(df).withColumns({"proof": siblings_digest(), "folded": fold("leaf")}).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((tuple(r)[:1] + tuple(r)[2:5] + (r.proof,) for r in got), key=str) == sorted(manifest(rows), key=str)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "en", "x" * 64)], "doc_id long, lang string, leaf string")
    row = merkle_manifest(one).first()
    assert (row.subroot, row.root, row.path) == ("x" * 64, "x" * 64, [])
    assert merkle_manifest(one.limit(0)).count() == 0
    twice = merkle_manifest(one.union(one)).collect()
    assert len(twice) == 2 and twice[0].root == digest("x" * 128)


def test_row_digest(spark):
    df = spark.createDataFrame([(12, "é", None)], "a long, b string, c string")
    assert df.select(row_digest("a", "b", "c")).first()[0] == digest("2:122:é-")
