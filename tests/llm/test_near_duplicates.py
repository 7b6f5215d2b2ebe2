"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from panelatlas.llm.links import connected_groups
from panelatlas.llm.near_duplicates import near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compare_all(rows, size, percent=80):
    sets, root = {}, {}
    for i, t in rows:
        w = WORD.findall("".join(c.lower() if c < "\x7f" else c for c in t or ""))
        sets[i] = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        root[i] = i

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and sets[j]:
                p, q = sorted((top(i), top(j)))
                root[q] = p
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 80)))) for i in range(80)]
    base = rng.choices(vocabulary, k=200)
    for i in range(350):  # copies with ever other words changed, many pairs around the threshold
        w = list(base)
        for _ in range(rng.randrange(14)):
            w[rng.randrange(200)] = f"new{rng.random()}"
        rows.append((1000 + i, " ".join(w)))
    rows += [(5, None), (6, ""), (7, "one"), (8, "ONE"), (9, rows[3][1].upper().replace("É", "É"))]
    rows = list({i: (i, t) for i, t in rows}.values())
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, band int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df, shingle_words=2).collect()}
    assert got == compare_all(rows, 2)


def test_rows_without_id_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (1, "A B C")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(df).collect()}
    assert got == {(None, None, True), (2, 1, False), (1, 1, True)}
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_groups_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(500, 501), (501, 500), (7, 7), (900, 900)]
    got = {r.id: r.component_id for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in ids}, 500: 500, 501: 500}
