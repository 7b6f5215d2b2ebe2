"""Passage removal against a plain scan of all windows."""

import random
import re

from panelatlas.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def scan(rows, size):
    """The kept words of every document, window by window."""
    owner = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        for j in range(len(w) - size + 1):
            key = tuple(w[j : j + size])
            owner[key] = min(owner.get(key, i), i)
    out = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        gone = {k for j in range(len(w) - size + 1) if owner[tuple(w[j : j + size])] < i for k in range(j, j + size)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_matches_plain_scan(spark):
    rng = random.Random(5)
    words = ["a", "b", "É", "x y", "c,"]
    passage = " ".join(rng.choice(words) for _ in range(30))
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(60)]
    rows += [(100 + i, f"{rng.random()}\n{passage}\t{rng.random()} end") for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a " * 5000), (204, "a " * 4000)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, nodes string").repartition(5)
    for size in (4, 13):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(df, min_words=size).collect()}
        assert got == scan(rows, size)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(0, 0), (7, 0), (7, 0), (9, 20)]
    assert remove_repeated_passages(df.limit(0)).count() == 0
