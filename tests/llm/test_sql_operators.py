"""Line chunks, benchmark items and source mixing against plain versions."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from panelatlas.llm import mixing
from panelatlas.llm.decontamination import benchmark_matches
from panelatlas.llm.line_chunks import remove_repeated_chunks
from panelatlas.llm.mixing import mix_sources


def test_repeated_lines_go_and_others_stay(spark):
    rng = random.Random(2)
    line = lambda: " ".join(str(rng.random()) for _ in range(3))
    passage = [line() for _ in range(24)]
    rows = {i: [line() for _ in range(rng.randrange(1, 12))] for i in range(40)}
    for i in range(20, 40):
        rows[i] = rows[i] + passage + [line(), line()]
    df = spark.createDataFrame(
        [(i, "\n".join(t), i) for i, t in rows.items()] + [(90, None, 0), (91, "", 0), (92, "\n\n\n\n", 0), (None, "\n".join(passage), 0)],
        "doc_id long, text string, chunks int").repartition(3)
    got = {r.doc_id: r for r in remove_repeated_chunks(df).collect()}
    assert got[0].asDict().keys() == {"doc_id", "text", "chunks"} and len(got) == 44
    assert (got[90].text, got[91].text, got[92].text, got[None].text) == (None, "", "\n\n\n\n", "\n".join(passage))
    for i, t in rows.items():
        left = got[i].text.split("\n")
        if i <= 20:
            assert left == t
        else:
            own = [x for x in t if x not in passage]
            assert [x for x in left if x not in passage] == own
            assert len([x for x in left if x in passage]) <= 10
    again = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (2, "a\nb\nc\nd")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_chunks(again).collect()) == [(1, "a\nb\nc\nd"), (2, ""), (2, "")]
    assert remove_repeated_chunks(df.limit(0)).count() == 0
    long = spark.createDataFrame([(i, "\n".join(map(str, range(3000)))) for i in (1, 2)], "doc_id long, text string")
    assert remove_repeated_chunks(long).where("text <> ''").select("doc_id").collect() == [(1,)]


def test_short_repeated_runs_go_whole(spark):
    rng = random.Random(5)
    rows, seen, expected = [], set(), {}
    for i in range(120):
        lines = [f"own {i} {j}" for j in range(6)]
        for _ in range(2):
            a, n = rng.randrange(30), rng.randrange(1, 6)
            at = rng.randrange(len(lines))
            lines[at:at] = [f"known {j}" for j in range(a, a + n)]
        pairs = list(zip(lines, lines[1:]))
        gone = set()
        for j, pair in enumerate(pairs):
            if pair in seen or pair in pairs[: max(j - 1, 0)]:
                gone |= {j, j + 1}
        seen.update(pairs)
        rows.append((i, "\n".join(lines)))
        expected[i] = "\n".join(x for j, x in enumerate(lines) if j not in gone)
    rows += [(200, "a\n\n\n\nb\nc"), (201, "new\na\n\n\n\nb\nc\n\n"), (202, "z\nz\nz"), (203, None), (201, None), (201, "short")]
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.text for r in got if r.doc_id < 200} == expected
    assert sorted((r.doc_id, r.text or "") for r in got if r.doc_id >= 200) == [
        (200, "a\n\n\n\nb\nc"), (201, ""), (201, "new"), (201, "short"), (202, "z\nz\nz"), (203, "")]


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(9))
    items = {i: [word() for _ in range(3 + 4 * i)] for i in range(30)}
    docs = []
    for i in range(200):
        w = [word() for _ in range(rng.randrange(80))]
        if i % 4 == 0:
            item = list(items[rng.randrange(30)])
            for _ in range(rng.randrange(3)):
                item[rng.randrange(len(item))] = "new"
            if i % 8 == 0:
                item.insert(len(item) // 2, "more")
            w[len(w) // 2 : len(w) // 2] = item
        docs.append((i, w))

    def shingles(w, k):
        return Counter(tuple(w[j : j + k]) for j in range(len(w) - k + 1))

    expected = {}
    for i, w in docs:
        for item, v in items.items():
            k, best = min(5, len(v)), 0
            target = shingles(v, k)
            for s in range(-len(v) + 1, len(w)):
                part = shingles(w[max(s, 0) : s + len(v)], k)
                both = sum((part & target).values())
                best = max(best, both / sum((part | target).values()))
            if best >= 0.8:
                expected[i, item] = best
    df = spark.createDataFrame([(i, "\n".join(w).upper() + " ", 1) for i, w in docs] + [(900, None, 1), (901, " ", 1), (None, "a", 1)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(v)) for i, v in items.items()] + [(77, None), (78, ""), (None, "a")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(df, bench).collect()}
    assert len(expected) > 15 and got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k]) for k in got)
    assert benchmark_matches(df.limit(0), bench).count() == benchmark_matches(df, bench.limit(0)).count() == 0


def test_benchmark_items_are_found_in_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(1, f"a {text} b"), (1, f"a {text} b"), (2, text), (2, "something else"), (3, "x y z")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, text), (7, text), (8, text), (8, "another item of a few words")], "item_id long, text string")
    got = benchmark_matches(df, bench).collect()
    assert sorted(map(tuple, got)) == [(1, 7, 1, 20, 1.0), (1, 8, 1, 20, 1.0), (2, 7, 0, 20, 1.0), (2, 8, 0, 20, 1.0)]


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * (5 + i % 7), s, 1) for i, s in enumerate(["big"] * 6000 + ["small"] * 500 + ["unused"] * 300 + [None] * 10 + ["blank"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int").withColumn("text", F.expr("if(source = 'blank', null, text)"))
    weights = {"big": 1.0, "small": 3.0}
    got = mix_sources(df, weights, seed=3).collect()
    total, n = sum(len(r[1]) for r in rows) - len(rows[-1][1]), Counter()
    for r in got:
        n[r.source] += len(r.text)
    assert set(n) == {"big", "small"} and list(got[0].asDict()) == ["doc_id", "text", "source", "copy"]
    assert abs(n["big"] / total - 0.25) < 0.03 and abs(n["small"] / total - 0.75) < 0.03
    copies = Counter(r.doc_id for r in got if r.source == "small")
    mean = sum(copies.values()) / 500
    spread = sum((copies[i] - mean) ** 2 for i in range(6000, 6500)) / 500
    assert 0.75 < spread / mean < 1.3
    assert sorted(got) == sorted(mix_sources(df.repartition(7), weights, seed=3).collect())
    assert set(r.source for r in mix_sources(df).collect()) == {"big", "small", "unused", None}
    assert mix_sources(df.limit(0)).count() == 0


def test_copies_of_a_tiny_source_are_drawn_in_blocks(spark, monkeypatch):
    rows = [(1, "x", "tiny"), (1, "x", "tiny"), (2, "y" * 300_000, "big"), (3, "", "big")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    monkeypatch.setattr(mixing, "BLOCK_DRAWS", 100)
    got = mix_sources(df).groupBy("doc_id", "text").count().collect()
    count = {r.doc_id: r["count"] for r in got}
    assert abs(count[1] - 150_000) < 2500 and count[1] % 2 == 0  # equal rows have equal counts
    assert all(r.text == dict((i, t) for i, t, _ in rows)[r.doc_id] for r in got)
