"""The corpus jobs and the pipeline over small tables, against plain versions of what they return."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from panelatlas.llm import queries
from panelatlas.llm.personal_data import BASE_KINDS
from tests.llm.test_texts import PLAIN, confirmed

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
RUDE = ["grumpf", "zonk", "blerg"]  # invented words that stand for toxic ones
TOXIC = range(0, 180, 6)
ITEM = " ".join(f"item{i}" for i in range(20))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def texts():
    rng = random.Random(12)
    rows = {}
    for i in range(180):
        words = rng.choices(PLAIN_WORDS, k=rng.randrange(20, 60)) + rng.sample(RUDE, 2) * (i in TOXIC)
        rng.shuffle(words)
        rows[i] = " ".join(words)
    passage = " ".join(rng.choices(PLAIN_WORDS, k=30))
    rows |= {200: rows[1], 201: rows[1].upper() + "\n", 202: rows[2] + " end", 203: f"one {passage} two", 204: f"{passage} {passage}"}
    rows |= {205: None, 206: "", 207: " \n\t", 208: "word", 209: "Word", 210: f"before {ITEM} behind", 211: "a\nb\nc " + "long " * 30_000}
    # Made-up personal data.
    rows |= {212: "é😀 a@b.cd 1.2.3.4, 999.1.1.1 +1 (407) 555-7710, 4111 1111 1111 1111"}
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("corpus"))
    rng = np.random.default_rng(3)
    docs = [(i, t, ("en", "de", None)[i % 3], ("a", "b", "b", None)[i % 4], len(t or "")) for i, t in texts().items()]
    vectors = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)] + [(350, None), (400, [0.0] * 8)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in TOXIC)) for i in range(180)], "doc_id long, quality int, toxic int"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
        "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string"),
        "pages": ([(1, "http://a.org/x", "<nav>Menu</nav><article><p>Fish &amp;\n chips \U0001f41f</p><p>More</p></article><footer>End</footer>"), (2, None, None)],
                  "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{at}/{name}.parquet")
    return at


def test_near_duplicates_are_all_pairs_of_alike_sets(spark, folder):
    sets = {}
    for i, t in texts().items():
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 2]) for j in range(max(len(w) - 1, 1))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = queries.near_duplicates(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), group[i], group[i] == i) for i in sorted(sets)]
    assert group[201] == 1 and group[202] == 2 and group[209] == 208


def test_repeated_passages_by_plain_scan(spark, folder):
    seen, want = {}, []
    words = {i: WORD.findall(t or "") for i, t in texts().items()}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            seen.setdefault(tuple(words[i][j : j + 13]), i)
    for i, w in sorted(words.items()):
        gone = {j + d for j in range(len(w) - 12) if seen[tuple(w[j : j + 13])] < i for d in range(13)}
        want.append((i, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone))))
    got = queries.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == want and sum(w[2] for w in want) > 90


def test_personal_data_counts_and_digest(spark, folder):
    got = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    assert got.keys() == texts().keys()
    for i, t in texts().items():
        spans = [(m.start(), BASE_KINDS.index(k), k, m.end()) for k, p in PLAIN.items() for m in re.finditer(p, t or "") if confirmed(k, m.group())]
        assert [got[i][f"n_{k}"] for k in BASE_KINDS] == [sum(s[2] == k for s in spans) for k in BASE_KINDS]
        assert got[i].base_sha256 == sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)))
    assert [got[212][f"n_{k}"] for k in BASE_KINDS] == [1] * 4


def test_toxicity_learns_nothing_from_held_out_labels(spark, folder):
    got = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert got.keys() == texts().keys()
    assert all(r.held_out == held_out(i) and r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for i, r in got.items())
    assert [i for i in range(180) if held_out(i) and got[i].predicted] == [i for i in TOXIC if held_out(i)]


def test_nearest_vectors_by_all_cosines(spark, folder):
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 300").collect()}
    ids = np.array(sorted(rows))
    unit = np.array([rows[i] / np.linalg.norm(rows[i]) for i in ids])
    got = sorted((r.query_id, r["rank"], r.vec_id) for r in queries.nearest_vectors(spark, folder).collect())
    want = []
    for q in range(0, 300, 50):
        near = unit @ unit[q]
        near[q] = -2
        want += [(q, n + 1, int(ids[v])) for n, v in enumerate(np.lexsort((ids, -near))[:5])]
    assert len(got) == len(want) and len(set(got) & set(want)) >= 0.9 * len(want)


def test_main_texts_count_code_points(spark, folder):
    got = sorted((r.page_id, r.url, r.text, r.n_chars) for r in queries.main_texts(spark, folder).collect())
    text = "Fish & chips \U0001f41f\nMore"
    assert got == [(1, "http://a.org/x", text, len(text)), (2, None, "", 0)]


def test_pipeline_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda name: {r.doc_id for r in stages[name](spark, docs, folder).select(*docs.columns).collect()}
    every = set(texts())
    assert every - ids("toxicity") == set(TOXIC)
    assert every - ids("near-duplicates") == {200, 201, 202, 204, 209}  # 203 and 204 share 26 of 32 runs of five words
    assert every - ids("benchmark decontamination") == {210}
    assert ids("line dedup") == every
    mixed = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in mixed.collect()}
    assert mixed.columns == docs.columns and left and not left & {*TOXIC, 200, 201, 210}
