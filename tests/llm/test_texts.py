"""Personal data against plain expressions, toxicity on held-out labels."""

import random
import re

from pyspark.sql import functions as F

from panelatlas.llm.personal_data import BASE_KINDS, find_personal_data
from panelatlas.llm.toxicity import learn_examples, score_toxicity

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        odd = sum(digits[::-1][::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[::-1][1::2])
        return 14 <= len(digits) <= 19 and odd % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def test_personal_data_matches_plain_expressions(spark):
    rng = random.Random(8)
    # Invented scraps that resemble personal data.
    scraps = ["a@b.cd", "_ef@g.hi", "x.y+z@mail-1.example.com", "@", ".", "1.2.3.4", "256.1.1.1", ".5", "4111 1111 1111 1111", "5188-5187-6358-6493",
              "+1 (407) 555-7710", "+", "0", "12", "-", " ", "é😀", "\n", "(", "79927398713000", "w", "00000000000000"]
    rows = [(i, "".join(rng.choice(scraps) for _ in range(rng.randrange(14)))) for i in range(1500)]
    rows += [(9000, None), (9001, ""), (9002, "7" * 50_000 + " " + "a" * 50_000), (None, "a@b.cd"), (None, "a@b.cd"), (4, "1.1.1.1")]
    rows += [(9003, "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32"), (9004, "my ssn: 123-45-6789"), (9005, "part 123-45-6789")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, rank int")
    got = find_personal_data(df).collect()
    have = sorted((str(r.doc_id), [(s.start, s.kind, s.end) for s in r.spans if s.kind in BASE_KINDS]) for r in got)
    want = sorted(
        (str(i), sorted(((m.start(), k, m.end()) for k, p in PLAIN.items() for m in re.finditer(p, t or "") if confirmed(k, m.group())), key=lambda s: (s[0], BASE_KINDS.index(s[1]))))
        for i, t in rows)
    assert have == want
    more = {r.doc_id: [s.kind for s in r.spans if s.kind not in BASE_KINDS] for r in got}
    assert (more[9003], more[9004], more[9005]) == (["iban"], ["national_id"], [])


def test_context_reaches_lists_and_words_behind(spark):
    # Invented numbers.
    rows = [(1, "ssn: 123-45-6789, 987-65-4321"), (2, "SSN\n" + "\n".join(f"{i}-45-6789" for i in range(200, 230))), (3, "123-45-6789 is my SSN"),
            (4, "ssn: 123-45-6789" + " and so on" * 9 + " part 987-65-4321")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: sum(s.kind == "national_id" for s in r.spans) for r in got} == {1: 2, 2: 30, 3: 1, 4: 1}


def test_toxicity_of_texts_not_learned_from(spark):
    rng = random.Random(6)
    plain, rude = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"], ["grumpf", "Zonk", "blérg"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        words = rng.choices(plain, k=rng.randrange(10, 120)) + rng.sample(rude, 2) * toxic
        rng.shuffle(words)
        rows.append((i, "%%% ".join(words), 5))
        labels.append((i, int(toxic)))
    df = spark.createDataFrame(rows + [(5000, None, 1), (5001, "", 1)], "doc_id long, text string, score int")
    known = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = learn_examples(df, known.where("doc_id < 600"))
    got = {r.doc_id: r for r in score_toxicity(df, model).collect()}
    assert all((got[i].score >= 0.5) == bool(t) for i, t in labels if i >= 600)
    assert got[5000].score == got[5001].score < 0.1 and got[600].evidence
    import numpy as np  # the pruned search finds what the whole index holds

    dense = np.zeros((len(model.terms), len(model.ids)))
    for t in range(len(model.terms)):
        here = slice(model.starts[t], model.starts[t + 1])
        dense[t, model.row[here]] = model.weight[here]
    for _ in range(50):
        term = np.sort(rng.sample(range(len(model.terms)), min(2, len(model.terms))))
        weight = np.array([rng.random() for _ in term])
        assert np.allclose(np.sort(weight @ dense[term])[::-1][:15], model.nearest(term, weight)[1])
    empty = learn_examples(df.limit(0), known)
    assert score_toxicity(df, empty).where(F.col("score") > 0).count() == 0


def test_few_examples_suffice_for_toxicity(spark):
    rng = random.Random(7)
    plain, rude = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"], ["grumpf", "zonk", "blerg"]
    rows = [(i, " ".join(rng.choices(plain, k=40) + rng.sample(rude, 2) * (i % 6 == 0))) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model = learn_examples(df, df.where("doc_id < 60").selectExpr("doc_id", "int(doc_id % 6 = 0) as toxic"))
    got = {r.doc_id: r.score >= 0.5 for r in score_toxicity(df, model).collect()}
    assert [i for i in range(60, 120) if got[i]] == list(range(60, 120, 6))
