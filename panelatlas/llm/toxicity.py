"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over all words of a bounded
sample of examples. Each word weighs more the closer it is tied to the labels.
How much more is found by cross-validation among the examples, whose votes on
those left out also calibrate the scores. Examples stand in an inverted index;
words that many of them have are kept as a dense matrix and multiplied for many
texts at once. Near examples vote with their cosine as weight.

The driver only sees word fingerprints and counts, of which there is a fixed
number at most; texts are read and trials are run in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.llm import tokens
from panelatlas.llm.tables import shared

#: Labelled texts that are learned from, those with the smallest hashed ids, and distinct words of theirs in total.
EXAMPLES, EXAMPLE_WORDS = 10_000, 3_000_000
#: Examples that vote on a text.
NEIGHBOURS = 15
#: Powers of a word's tie to the labels that are tried as its weight, and examples and folds they are tried on.
FOCUS, TRIALS, FOLDS = (0.0, 1.0, 2.0, 3.0), 2000, 4
#: Words of more than this share of the examples stand in the dense matrix.
COMMON = 0.05
#: Texts that are compared at once.
BLOCK = 64


def _counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct words of a run of texts: text number, word, count."""
    for i, data, at in tokens.chunks(texts):
        words, first = tokens.words(data, at, tokens.LETTERS, fold=True)
        text = np.repeat(np.arange(len(at) - 1), np.diff(first))
        order = np.lexsort((words, text))
        words, text = words[order], text[order]
        new = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])][: len(words)])
        yield i + text[new], words[new], np.diff(np.r_[new, len(words)])


class Examples:
    """Labelled examples as their ids, labels and distinct words with counts."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, text: np.ndarray, word: np.ndarray, count: np.ndarray):
        self.ids, self.toxic, self.text, self.word, self.count = ids, toxic, text, word, count

    def take(self, keep: np.ndarray) -> Examples:
        """The examples that the mask ``keep`` marks."""
        use = keep[self.text]
        return Examples(self.ids[keep], self.toxic[keep], (np.cumsum(keep) - 1)[self.text[use]], self.word[use], self.count[use])


class NearestExamples:
    """The index of examples, and the scores it gives."""

    def __init__(self, examples: Examples, focus: float = 1.0, calibration: tuple[float, float] | None = None):
        ids, toxic, text, word, count = examples.ids, examples.toxic, examples.text, examples.word, examples.count
        self.focus, self.calibration = focus, calibration
        self.terms, term = np.unique(word, return_inverse=True)
        n, bad = max(len(ids), 1), int(toxic.sum())
        have = np.bincount(term, minlength=len(self.terms))
        have_bad = np.bincount(term, weights=toxic[text], minlength=len(self.terms))
        # The correlation of having the word with the label, drawn to 0 for rare words; no word is left without weight.
        spread = (have + 1) * (n - have + 1) / n * (bad + 1) * (n - bad + 1) / n
        tie = np.abs(have_bad - have * bad / n) / np.sqrt(spread) + 1 / n
        self.weights = (np.log((1 + n) / (1 + have)) + 1) * tie**self.focus
        self.prior = float(toxic.mean()) if len(ids) else 0.0
        weight = (1 + np.log(count)) * self.weights[term]
        weight /= np.sqrt(np.bincount(text, weight**2, len(ids)))[text]
        self.ids, self.toxic = ids, toxic.astype(float)
        order = np.lexsort((text, term))
        self.row, self.weight = text[order].astype(np.int32), weight[order].astype(np.float32)
        self.starts = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        #: Each word's row in the dense matrix, or -1.
        self.place = np.where(have > COMMON * n, 0, -1)
        self.place[self.place == 0] = np.arange((self.place == 0).sum())
        self.dense = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"dense": None}

    def _cosines(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
        """Cosines of texts, numbered from 0 in ascending order, with all examples."""
        if self.dense is None:
            self.dense = np.zeros((self.place.max(initial=-1) + 1, len(self.ids)), np.float32)
            of = np.repeat(self.place, np.diff(self.starts))
            self.dense[of[of >= 0], self.row[of >= 0]] = self.weight[of >= 0]
        common = self.place[term] >= 0
        ours = np.zeros((texts, len(self.dense)), np.float32)
        ours[text[common], self.place[term[common]]] = weight[common]
        scores = ours @ self.dense
        text, term, weight = text[~common], term[~common], weight[~common]
        size = self.starts[term + 1] - self.starts[term]
        at = np.arange(size.sum()) + np.repeat(self.starts[term] - np.cumsum(size) + size, size)
        rows, parts = self.row[at], self.weight[at] * np.repeat(weight, size).astype(np.float32)
        cuts = np.r_[0, np.cumsum(size)][np.searchsorted(text, np.arange(texts + 1))]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                scores[i] += np.bincount(rows[a:b], parts[a:b], len(self.ids))
        return scores

    @staticmethod
    def _top(cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(cosines))
        if len(rows) > NEIGHBOURS:
            rows = np.flatnonzero(cosines >= np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS])
        rows = rows[cosines[rows] > 0]
        rows = rows[np.lexsort((rows, -cosines[rows]))][:NEIGHBOURS]
        return rows, cosines[rows].astype(float)

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples, nearest first."""
        return self._top(self._cosines(np.zeros(len(term), np.int64), np.asarray(term), np.asarray(weight), 1)[0])

    def votes(self, text: np.ndarray, word: np.ndarray, count: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
        """For each text with words: its number, the toxic share of its neighbours'
        votes and their rows, nearest first. Texts come in ascending order."""
        for i in np.setdiff1d(text, text[np.isin(word, self.terms)]):
            yield i, self.prior, np.zeros(0, np.int64)
        if not len(self.terms):
            return
        place = np.minimum(np.searchsorted(self.terms, word), len(self.terms) - 1)
        use = self.terms[place] == word
        known, text = np.unique(text[use], return_inverse=True)
        term, weight = place[use], (1 + np.log(count[use])) * self.weights[place[use]]
        weight /= np.sqrt(np.bincount(text, weight**2, len(known)))[text]
        for a in range(0, len(known), BLOCK):
            cut = slice(*np.searchsorted(text, [a, a + BLOCK]))
            here = known[a : a + BLOCK]
            for i, cosines in zip(here, self._cosines(text[cut] - a, term[cut], weight[cut], len(here))):
                rows, near = self._top(cosines)
                yield i, ((near * self.toxic[rows]).sum() + self.prior) / (near.sum() + 1), rows

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Each text's score and the examples that voted, nearest first."""
        scores, evidence = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for words in _counts(texts):
            for i, vote, rows in self.votes(*words):
                scores[i], evidence[i] = vote, self.ids[rows].tolist()
                if self.calibration:
                    scores[i] = _logistic(vote, *self.calibration)
        return scores, evidence


def _logistic(vote: np.ndarray | float, slope: float, offset: float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(slope * vote + offset, -30, 30)))


def _calibrate(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The logistic curve that turns votes into the chance of the label, by
    Newton's method; labels are drawn in a little, so that it stays finite."""
    bad = toxic.sum()
    aim = np.where(toxic == 1, (bad + 1) / (bad + 2), 1 / (len(toxic) - bad + 2))
    x = np.stack([votes, np.ones(len(votes))], 1)
    at = np.zeros(2)
    for _ in range(100):
        p = _logistic(votes, *at)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (aim - p) - 1e-6 * at)
        at += step * min(1, 5 / np.abs(step).max(initial=1e-9))
    return float(at[0]), float(at[1])


def _fit(examples: Examples, docs: DataFrame) -> NearestExamples:
    """Choose the focus under which examples left out are voted on best, toxic and
    other ones counting alike. Each trial leaves out one fold and is a task."""
    tried = examples.take(np.arange(len(examples.ids)) < TRIALS)
    toxic = tried.toxic
    if min(toxic.sum(), (1 - toxic).sum()) < 2:
        return NearestExamples(examples)
    fold = np.zeros(len(toxic), np.int64)
    for label in (0, 1):  # each fold gets its share of both
        here = np.flatnonzero(toxic == label)
        fold[here] = np.arange(len(here)) % FOLDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trial in batch.column("id").to_pylist():
                out = fold == trial % FOLDS
                model, left = NearestExamples(tried.take(~out), FOCUS[trial // FOLDS]), tried.take(out)
                votes = np.zeros(len(left.ids))
                for i, vote, _ in model.votes(left.text, left.word, left.count):
                    votes[i] = vote
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(votes), trial // FOLDS)), pa.array(np.flatnonzero(out)), pa.array(votes)], ["focus", "i", "vote"])

    trials = len(FOCUS) * FOLDS
    votes = np.zeros((len(FOCUS), len(toxic)))
    for r in docs.sparkSession.range(0, trials, 1, trials).mapInArrow(run, "focus long, i long, vote double").collect():
        votes[r.focus, r.i] = r.vote
    wrong = (votes - toxic) ** 2
    best = int(np.argmin(wrong[:, toxic == 1].mean(1) + wrong[:, toxic == 0].mean(1)))
    return NearestExamples(examples, FOCUS[best], _calibrate(votes[best], toxic))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [([], [])] * batch.num_rows
        for text, word, count in _counts(tokens.column(batch, "text")):
            for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1):
                if len(part):
                    words[text[part[0]]] = word[part].view(np.int64), count[part]
        yield pa.RecordBatch.from_arrays(
            [tokens.column(batch, "doc_id"), tokens.column(batch, "toxic"), pa.array([w for w, _ in words], pa.list_(pa.int64())), pa.array([c for _, c in words], pa.list_(pa.int32()))],
            ["doc_id", "toxic", "words", "counts"])


def learn_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, example_words: int = EXAMPLE_WORDS,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> NearestExamples:
    """Learn from the texts whose id has a label of 0 or 1; of an id with both, 1 counts.

    Of more than ``examples`` labelled ids, those with the smallest hashes are used,
    and of these as many as have ``example_words`` distinct words in total, each
    text counting its own. Of rows that share an id the smallest text is used.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    # Thinned by hash first: no task has to sort more than a few times as many ids as are used.
    share = min(1.0, 2 * examples / max(known.count(), 1))
    thin = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    order = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), "doc_id")
    chosen = thin.orderBy(*order).limit(examples)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    single = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    counted = single.select("doc_id", "toxic", "text").mapInArrow(_word_counts, "doc_id long, toxic long, words array<long>, counts array<int>")
    counted = shared(counted, "examples")
    total = "sum(n) OVER (ORDER BY h, doc_id)"
    sizes = counted.select(order[0].alias("h"), "doc_id", F.size("words").alias("n")).selectExpr("doc_id", f"{total} AS upto").where(F.col("upto") <= example_words)
    found = counted.join(F.broadcast(sizes.select("doc_id")), "doc_id", "left_semi").orderBy(*order).toArrow()
    words, counts = tokens.column(found, "words"), tokens.column(found, "counts")
    text = np.repeat(np.arange(len(found)), np.diff(words.offsets.to_numpy()))
    return _fit(Examples(found["doc_id"].to_numpy(), found["toxic"].to_numpy(), text, words.flatten().to_numpy().view(np.uint64), counts.flatten().to_numpy()), docs)


def score_toxicity(docs: DataFrame, model: NearestExamples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1 by the labels of its nearest examples.

    Returns ``doc_id``, ``score`` and ``evidence``, the ids of the examples that
    voted. A text of which no word is known gets the share of toxic texts among
    the examples, one without words, also an empty or null one, 0. Other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = model.score(tokens.column(batch, "text"))
            yield pa.RecordBatch.from_arrays([tokens.column(batch, "doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, evidence array<long>")
