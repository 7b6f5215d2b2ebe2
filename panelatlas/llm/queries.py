"""The corpus jobs over a folder of tables, each with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelatlas.llm.decontamination import benchmark_matches
from panelatlas.llm.licenses import find_licenses, train_families
from panelatlas.llm.line_chunks import remove_repeated_chunks
from panelatlas.llm.main_text import extract_main_text
from panelatlas.llm.merkle import fold, merkle_manifest, row_digest, siblings_digest
from panelatlas.llm.mixing import mix_sources
from panelatlas.llm.near_duplicates import near_duplicate_groups
from panelatlas.llm.personal_data import BASE_KINDS, find_personal_data
from panelatlas.llm.repeated_passages import remove_repeated_passages
from panelatlas.llm.tables import read_table
from panelatlas.llm.toxicity import learn_examples, score_toxicity
from panelatlas.llm.url_filter import LOWER, UPPER, judge_urls
from panelatlas.llm.vector_search import nearest_neighbours
from panelatlas.llm.whitening import whiten_embeddings

#: Places whose pages are taken, and places below or beside them whose pages are not.
ALLOWED_PLACES = ("org/", "com/fr/")
BLOCKED_PLACES = ("example.org/es/", "example.org/en/1", "com/de/")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more
    that a document with a smaller id holds: word counts and a digest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are alike to 80 hundredths
    or more, and the one document of each group to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage nearly equal to a benchmark item, with the
    best window for each item."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated or dropped so that every source gives an equal
    share of the characters, in mixed order."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in BASE_KINDS]
    places = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = places.format(f"filter(spans, s -> s.rank < {len(BASE_KINDS)})")
    return found.select("doc_id", *counts, F.sha2(F.expr(base).cast("binary"), 256).alias("base_sha256"), F.expr(places.format("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_examples(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents and the families they belong to."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licenses(docs, train_families(docs))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the URL of every web page, by the usual lists."""
    return judge_urls(read_table(spark, tables_dir, "pages"), ALLOWED_PLACES, BLOCKED_PLACES)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one a row."""
    white = whiten_embeddings(read_table(spark, tables_dir, "embeddings"), components=4)
    # n x - S is whole, so its squares add up exactly; null where they exceed a long.
    deviation = F.expr("aggregate(zip_with(x, sums, (a, s) -> n * a - s), 0L, (t, d) -> try_add(t, try_multiply(d, d)))")
    rows = white.withColumn("deviation", deviation).select("*", F.posexplode("whitened"))
    return rows.selectExpr("vec_id", "pos + 1 AS component", "n", "deviation", "col AS whitened", "explained[pos] AS explained", "identity_error")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, tried on copies
    of which every third or so has its text changed to lower case."""
    docs = read_table(spark, tables_dir, "documents")
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         row_digest("doc_id", "source", "lang", "n_chars", received).alias("received"))
    proven = merkle_manifest(leaves).withColumns({"proof_sha256": siblings_digest(), "folded_root": fold("received")})
    return proven.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
