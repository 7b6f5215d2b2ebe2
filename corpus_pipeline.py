"""From raw documents to a training mixture, stage by stage.

Each stage takes the documents that the one before kept and returns documents
again; between stages they are written as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelatlas.llm.decontamination import benchmark_matches
from panelatlas.llm.line_chunks import remove_repeated_chunks
from panelatlas.llm.mixing import mix_sources
from panelatlas.llm.near_duplicates import near_duplicate_groups
from panelatlas.llm.tables import read_table, shared
from panelatlas.llm.toxicity import learn_examples, score_toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    model = learn_examples(docs, read_table(spark, tables_dir, "labels"))
    toxic = score_toxicity(docs, model).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier in the corpus; documents left without text by that go."""
    cut = remove_repeated_chunks(docs).where("not (text = '' and n_chars > 0) or text is null or n_chars is null")
    return cut.selectExpr("doc_id", "text", "lang", "source", "bigint(length(text)) as n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or nearly so."""
    matched = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(matched, "doc_id", "left_anti").select(*COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until all sources weigh the same, in mixed order."""
    return mix_sources(docs).select(*COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", balance_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = shared(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
