"""Removing runs of lines that stand elsewhere in the corpus, in SQL functions only.

A run of two lines or more is repeated exactly if each pair of neighbouring
lines in it is. Pairs are therefore looked up over the whole corpus by their
hash, and overlapping ones join to runs of any length, whole to their first and
last lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrays that a lambda reads are columns of their own, read more than once, so that they are not computed anew for each element.
#: A hash of each line with the next one; two blank lines and the last line have none.
_PAIRS = """transform(lines, (l, i) -> if(i + 1 < size(lines) and (l <> '' or get(lines, i + 1) <> ''), xxhash64(l, get(lines, i + 1)), null))"""
_ORIGINALS = """inline(transform(filter(firsts, f -> get(pairs, f.pos) = f.hash),
    f -> named_struct('hash', f.hash, 'pos', f.pos, 'original', concat(get(lines, f.pos), '\n', get(lines, f.pos + 1)))))"""
_GONE = "transform(filter(repeats, r -> concat(get(lines, r.pos), '\n', get(lines, r.pos + 1)) = r.original), r -> r.pos)"
#: The lines between removed pairs; ``gone`` holds the places of their first lines, ascending. Blank lines alone do not stay between them.
_LEFT = """flatten(filter(transform(sequence(0, size(gone)), i -> slice(lines,
    if(i = 0, 0, gone[greatest(i - 1, 0)] + 2) + 1,
    greatest(if(i = size(gone), size(lines), gone[least(i, size(gone) - 1)]) - if(i = 0, 0, gone[greatest(i - 1, 0)] + 2), 0))),
    part -> size(gone) = 0 or array_join(part, '') <> ''))"""


def _with_lines(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lines", F.split("text", "\n"))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every run of two lines and more that occurs before: in a document
    with a smaller id, or earlier in the same one without overlap.

    Lines found by their hash are removed only if their bytes equal those of
    the first occurrence. Returns the rows and columns of ``docs`` with the
    shortened text (empty if nothing is left). Null and empty texts, texts of
    one line or of blank lines and rows without an id stay as they are; rows
    with one id count as one document.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null and contains(text, '\n')")
    found = _with_lines(texts).select("doc", F.posexplode(F.expr(_PAIRS)).alias("pos", "hash")).where("hash is not null")
    first = found.groupBy("hash").agg(F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    originals = (
        _with_lines(texts.join(first.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("hash", "first.pos")).alias("firsts")), "doc"))
        .withColumn("pairs", F.expr(_PAIRS)).select("doc", F.expr(_ORIGINALS))
    )
    repeats = (
        found.join(originals.select("hash", F.struct("doc", "pos").alias("first"), "original"), "hash").where("doc <> first.doc or pos > first.pos + 1")
        .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("pos", "original"))).alias("repeats"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"))
    joined = rows.join(repeats.hint("shuffle_hash"), "doc", "left").withColumn("text", F.when(F.col("repeats").isNotNull(), F.col("row")[text_col]))
    left = _with_lines(joined).withColumn("gone", F.expr(_GONE)).withColumn("left", F.expr(f"array_join({_LEFT}, '\n')"))
    # A filter on the result must not be moved to where it would cut the texts anew for each line: explode() stops it.
    left = left.select("row", "repeats", F.explode(F.array("left")).alias("left"))
    row = F.when(F.col("repeats").isNull(), F.col("row")).otherwise(F.col("row").withField(f"`{text_col}`", F.col("left")))
    return left.select(row.alias("row")).select("row.*")
