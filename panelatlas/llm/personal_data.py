"""Finding personal data in texts, in SQL functions only.

Regular expressions propose spans, checks of their digits confirm them, and
words near a span raise its score. The expressions find what their plain
forms would, but start only where a run of their characters starts, so that
long runs take time in proportion to their length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s + if(i % 2 = 1,
    int(substring(reverse({_DIGITS}), i, 1)), int(substring('0246813579', int(substring(reverse({_DIGITS}), i, 1)) + 1, 1)))) % 10 = 0"""
_IBAN = "concat(substring(replace(value, ' ', ''), 5), substring(replace(value, ' ', ''), 1, 4))"
_MOD_97 = f"""aggregate(split({_IBAN}, ''), 0, (r, c) -> if(c = '', r, if(c < 'A',
    (r * 10 + int(c)) % 97, (r * 100 + ascii(c) - 55) % 97))) = 1"""
#: Characters before and after a span that are searched for context words, and what such a word adds to the score.
#: Spans that follow each other within this distance, as in lists, share their context.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.3
LEAST_SCORE = 0.5


class Kind(NamedTuple):
    name: str
    pattern: str
    needs: str  # a cheap condition that every text with such a span meets
    valid: str
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "contains(text, '@')", "true", 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "text rlike '[0-9][.][0-9]'",
         r"value rlike r'^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(?:\.|$)){4}$'", 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9]++(?:[ -][0-9]++)*+", "text rlike '[0-9]'", f"length({_DIGITS}) between 14 and 19 and {_LUHN}", 0.7, "card|visa|credit|debit|account"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "contains(text, '+')", f"length({_DIGITS}) between 10 and 15", 0.6, "phone|tel|call|fax|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "text rlike '[A-Z][0-9]'", _MOD_97, 0.7, "iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "text rlike '[0-9]-[0-9]'", "true", 0.3, "ssn|social security|tax id"),
)
#: Kinds whose spans count at any score.
BASE_KINDS = ("email", "ip", "card", "phone")


def _proposed(kind: Kind, rank: int) -> str:
    """Each match with the length of the text between it and the one before, and
    whether a context word stands at the text's start or end; the last has no match."""
    p = f"r'{kind.pattern}'"
    return f"""if({kind.needs}, zip_with(split(text, {p}, -1), regexp_extract_all(text, {p}, 0), (gap, value) ->
        named_struct('rank', {rank}, 'skip', length(gap), 'opens', lower(left(gap, {CONTEXT_CHARS})) rlike '{kind.context}',
            'closes', lower(right(gap, {CONTEXT_CHARS})) rlike '{kind.context}', 'value', value)), array())"""


def _by_kind(of: str) -> str:
    return "case rank " + " ".join(f"when {i} then {getattr(k, of) if of in ('valid', 'score') else repr(getattr(k, of))}" for i, k in enumerate(KINDS)) + " end"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every text.

    Returns ``doc_id`` and ``spans`` for every row: an array of ``start`` and
    ``end`` (in code points, end exclusive), ``rank`` (place in ``KINDS``),
    ``kind``, ``value`` and ``score``, in this order. Null and empty texts have
    none. Ids may be null or repeated; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("print", F.xxhash64("text"))
    proposed = rows.select("doc_id", "print", F.expr(f"flatten(array({', '.join(_proposed(k, i) for i, k in enumerate(KINDS))}))").alias("found"))
    # Matches of one text stand in order; the lengths up to each give its place.
    matches = proposed.where("size(found) > 0").dropDuplicates(["doc_id", "print"]).select("doc_id", "print", F.posexplode("found").alias("i", "f")).select("doc_id", "print", "i", "f.*")
    order = "over (partition by doc_id, print, rank order by i)"
    placed = matches.select(
        "*", F.expr(f"int(sum(skip + length(value)) {order})").alias("end"), F.expr(f"sum(int(skip > {CONTEXT_CHARS})) {order}").alias("list"),
        F.expr(f"closes or coalesce(lead(opens) {order}, false)").alias("told")).where("value is not null")
    placed = placed.withColumn("start", F.expr("int(end - length(value))")).withColumn("context", F.expr("max(told) over (partition by doc_id, print, rank, list)"))
    scored = placed.where(F.expr(_by_kind("valid"))).withColumn("kind", F.expr(_by_kind("name"))).withColumn(
        "score", F.expr(f"double(least({_by_kind('score')} + if(context, {CONTEXT_SCORE}, 0), 1))"))
    kept = scored.where(F.col("kind").isin(*BASE_KINDS) | (F.col("score") >= LEAST_SCORE))
    spans = kept.groupBy(F.col("doc_id").alias("of"), F.col("print").alias("of_print")).agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "value", "score"))).alias("spans"))
    joined = rows.drop("text").join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")), "left")
    return joined.select("doc_id", F.expr("coalesce(spans, filter(array(named_struct('start', 0, 'rank', 0, 'end', 0, 'kind', '', 'value', '', 'score', 0D)), s -> false))").alias("spans"))
