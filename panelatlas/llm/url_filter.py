"""Judge URLs by lists of allowed and blocked places.

A place is a host and the beginning of a path, written ``example.org/news/``. It
covers the host and all its subdomains. Every URL has a few keys that a list may
hold; a cascade of Bloom filters tells which of them are listed. The first filter
holds the listed keys, the second those keys of the corpus that the first takes
for listed, the third the listed ones among what the second takes in, and so on
until none is taken wrongly. As the filters were made for all keys that the
corpus has, the answer is exact there, and judging joins nothing.

The first filter takes about as many wrong keys as the list has entries, however
many URLs there are, so all filters and key sets stay as small as the lists.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rows(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(sorted(keys))), "array<string>")).alias("key"))


class _Filter:
    """One Bloom filter: its bits in words of 64, tested by a SQL condition."""

    def __init__(self, spark: SparkSession, keys: Iterable[str], level: int, probes: int):
        keys = list(keys)
        self.level, self.probes = level, probes
        self.bits = 64 * math.ceil((1 + len(keys) * probes / math.log(2)) / 64)
        places = _rows(spark, keys).selectExpr(f"explode(transform(sequence(1, {probes}), i -> {self._place('key')})) AS at")
        words = [0] * (self.bits // 64)
        for r in places.groupBy(F.expr("int(at div 64)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(at % 64)))").alias("bits")).collect():
            words[r.word] = r.bits
        self.words = json.dumps(words)

    def _place(self, key: str) -> str:
        return f"pmod(xxhash64({key}, {self.level}, i), {self.bits}L)"

    def holds(self, key: str) -> str:
        at = self._place(key)
        return (f"forall(sequence(1, {self.probes}), i -> "
                f"getbit(from_json('{self.words}', 'array<bigint>')[int({at} div 64)], int({at} % 64)) = 1)")


def build_cascade(listed: Sequence[str], universe: DataFrame) -> list[_Filter]:
    """Filters that together tell exactly which keys of ``universe`` (column
    ``key``, repeats and nulls allowed) are in ``listed``."""
    spark, listed = universe.sparkSession, set(listed)
    if not listed:
        return []
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    filters = [_Filter(spark, listed, 1, max(1, math.ceil(math.log2((size + 1) / len(listed)))))]
    taken = universe.where(filters[0].holds("key")).distinct().join(_rows(spark, listed), "key", "left_anti")
    inside, outside = {r.key for r in taken.collect()}, listed
    while inside:
        filters.append(_Filter(spark, inside, len(filters) + 1, 1))
        wrong = {r.key for r in _rows(spark, outside).where(filters[-1].holds("key")).collect()}
        inside, outside = wrong, inside
    return filters


def is_listed(filters: Sequence[_Filter], key: str) -> str:
    """SQL condition: ``key``, an expression, is in the list of the cascade."""
    condition = "false"
    for f in reversed(filters):
        condition = f"({f.holds(key)} AND NOT {condition})"
    return condition


def _places(rules: Iterable[str]) -> list[str]:
    """Rules with lower-case hosts."""
    places = []
    for rule in rules:
        host, slash, path = rule.partition("/")
        if not host or not slash:
            raise ValueError(f"a rule needs a host and a path: {rule!r}")
        places.append(host.translate(str.maketrans(UPPER, LOWER)) + slash + path)
    return places


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    Returns ``page_id``, ``host`` (A-Z lower-cased), ``path``, ``rule`` and
    ``verdict`` for every row. Of the rules that fit a URL the longest decides;
    one that stands in both lists blocks. A URL that no rule fits has a null rule
    and is allowed, as are null URLs and those without ``://``, whose host and
    path are empty. Rows with equal ids are judged each for itself. Other columns
    are ignored.
    """
    allow, block = _places(allow), _places(block)
    # A key of a URL has as many labels and path characters as some rule has.
    shapes = sorted({(r.partition("/")[0].count(".") + 1, len(r) - r.index("/")) for r in allow + block})
    keys = ", ".join(f"concat(substring_index(host, '.', -{labels}), left(path, {chars}))" for labels, chars in shapes)
    rest = "substring(url, locate('://', url) + 3)"
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    rows = rows.withColumn("rest", F.expr(f"CASE WHEN locate('://', url) > 0 THEN {rest} ELSE '' END"))
    rows = rows.select(
        "page_id", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    if not shapes:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    rows = rows.withColumn("keys", F.expr(f"array_distinct(array({keys}))"))
    universe = rows.select(F.explode("keys").alias("key"))
    allowed, blocked = (is_listed(build_cascade(rules, universe), "k") for rules in (allow, block))
    found = (f"array_max(transform(filter(transform(keys, k -> named_struct('n', length(k), 'rule', k, 'blocked', {blocked}, 'allowed', {allowed})), "
             "x -> x.blocked OR x.allowed), x -> named_struct('n', x.n, 'rule', x.rule, 'blocked', x.blocked)))")
    return rows.withColumn("found", F.expr(found)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.when(F.col("found.blocked"), "block").otherwise("allow").alias("verdict"))
