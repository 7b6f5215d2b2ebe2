"""Licence notices in texts, in DataFrame operations only.

A logistic regression over the words and word pairs of a paragraph names its
licence family or none. It is trained on wordings of known notices, with words
dropped at random, against paragraphs of the corpus. How sure it is that a
paragraph is a notice at all is calibrated on wordings and paragraphs that a
second classifier has not seen. A named family is confirmed by comparing the
paragraph, and each part of it that is as long as a wording, with that family's
wordings.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelatlas.llm.tables import shared

#: Usual wordings of licence notices by family.
WORDINGS = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "This project is released under the Apache 2.0 license.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "mit": ["Released under the MIT License.", "This software is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "The Software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of "
            "merchantability, fitness for a particular purpose and noninfringement."],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL v3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
                "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
                "You should have received a copy of the GNU General Public License along with this program."],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
            "this software without specific prior written permission.",
            "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties are disclaimed."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "This work is dedicated to the public domain under CC0 1.0."],
    "all-rights-reserved": ["All rights reserved.", "Copyright holders. All rights reserved."],
}
UNKNOWN = "unknown"
#: Sentences on licences that give none.
NOT_NOTICES = ["You need a driving license to rent a car.", "The public was free to use the hall.", "The license expired under the old version of the law.",
               "She reserved all seats on the right.", "General terms apply to this work."]
#: Corpus paragraphs that stand for "no licence" in training, and reworded copies of each notice.
SAMPLE, COPIES = 4000, 60
#: A paragraph is confirmed if so much of all distinct words of it and a wording stand in both, or more than that of a part's.
LEAST_ALIKE = 0.5

#: The classifier's log-odds that a paragraph is a notice of any family.
_ODDS = "ln((1 - p[0] + 1e-9D) / (p[0] + 1e-9D))"
_WORDS = "filter(split(lower({}), '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w <> '')"


class LicenseFamilies(NamedTuple):
    """A classifier of paragraphs, and the logistic curve from its log-odds of a
    notice to the chance of one."""

    classifier: PipelineModel
    slope: float
    offset: float


def _anchors() -> str:
    """A pattern that every lower-case paragraph alike to a wording has: as it holds
    half of some wording's words, it holds one of any greater part of them. The
    longest are taken, grouped by first letter to be matched faster."""
    by_letter: dict[str, set[str]] = {}
    for wording in (w for group in WORDINGS.values() for w in group):
        own = sorted(set(re.findall(r"\w+", wording.lower())), key=lambda w: (-len(w), w))
        for w in own[: len(own) // 2 + 1]:
            by_letter.setdefault(w[0], set()).add(w[1:])
    return r"\b(?:" + "|".join(f"{c}(?:{'|'.join(sorted(rest))})" for c, rest in sorted(by_letter.items())) + r")\b"


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "paragraph"))


def _wordings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f, w) for f, group in WORDINGS.items() for w in group], "family string, wording string")


def _sample(paragraphs: DataFrame) -> DataFrame:
    """The ``SAMPLE`` paragraphs of least hash. Only hashes below a bound that a
    few times as many should pass are sorted, unless too few pass it."""
    place = F.xxhash64("paragraph")
    least = lambda rows: rows.orderBy(place, "paragraph").limit(SAMPLE)
    share = 4 * SAMPLE / max(paragraphs.count(), 1)
    if share < 1:
        some = shared(least(paragraphs.where(place < int(-(2**63) + share * 2**64))), "paragraphs")
        if some.count() == SAMPLE:
            return some
    return least(paragraphs)


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {_WORDS.format('paragraph')} AS words FROM __THIS__"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        CountVectorizer(inputCol="words", outputCol="word_counts", binary=True, vocabSize=1 << 14, minDF=3),
        CountVectorizer(inputCol="pairs", outputCol="pair_counts", binary=True, vocabSize=1 << 14, minDF=3),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=30),
    ])


def _calibrate(examples: DataFrame) -> tuple[float, float]:
    """Slope and offset of the chance of a notice, from examples marked ``held``
    after training on the others. Only lines with a notice's word are classified
    later, many of them notices, so both kinds weigh the same here."""
    tried = _classifier().fit(examples.where("not held")).transform(examples.where("held"))
    odds = tried.withColumn("p", vector_to_array("probability")).selectExpr("double(label > 0) AS notice", f"{_ODDS} AS odds")
    sizes = {r.notice: r["count"] for r in odds.groupBy("notice").count().collect()}
    odds = odds.withColumn("weight", F.when(F.col("notice") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]))
    curve = Pipeline(stages=[
        VectorAssembler(inputCols=["odds"], outputCol="at"), LogisticRegression(featuresCol="at", labelCol="notice", weightCol="weight", regParam=1e-3)])
    fitted = curve.fit(odds).stages[-1]
    return float(fitted.coefficients[0]), float(fitted.intercept)


def train_families(docs: DataFrame, text_col: str = "text") -> LicenseFamilies:
    """Learn to tell licence families and other paragraphs apart."""
    spark = docs.sparkSession
    # The last wording of each family and a part of the others are held back for calibration.
    notices = [(f, w, w == group[-1]) for f, group in WORDINGS.items() for w in group] + [(UNKNOWN, t, i % 2 == 1) for i, t in enumerate(NOT_NOTICES)]
    notices = spark.createDataFrame(notices, "family string, paragraph string, held boolean")
    reworded = notices.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES)))).select("family", F.expr(
        f"array_join(filter({_WORDS.format('paragraph')}, (w, i) -> copy = 0 or pmod(xxhash64(w, i, copy), 8) > 0), ' ')").alias("paragraph"), "held")
    others = _sample(_paragraphs(docs, text_col, text_col).where("paragraph <> ''").select("paragraph"))
    others = others.where(~F.lower("paragraph").rlike(_anchors())).select(F.lit(UNKNOWN).alias("family"), "paragraph", F.expr("crc32(paragraph) % 4 = 0").alias("held"))
    names = "array(" + ", ".join(f"'{f}'" for f in (UNKNOWN, *WORDINGS)) + ")"
    examples = reworded.union(others).withColumn("label", F.expr(f"double(array_position({names}, family) - 1)"))
    examples = shared(examples.coalesce(1), "licence-examples")  # a few thousand short rows
    return LicenseFamilies(_classifier().fit(examples), *_calibrate(examples))


def find_licenses(docs: DataFrame, families: LicenseFamilies, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices among the paragraphs (lines) of all texts.

    A paragraph is unknown if its calibrated chance of being a notice is below one
    half. Returns ``doc_id``, ``line_no`` (from 0), ``family``, ``probability`` (of
    being a notice of that family), ``similarity`` of it or its best part to the
    nearest wording of the family, and ``paragraph``. Null
    and empty texts have no notices; rows without an id or with one id are
    reported as they come. Other columns are ignored.
    """
    # Only paragraphs that could be confirmed are classified; this loses none.
    lines = _paragraphs(docs, id_col, text_col).where(F.lower("paragraph").rlike(_anchors()))
    scored = families.classifier.transform(lines).withColumn("p", vector_to_array("probability"))
    scored = scored.withColumn("notice", F.expr(f"1 / (1 + exp(-({families.slope!r}D * {_ODDS} + {families.offset!r}D)))")).where("notice >= 0.5")
    scored = scored.withColumn("best", F.expr("array_max(slice(p, 2, size(p) - 1))"))
    named = scored.select(
        "doc_id", "line_no", "paragraph", "words", F.element_at(F.array(*map(F.lit, WORDINGS)), F.expr("int(array_position(slice(p, 2, size(p) - 1), best))")).alias("family"),
        F.expr("notice * best / greatest(1 - p[0], best)").alias("probability"))
    known = _wordings(docs.sparkSession).groupBy("family").agg(F.collect_list(F.expr(_WORDS.format("wording"))).alias("wordings"))
    alike = "size(array_intersect({0}, w)) / size(array_union({0}, w))"
    whole = f"array_max(transform(wordings, w -> {alike.format('words')}))"
    part = f"""array_max(transform(wordings, w -> array_max(transform(sequence(0, greatest(size(words) - size(w), 0)),
        i -> {alike.format('slice(words, i + 1, size(w))')}))))"""
    compared = named.join(F.broadcast(known), "family").withColumn("whole", F.expr(whole)).withColumn("part", F.expr(part))
    return compared.where(f"whole >= {LEAST_ALIKE} or part > {LEAST_ALIKE}").withColumn("similarity", F.greatest("whole", "part")).select(
        "doc_id", "line_no", "family", "probability", "similarity", "paragraph")
