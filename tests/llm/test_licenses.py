"""Licence families of notices that are worded in other ways than those learned."""

from pyspark.sql import functions as F

from panelatlas.llm import licenses
from panelatlas.llm.licenses import find_licenses, train_families


def test_notices_are_named_and_other_text_is_not(spark):
    filler = [(1000 + i, f"word{i} and the other{i} of that{i % 7}\nto be or not {i}", "x") for i in range(300)]
    notices = {
        1: ("Code licensed under the Apache License, Version 2.0.", "apache-2.0"), 2: ("released under the MIT license", "mit"),
        3: ("This work is licensed under the GNU General Public License, version 3", "gpl-3.0"), 4: ("Content licensed under CC BY-NC 4.0", "cc-by-nc"),
        5: ("© 2020 All rights reserved", "all-rights-reserved"), 6: ("The general reserved two rooms under another name", None), 7: ("", None), 8: (None, None),
    }
    df = spark.createDataFrame([(i, t and f"Some text.\n{t}\nMore text.", "x") for i, (t, _) in notices.items()] + filler, "doc_id long, text string, family string")
    model = train_families(df)
    got = {r.doc_id: (r.line_no, r.family) for r in find_licenses(df, model).collect()}
    assert got == {i: (1, f) for i, (_, f) in notices.items() if f}
    assert find_licenses(df.limit(0), model).count() == 0
    assert find_licenses(df.limit(0), train_families(df.limit(0))).count() == 0


def test_notices_are_found_in_longer_lines(spark):
    filler = [(1000 + i, f"word{i} and the other{i} of that{i % 7}\nto be or not {i}") for i in range(300)]
    lines = {
        1: ("Copyright 2020 Jane Doe and contributors. Released under the MIT License. See the LICENSE file for details.", "mit"),
        2: ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions:", "mit"),
        3: ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
            "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
            "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
            "or implied.", "apache-2.0"),
        4: ("They spoke for an hour about all human rights and the rooms that were free that day.", None),
    }
    df = spark.createDataFrame([(i, t) for i, (t, _) in lines.items()] + filler, "doc_id long, text string")
    got = {r.doc_id: r.family for r in find_licenses(df, train_families(df)).collect()}
    assert got == {i: f for i, (_, f) in lines.items() if f}


def test_later_paragraphs_of_licences_are_found(spark):
    filler = [(1000 + i, f"word{i} and the other{i} of that{i % 7}\nto be or not {i}") for i in range(300)]
    lines = {
        1: ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE.", "mit"),
        2: ("2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution.", "bsd"),
        3: ("You should have received a copy of the GNU General Public License along with this program. If not, see the web page.", "gpl-3.0"),
        4: ("The warranty covers this kettle for a year, provided that it was used for its purpose.", None),
    }
    df = spark.createDataFrame([(i, t) for i, (t, _) in lines.items()] + filler, "doc_id long, text string")
    got = {r.doc_id: r.family for r in find_licenses(df, train_families(df)).collect()}
    assert got == {i: f for i, (_, f) in lines.items() if f}


def test_sample_is_that_of_all_paragraphs(spark, monkeypatch):
    monkeypatch.setattr(licenses, "SAMPLE", 20)
    rows = spark.range(1000).selectExpr("concat('p', id) AS paragraph").repartition(4)
    every = {r.paragraph for r in rows.orderBy(F.xxhash64("paragraph")).limit(20).collect()}
    assert {r.paragraph for r in licenses._sample(rows).collect()} == every
    copies = rows.limit(0).union(spark.range(1000).selectExpr("concat('p', id % 3)"))  # too few may pass the bound
    assert licenses._sample(copies).count() == 20


def test_chance_of_a_notice_is_calibrated(spark):
    filler = [(1000 + i, f"word{i} and the other{i} of that{i % 7}") for i in range(300)]
    lines = ["This file is licensed under the BSD 3-Clause License", "Licensed under the old rules, the public license of the hall expired."]
    df = spark.createDataFrame([*enumerate(lines), *filler], "doc_id long, text string")
    families = train_families(df)
    assert families.slope > 0
    found = find_licenses(df, families).collect()
    assert [(r.doc_id, r.family) for r in found] == [(0, "bsd")]
    assert 0.5 <= found[0].probability <= 1
    # With a curve that never rises to one half, every paragraph is unknown.
    assert find_licenses(df, families._replace(slope=0.0, offset=-1.0)).count() == 0
