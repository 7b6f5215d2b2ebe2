"""Name cleaning, number parsing and the two rounding rules."""

import pytest
from pyspark.sql import functions as F

from panelatlas.functions import clean_name, decimal_text, parse_decimal, round_export, round_trend

NAMES = [
    ("  Kabupaten   Aceh  Barat ", "ACEH BARAT"),
    ("Kab. Bogor", "BOGOR"),
    ("kab bogor", "BOGOR"),
    ("Kota Bogor", "BOGOR"),
    ("Kab.Bogor", "KAB.BOGOR"),
    ("Kotabaru", "KOTABARU"),
    ("Kota Baru", "BARU"),
    ("Kabupaten Kota Baru", "KOTA BARU"),
    ("Lima Puluh Kota", "LIMA PULUH KOTA"),
    ("Kota ", "KOTA"),
    ("\tKota Palu\n", "PALU"),
    ("kota\u001cpalu", "PALU"),
    ("Kota Gamé", "GAMÉ"),
    ("", ""),
    (None, None),
]


def test_clean_name(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAMES], "x string")
    got = [r.k for r in df.select(clean_name("x").alias("k")).collect()]
    assert got == [b for _, b in NAMES]


NUMBERS = [("-", None), ("", None), ("NA", None), ("NaN", None), ("12,5", None), ("1d", None),
           ("0x1p3", None), ("inf", None), (" 7.5 ", 7.5), ("1e2", 100.0), ("70.50", 70.5),
           (".5", 0.5), ("+3", 3.0), ("1.", 1.0), (None, None)]


def test_parse_decimal(spark):
    df = spark.createDataFrame([(a,) for a, _ in NUMBERS], "x string")
    got = [r.v for r in df.select(parse_decimal("x").alias("v")).collect()]
    assert got == [b for _, b in NUMBERS]


@pytest.mark.parametrize("x,trend,export", [(0.015, 0.02, 0.01), (0.125, 0.12, 0.12),
                                            (1.015, 1.01, 1.01), (2.675, 2.68, 2.67)])
def test_two_roundings(spark, x, trend, export):
    row = spark.range(1).select(round_trend(F.lit(x)).alias("t"), round_export(F.lit(x)).alias("e")).first()
    assert (row.t, row.e) == (trend, export)


@pytest.mark.parametrize("x,text", [(70.5, "70.5"), (70.0, "70.0"), (7.25, "7.25"), (1e7, "10000000.0"),
                                    (1.5e-4, "0.00015"), (-2.5e8, "-250000000.0"), (123456789.5, "123456789.5")])
def test_decimal_text(spark, x, text):
    assert spark.range(1).select(decimal_text(F.lit(x)).alias("s")).first().s == text
    assert float(text) == x


def test_white_space_of_all_kinds(spark):
    """Control characters and spaces beyond ASCII, made up for the test, around plain texts."""
    around = ["", " ", "  ", "\n", "\t ", "\u00a0", "\u0085", "\u2003", "\u001c"]
    df = spark.createDataFrame([(f"{a}70.5{b}", f"{a}Kota{c}Palu{b}") for a in around for b in around for c in around[1:]], "n string, k string")
    assert {tuple(r) for r in df.select(parse_decimal("n"), clean_name("k")).collect()} == {(70.5, "PALU")}
