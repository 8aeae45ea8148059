"""Column functions: substitution, coordinates, text scrubbing and stripping, p-values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.functions.coords import clean_longitude
from sluice.functions.nondetect import substitute_nondetects
from sluice.functions.stats import slope_p_value
from sluice.functions.text import SCRUB_CHARS, scrub_text, strip_whitespace

SUBSTITUTION = [
    ("ND", None, 0.4, 0.2, 1), ("ND", -1.0, 0.4, 0.2, 1), ("ND", 0.0, 0.4, 0.0, 1),
    ("ND", -1.0, 0.0, -1.0, 1), ("ND", -1.0, None, -1.0, 1), ("DNQ", None, 0.4, 0.4, 0),
    ("DNQ", -1.0, 0.4, 0.4, 0), ("DNQ", 0.5, 0.4, 0.5, 0), ("<", None, 0.4, None, 0),
    ("ND", float("nan"), 0.4, 0.2, 1),
]


@pytest.mark.parametrize("q,result,mdl,value,nd", SUBSTITUTION)
def test_substitution(spark, q, result, mdl, value, nd):
    df = spark.createDataFrame([(q, result, mdl)], "q string, r double, m double")
    got = df.select(substitute_nondetects(F.col("r"), F.col("q"), F.col("m")).alias("s")).first().s
    assert got.nd == nd
    assert (got.value is None and value is None) or got.value == pytest.approx(value)


def test_longitude_repair(spark):
    df = spark.createDataFrame([("119.5",), ("-119.5",), ("0",), ("10000",), ("abc",), (" NaN ",),
                                (" 121.25 ",)], "v string")
    got = [r[0] for r in df.select(clean_longitude(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [-119.5, -119.5, 0.0, 10000.0, None, None, -121.25]


def test_scrub_keeps_length_and_removes_characters(spark):
    # Made-up text with every character the scrub replaces.
    text = "a\tb\rc\nd\fe\x0bf|g\"h é"
    df = spark.createDataFrame([(text, 1), (None, 2)], "s string, n int")
    out = scrub_text(df).collect()
    assert out[0].s == "a b c d e f g h é" and len(out[0].s) == len(text)
    assert out[1].s is None and out[0].n == 1
    assert not any(ch in out[0].s for ch in SCRUB_CHARS)


def test_strip_matches_python(spark):
    samples = ["  Creek ", "\xa0Creek\t", "\nCreek at Road\x1c", "Creek"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_whitespace(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]


def test_p_value_matches_incomplete_beta(spark):
    df = spark.createDataFrame([(0.5, 3), (0.3, 5), (0.2, 12), (0.9, 7), (0.1, 103), (0.5, 2)],
                               "r2 double, n int")
    beta = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     (F.lit(1.0) - F.col("r2")), ((F.col("n") - 2) / 2.0).cast("double"),
                     F.lit(0.5)).cast("double")
    for row in df.select(slope_p_value(F.col("r2"), F.col("n")).alias("p"), beta.alias("b"),
                         "n").collect():
        if row.n < 3:
            assert row.p is None
        else:
            assert row.p == pytest.approx(row.b, rel=1e-10, abs=1e-14)


def test_only_plain_decimal_text_is_a_coordinate(spark):
    from sluice.functions.coords import clean_latitude
    texts = [" 38.5 ", "-1.2e1", "38.5d", "0x1p3", "NaN", "", None, "Infinity"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(clean_latitude(F.col("t"))).collect()]
    assert got == [38.5, -12.0] + [None] * 6


def test_null_tokens_of_the_extract(spark):
    from sluice.sources.tables import null_tokens_to_null
    df = spark.createDataFrame([("<NA>",), ("#NA",), ("n/a",), ("None",)], "t string")
    assert [r[0] for r in null_tokens_to_null(df).collect()] == [None, None, "n/a", "None"]
