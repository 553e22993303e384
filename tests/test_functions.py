"""Column functions on literal cells, under ANSI casts and legacy casts alike."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from refinery.functions import text as X


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_number_reads_only_number_text(session):
    values = ["3", "2.25", "-1", "+4", "1.225e+006", "1E3", "NaN", "Infinity", "-Infinity",
              "12d", "1_000", ".5", "5.", "1,5", "", "abc", "inf", "  1", None]
    got = _eval(session, values, X.number)
    assert got[:5] == [3.0, 2.25, -1.0, 4.0, 1225000.0]
    assert got[5] == 1000.0
    assert math.isnan(got[6]) and got[7] == float("inf") and got[8] == float("-inf")
    assert got[9:] == [None] * 10


def test_integer_fits_64_bits(session):
    values = ["0", "-5", "+7", "0012", "9223372036854775807", "9223372036854775808", "1987.0", "", "x", None]
    assert _eval(session, values, X.integer) == [0, -5, 7, 12, 9223372036854775807, None, None, None, None, None]
    assert _eval(session, ["2147483648", "1955"], lambda c: X.integer(c, "int")) == [None, 1955]


def test_strip_removes_ascii_whitespace_only(session):
    values = [" 221 900 ", "\t3\t", "a\nb\x0bc\fd\re", " ", "1 000", None]
    assert _eval(session, values, X.strip_all_whitespace) == ["221900", "3", "abcde", "", "1 000", None]


def test_repairs_and_masks(session):
    assert _eval(session, ["452300,89", "-452300,89", "1,234.50", "452,300,00", "12", "", None],
                 X.repair_decimal_comma) == ["452300.89", "-452300,89", "1,234.50", "452,300,00", "12", "", None]
    assert _eval(session, ["ID-1000123456", "-5", "n/a", "0012", "١٢", None],
                 X.keep_ascii_digits) == ["1000123456", "5", "", "0012", "", None]
    assert _eval(session, ["2fl", "2floors", "1,5", "-1", "none", "1,5,0"],
                 X.scrub_numeric_text) == ["2", "2", "1.5", "1", "", "1.5.0"]
    assert _eval(session, ["20230514T000000", "2023-05-14", "x9", None],
                 X.shape_mask) == ["99999999A999999", "9999-99-99", "A9", None]


def test_compact_timestamp_rejects_unreal_times(session):
    values = ["20230514T101112", "20231341T000000", "20230229T000000", "20240229T000000",
              "20230514T240000", "2023-05-14", "20230514", "20230514t000000", None]
    got = _eval(session, values, X.parse_compact_timestamp)
    assert got[0] == datetime.datetime(2023, 5, 14, 10, 11, 12)
    assert got[1:3] == [None, None]
    assert got[3] == datetime.datetime(2024, 2, 29)
    assert got[4:] == [None] * 5


def test_rounding_to_int(session):
    df = session.createDataFrame([(v,) for v in [2.75, -1.5, 3.0, float("nan"), float("inf"), 3e9, None]], "x double")
    floor = [r[0] for r in df.select(X.floor_to_int(F.col("x"))).collect()]
    trunc = [r[0] for r in df.select(X.truncate_to_int(F.col("x"))).collect()]
    assert floor == [2, -2, 3, None, None, None, None]
    assert trunc == [2, -1, 3, None, None, None, None]


def test_fraction_test(session):
    df = session.createDataFrame([(v,) for v in [1.5, 2.0, -0.5, float("nan"), float("inf"), None]], "x double")
    got = [r[0] for r in df.select(X.has_fraction(F.col("x"))).collect()]
    assert got == [True, False, True, False, False, None]
