"""Profiles and audits on literal rows, and the distinct-count estimate against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from refinery.operators import audit, clean, profile
from refinery.functions import text as X


def test_column_profile_literal(spark):
    # Made-up cells: text bounds compare by code point, lengths count code points.
    df = spark.createDataFrame([("10", None, "é"), ("9", None, ""), ("9", None, "ab"), ("", None, None)],
                               "a string, b string, c string")
    got = {r["column_name"]: r.asDict() for r in profile.column_profile(df).collect()}
    assert got["a"] == {"column_name": "a", "n_null": 0, "n_empty": 1, "n_distinct": 3, "n_unsigned_decimal": 3,
                        "min_text": "", "max_text": "9", "max_length": 2}
    assert got["b"] == {"column_name": "b", "n_null": 4, "n_empty": 0, "n_distinct": 0, "n_unsigned_decimal": 0,
                        "min_text": None, "max_text": None, "max_length": 0}
    assert got["c"]["max_text"] == "é" and got["c"]["max_length"] == 2


def test_estimate_within_five_percent(spark, sf_medium):
    raw = clean.strip_whitespace(spark.read.parquet(f"{sf_medium}/property_sales_raw.parquet"))
    est = {r["column_name"]: r["estimated_distinct"] for r in profile.cardinality_estimate(raw).collect()}
    exact = raw.agg(*[F.count_distinct(X.col(c)).alias(c) for c in raw.columns]).first().asDict()
    for c, n in exact.items():
        if n <= 1:
            assert est[c] == n
        else:
            assert abs(est[c] - n) <= 0.05 * n, (c, est[c], n)


def test_estimate_exact_for_zero_and_one(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x")], "a string, b string")
    assert {r[0]: r[1] for r in profile.cardinality_estimate(df).collect()} == {"a": 0.0, "b": 1.0}


def test_estimate_ignores_row_order(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    a = sorted(profile.cardinality_estimate(raw).collect())
    b = sorted(profile.cardinality_estimate(raw.orderBy(F.rand(3))).collect())
    assert a == b


def test_duplicates_and_counts(spark):
    rows = [("1", None), ("1", None), ("1", None), ("1", "x"), ("2", "x"), ("2", "x")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert sorted(tuple(r) for r in profile.duplicate_rows(df).collect()) == [("1", None, 3), ("2", "x", 2)]
    assert profile.duplicate_groups(df).first()["n_groups"] == 2
    assert profile.empty_counts(df).first().asDict() == {"a": 0, "b": 0}
    assert profile.null_counts(df).first().asDict() == {"a": 0, "b": 3}


def test_top_k_ranks_ties_by_value(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 5), ("d", 1)], "padrao string, n long")
    out = profile.top_k(df, [F.col("n").desc(), F.col("padrao").asc_nulls_last()], 3).collect()
    assert [(r["rank"], r["padrao"]) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_describe_text_and_numbers(spark):
    df = spark.createDataFrame([("10",), ("9",), ("x",), ("",), (None,)], "price string")
    r = profile.describe_text_number(df, "price").first()
    assert (r["n"], r["n_numeric"], r["mean"], r["min_text"], r["max_text"], r["min_value"], r["max_value"]) == (
        4, 2, 9.5, "", "x", 9.0, 10.0)


def test_audit_helpers(spark):
    df = spark.createDataFrame([("1", "-5", "a"), ("2", "3", "b")], "id string, v string, w string")
    out = audit.failing_checks(df, [("neg", X.number("v") < 0), ("b", F.col("w") == "b")], keep=["id"]).collect()
    assert sorted(tuple(r) for r in out) == [("b", "2"), ("neg", "1")]
    cells = audit.failing_cells(df, [("v", ~F.col("v").rlike(X.DIGITS_ONLY), F.col("v"))]).collect()
    assert [tuple(r) for r in cells] == [("v", "-5")]
    m = audit.pattern_matrix(df, ["v"], X.DIGITS_ONLY).collect()
    assert [tuple(r) for r in m] == [(False,)]


def test_repeated_rows_keep_the_place_of_nulls(spark):
    rows = [("x", None), (None, "x"), (None, None), ("", None), ("x", None), (None, None), (None, None), ("X", None)]
    df = spark.createDataFrame(rows, "k1 string, `odd, name` string")
    assert {tuple(r) for r in profile.duplicate_rows(df).collect()} == {("x", None, 2), (None, None, 3)}
    assert profile.duplicate_groups(df).first()[0] == 2
