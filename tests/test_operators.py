"""Operator options beyond the property-sales preset."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.operators import clean, rules
from refinery.operators.rules import Rule


def test_to_flag_error_modes(spark):
    df = spark.createDataFrame([("1",), ("0",), (None,), ("yes",)], "w string")
    assert sorted([r[0] for r in clean.to_flag(df, "w").collect()]) == [False, False, True]
    assert [r[0] for r in clean.to_flag(df, "w", on_error="null").collect()] == [True, False, False, None]
    with pytest.raises(Exception, match="not integer text"):
        clean.to_flag(df, "w", on_error="raise").collect()
    with pytest.raises(ValueError):
        clean.to_flag(df, "w", on_error="ignore")


def test_cast_to_schema_general(spark):
    df = spark.createDataFrame([("7", "1.50", "20240102T030405", "x", "1"), ("7.0", "abc", "bad", "y", "0")],
                               "a string, b string, c string, d string, e string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DecimalType(10, 2)),
                           T.StructField("c", T.TimestampType()), T.StructField("e", T.BooleanType())])
    out = clean.cast_to_schema(df, schema).collect()
    assert out[0]["a"] == 7 and str(out[0]["b"]) == "1.50" and out[0]["c"] == datetime.datetime(2024, 1, 2, 3, 4, 5)
    assert out[0]["d"] == "x" and out[0]["e"] is True
    assert (out[1]["a"], out[1]["b"], out[1]["c"], out[1]["e"]) == (None, None, None, False)
    with pytest.raises(TypeError):
        clean.reader_for(T.ArrayType(T.StringType()))


def test_rule_helpers(spark):
    df = spark.createDataFrame([("1", "a"), (None, "b"), ("x", None)], "n string, t string")
    digits = rules.matches_rule("digits", "n", r"^[0-9]+$")
    filled = rules.not_null_rule("filled", ["n", "t"])
    assert rules.enforce(df, [digits, filled]).count() == 1
    assert [r["n"] for r in rules.violations(df, digits).collect()] == ["x"]
    tagged = df.select("n", rules.first_failure([filled, digits]).alias("outcome")).collect()
    assert [r["outcome"] for r in tagged] == ["kept", "filled", "filled"]
    counts = {r["rule"]: r["n_failed"] for r in rules.failure_counts(df, [digits, filled]).collect()}
    assert counts == {"digits": 2, "filled": 2}
    picked = rules.select_where(df, F.col("t") == "b", [F.col("t").alias("only")]).collect()
    assert [r["only"] for r in picked] == ["b"]
    assert Rule("r", F.lit(None).cast("boolean")).passes() is not None
