"""The general operators on tables other than property sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from refinery.functions import text as X
from refinery.operators import clean, profile, rules
from refinery.operators.rules import Rule
from tests.conftest import duck
from tests.helpers import as_bag


def test_profile_customer_columns(spark, sf_small):
    customer = spark.read.parquet(f"{sf_small}/customer.parquet")
    text = customer.select(*[F.col(c).cast("string").alias(c) for c in customer.columns])
    got = {r["column_name"]: r for r in profile.column_profile(text).collect()}
    con = duck(sf_small)
    for c in customer.columns:
        n_null, n_distinct, max_len = con.execute(
            f'SELECT count_if("{c}" IS NULL), count(DISTINCT "{c}"), coalesce(max(length(CAST("{c}" AS VARCHAR))), 0) '
            "FROM customer").fetchone()
        assert (got[c]["n_null"], got[c]["n_distinct"]) == (n_null, n_distinct)
        if c != "c_acctbal":
            assert got[c]["max_length"] == max_len


def test_digits_and_masks_on_customer_names(spark, sf_small):
    customer = spark.read.parquet(f"{sf_small}/customer.parquet")
    out = clean.keep_digits(customer.select("c_custkey", "c_name"), "c_name")
    expected = duck(sf_small).execute(
        "SELECT c_custkey, regexp_replace(c_name, '[^0-9]', '', 'g') FROM customer").fetchall()
    assert as_bag(out.collect()) == as_bag(expected)
    masks = profile.value_counts(customer, X.shape_mask("c_name"), "padrao")
    assert masks.agg(F.sum("n")).first()[0] == customer.count()


def test_rules_on_balances_and_event_counts(spark, sf_small):
    customer = spark.read.parquet(f"{sf_small}/customer.parquet")
    nonnegative = Rule("nonnegative_balance", F.col("c_acctbal") >= 0)
    kept = rules.enforce(customer, nonnegative).count()
    failed = rules.failure_counts(customer, [nonnegative]).first()["n_failed"]
    assert kept + failed == customer.count()
    assert failed == duck(sf_small).execute("SELECT count(*) FROM customer WHERE NOT coalesce(c_acctbal >= 0, false)").fetchone()[0]
    events = spark.read.parquet(f"{sf_small}/events.parquet")
    got = profile.value_counts(events, "event_type").collect()
    expected = duck(sf_small).execute("SELECT event_type, count(*) FROM events GROUP BY 1").fetchall()
    assert as_bag(got) == as_bag(expected)


def test_duplicates_on_orders(spark, sf_small):
    orders = spark.read.parquet(f"{sf_small}/orders.parquet").select("o_custkey", "o_orderstatus")
    got = profile.duplicate_rows(orders).collect()
    expected = duck(sf_small).execute(
        "SELECT o_custkey, o_orderstatus, count(*) FROM orders GROUP BY ALL HAVING count(*) > 1").fetchall()
    assert as_bag(got) == as_bag(expected)
