"""The silver build on literal rows: every defect class, the laws between outputs, and the plan."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from refinery.plans import property_sales as P
from refinery.operators import clean

AS_OF = "2026-06-24"

# A clean record; each case below changes one cell. The values are made up for the test.
BASE = {
    "id": "1000000001", "date": "20230514T000000", "price": "452300", "bedrooms": "3", "bathrooms": "2.25",
    "sqft_living": "1800", "sqft_lot": "5000", "floors": "1.5", "waterfront": "0", "view": "0",
    "condition": "3", "grade": "7", "sqft_above": "1400", "sqft_basement": "400", "yr_built": "1990",
    "yr_renovated": "0", "zipcode": "64001", "lat": "39.1727", "long": "-94.638", "sqft_living15": "1700",
    "sqft_lot15": "5200",
}


def _row(**changes):
    r = dict(BASE)
    r.update(changes)
    return tuple(r[c] for c in P.RAW_COLUMNS)


def _frame(spark, rows):
    return spark.createDataFrame(rows, P.RAW_SCHEMA)


CASES = [
    ({}, "kept"),
    ({"id": "ID-1000000001"}, "kept"),
    ({"id": "n/a"}, "require_valid_id"),
    ({"id": "-5"}, "kept"),
    ({"id": "1" * 20}, "require_valid_id"),
    ({"date": "2023-05-14"}, "require_date_shape"),
    ({"date": "20230229T000000"}, "parse_timestamp"),
    ({"date": "20231341T000000"}, "parse_timestamp"),
    ({"price": "452300,89"}, "kept"),
    ({"price": "1,234"}, "kept"),
    ({"price": "1,234.50"}, "require_positive_price"),
    ({"price": "0"}, "require_positive_price"),
    ({"price": "-1"}, "require_positive_price"),
    ({"price": "abc"}, "require_positive_price"),
    ({"price": "1.225e+006"}, "kept"),
    ({"price": " 221 900 "}, "kept"),
    ({"price": "221 900"}, "require_positive_price"),
    ({"price": "NaN"}, "kept"),
    ({"price": "Infinity"}, "kept"),
    ({"bedrooms": None}, "drop_null_rows"),
    ({"bedrooms": " "}, "require_numeric_columns"),
    ({"bedrooms": "three"}, "require_numeric_columns"),
    ({"bathrooms": "2,5"}, "require_numeric_columns"),
    ({"sqft_living": "0"}, "require_positive_areas"),
    ({"sqft_lot": "0"}, "require_positive_areas"),
    ({"sqft_lot": "7200.0"}, "kept"),
    ({"floors": "1,5"}, "require_numeric_columns"),
    ({"floors": "2fl"}, "require_numeric_columns"),
    ({"waterfront": "2"}, "kept"),
    ({"waterfront": "yes"}, "to_flag"),
    ({"waterfront": ""}, "to_flag"),
    ({"view": "-1"}, "require_nonnegative_view"),
    ({"view": "1.5"}, "require_nonnegative_view"),
    ({"yr_built": "2030"}, "require_built_by_sale"),
    ({"yr_built": "0"}, "require_built_by_sale"),
    ({"yr_built": "2023"}, "kept"),
    ({"yr_built": "1955.0"}, "cast_to_schema"),
    ({"yr_renovated": "1800"}, "require_renovation_order"),
    ({"yr_renovated": "2030"}, "kept"),
    ({"yr_renovated": "1990"}, "kept"),
    ({"lat": "-47.5"}, "require_numeric_columns"),
    ({"long": "122,257"}, "kept"),
    ({"long": "-122,257"}, "require_signed_decimal"),
    ({"zipcode": "01234"}, "kept"),
    ({"zipcode": "64001-1234"}, "require_numeric_columns"),
    ({"bedrooms": "99999999999"}, "cast_to_schema"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_each_defect_has_its_outcome(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for changes, expected in CASES:
            got = P.silver_reconcile(_frame(spark, [_row(**changes)])).collect()
            assert [(r["outcome"], r["n"]) for r in got] == [(expected, 1)], changes
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_kept_values(spark):
    rows = [_row(), _row(id="ID-0000000042", price="452300,89", long="122,257", floors="2.5", sqft_basement="0",
                         waterfront="2", zipcode="01234", bathrooms="2.75", sqft_lot="10000")]
    out = P.silver_clean(_frame(spark, rows), AS_OF).orderBy("id").collect()
    first, second = out[1], out[0]
    assert second["id"] == 42 and second["price"] == 452300.89 and second["long"] == 122.257
    assert second["floors"] == 2 and second["waterfront"] is True and second["zipcode"] == "01234"
    assert second["bathrooms"] == 2 and second["classificacao_tamanho_imovel"] == "medio"
    assert first["date"] == datetime.datetime(2023, 5, 14)
    assert first["floors"] == 1 and first["idade_imovel"] == 36 and first["tem_porao"] is True
    assert first["foi_renovado"] is False and first["classificacao_tamanho_imovel"] == "pequeno"


def test_half_floors_kept_with_basement(spark):
    rows = [_row(), _row(id="2", floors="2.5", sqft_basement="0")]
    out = {r["id"]: r["floors"] for r in P.silver_clean(_frame(spark, rows), AS_OF, keep_half_floors=True).collect()}
    assert out == {1000000001: 1.5, 2: 2.0}


def test_schema_and_no_nulls(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    silver = P.silver_clean(raw, AS_OF)
    assert silver.schema.simpleString() == P.SILVER_SCHEMA.simpleString()
    nulls = silver.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in silver.columns]).first()
    assert not any(nulls)


def test_kept_plus_rejected_is_input(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    n_raw = raw.count()
    kept = P.silver_clean(raw, AS_OF).count()
    rejects = P.silver_rejects(raw)
    assert kept + rejects.count() == n_raw
    assert {r["rule"] for r in rejects.select("rule").distinct().collect()} <= set(P.STEP_ORDER)
    counts = {r["outcome"]: r["n"] for r in P.silver_reconcile(raw).collect()}
    assert counts["kept"] == kept and sum(counts.values()) == n_raw
    # Rejected rows keep their cells exactly as given.
    assert rejects.drop("rule").exceptAll(raw).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    a = P.silver_clean(raw, AS_OF)
    b = P.silver_clean(raw.repartition(7), AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_extra_column_is_gated_and_kept(spark):
    df = _frame(spark, [_row(), _row(id="2")]).withColumn("note.text", F.when(F.col("id") == "2", "x").otherwise("7"))
    out = P.silver_clean(df, AS_OF)
    assert out.columns[21] == "note.text"
    assert [r["id"] for r in out.collect()] == [1000000001]


def test_empty_input(spark):
    assert P.silver_clean(_frame(spark, []), AS_OF).count() == 0
    assert P.silver_reconcile(_frame(spark, [])).count() == 0


def test_plan_is_one_stage_without_python(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    plan = P.silver_clean(raw, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_standalone_operators(spark):
    df = _frame(spark, [_row(waterfront="yes"), _row(waterfront=None), _row(waterfront="2")])
    flags = [r["waterfront"] for r in clean.to_flag(clean.strip_whitespace(df), "waterfront").collect()]
    assert sorted(flags) == [False, True]
    floors = clean.floor_half_storeys(_frame(spark, [_row(floors="1.5", sqft_basement="0"),
                                                    _row(floors="1.5", sqft_basement=None),
                                                    _row(floors="abc")]))
    assert [r["floors"] for r in floors.collect()] == [1.0, 1.5, None]


def test_derived_columns_restate_stored_silver(spark, sf_small):
    snap = spark.read.parquet(f"{sf_small}/sales_silver_snapshot.parquet")
    derived = ["idade_imovel", "foi_renovado", "tem_porao", "classificacao_tamanho_imovel"]
    again = P.add_derived(snap.drop(*derived), "2026-06-24").select(snap.columns)
    assert again.exceptAll(snap).count() == 0 and snap.exceptAll(again).count() == 0
    later = P.add_derived(snap, "2030-01-01")
    assert later.where("idade_imovel <> 2030 - yr_built").count() == 0
