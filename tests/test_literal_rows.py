"""Profiles, audits and repairs over a few rows whose results are written out, on sales made up for these tests."""

from __future__ import annotations

import datetime
import os

import pytest

from refinery.jobs import cleaning, profiling
from refinery.plans import property_sales as P
from tests.test_rules import SALE


def _write(spark, folder, changes):
    """One sale per entry of ``changes``, stored as the raw table."""
    rows = [tuple((SALE | change)[c] for c in P.RAW_COLUMNS) for change in changes]
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in P.RAW_COLUMNS)).write.parquet(
        os.path.join(folder, "property_sales_raw.parquet"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


PRICES = ["10", "10.5", "10,5", " 7 ", "-3", "1e5", "", None, "1.234,5", "1e5"]


@pytest.mark.parametrize("job, column, cells, expected", [
    (profiling.audit_invalid_format, "price", PRICES, [("-3",), ("1e5",), ("1e5",), ("",), (None,), ("1.234,5",)]),
    (profiling.profile_format_classes, "price", PRICES, [("ponto", 3), ("virgula", 1), ("invalido", 6)]),
    (profiling.audit_pattern, "long", ["-94.6", "94,6", "7", "+7", "west", "", None, "-9 4"],
     [("long", "+7"), ("long", "west"), ("long", "")]),
    (profiling.audit_pattern, "id", ["12", "1-2", "", None, "1 2", "x", "x"], [("id", "1-2"), ("id", ""), ("id", "x"), ("id", "x")]),
    (profiling.profile_distinct_values, "floors", ["1.5", "1,5", "2", "2.0", None, "2", None, " 2"],
     [("1.5",), ("1,5",), ("2",), ("2.0",), (None,)]),
    (profiling.profile_count_where, "floors", ["1.5", "2.50", "2", "2.0", "1,5", None, "NaN", "Infinity", "15e-1", "1.5"], [(4,)]),
    (profiling.profile_value_counts, "waterfront", ["0", "1", "+2", "-1", "yes", None, None, "1"],
     [("waterfront", "0", 1), ("waterfront", "1", 2), ("waterfront", "+2", 1), ("waterfront", "-1", 1), ("waterfront", "yes", 1),
      ("waterfront", None, 2), ("waterfront_flag", "true", 3), ("waterfront_flag", "false", 5), ("view", "0", 8)]),
])
def test_job_over_cells_of_one_column(spark, scratch, job, column, cells, expected):
    _write(spark, scratch, [{column: cell} for cell in cells])
    assert _bag(job(spark, scratch)) == sorted(expected, key=repr)


def test_fractional_storeys_list_the_basement(spark, scratch):
    _write(spark, scratch, [{"id": "1", "floors": "1.5", "sqft_basement": "0"}, {"id": "2", "floors": "2.5", "sqft_basement": "300"},
                            {"id": "3", "floors": "2.5", "sqft_basement": "none"}, {"id": "4", "floors": "2"}, {"id": "5", "floors": "2,5"}])
    assert _bag(profiling.audit_fractional(spark, scratch)) == [("1", 1.5, 0.0, False), ("2", 2.5, 300.0, False), ("3", 2.5, None, False)]


def test_nonpositive_figures_are_listed_once_per_check(spark, scratch):
    _write(spark, scratch, [{"price": "0"}, {"price": "-5", "sqft_living": "0", "sqft_lot": "-1"}, {"price": "NaN"}, {"price": "free"},
                            {"price": None}, {"price": "1", "sqft_lot": "0.0"}])
    assert _bag(profiling.audit_nonpositive(spark, scratch)) == [
        ("area", SALE["id"], "-5", "0", "-1"), ("area", SALE["id"], "1", "1800", "0.0"),
        ("price", SALE["id"], "-5", "0", "-1"), ("price", SALE["id"], "0", "1800", "5000")]


def test_years_out_of_order_are_listed_once_per_check(spark, scratch):
    _write(spark, scratch, [{"yr_built": "2025"}, {"yr_built": "2024"}, {"yr_renovated": "1986"}, {"yr_renovated": "-1"},
                            {"yr_built": "2025", "date": "20240230T000000"}, {"yr_built": "2030", "yr_renovated": "2029"}, {"yr_built": "new"}])
    sale = (SALE["id"], SALE["date"])
    assert _bag(profiling.audit_year_order(spark, scratch)) == [
        ("built_after_sale", *sale, "2025", "0"), ("built_after_sale", *sale, "2030", "2029"),
        ("renovated_before_built", *sale, "1987", "1986"), ("renovated_before_built", *sale, "2030", "2029")]


def test_rows_with_a_null_go_and_empty_cells_stay(spark, scratch):
    _write(spark, scratch, [{}, {}, {"view": ""}, {"price": " \t"}, *[{c: None} for c in P.RAW_COLUMNS]])
    kept = [tuple((SALE | change)[c] for c in P.RAW_COLUMNS) for change in [{}, {}, {"view": ""}, {"price": " \t"}]]
    assert _bag(cleaning.drop_null_rows(spark, scratch)) == sorted(kept, key=repr)


def test_sale_dates_become_timestamps(spark, scratch):
    cells = ["20230514T235959", " 20240229T000000", "2023-05-14", "20230514", "20231341T000000", "20230229T000000", "20230514T240000", "", None]
    _write(spark, scratch, [{"id": str(i), "date": cell} for i, cell in enumerate(cells)])
    got = {r["id"]: r["date"] for r in cleaning.parse_timestamp(spark, scratch).collect()}
    assert got == dict.fromkeys(map(str, range(len(cells)))) | {
        "0": datetime.datetime(2023, 5, 14, 23, 59, 59), "1": datetime.datetime(2024, 2, 29)}
