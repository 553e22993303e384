"""Each validation rule alone: the cells it keeps and those it drops, on sales made up for these tests."""

import os

import pytest

from refinery.jobs import cleaning
from refinery.plans import property_sales as P

# A made-up clean sale.
SALE = dict(id="1234567890", date="20240105T000000", price="452300", bedrooms="3", bathrooms="2.25", sqft_living="1800",
            sqft_lot="5000", floors="1.5", waterfront="0", view="0", condition="3", grade="7", sqft_above="1800",
            sqft_basement="0", yr_built="1987", yr_renovated="0", zipcode="64001", lat="39.1", long="-94.6",
            sqft_living15="1700", sqft_lot15="5100")


@pytest.mark.parametrize("rule, column, kept, dropped", [
    (cleaning.require_numeric_columns, "grade", ["7", "7.5"], ["-7", "7,5", "seven", ""]),
    (cleaning.require_positive_price, "price", ["1", "0.5", "452300.0"], ["0", "-5", "sold", ""]),
    (cleaning.require_date_shape, "date", ["20240105T000000", "99999999T999999"], ["2024-01-05", "20240105T0000001", ""]),
    (cleaning.require_nonnegative_view, "view", ["0", "4"], ["-1", "1.5", "sea", ""]),
    (cleaning.require_signed_decimal, "long", ["-94.6", "94.6"], ["-94,6", "--94.6", "west", ""]),
    (cleaning.require_valid_id, "id", ["12", "9007199254740993"], ["n/a", "9" * 20, ""]),
    (cleaning.require_nonnegative_floors, "floors", ["0", "1.5"], ["-1", "2fl", ""]),
    (cleaning.require_positive_areas, "sqft_lot", ["1", "0.5"], ["0", "-3", "large", ""]),
    (cleaning.require_positive_areas, "sqft_living", ["1", "0.5"], ["0", "-3", "large", ""]),
    (cleaning.require_built_by_sale, "yr_built", ["1", "1987", "2024"], ["0", "2025", "old", ""]),
    (cleaning.require_renovation_order, "yr_renovated", ["0", "1987", "2030"], ["1986", "never", ""]),
])
def test_a_rule_keeps_and_drops(spark, scratch, rule, column, kept, dropped):
    rows = [tuple((SALE | {column: cell})[c] for c in P.RAW_COLUMNS) for cell in [*kept, *dropped, None]]
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in P.RAW_COLUMNS)).write.parquet(
        os.path.join(scratch, "property_sales_raw.parquet"))
    assert sorted(r[column] for r in rule(spark, scratch).collect()) == sorted(kept)
    counts = {r["rule"]: r["n_failed"] for r in cleaning.rule_violation_counts(spark, scratch).collect()}
    assert counts[rule.__name__] == len(dropped) + 1
