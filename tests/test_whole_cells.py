"""Patterns match whole cells: a trailing Unicode line separator is not overlooked."""

import pytest
from pyspark.sql import functions as F

from refinery.functions import text as X
from refinery.plans import property_sales as P

# A made-up clean sale.
SALE = dict(id="1234567890", date="20240105T000000", price="452300", bedrooms="3", bathrooms="2.25", sqft_living="1800",
            sqft_lot="5000", floors="1.5", waterfront="0", view="0", condition="3", grade="7", sqft_above="1800",
            sqft_basement="0", yr_built="1987", yr_renovated="0", zipcode="64001", lat="39.1", long="-94.6",
            sqft_living15="1700", sqft_lot15="5100")


def _raw(spark, *changes):
    return spark.createDataFrame([tuple((SALE | c)[k] for k in P.RAW_COLUMNS) for c in changes],
                                 ", ".join(f"`{c}` string" for c in P.RAW_COLUMNS))


@pytest.mark.parametrize("mark", ["\u2028", "\u0085", "\u2029"])
def test_a_trailing_separator_fails_every_pattern(spark, mark):
    cells = {"UNSIGNED_DECIMAL": "12.5", "UNSIGNED_DECIMAL_POINT_OR_COMMA": "12,5", "COMMA_DECIMAL": "12,5", "SIGNED_DECIMAL": "-1.5",
             "SIGNED_DECIMAL_POINT_OR_COMMA": "-1,5", "DIGITS_ONLY": "12", "INTEGER_TEXT": "-12", "NUMBER_TEXT": "1e5",
             "COMPACT_TIMESTAMP_SHAPE": "20240105T000000"}
    row = spark.range(1).select(
        *[F.lit(c).rlike(getattr(X, p)).alias(p) for p, c in cells.items()],
        *[F.lit(c + mark).rlike(getattr(X, p)).alias(p + "_marked") for p, c in cells.items()],
        X.repair_decimal_comma(F.lit("12,5" + mark)).alias("repaired"),
        X.parse_compact_timestamp(F.lit("20240105T000000" + mark)).alias("parsed")).first()
    assert all(row[p] and not row[p + "_marked"] for p in cells)
    assert row["repaired"] == "12,5" + mark and row["parsed"] is None


def test_silver_rejects_cells_with_a_trailing_separator(spark):
    changes = [{}, *({c: SALE[c] + "\u2028"} for c in ("zipcode", "price", "long", "date", "view", "grade"))]
    assert P.silver_clean(_raw(spark, *changes), "2026-06-24").count() == 1


def test_half_storeys_keep_the_same_rows(spark):
    raw = _raw(spark, {}, {"floors": "9999999999"}, {"floors": "1.5", "sqft_basement": "300"})
    whole, half = P.silver_clean(raw, "2026-06-24"), P.silver_clean(raw, "2026-06-24", keep_half_floors=True)
    assert [r["floors"] for r in whole.orderBy("sqft_basement").collect()] == [1, 1]
    assert [r["floors"] for r in half.orderBy("sqft_basement").collect()] == [1.0, 1.5]
