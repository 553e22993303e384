"""Profiling and audit jobs over the whitespace-stripped raw records, before any row is dropped.

Profiles aggregate in one pass with partial aggregation inside each task;
audits are narrow filters. None of them collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import jobs
from refinery.functions import text as X
from refinery.operators import audit, clean, dependencies, profile
from refinery.plans import property_sales as P

# Price format classes, first match wins: point decimal, then comma decimal.
PRICE_FORMATS = [("ponto", X.UNSIGNED_DECIMAL), ("virgula", X.COMMA_DECIMAL)]
INVALID_FORMAT = "invalido"


def profile_empty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty-string cells per column."""
    return profile.empty_counts(jobs.stripped_raw(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per column."""
    return profile.null_counts(jobs.stripped_raw(spark, data_dir))


def profile_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct full rows that occur more than once."""
    return profile.duplicate_groups(jobs.stripped_raw(spark, data_dir))


def audit_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full row that occurs more than once, with its number of copies."""
    return profile.duplicate_rows(jobs.stripped_raw(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and text and numeric bounds of price."""
    return profile.describe_text_number(jobs.stripped_raw(spark, data_dir), "price")


def _price_format(df: DataFrame):
    return profile.format_label(X.col("price"), PRICE_FORMATS, INVALID_FORMAT)


def profile_format_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices per format class: ponto, virgula or invalido."""
    df = jobs.stripped_raw(spark, data_dir)
    return profile.value_counts(df, _price_format(df), "padrao")


def audit_invalid_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices that are neither point nor comma decimals."""
    df = jobs.stripped_raw(spark, data_dir)
    return df.where(_price_format(df) == F.lit(INVALID_FORMAT)).select("price")


def profile_shape_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sale-date mask (digits to 9, letters to A)."""
    return profile.value_counts(jobs.stripped_raw(spark, data_dir), X.shape_mask("date"), "padrao")


def top_patterns(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent sale-date masks, ties broken by mask."""
    masks = profile_shape_masks(spark, data_dir)
    out = profile.top_k(masks, [F.col("n").desc(), F.col("padrao").asc_nulls_last()], k)
    return out.select(F.col("rank").cast("int"), "padrao", "n")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first rows under an ordering by every column, NULL first."""
    df = jobs.stripped_raw(spark, data_dir)
    out = profile.top_k(df, [X.col(c).asc_nulls_first() for c in df.columns], n)
    return out.withColumn("rank", F.col("rank").cast("int"))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of waterfront as text, waterfront as a flag, and view."""
    df = jobs.stripped_raw(spark, data_dir)
    flag = F.coalesce(X.integer("waterfront") > F.lit(0), F.lit(False))
    return profile.multi_value_counts(df, {
        "waterfront": X.col("waterfront"),
        "waterfront_flag": F.when(flag, F.lit("true")).otherwise(F.lit("false")),
        "view": X.col("view"),
    })


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct storey-count cells."""
    return profile.distinct_values(jobs.stripped_raw(spark, data_dir), "floors")


def profile_count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose storey count has a fractional part."""
    return profile.count_where(jobs.stripped_raw(spark, data_dir), X.has_fraction(X.number("floors")))


def profile_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: NULL, empty, distinct and numeric-looking counts, text bounds and longest cell."""
    return profile.column_profile(jobs.stripped_raw(spark, data_dir))


def profile_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: an estimate of the distinct non-NULL cells, within 5%."""
    return profile.cardinality_estimate(jobs.stripped_raw(spark, data_dir))


def audit_numeric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For rows with a failing gate cell: which gate cells pass a point-or-comma decimal test."""
    df = jobs.stripped_raw(spark, data_dir)
    gated = [c for c in df.columns if c not in P.UNGATED_COLUMNS]
    return audit.pattern_matrix(df, gated, X.UNSIGNED_DECIMAL_POINT_OR_COMMA)


def audit_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitudes that are not signed decimals and ids that are not digits only."""
    df = jobs.stripped_raw(spark, data_dir)
    return audit.failing_cells(df, [
        ("long", ~X.col("long").rlike(X.SIGNED_DECIMAL_POINT_OR_COMMA), X.col("long")),
        ("id", ~X.col("id").rlike(X.DIGITS_ONLY), X.col("id")),
    ])


def audit_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes with fractional storeys, and whether the half-storey rule would leave one without a basement."""
    df = jobs.stripped_raw(spark, data_dir)
    floors, basement = X.number("floors"), X.number("sqft_basement")
    adjusted = clean.half_storeys(floors, basement)
    still = F.coalesce(X.has_fraction(adjusted) & (basement <= F.lit(0.0)), F.lit(False))
    return df.where(X.has_fraction(floors)).select(
        X.col("id"), floors.alias("floors"), basement.alias("sqft_basement"), still.alias("still_fractional"))


def audit_nonpositive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose price, or whose living or lot area, is a number at most 0."""
    df = jobs.stripped_raw(spark, data_dir)
    zero = F.lit(0.0)
    return audit.failing_checks(df, [
        ("price", X.number("price") <= zero),
        ("area", (X.number("sqft_living") <= zero) | (X.number("sqft_lot") <= zero)),
    ], keep=["id", "price", "sqft_living", "sqft_lot"])


def audit_year_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes built after their sale year, and homes renovated before they were built."""
    df = jobs.stripped_raw(spark, data_dir)
    built, renovated = X.integer("yr_built"), X.integer("yr_renovated")
    return audit.failing_checks(df, [
        ("built_after_sale", built > F.year(X.parse_compact_timestamp("date"))),
        ("renovated_before_built", (renovated > F.lit(0)) & (renovated < built)),
    ], keep=["id", "date", "yr_built", "yr_renovated"])


def column_dependencies(spark: SparkSession, data_dir: str, max_columns: int = 2) -> DataFrame:
    """Columns of stored silver that follow from at most ``max_columns`` others: keys, redundant columns and kept rules."""
    return dependencies.column_dependencies(jobs.snapshot(spark, data_dir), max_columns)


# -- DuckDB statements of the results, over the input tables ------------------------------------------

_S = f"({jobs.STRIPPED_RAW_SQL}) s"
_RAW = P.RAW_COLUMNS
_COLS = ", ".join(f'"{c}"' for c in _RAW)
_UNSIGNED = "'^[0-9]+([.][0-9]+)?$'"
_COMMA = "'^[0-9]+(,[0-9]+)?$'"
_PRICE_LABEL = (f"CASE WHEN coalesce(regexp_matches(price, {_UNSIGNED}), false) THEN 'ponto' "
                f"WHEN coalesce(regexp_matches(price, {_COMMA}), false) THEN 'virgula' ELSE 'invalido' END")
_MASK = "regexp_replace(regexp_replace(date, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g')"

PROFILE_EMPTY_COUNTS_SQL = "SELECT " + ", ".join(f"count_if(\"{c}\" = '') AS \"{c}\"" for c in _RAW) + f" FROM {_S}"
PROFILE_NULL_COUNTS_SQL = "SELECT " + ", ".join(f'count_if("{c}" IS NULL) AS "{c}"' for c in _RAW) + f" FROM {_S}"
AUDIT_DUPLICATE_ROWS_SQL = f"SELECT {_COLS}, count(*) AS n FROM {_S} GROUP BY {_COLS} HAVING count(*) > 1"
PROFILE_DUPLICATE_GROUPS_SQL = f"SELECT count(*) AS n_groups FROM ({AUDIT_DUPLICATE_ROWS_SQL}) d"
PROFILE_DESCRIBE_SQL = f"""SELECT count(price) AS n, count({jobs.sql_number('price')}) AS n_numeric,
  avg({jobs.sql_number('price')}) AS mean, stddev_samp({jobs.sql_number('price')}) AS stddev,
  min(price) AS min_text, max(price) AS max_text,
  min({jobs.sql_number('price')}) AS min_value, max({jobs.sql_number('price')}) AS max_value FROM {_S}"""
PROFILE_FORMAT_CLASSES_SQL = f"SELECT {_PRICE_LABEL} AS padrao, count(*) AS n FROM {_S} GROUP BY 1"
AUDIT_INVALID_FORMAT_SQL = f"SELECT price FROM {_S} WHERE {_PRICE_LABEL} = 'invalido'"
PROFILE_SHAPE_MASKS_SQL = f"SELECT {_MASK} AS padrao, count(*) AS n FROM {_S} GROUP BY 1"
TOP_PATTERNS_SQL = f"""SELECT CAST(rank AS INTEGER) AS rank, padrao, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, padrao ASC NULLS LAST) AS rank, padrao, n
  FROM ({PROFILE_SHAPE_MASKS_SQL}) m) r WHERE rank <= 20"""
PREVIEW_ROWS_SQL = f"""SELECT CAST(rank AS INTEGER) AS rank, {_COLS} FROM (
  SELECT row_number() OVER (ORDER BY {", ".join(f'"{c}" ASC NULLS FIRST' for c in _RAW)}) AS rank, {_COLS}
  FROM {_S}) r WHERE rank <= 10"""
PROFILE_VALUE_COUNTS_SQL = f"""
SELECT 'waterfront' AS column_name, waterfront AS value, count(*) AS n FROM {_S} GROUP BY 2
UNION ALL
SELECT 'waterfront_flag', CASE WHEN coalesce({jobs.sql_integer('waterfront')} > 0, false) THEN 'true' ELSE 'false' END,
       count(*) FROM {_S} GROUP BY 2
UNION ALL
SELECT 'view', view, count(*) FROM {_S} GROUP BY 2"""
PROFILE_DISTINCT_VALUES_SQL = f"SELECT DISTINCT floors FROM {_S}"
PROFILE_COUNT_WHERE_SQL = f"SELECT count_if({jobs.sql_has_fraction(jobs.sql_number('floors'))}) AS n FROM {_S}"
PROFILE_ALL_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count_if("{c}" IS NULL) AS n_null, count_if("{c}" = '') AS n_empty,
  count(DISTINCT "{c}") AS n_distinct, count_if(regexp_matches("{c}", {_UNSIGNED})) AS n_unsigned_decimal,
  min("{c}") AS min_text, max("{c}") AS max_text, CAST(coalesce(max(length("{c}")), 0) AS INTEGER) AS max_length
  FROM {_S}""" for c in _RAW)

_GATED = [c for c in _RAW if c not in P.UNGATED_COLUMNS]
_POINT_OR_COMMA = "'^[0-9]+([.,][0-9]+)?$'"
AUDIT_NUMERIC_MATRIX_SQL = ("SELECT " + ", ".join(f'regexp_matches("{c}", {_POINT_OR_COMMA}) AS "{c}"' for c in _GATED)
                            + f" FROM {_S} WHERE "
                            + " OR ".join(f'("{c}" IS NOT NULL AND NOT regexp_matches("{c}", {_POINT_OR_COMMA}))'
                                          for c in _GATED))
AUDIT_PATTERN_SQL = f"""
SELECT 'long' AS column_name, long AS value FROM {_S}
  WHERE long IS NOT NULL AND NOT regexp_matches(long, '^-?[0-9]+([.,][0-9]+)?$')
UNION ALL
SELECT 'id', id FROM {_S} WHERE id IS NOT NULL AND NOT regexp_matches(id, '^[0-9]+$')"""
_FLOORS = jobs.sql_number("floors")
_BASEMENT = jobs.sql_number("sqft_basement")
_ADJUSTED = f"(CASE WHEN {jobs.sql_has_fraction(_FLOORS)} AND {_BASEMENT} <= 0 THEN floor({_FLOORS}) ELSE {_FLOORS} END)"
AUDIT_FRACTIONAL_SQL = f"""SELECT id, {_FLOORS} AS floors, {_BASEMENT} AS sqft_basement,
  coalesce({jobs.sql_has_fraction(_ADJUSTED)} AND {_BASEMENT} <= 0, false) AS still_fractional
  FROM {_S} WHERE coalesce({jobs.sql_has_fraction(_FLOORS)}, false)"""
AUDIT_NONPOSITIVE_SQL = f"""
SELECT 'price' AS rule, id, price, sqft_living, sqft_lot FROM {_S} WHERE {jobs.sql_number('price')} <= 0
UNION ALL
SELECT 'area', id, price, sqft_living, sqft_lot FROM {_S}
  WHERE coalesce({jobs.sql_number('sqft_living')} <= 0 OR {jobs.sql_number('sqft_lot')} <= 0, false)"""
_BUILT = jobs.sql_integer("yr_built")
_RENOVATED = jobs.sql_integer("yr_renovated")
AUDIT_YEAR_ORDER_SQL = f"""
SELECT 'built_after_sale' AS rule, id, date, yr_built, yr_renovated FROM {_S}
  WHERE {_BUILT} > year({jobs.sql_parse_date('date')})
UNION ALL
SELECT 'renovated_before_built', id, date, yr_built, yr_renovated FROM {_S}
  WHERE {_RENOVATED} > 0 AND {_RENOVATED} < {_BUILT}"""
