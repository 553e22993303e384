"""Cleaning jobs: each repair, filter and derived column alone, and the whole silver build.

The single-step jobs run one operator over the whitespace-stripped raw
records, so each step can be checked on its own even where, inside the full
build, an earlier step hides it. All of them are narrow projections or
filters: one scan, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import jobs
from refinery.functions import text as X
from refinery.operators import clean, derive, rules
from refinery.operators.rules import Rule
from refinery.plans import layers
from refinery.plans import property_sales as P
from refinery.session import run_dir
from refinery.sources import files


# -- repairs and typing --------------------------------------------------------------------------

def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell without ASCII whitespace, interior whitespace included."""
    return jobs.stripped_raw(spark, data_dir)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with no NULL cell, cells unchanged."""
    return clean.drop_null_rows(jobs.raw(spark, data_dir))


def repair_price_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal commas in price turned into points."""
    return clean.repair_decimal_comma(jobs.stripped_raw(spark, data_dir), "price")


def repair_long_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal commas in unsigned longitudes turned into points."""
    return clean.repair_decimal_comma(jobs.stripped_raw(spark, data_dir), "long")


def keep_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property ids reduced to their ASCII digits."""
    return clean.keep_digits(jobs.stripped_raw(spark, data_dir), "id")


def scrub_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storey counts reduced to digits and points."""
    return clean.scrub_numeric_text(jobs.stripped_raw(spark, data_dir), "floors")


def to_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfront codes as booleans; rows whose code is not integer text are dropped."""
    return clean.to_flag(jobs.stripped_raw(spark, data_dir), "waterfront")


def floor_half_storeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storeys as doubles, half storeys rounded down for homes with no basement."""
    return clean.floor_half_storeys(jobs.stripped_raw(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates parsed into timestamps; invalid text gives NULL."""
    return clean.parse_timestamp(jobs.stripped_raw(spark, data_dir), "date")


def floor_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bathrooms, bedrooms and view rounded down to ints."""
    return clean.floor_to_int(jobs.stripped_raw(spark, data_dir), P.FLOORED_COLUMNS)


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 21 columns cast by name to their silver types; bad cells become NULL."""
    return P.cast_to_silver_types(jobs.stripped_raw(spark, data_dir))


# -- filters -------------------------------------------------------------------------------------

def _integer(c: str):
    return X.integer(X.col(c))


def standalone_rules(columns) -> dict[str, Rule]:
    """Every validation rule as it applies alone to whitespace-stripped raw rows."""
    gated = [c for c in columns if c not in P.UNGATED_COLUMNS]
    year = F.year(X.parse_compact_timestamp("date"))
    built = _integer("yr_built")
    renovated = _integer("yr_renovated")
    return {
        "drop_null_rows": rules.not_null_rule("drop_null_rows", columns),
        "require_numeric_columns": rules.all_match_rule("require_numeric_columns", gated, X.UNSIGNED_DECIMAL),
        "require_positive_price": Rule("require_positive_price", X.number("price") > F.lit(0.0)),
        "require_date_shape": rules.matches_rule("require_date_shape", "date", X.COMPACT_TIMESTAMP_SHAPE),
        "require_nonnegative_view": Rule("require_nonnegative_view", _integer("view") >= F.lit(0)),
        "require_signed_decimal": rules.matches_rule("require_signed_decimal", "long", X.SIGNED_DECIMAL),
        "require_valid_id": Rule("require_valid_id", X.keep_ascii_digits("id").try_cast("bigint").isNotNull()),
        "require_nonnegative_floors": Rule("require_nonnegative_floors", X.number("floors") >= F.lit(0.0)),
        "require_positive_areas": Rule("require_positive_areas",
                                       (X.number("sqft_living") > F.lit(0.0)) & (X.number("sqft_lot") > F.lit(0.0))),
        "require_built_by_sale": Rule("require_built_by_sale", (built >= F.lit(1)) & (built <= year)),
        "require_renovation_order": Rule("require_renovation_order",
                                         (renovated == F.lit(0)) | (renovated >= built)),
    }


def _keep(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = jobs.stripped_raw(spark, data_dir)
    return rules.enforce(df, standalone_rules(df.columns)[name])


def require_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose gate columns are all unsigned decimal text."""
    return _keep(spark, data_dir, "require_numeric_columns")


def require_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose price reads as a number above 0."""
    return _keep(spark, data_dir, "require_positive_price")


def require_date_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sale date has the shape 99999999T999999."""
    return _keep(spark, data_dir, "require_date_shape")


def require_nonnegative_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose view score is an integer of at least 0."""
    return _keep(spark, data_dir, "require_nonnegative_view")


def require_signed_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose longitude is a signed decimal."""
    return _keep(spark, data_dir, "require_signed_decimal")


def require_valid_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose digits-only id is non-empty and fits 64 bits; id is returned as its digits."""
    df = clean.keep_digits(jobs.stripped_raw(spark, data_dir), "id")
    return rules.enforce(df, standalone_rules(df.columns)["require_valid_id"])


def require_nonnegative_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose storey count reads as a number of at least 0."""
    return _keep(spark, data_dir, "require_nonnegative_floors")


def require_positive_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose living and lot areas both read as numbers above 0."""
    return _keep(spark, data_dir, "require_positive_areas")


def require_built_by_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows built in year 1 or later and not after the sale year."""
    return _keep(spark, data_dir, "require_built_by_sale")


def require_renovation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows never renovated, or renovated no earlier than built."""
    return _keep(spark, data_dir, "require_renovation_order")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule checked alone on every row, the number of rows it would remove."""
    df = jobs.stripped_raw(spark, data_dir)
    return rules.failure_counts(df, list(standalone_rules(df.columns).values()))


# -- derived columns -----------------------------------------------------------------------------

def derive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in years at the run date: the run year minus the build year."""
    df = jobs.stripped_raw(spark, data_dir)
    return df.withColumn("idade_imovel", derive.years_since(X.integer("yr_built", "int"), jobs.run_date(spark)))


def derive_renovated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the home was ever renovated."""
    df = jobs.stripped_raw(spark, data_dir)
    return df.withColumn("foi_renovado", derive.positive(X.integer("yr_renovated")))


def derive_basement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the home has a basement."""
    df = jobs.stripped_raw(spark, data_dir)
    return df.withColumn("tem_porao", derive.positive(X.number("sqft_basement")))


def derive_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lot-size band: pequeno, medio or grande."""
    df = jobs.stripped_raw(spark, data_dir)
    return df.withColumn("classificacao_tamanho_imovel", P.size_band(X.number("sqft_lot")))


# -- silver --------------------------------------------------------------------------------------

def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records to typed, validated silver rows with four derived columns."""
    return P.silver_clean(jobs.raw(spark, data_dir), jobs.run_date(spark))


def silver_clean_half_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with storeys kept as doubles, so homes with a basement keep their half storey."""
    return P.silver_clean(jobs.raw(spark, data_dir), jobs.run_date(spark), keep_half_floors=True)


def silver_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per lot-size band."""
    return P.kept_band_counts(jobs.raw(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the cleaning drops, with the first step that drops each, stored as a quarantine dataset."""
    storage = layers.Storage(run_dir(spark, "silver_rejects"))
    rejected = P.silver_rejects(jobs.raw(spark, data_dir))
    files.write_parquet(rejected, storage.quarantine)
    return files.read_parquet(spark, storage.quarantine, rejected.schema)


def silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts per cleaning outcome: kept or the first failed step."""
    return P.silver_reconcile(jobs.raw(spark, data_dir))


# -- DuckDB statements of the results, over the input tables ------------------------------------------

_S = f"({jobs.STRIPPED_RAW_SQL}) s"
_COLS = ", ".join(f'"{c}"' for c in P.RAW_COLUMNS)


def _replace(column: str, expr: str) -> str:
    return ", ".join(expr if c == column else f'"{c}"' for c in P.RAW_COLUMNS)


STRIP_WHITESPACE_SQL = jobs.STRIPPED_RAW_SQL

DROP_NULL_ROWS_SQL = (f"SELECT {_COLS} FROM property_sales_raw WHERE "
                      + " AND ".join(f'"{c}" IS NOT NULL' for c in P.RAW_COLUMNS))

REPAIR_PRICE_COMMA_SQL = f"""SELECT {_replace("price", "regexp_replace(price, '^([0-9]+),([0-9]+)$', '\\1.\\2') AS price")} FROM {_S}"""

REPAIR_LONG_COMMA_SQL = f"""SELECT {_replace("long", "regexp_replace(long, '^([0-9]+),([0-9]+)$', '\\1.\\2') AS long")} FROM {_S}"""

KEEP_DIGITS_SQL = f"""SELECT {_replace("id", "regexp_replace(id, '[^0-9]', '', 'g') AS id")} FROM {_S}"""

SCRUB_NUMERIC_TEXT_SQL = f"""SELECT {_replace("floors", "replace(regexp_replace(floors, '[^0-9.,]', '', 'g'), ',', '.') AS floors")} FROM {_S}"""

TO_FLAG_SQL = f"""SELECT {_replace("waterfront", "coalesce(" + jobs.sql_integer("waterfront") + " > 0, false) AS waterfront")}
FROM {_S} WHERE waterfront IS NULL OR {jobs.sql_integer("waterfront")} IS NOT NULL"""

_HALF = (f"CASE WHEN {jobs.sql_has_fraction(jobs.sql_number('floors'))} AND {jobs.sql_number('sqft_basement')} <= 0 "
         f"THEN floor({jobs.sql_number('floors')}) ELSE {jobs.sql_number('floors')} END")
FLOOR_HALF_STOREYS_SQL = f"""SELECT {_replace("floors", _HALF + " AS floors")} FROM {_S}"""

PARSE_TIMESTAMP_SQL = f"""SELECT {_replace("date", jobs.sql_parse_date("date") + " AS date")} FROM {_S}"""


def _floored(c: str) -> str:
    return f'{jobs.sql_floor_to_int(jobs.sql_number(c))} AS "{c}"'


FLOOR_TO_INT_SQL = ("SELECT " + ", ".join(_floored(c) if c in P.FLOORED_COLUMNS else f'"{c}"' for c in P.RAW_COLUMNS)
                    + f" FROM {_S}")


def _cast(c: str) -> str:
    t = P.SILVER_TYPES[c]
    if c in P.FLOORED_COLUMNS:
        return _floored(c)
    if c == "floors":
        return f'{jobs.sql_truncate_to_int(jobs.sql_number(c))} AS "{c}"'
    if c == "date":
        return f'{jobs.sql_parse_date(c)} AS "{c}"'
    if c == "waterfront":
        return f'{jobs.sql_integer(c)} > 0 AS "{c}"'
    if c == "zipcode":
        return f'"{c}"'
    if t == P.T.LongType():
        return f'{jobs.sql_integer(c)} AS "{c}"'
    if t == P.T.IntegerType():
        return f'{jobs.sql_integer(c, "INTEGER")} AS "{c}"'
    return f'{jobs.sql_number(c)} AS "{c}"'


CAST_TO_SCHEMA_SQL = "SELECT " + ", ".join(_cast(c) for c in P.RAW_COLUMNS) + f" FROM {_S}"

_GATED = [c for c in P.RAW_COLUMNS if c not in P.UNGATED_COLUMNS]
_BUILT = jobs.sql_integer("yr_built")
_RENOVATED = jobs.sql_integer("yr_renovated")

# Each rule alone, as the condition a kept row satisfies.
_RULE_CONDITIONS = {
    "drop_null_rows": " AND ".join(f'"{c}" IS NOT NULL' for c in P.RAW_COLUMNS),
    "require_numeric_columns": " AND ".join(f"regexp_matches(\"{c}\", '^[0-9]+([.][0-9]+)?$')" for c in _GATED),
    "require_positive_price": f"{jobs.sql_number('price')} > 0",
    "require_date_shape": "regexp_matches(date, '^[0-9]{8}T[0-9]{6}$')",
    "require_nonnegative_view": f"{jobs.sql_integer('view')} >= 0",
    "require_signed_decimal": "regexp_matches(long, '^-?[0-9]+([.][0-9]+)?$')",
    "require_valid_id": "TRY_CAST(regexp_replace(id, '[^0-9]', '', 'g') AS BIGINT) IS NOT NULL",
    "require_nonnegative_floors": f"{jobs.sql_number('floors')} >= 0",
    "require_positive_areas": f"{jobs.sql_number('sqft_living')} > 0 AND {jobs.sql_number('sqft_lot')} > 0",
    "require_built_by_sale": f"{_BUILT} >= 1 AND {_BUILT} <= year({jobs.sql_parse_date('date')})",
    "require_renovation_order": f"{_RENOVATED} = 0 OR {_RENOVATED} >= {_BUILT}",
}


def _kept(rule: str, select: str = _COLS) -> str:
    return f"SELECT {select} FROM {_S} WHERE coalesce({_RULE_CONDITIONS[rule]}, false)"


REQUIRE_NUMERIC_COLUMNS_SQL = _kept("require_numeric_columns")
REQUIRE_POSITIVE_PRICE_SQL = _kept("require_positive_price")
REQUIRE_DATE_SHAPE_SQL = _kept("require_date_shape")
REQUIRE_NONNEGATIVE_VIEW_SQL = _kept("require_nonnegative_view")
REQUIRE_SIGNED_DECIMAL_SQL = _kept("require_signed_decimal")
REQUIRE_VALID_ID_SQL = _kept("require_valid_id", _replace("id", "regexp_replace(id, '[^0-9]', '', 'g') AS id"))
REQUIRE_NONNEGATIVE_FLOORS_SQL = _kept("require_nonnegative_floors")
REQUIRE_POSITIVE_AREAS_SQL = _kept("require_positive_areas")
REQUIRE_BUILT_BY_SALE_SQL = _kept("require_built_by_sale")
REQUIRE_RENOVATION_ORDER_SQL = _kept("require_renovation_order")

RULE_VIOLATION_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count_if(NOT coalesce({cond}, false)) AS n_failed FROM {_S}"
    for name, cond in _RULE_CONDITIONS.items())

DERIVE_AGE_SQL = (f"SELECT {_COLS}, CAST({jobs.PINNED_RUN_YEAR} - {jobs.sql_integer('yr_built', 'INTEGER')} AS INTEGER) "
                  f"AS idade_imovel FROM {_S}")
DERIVE_RENOVATED_SQL = f"SELECT {_COLS}, coalesce({_RENOVATED} > 0, false) AS foi_renovado FROM {_S}"
DERIVE_BASEMENT_SQL = f"SELECT {_COLS}, coalesce({jobs.sql_number('sqft_basement')} > 0, false) AS tem_porao FROM {_S}"
_LOT = jobs.sql_number("sqft_lot")
DERIVE_SIZE_BAND_SQL = (f"SELECT {_COLS}, CASE WHEN {_LOT} <= 5000 THEN 'pequeno' "
                        f"WHEN {_LOT} > 5000 AND {_LOT} <= 10000 THEN 'medio' ELSE 'grande' END "
                        f"AS classificacao_tamanho_imovel FROM {_S}")

SILVER_CLEAN_SQL = jobs.SILVER_CLEAN_SQL
SILVER_CLEAN_HALF_FLOORS_SQL = jobs.silver_sql(as_of_year=jobs.PINNED_RUN_YEAR, keep_half_floors=True)
SILVER_BAND_COUNTS_SQL = (f"SELECT classificacao_tamanho_imovel, count(*) AS n FROM ({SILVER_CLEAN_SQL}) "
                          "GROUP BY classificacao_tamanho_imovel")
SILVER_REJECTS_SQL = (f"SELECT {_COLS}, outcome AS rule FROM ({jobs.silver_outcomes_sql()}) o "
                      "WHERE outcome <> 'kept'")
SILVER_RECONCILE_SQL = f"SELECT outcome, count(*) AS n FROM ({jobs.silver_outcomes_sql()}) o GROUP BY outcome"
