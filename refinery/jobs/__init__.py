"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads its tables as ``<data_dir>/<table>.parquet``, runs one library
operator or plan over the whole tables, and returns a DataFrame. Jobs that
store layers write them under a new folder of the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.

Jobs are reproducible: they use one pinned run date unless the session sets
``refinery.asOf`` (an ISO date). The library functions themselves default to
the current date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from refinery.operators import clean
from refinery.plans import property_sales as P
from refinery.session import read_table

# The run date the jobs use unless the session overrides it: the first
# scheduled run of the daily pipeline.
PINNED_RUN_DATE = "2026-06-24"

RAW_TABLE = "property_sales_raw"
LINES_TABLE = "property_sales_csv_lines"
SNAPSHOT_TABLE = "sales_silver_snapshot"


def run_date(spark: SparkSession) -> _dt.date:
    """The run date: ``refinery.asOf`` when the session sets it, else the pinned date."""
    return _dt.date.fromisoformat(spark.conf.get("refinery.asOf", PINNED_RUN_DATE))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw property-sale records, as exported."""
    return read_table(spark, data_dir, RAW_TABLE)


def stripped_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records with all whitespace removed from every cell."""
    return clean.strip_whitespace(raw(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV export files, one row per line."""
    return read_table(spark, data_dir, LINES_TABLE)


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored by an earlier run."""
    return read_table(spark, data_dir, SNAPSHOT_TABLE)


# -- DuckDB statements of the same results ----------------------------------------------------------
#
# These fragments restate the cleaning in DuckDB SQL over the input tables
# (registered as views under their names). They are independent statements of
# what the jobs return, used to check them.

# The raw column names, in export order (as P.RAW_COLUMNS).
_RAW = P.RAW_COLUMNS
_WS = r"[ \t\n\x0B\f\r]+"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity)$"
_INTEGER = r"^[+-]?[0-9]+$"


def _q(c: str) -> str:
    return '"' + c + '"'


def sql_number(x: str) -> str:
    """DuckDB: number text read as a double, else NULL."""
    return f"(CASE WHEN regexp_matches({x}, '{_NUMBER}') THEN TRY_CAST({x} AS DOUBLE) END)"


def sql_integer(x: str, t: str = "BIGINT") -> str:
    """DuckDB: integer text read as ``t``, else NULL."""
    return f"(CASE WHEN regexp_matches({x}, '{_INTEGER}') THEN TRY_CAST({x} AS {t}) END)"


def sql_has_fraction(x: str) -> str:
    return f"(abs(({x}) % 1) > 0 AND abs(({x}) % 1) < 1)"


def sql_floor_to_int(x: str) -> str:
    return f"(CASE WHEN ({x}) >= -2147483648 AND ({x}) < 2147483648 THEN CAST(floor({x}) AS INTEGER) END)"


def sql_truncate_to_int(x: str) -> str:
    return f"(CASE WHEN ({x}) > -2147483649 AND ({x}) < 2147483648 THEN CAST(trunc({x}) AS INTEGER) END)"


def sql_parse_date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{8}}T[0-9]{{6}}$') "
            f"THEN try_strptime({x}, '%Y%m%dT%H%M%S') END)")


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '{_WS}', '', 'g')"


# Whitespace-stripped raw records.
STRIPPED_RAW_SQL = "SELECT " + ", ".join(f"{sql_strip(_q(c))} AS {_q(c)}" for c in _RAW) + " FROM property_sales_raw"


def silver_outcomes_sql(source: str = "property_sales_raw") -> str:
    """DuckDB: every raw row with its raw cells, typed values ``t_*`` and ``outcome``."""
    gated = [c for c in _RAW if c not in P.UNGATED_COLUMNS]
    doubles = [c for c in _RAW if P.SILVER_TYPES[c] == P.T.DoubleType() and c not in ("price", "long")]
    strip = ", ".join(f"{sql_strip(_q(c))} AS s_{c}" for c in _RAW)
    gate = " AND ".join(f"regexp_matches(s_{c}, '^[0-9]+([.][0-9]+)?$')" for c in gated)
    half = (f"CASE WHEN {sql_has_fraction('floors_raw')} AND t_sqft_basement <= 0 "
            f"THEN floor(floors_raw) ELSE floors_raw END")
    floors = sql_truncate_to_int(f"({half})")
    typed = ["t_" + c for c in _RAW]
    steps = [
        ("drop_null_rows", " AND ".join(f"{_q(c)} IS NOT NULL" for c in _RAW)),
        ("require_numeric_columns", "gate"),
        ("require_positive_price", "t_price > 0"),
        ("require_date_shape", "regexp_matches(s_date, '^[0-9]{8}T[0-9]{6}$')"),
        ("to_flag", "waterfront_code IS NOT NULL"),
        ("require_nonnegative_view", "view_code >= 0"),
        ("require_signed_decimal", "regexp_matches(long_text, '^-?[0-9]+([.][0-9]+)?$')"),
        ("require_valid_id", "t_id IS NOT NULL"),
        ("require_nonnegative_floors", "floors_raw >= 0"),
        ("require_positive_areas", "t_sqft_living > 0 AND t_sqft_lot > 0"),
        ("parse_timestamp", "t_date IS NOT NULL"),
        ("cast_to_schema", " AND ".join(f"{t} IS NOT NULL" for t in typed)),
        ("require_built_by_sale", "t_yr_built >= 1 AND t_yr_built <= year(t_date)"),
        ("require_renovation_order", "t_yr_renovated = 0 OR t_yr_renovated >= t_yr_built"),
    ]
    case = " ".join(f"WHEN NOT coalesce({cond}, false) THEN '{name}'" for name, cond in steps)
    return f"""
WITH s AS (SELECT *, {strip} FROM {source}),
a AS (SELECT *,
  regexp_replace(s_price, '^([0-9]+),([0-9]+)$', '\\1.\\2') AS price_text,
  regexp_replace(s_long, '^([0-9]+),([0-9]+)$', '\\1.\\2') AS long_text,
  regexp_replace(s_id, '[^0-9]', '', 'g') AS id_text,
  {sql_number("replace(regexp_replace(s_floors, '[^0-9.,]', '', 'g'), ',', '.')")} AS floors_raw,
  {sql_parse_date('s_date')} AS t_date,
  {sql_integer('s_waterfront')} AS waterfront_code,
  {sql_integer('s_view')} AS view_code,
  {sql_integer('s_yr_built', 'INTEGER')} AS t_yr_built,
  {sql_integer('s_yr_renovated', 'INTEGER')} AS t_yr_renovated,
  ({gate}) AS gate,
  {", ".join(f"{sql_number('s_' + c)} AS t_{c}" for c in doubles)},
  {", ".join(f"{sql_number('s_' + c)} AS n_{c}" for c in P.FLOORED_COLUMNS)}
  FROM s),
b AS (SELECT *,
  {sql_number('price_text')} AS t_price,
  {sql_number('long_text')} AS t_long,
  TRY_CAST(id_text AS BIGINT) AS t_id,
  {floors} AS t_floors, {half} AS half_floors,
  waterfront_code > 0 AS t_waterfront,
  s_zipcode AS t_zipcode,
  {", ".join(f"{sql_floor_to_int('n_' + c)} AS t_{c}" for c in P.FLOORED_COLUMNS)}
  FROM a)
SELECT *, CASE {case} ELSE 'kept' END AS outcome FROM b
"""


def silver_sql(source: str = "property_sales_raw", as_of_year: int = 2026, keep_half_floors: bool = False) -> str:
    """DuckDB: silver rows with the silver column names, types and the derived columns."""
    cols = ", ".join(("half_floors" if c == "floors" and keep_half_floors else f"t_{c}") + f" AS {_q(c)}" for c in _RAW)
    return f"""
SELECT {cols},
  CAST({as_of_year} - t_yr_built AS INTEGER) AS idade_imovel,
  coalesce(t_yr_renovated > 0, false) AS foi_renovado,
  coalesce(t_sqft_basement > 0, false) AS tem_porao,
  CASE WHEN t_sqft_lot <= 5000 THEN 'pequeno' WHEN t_sqft_lot > 5000 AND t_sqft_lot <= 10000 THEN 'medio'
       ELSE 'grande' END AS classificacao_tamanho_imovel
FROM ({silver_outcomes_sql(source)}) o WHERE outcome = 'kept'
"""


PINNED_RUN_YEAR = int(PINNED_RUN_DATE[:4])

# Silver rows over the raw records at the pinned run date.
SILVER_CLEAN_SQL = silver_sql(as_of_year=PINNED_RUN_YEAR)


# Cells of a landed CSV line: commas inside double quotes are shielded before
# the split (segments between quotes alternate outside and inside), an empty
# unquoted field is NULL and a quoted one keeps its text without the quotes.
LINE_CELLS_SQL = """list_transform(
  string_split(array_to_string(list_transform(string_split(line, '"'),
      lambda seg, i: CASE WHEN i % 2 = 0 THEN chr(2) || replace(seg, ',', chr(1)) || chr(2) ELSE seg END), ''), ','),
  lambda f: CASE WHEN f = '' THEN NULL ELSE replace(replace(f, chr(2), ''), chr(1), ',') END)"""

def landed_rows_sql(*keep: str) -> str:
    """DuckDB: landed lines parsed into raw rows, each cell bound by its own file's header; ``keep`` are kept last."""
    return f"""
WITH parsed AS (SELECT file_name, line_no, {LINE_CELLS_SQL} AS cells FROM property_sales_csv_lines),
h AS (SELECT file_name AS of, cells AS names FROM parsed WHERE line_no = 1),
d AS (SELECT * FROM parsed WHERE line_no > 1)
SELECT {", ".join(f"d.cells[list_position(h.names, '{c}')] AS {_q(c)}" for c in _RAW)}, {", ".join(keep)}
FROM d LEFT JOIN h ON file_name = of
"""


LANDED_ROWS_SQL = landed_rows_sql("file_name")

# Silver rows over the landed lines at the pinned run date.
LANDED_SILVER_SQL = silver_sql(source=f"({LANDED_ROWS_SQL}) landed", as_of_year=int(PINNED_RUN_DATE[:4]))
