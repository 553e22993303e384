"""The property-sales preset: raw text records to typed, validated silver rows.

The cleaning is a stack of narrow projections over the raw rows. Each repair is
computed once, every validation step is a :class:`Rule` over the repaired
values, and the first failing step names the outcome of the row. Silver keeps
the rows whose outcome is ``kept``, the quarantine keeps the others with their
original cells, and the reconciliation counts outcomes. Nothing shuffles
except the final count, which aggregates per task before it moves.

The steps, in the order that decides which step rejects a row:

1. strip_whitespace, drop_null_rows
2. repair_price_comma, require_numeric_columns, require_positive_price
3. require_date_shape, to_flag, require_nonnegative_view
4. repair_long_comma, require_signed_decimal
5. keep_digits, require_valid_id
6. scrub_numeric_text, floor_half_storeys, require_nonnegative_floors
7. require_positive_areas
8. parse_timestamp and cast_to_schema (a cell that cannot take its type rejects the row)
9. require_built_by_sale, require_renovation_order
10. derive_age, derive_renovated, derive_basement, derive_size_band
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import text as X
from refinery.operators import clean, derive
from refinery.operators.rules import KEPT, Rule, first_failure, select_where

# The 21 raw columns of an exported sale record, in export order.
RAW_COLUMNS = [
    "id", "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
    "waterfront", "view", "condition", "grade", "sqft_above", "sqft_basement", "yr_built",
    "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15",
]

# Columns the unsigned-decimal gate skips; every other column is gated.
UNGATED_COLUMNS = ["id", "date", "waterfront", "view", "price", "long"]

# Silver types of the raw columns.
SILVER_TYPES = {
    "id": T.LongType(), "date": T.TimestampType(), "price": T.DoubleType(),
    "bedrooms": T.IntegerType(), "bathrooms": T.IntegerType(), "sqft_living": T.DoubleType(),
    "sqft_lot": T.DoubleType(), "floors": T.IntegerType(), "waterfront": T.BooleanType(),
    "view": T.IntegerType(), "condition": T.DoubleType(), "grade": T.DoubleType(),
    "sqft_above": T.DoubleType(), "sqft_basement": T.DoubleType(), "yr_built": T.IntegerType(),
    "yr_renovated": T.IntegerType(), "zipcode": T.StringType(), "lat": T.DoubleType(),
    "long": T.DoubleType(), "sqft_living15": T.DoubleType(), "sqft_lot15": T.DoubleType(),
}

# Derived silver columns: age in years, renovated flag, basement flag, lot-size band.
DERIVED_TYPES = {
    "idade_imovel": T.IntegerType(), "foi_renovado": T.BooleanType(),
    "tem_porao": T.BooleanType(), "classificacao_tamanho_imovel": T.StringType(),
}

# Lot-size band: inclusive upper bounds in square feet, then the labels.
SIZE_BAND_BOUNDS = [5000.0, 10000.0]
SIZE_BAND_LABELS = ["pequeno", "medio", "grande"]

# Rule names in the order the cleaning applies them.
STEP_ORDER = [
    "drop_null_rows", "require_numeric_columns", "require_positive_price", "require_date_shape",
    "to_flag", "require_nonnegative_view", "require_signed_decimal", "require_valid_id",
    "require_nonnegative_floors", "require_positive_areas", "parse_timestamp", "cast_to_schema",
    "require_built_by_sale", "require_renovation_order",
]

# Room counts and the view score are floored to int rather than cast.
FLOORED_COLUMNS = ["bathrooms", "bedrooms", "view"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, SILVER_TYPES[c]) for c in RAW_COLUMNS]
    + [T.StructField(c, t) for c, t in DERIVED_TYPES.items()]
)


def silver_readers() -> dict:
    """Per-column text readers used to type the raw columns."""
    readers = {c: (lambda x: X.floor_to_int(X.number(x))) for c in FLOORED_COLUMNS}
    readers["floors"] = lambda x: X.truncate_to_int(X.number(x))
    return readers


def cast_to_silver_types(df: DataFrame) -> DataFrame:
    """Cast the 21 raw text columns by name to their silver types; bad cells become NULL."""
    schema = T.StructType([T.StructField(c, t) for c, t in SILVER_TYPES.items()])
    return clean.cast_to_schema(df, schema, silver_readers())


def size_band(sqft_lot: Column) -> Column:
    return derive.band(sqft_lot, SIZE_BAND_BOUNDS, SIZE_BAND_LABELS)


def add_derived(df: DataFrame, as_of: _dt.date | str | None, typed: dict | None = None) -> DataFrame:
    """Append (or replace) age, renovated flag, basement flag and size band from typed columns.

    Use it to restate stored silver at another run date without cleaning again.
    """
    t = typed or {c: X.col(c) for c in ("yr_built", "yr_renovated", "sqft_basement", "sqft_lot")}
    return df.withColumns({
        "idade_imovel": derive.years_since(t["yr_built"], as_of),
        "foi_renovado": derive.positive(t["yr_renovated"]),
        "tem_porao": derive.positive(t["sqft_basement"]),
        "classificacao_tamanho_imovel": size_band(t["sqft_lot"]),
    })


_P = "__rf_"  # prefix of the working columns the staged projections add


def _w(name: str) -> str:
    return _P + name


def _wc(name: str) -> Column:
    return X.col(_w(name))


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


OUTCOME = "outcome"


def classify(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Tag every raw row with its outcome: ``kept`` or the first step that drops it.

    The result holds the raw columns unchanged, working columns (prefixed
    ``__rf_``) with the stripped, repaired and typed values, and ``outcome``.
    Three stacked projections compute each value once; later stages refer to
    earlier values by name, so no expression is copied into another. Columns
    named in ``carry`` (such as the file a row came from) pass through and
    are not validated.
    """
    columns = [c for c in raw.columns if c not in carry]
    missing = [c for c in RAW_COLUMNS if c not in columns]
    if missing:
        raise ValueError(f"raw input lacks columns {missing}")
    gated = [c for c in columns if c not in UNGATED_COLUMNS]

    # Stage 1: every cell without whitespace.
    stage1 = raw.select("*", *[X.strip_all_whitespace(c).alias(_w("s_" + c)) for c in columns])

    def s(c):
        return _wc("s_" + c)

    def _gated_number(text: Column, name: str) -> Column:
        # A gated cell is only read after it has passed the unsigned-decimal
        # gate, and such text always casts exactly, so the cast needs no
        # second pattern match (scrubbing floors would not change it either).
        # Columns outside the gate are read strictly.
        if name in gated:
            return text.try_cast("double")
        return X.number(X.scrub_numeric_text(text) if name == "floors" else text)

    # Stage 2: repairs and strict readings, each read once.
    doubles = [c for c in RAW_COLUMNS if SILVER_TYPES[c] == T.DoubleType() and c not in ("price", "long")]
    stage2 = stage1.select(
        "*",
        X.repair_decimal_comma(s("price")).alias(_w("price_text")),
        X.repair_decimal_comma(s("long")).alias(_w("long_text")),
        X.keep_ascii_digits(s("id")).alias(_w("id_text")),
        _gated_number(s("floors"), "floors").alias(_w("floors_raw")),
        X.parse_compact_timestamp(s("date")).alias(_w("t_date")),
        X.integer(s("waterfront")).alias(_w("waterfront_code")),
        X.integer(s("view")).alias(_w("view_code")),
        X.integer(s("yr_built"), "int").alias(_w("t_yr_built")),
        X.integer(s("yr_renovated"), "int").alias(_w("t_yr_renovated")),
        _all([s(c).rlike(X.UNSIGNED_DECIMAL) for c in gated]).alias(_w("gate")),
        *[_gated_number(s(c), c).alias(_w("t_" + c)) for c in doubles],
        *[_gated_number(s(c), c).alias(_w("n_" + c)) for c in FLOORED_COLUMNS],
    )

    # Stage 3: typed values that build on stage 2.
    half = clean.half_storeys(_wc("floors_raw"), _wc("t_sqft_basement"))
    stage3 = stage2.select(
        "*",
        X.number(_wc("price_text")).alias(_w("t_price")),
        X.number(_wc("long_text")).alias(_w("t_long")),
        _wc("id_text").try_cast("bigint").alias(_w("t_id")),
        half.alias(_w("half_floors")),
        X.truncate_to_int(half).alias(_w("t_floors")),
        (_wc("waterfront_code") > F.lit(0)).alias(_w("t_waterfront")),
        s("zipcode").alias(_w("t_zipcode")),
        *[X.floor_to_int(_wc("n_" + c)).alias(_w("t_" + c)) for c in FLOORED_COLUMNS],
    )

    typed = [_wc("t_" + c) for c in RAW_COLUMNS]
    rules = [
        Rule("drop_null_rows", _all([X.col(c).isNotNull() for c in columns])),
        Rule("require_numeric_columns", _wc("gate")),
        Rule("require_positive_price", _wc("t_price") > F.lit(0.0)),
        Rule("require_date_shape", s("date").rlike(X.COMPACT_TIMESTAMP_SHAPE)),
        Rule("to_flag", _wc("waterfront_code").isNotNull()),
        Rule("require_nonnegative_view", _wc("view_code") >= F.lit(0)),
        Rule("require_signed_decimal", _wc("long_text").rlike(X.SIGNED_DECIMAL)),
        Rule("require_valid_id", _wc("t_id").isNotNull()),
        # Rounding down never changes the sign, so the rule reads the unrounded value.
        Rule("require_nonnegative_floors", _wc("floors_raw") >= F.lit(0.0)),
        Rule("require_positive_areas", (_wc("t_sqft_living") > F.lit(0.0)) & (_wc("t_sqft_lot") > F.lit(0.0))),
        Rule("parse_timestamp", _wc("t_date").isNotNull()),
        Rule("cast_to_schema", _all([t.isNotNull() for t in typed])),
        Rule("require_built_by_sale",
             (_wc("t_yr_built") >= F.lit(1)) & (_wc("t_yr_built") <= F.year(_wc("t_date")))),
        Rule("require_renovation_order",
             (_wc("t_yr_renovated") == F.lit(0)) | (_wc("t_yr_renovated") >= _wc("t_yr_built"))),
    ]
    return stage3.withColumn(OUTCOME, first_failure(rules))


def silver_columns(columns: Sequence[str], as_of, keep_half_floors: bool = False) -> list[Column]:
    """Typed columns in input order (extra columns stay stripped text), then the derived ones."""
    out = [(_wc("half_floors") if c == "floors" and keep_half_floors else _wc("t_" + c) if c in SILVER_TYPES else _wc("s_" + c)).alias(c) for c in columns]
    out += [
        derive.years_since(_wc("t_yr_built"), as_of).alias("idade_imovel"),
        derive.positive(_wc("t_yr_renovated")).alias("foi_renovado"),
        derive.positive(_wc("t_sqft_basement")).alias("tem_porao"),
        size_band(_wc("t_sqft_lot")).alias("classificacao_tamanho_imovel"),
    ]
    return out


def silver_clean(raw: DataFrame, as_of: _dt.date | str | None = None, keep_half_floors: bool = False) -> DataFrame:
    """Raw property-sale rows to silver: typed, validated, with four derived columns.

    Rows failing any step are dropped; repeated rows stay repeated. With
    ``keep_half_floors`` the storey count stays a double after the half-storey
    rule instead of being truncated to int.
    """
    as_of = derive.resolve_as_of(as_of)
    tagged = classify(raw)
    return select_where(tagged, F.col(OUTCOME) == F.lit(KEPT), silver_columns(raw.columns, as_of, keep_half_floors))


def silver_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning drops, with its original cells and the first step that drops it."""
    tagged = classify(raw)
    return select_where(tagged, F.col(OUTCOME) != F.lit(KEPT),
                        [*[X.col(c) for c in raw.columns], F.col(OUTCOME).alias("rule")])


def silver_reconcile(raw: DataFrame) -> DataFrame:
    """Raw row counts per outcome: ``kept`` or the first failed step."""
    return classify(raw).groupBy(OUTCOME).agg(F.count(F.lit(1)).alias("n"))


def kept_band_counts(raw: DataFrame) -> DataFrame:
    """Rows per lot-size band that cleaning ``raw`` keeps, without building the silver rows."""
    # Kept rows are counted rather than filtered: a filter would move below the grouping and repeat the whole cleaning.
    counts = classify(raw).groupBy(size_band(_wc("t_sqft_lot")).alias("classificacao_tamanho_imovel")).agg(
        F.count_if(F.col(OUTCOME) == F.lit(KEPT)).alias("n"))
    return counts.where("n > 0")


def band_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per lot-size band; bands with no rows are absent."""
    return silver.groupBy("classificacao_tamanho_imovel").agg(F.count(F.lit(1)).alias("n"))
