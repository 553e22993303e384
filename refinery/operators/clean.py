"""Repair and typing operators: DataFrame in, DataFrame out, one projection each.

Each operator rewrites only the columns it names and keeps every other column,
its position and the row count (except ``drop_null_rows`` and ``to_flag``,
which drop rows). All of them are narrow: no shuffle, no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import text as X


def _rewrite(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else X.col(c) for c in df.columns])


def strip_whitespace(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Delete every ASCII whitespace character from each cell; the columns become strings.

    A whitespace-only cell becomes the empty string, which stays distinct from NULL.
    """
    names = list(df.columns if columns is None else columns)
    return _rewrite(df, {c: X.strip_all_whitespace(c) for c in names})


def drop_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop every row with a NULL in any of ``columns`` (all by default); empty strings stay."""
    return df.dropna(how="any", subset=list(df.columns if columns is None else columns))


def repair_decimal_comma(df: DataFrame, column: str) -> DataFrame:
    """Turn digits-comma-digits text into digits-point-digits; other values stay as they are."""
    return _rewrite(df, {column: X.repair_decimal_comma(column)})


def keep_digits(df: DataFrame, column: str) -> DataFrame:
    """Delete every character that is not an ASCII digit; the result stays text."""
    return _rewrite(df, {column: X.keep_ascii_digits(column)})


def scrub_numeric_text(df: DataFrame, column: str) -> DataFrame:
    """Keep digits, points and commas, then turn each comma into a point."""
    return _rewrite(df, {column: X.scrub_numeric_text(column)})


def to_flag(df: DataFrame, column: str, on_error: str = "reject") -> DataFrame:
    """Turn integer-text codes into a boolean that is true above 0; NULL becomes false.

    A code that is not integer text cannot be turned into a flag. With
    ``on_error="reject"`` its row is dropped, with ``"null"`` the flag is NULL
    and with ``"raise"`` the query fails.
    """
    code = X.integer(column)
    bad = X.col(column).isNotNull() & code.isNull()
    if on_error == "reject":
        df = df.where(~bad)
        flag = X.positive_flag(code)
    elif on_error == "null":
        flag = F.when(X.col(column).isNull(), F.lit(False)).otherwise(code > 0)
    elif on_error == "raise":
        flag = F.when(bad, F.raise_error(F.concat(F.lit(f"{column} is not integer text: "), X.col(column)))).otherwise(
            X.positive_flag(code)
        )
    else:
        raise ValueError(f"unknown on_error {on_error!r}")
    return _rewrite(df, {column: flag.cast("boolean")})


def half_storeys(floors: Column, basement: Column) -> Column:
    """Round a fractional storey count down unless the home has a basement.

    ``floors`` and ``basement`` are doubles. A NULL basement does not count as
    "at most 0", so it keeps the fraction.
    """
    return F.when(X.has_fraction(floors) & (basement <= F.lit(0.0)), F.floor(floors).cast("double")).otherwise(floors)


def floor_half_storeys(df: DataFrame, floors: str = "floors", basement: str = "sqft_basement") -> DataFrame:
    """Read ``floors`` as a double, rounding fractions down for homes with no basement."""
    return _rewrite(df, {floors: half_storeys(X.number(floors), X.number(basement))})


def parse_timestamp(df: DataFrame, column: str, shape: str = X.COMPACT_TIMESTAMP_SHAPE,
                    fmt: str = X.COMPACT_TIMESTAMP_FORMAT) -> DataFrame:
    """Parse text of the given shape and format into a timestamp; other text gives NULL."""
    c = X.col(column)
    return _rewrite(df, {column: F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)))})


def floor_to_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Read each column as a number and round it down to an int (2.75 gives 2)."""
    return _rewrite(df, {c: X.floor_to_int(X.number(c)) for c in columns})


Reader = Callable[[Column], Column]


def reader_for(data_type: T.DataType) -> Reader:
    """The strict text reader for a declared type: any text it cannot read gives NULL."""
    if isinstance(data_type, T.StringType):
        return lambda c: c.cast("string")
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return lambda c: X.integer(c, data_type.simpleString())
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return lambda c: X.number(c).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return lambda c: (X.integer(c) > F.lit(0))
    if isinstance(data_type, T.TimestampType):
        return X.parse_compact_timestamp
    if isinstance(data_type, T.DecimalType):
        return lambda c: F.when(c.rlike(X.NUMBER_TEXT), c.try_cast(data_type))
    raise TypeError(f"no text reader for {data_type.simpleString()}")


def cast_to_schema(df: DataFrame, schema: T.StructType, readers: Mapping[str, Reader] | None = None) -> DataFrame:
    """Cast text columns by name to the declared types, keeping column order.

    Columns the schema does not name stay as they are. ``readers`` overrides
    the reader of single columns (for example floor-to-int for room counts).
    Uncastable cells become NULL; no row is dropped.
    """
    readers = dict(readers or {})
    exprs = {}
    for field in schema.fields:
        if field.name in df.columns:
            read = readers.get(field.name) or reader_for(field.dataType)
            exprs[field.name] = read(X.col(field.name)).cast(field.dataType)
    return _rewrite(df, exprs)
