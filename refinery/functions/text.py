"""Column expressions that read and reshape raw text cells.

Every function takes and returns a ``Column`` and is built only from Spark
built-ins, so it stays inside whole-stage code generation and is safe under
both ANSI and legacy cast modes: no expression here can raise on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, vertical tab,
# form feed and carriage return. No-break and other Unicode spaces are not in it.
WHITESPACE_CHARS = " \t\n\x0b\f\r"
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Patterns end in \z, the very end of the text: $ would also match before a
# trailing line separator, U+0085 and U+2028 included.

# ASCII digits, optionally followed by a point and ASCII digits ("3", "2.25").
UNSIGNED_DECIMAL = r"^[0-9]+([.][0-9]+)?\z"
# As UNSIGNED_DECIMAL, but the separator may also be a comma ("2,5").
UNSIGNED_DECIMAL_POINT_OR_COMMA = r"^[0-9]+([.,][0-9]+)?\z"
# Digits with an optional comma part, the second price format class.
COMMA_DECIMAL = r"^[0-9]+(,[0-9]+)?\z"
# An optional minus sign, ASCII digits, optionally a point and ASCII digits.
SIGNED_DECIMAL = r"^-?[0-9]+([.][0-9]+)?\z"
# As SIGNED_DECIMAL, with a point or a comma as the separator.
SIGNED_DECIMAL_POINT_OR_COMMA = r"^-?[0-9]+([.,][0-9]+)?\z"
# One or more ASCII digits and nothing else.
DIGITS_ONLY = r"^[0-9]+\z"
# Integer text: an optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Number text: an optional sign, ASCII digits with an optional fraction and an
# optional exponent, or the words NaN and Infinity.
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
# Eight digits, an upper-case T and six digits: the shape of a sale date.
COMPACT_TIMESTAMP_SHAPE = r"^[0-9]{8}T[0-9]{6}\z"
# The sale-date layout understood by the timestamp parser.
COMPACT_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss"

_INT_MIN = -2147483648.0
_INT_LIMIT = 2147483648.0


def col(name: str) -> Column:
    """Reference a column by its exact name, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(c: Column | str) -> Column:
    return col(c) if isinstance(c, str) else c


def strip_all_whitespace(c: Column | str) -> Column:
    """Delete every ASCII whitespace character, interior ones too; NULL stays NULL.

    ``translate`` deletes the characters through a lookup table, which is
    several times cheaper per cell than a regular expression.
    """
    return F.translate(as_column(c).cast("string"), WHITESPACE_CHARS, "")


def matches(c: Column | str, pattern: str) -> Column:
    """True when the text fully matches ``pattern`` (anchored), NULL for NULL."""
    return as_column(c).rlike(pattern)


def repair_decimal_comma(c: Column | str) -> Column:
    """Turn the comma of digits-comma-digits text into a point; leave other text alone."""
    return F.regexp_replace(as_column(c), r"^([0-9]+),([0-9]+)\z", "$1.$2")


def keep_ascii_digits(c: Column | str) -> Column:
    """Delete every character that is not an ASCII digit."""
    return F.regexp_replace(as_column(c), r"[^0-9]", "")


def scrub_numeric_text(c: Column | str) -> Column:
    """Keep ASCII digits, points and commas, then turn every comma into a point."""
    return F.translate(F.regexp_replace(as_column(c), r"[^0-9.,]", ""), ",", ".")


def shape_mask(c: Column | str) -> Column:
    """Mask ASCII digits to '9' and ASCII letters to 'A'; other characters stay."""
    return F.regexp_replace(F.regexp_replace(as_column(c), r"[0-9]", "9"), r"[A-Za-z]", "A")


def number(c: Column | str) -> Column:
    """Read number text as a double; anything else gives NULL.

    The input is referenced twice (match, then parse), so pass a column
    rather than a large expression.
    """
    c = as_column(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Read integer text as ``type_name``; other text and out-of-range values give NULL."""
    c = as_column(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def is_finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite (NaN compares above every number)."""
    return F.abs(x) < F.lit(float("inf"))


def has_fraction(x: Column) -> Column:
    """True for a finite double with a non-zero fractional part.

    The remainder of NaN or an infinity is NaN, which is not below 1.
    """
    frac = F.abs(x % F.lit(1.0))
    return (frac > F.lit(0.0)) & (frac < F.lit(1.0))


def floor_to_int(x: Column) -> Column:
    """Round a double down to an int; NaN, infinities and values outside int range give NULL."""
    return F.when((x >= F.lit(_INT_MIN)) & (x < F.lit(_INT_LIMIT)), F.floor(x).cast("int"))


def truncate_to_int(x: Column) -> Column:
    """Round a double toward zero to an int; NaN, infinities and out-of-range values give NULL."""
    return F.when((x > F.lit(_INT_MIN - 1.0)) & (x < F.lit(_INT_LIMIT)), x.cast("int"))


def parse_compact_timestamp(c: Column | str) -> Column:
    """Parse ``yyyyMMdd'T'HHmmss`` in the session time zone; any other text gives NULL."""
    return F.try_to_timestamp(F.regexp_extract(as_column(c), COMPACT_TIMESTAMP_SHAPE, 0),
                              F.lit(COMPACT_TIMESTAMP_FORMAT))


def positive_flag(x: Column) -> Column:
    """True when ``x > 0``; NULL and everything else give false."""
    return F.coalesce(x > F.lit(0), F.lit(False))
