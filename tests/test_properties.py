"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from refinery.functions import text as X

# Characters that matter to the rules, plus a few that must be left alone.
ALPHABET = "0123456789.,-+eEaNIfinty T\t\n\x0b\f\r $/_d"
CELLS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60)

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity)")
INTEGER = re.compile(r"[+-]?[0-9]+")


def py_number(s):
    if s is None or not NUMBER.fullmatch(s):
        return None
    return float(s)


def py_integer(s):
    if s is None or not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def py_strip(s):
    return None if s is None else re.sub(r"[ \t\n\x0b\f\r]", "", s)


def py_repair(s):
    if s is None:
        return None
    return s.replace(",", ".") if re.fullmatch(r"[0-9]+,[0-9]+", s) else s


def py_scrub(s):
    return None if s is None else re.sub(r"[^0-9.,]", "", s).replace(",", ".")


def _column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def _same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


COMMON = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@COMMON
@given(CELLS)
def test_number_and_integer(spark, values):
    numbers = _column(spark, values, X.number)
    integers = _column(spark, values, X.integer)
    for v, n, i in zip(values, numbers, integers):
        assert _same_float(n, py_number(v)), v
        assert i == py_integer(v), v


@COMMON
@given(CELLS)
def test_text_repairs(spark, values):
    assert _column(spark, values, X.strip_all_whitespace) == [py_strip(v) for v in values]
    assert _column(spark, values, X.repair_decimal_comma) == [py_repair(v) for v in values]
    assert _column(spark, values, X.scrub_numeric_text) == [py_scrub(v) for v in values]
    assert _column(spark, values, X.keep_ascii_digits) == [None if v is None else re.sub(r"[^0-9]", "", v)
                                                            for v in values]
