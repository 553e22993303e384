"""Bag comparison of result rows with NaN, float and timestamp normalisation."""

from __future__ import annotations

import datetime
import math


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def as_bag(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_key)
