"""Calendar columns in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def utc_month(moment: Column) -> Column:
    """The first day of a timestamp's UTC month."""
    return F.trunc(utc_date(moment), "month")


def utc_quarter(moment: Column) -> Column:
    """The first day of a timestamp's UTC quarter."""
    return F.trunc(utc_date(moment), "quarter")
