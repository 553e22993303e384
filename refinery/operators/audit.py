"""Audits: list the rows, or the cells, that break a rule.

An audit reports only rows on which its check is false; cells that cannot be
read are not listed. Each audit is a narrow filter or a one-pass expansion,
so it scales with the scan alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import text as X


def failing_checks(df: DataFrame, checks: Sequence[tuple[str, Column]], keep: Sequence[str],
                   label: str = "rule") -> DataFrame:
    """One row per (row, failed check): the check's name followed by the ``keep`` columns.

    ``checks`` pairs a name with a condition that is true when the row must be
    listed. A row failing two checks appears twice; all checks are evaluated
    in the same pass.
    """
    entries = F.array(*[F.struct(F.coalesce(cond, F.lit(False)).alias("hit"), F.lit(name).alias(label))
                        for name, cond in checks])
    hits = F.filter(entries, lambda e: e["hit"])
    return df.select(F.explode(hits).alias("__check"), *[X.col(k) for k in keep]).select(
        F.col("__check")[label].alias(label), *[X.col(k) for k in keep])


def failing_cells(df: DataFrame, checks: Sequence[tuple[str, Column, Column]],
                  name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per failing cell: the check's name and the cell's text.

    ``checks`` holds (name, failed condition, value). A NULL condition is not a failure.
    """
    entries = F.array(*[F.struct(F.coalesce(cond, F.lit(False)).alias("hit"), F.lit(name).alias(name_col),
                                 value.cast("string").alias(value_col))
                        for name, cond, value in checks])
    return df.select(F.inline(F.filter(entries, lambda e: e["hit"]))).drop("hit")


def pattern_matrix(df: DataFrame, columns: Sequence[str], pattern: str) -> DataFrame:
    """For rows where some non-NULL cell fails ``pattern``: one boolean per column.

    True where the cell matches, false where it fails, NULL where it is NULL.
    """
    flags = [X.col(c).rlike(pattern).alias(c) for c in columns]
    any_fail = F.lit(False)
    for c in columns:
        any_fail = any_fail | F.coalesce(~X.col(c).rlike(pattern), F.lit(False))
    return df.where(any_fail).select(*flags)
