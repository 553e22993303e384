"""Columns that follow from others: keys, redundant columns and rules that a table keeps."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence, Sized
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import text as X

# Rows, counted once per column set, that the search reads to rule sets out before it reads the whole table.
TRIAL_ROWS = 500_000
# Columns asked about at once for one column set, so that each has two bits of a number at least.
MOST_ASKED = 31

# Column sets and the columns that may follow from each, by position.
Open = dict[tuple[int, ...], set[int]]


def column_dependencies(df: DataFrame, max_columns: int = 2, trial_rows: int = TRIAL_ROWS) -> DataFrame:
    """Minimal dependencies between the columns of ``df``: ``determinant`` and ``dependent``.

    A set of columns determines another column if rows that agree in the set
    always agree in that column; NULL equals NULL and NaN equals NaN.
    ``determinant`` names at most ``max_columns`` columns in alphabetical
    order, joined by commas, of which none can be left out. A column with one
    value throughout follows from the empty set, as does every column of an
    empty table. Repeated rows change nothing.

    The search goes from small sets to larger ones and skips what smaller sets
    decide. For each size, some groups of agreeing rows are read first, about
    ``trial_rows`` rows in all, then eight times as many, and so on: one
    exception rules a dependency out for good, which is the fate of most. The
    rest is then checked on all rows, so the result is exact. Only one row per column set reaches the driver.

    Groups are told apart by 128-bit hashes. A group moves as a few numbers,
    however many columns are asked about: a 64-bit hash over all of them tells
    whether its rows agree, and a few bits of each column tell which one breaks
    the rule. Groups are merged inside each task before the shuffle, so a value
    that most rows share needs no task of its own.
    """
    names = sorted(df.columns)
    hashes = df.select(_hashes(names, 1).alias("cells"), _hashes(names, 2).alias("more"))
    n_rows = df.count()
    found: list[tuple[frozenset[int], int]] = []
    for size in range(max_columns + 1):
        open_ = {}
        for columns in combinations(range(len(names)), size):
            known = {dependent for part, dependent in found if part <= set(columns)}
            # A set with a column that follows from the others can't be minimal.
            dependents = set(range(len(names))) - set(columns) - known
            if dependents and not known & set(columns):
                open_[columns] = dependents
        budget, turns = trial_rows, count()
        while (one_in := n_rows * len(open_) // budget) > 1:
            kept, broken = _without_exception(hashes, open_, next(turns), one_in)
            open_ = {columns: kept.get(columns, set()) | broken.get(columns, set()) for columns in open_ if columns in kept or columns in broken}
            budget *= 8
        while open_:
            kept, open_ = _without_exception(hashes, open_, next(turns))
            found += [(frozenset(columns), dependent) for columns, dependents in kept.items() for dependent in dependents]
    rows = [(",".join(names[c] for c in sorted(part)), names[dependent]) for part, dependent in found]
    return df.sparkSession.createDataFrame(rows, "determinant string, dependent string")


def _hashes(names: Iterable[str], seed: int) -> Column:
    return F.array(*[F.xxhash64(F.lit(seed), X.col(c)) for c in names])


def _without_exception(hashes: DataFrame, open_: Open, turn: int, one_in: int = 1) -> tuple[Open, Open]:
    """The dependencies among ``open_`` that no group of agreeing rows was seen to break; one in ``one_in`` groups is read.

    The first part holds the column sets whose groups agree in all columns
    asked about. Those of the second part have exceptions, and the few bits
    compared for each column may have missed some, so what is left of them
    must be asked again. Each ``turn`` compares other bits.
    """
    asked = [(columns, sorted(dependents)[at: at + MOST_ASKED]) for columns, dependents in open_.items() for at in range(0, len(dependents), MOST_ASKED)]
    groups = _groups(hashes, asked, turn, one_in)
    seen = {r["n"]: r for r in groups.groupBy("n").agg(F.bool_or("broken").alias("broken"), F.bit_or("differ").alias("differ")).collect()}
    kept, broken = {}, {}
    for n, (columns, dependents) in enumerate(asked):
        # A set of which no group was read has no exception.
        differ, bits = seen[n]["differ"] if n in seen else 0, _bits(dependents)
        left = {c for i, c in enumerate(reversed(dependents)) if not (differ >> i * bits) % (1 << bits)}
        if left:
            part = broken if n in seen and seen[n]["broken"] else kept
            part[columns] = part.get(columns, set()) | left
    return kept, broken


def _bits(dependents: Sized) -> int:
    """Bits of each dependent column that fit into one number."""
    return 62 // len(dependents)


def _groups(hashes: DataFrame, asked: Sequence[tuple[tuple[int, ...], list[int]]], turn: int, one_in: int) -> DataFrame:
    """Per column set in ``asked`` and group of agreeing rows: whether its rows disagree in a dependent column, and in which bits."""
    questions = F.from_json(
        F.lit(json.dumps([{"n": n, "columns": columns, "dependents": dependents, "base": 1 << _bits(dependents)}
                          for n, (columns, dependents) in enumerate(asked)])),
        "array<struct<n: int, columns: array<int>, dependents: array<int>, base: bigint>>")
    if one_in > 1:
        questions = F.filter(questions, lambda q: F.pmod(_key("cells", q["columns"]), F.lit(one_in)) == 0)

    def some_bits(q: Column) -> Column:
        return F.aggregate(q["dependents"], F.lit(0).cast("bigint"), lambda before, c: before * q["base"] + F.shiftrightunsigned(
            F.get(F.col("cells"), c), turn % 64).bitwiseAND(q["base"] - 1))

    rows = hashes.select(F.inline(F.transform(questions, lambda q: F.struct(
        q["n"].alias("n"), _key("cells", q["columns"]).alias("k1"), _key("more", q["columns"]).alias("k2"),
        _key("cells", q["dependents"]).alias("all"), some_bits(q).alias("some")))))
    return rows.groupBy("n", "k1", "k2").agg(
        (F.min("all") != F.max("all")).alias("broken"), F.bit_or("some").bitwiseXOR(F.bit_and("some")).alias("differ"))


def _key(hashes: str, columns: Column) -> Column:
    """One hash of a row's cells in ``columns``."""
    return F.xxhash64(F.transform(columns, lambda c: F.get(F.col(hashes), c)))
