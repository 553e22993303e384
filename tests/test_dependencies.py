"""Column dependencies, checked against a comparison of all pairs of rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from refinery.operators import dependencies
from refinery.operators.dependencies import column_dependencies

COLUMNS = ["b", "a", "odd, name", "d", "e"]


def _cell(value):
    return "NaN" if value != value else value


def _brute_force(rows, max_columns):
    names = sorted(COLUMNS)
    rows = [{c: _cell(v) for c, v in zip(COLUMNS, row)} for row in rows]

    def determines(part, dependent):
        return all(p[dependent] == q[dependent] for p, q in combinations(rows, 2) if all(p[c] == q[c] for c in part))

    found = []
    for size in range(max_columns + 1):
        for part in combinations(names, size):
            for dependent in set(names) - set(part):
                smaller = any(set(p) <= set(part) and d == dependent for p, d in found)
                if not smaller and determines(part, dependent):
                    found.append((part, dependent))
    return sorted((",".join(part), dependent) for part, dependent in found)


def _rows(seed):
    rng = random.Random(seed)
    out = []
    for _ in range(60):
        b, a = rng.choice([None, "", "x", "y"]), rng.choice([float("nan"), 0.0, 1.0, None])
        out.append((b, a, rng.randint(0, 9), f"{b}-{_cell(a)}", seed % 2 or rng.randint(0, 1)))
    return out + out[:5]


def _found(spark, rows, **options):
    df = spark.createDataFrame(rows, "b string, a double, `odd, name` int, d string, e int")
    return sorted(tuple(r) for r in column_dependencies(df, **options).collect())


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("trial_rows", [500_000, 100])
def test_dependencies_equal_brute_force(spark, seed, trial_rows):
    rows = _rows(seed)
    expected = _brute_force(rows, 2)
    assert ("a,b", "d") in expected and (("", "e") in expected) == (seed == 1)
    assert _found(spark, rows, trial_rows=trial_rows) == expected


def test_three_columns_and_a_single_exception(spark):
    rows = _rows(4)
    assert _found(spark, rows, max_columns=3) == _brute_force(rows, 3)
    broken = [*rows, (*rows[0][:3], "exception", rows[0][4])]
    assert ("a,b", "d") not in _found(spark, broken)


def test_every_column_of_an_empty_table_is_constant(spark):
    assert _found(spark, []) == sorted(("", c) for c in COLUMNS)


def test_groups_are_as_wide_for_many_columns_as_for_one(spark):
    hashes = spark.range(4).selectExpr("transform(sequence(0, 24), c -> xxhash64(c, id)) AS cells").selectExpr("cells", "cells AS more")
    one, many = (dependencies._groups(hashes, [((0,), dependents)], 0, 1) for dependents in ([1], list(range(1, 25))))
    assert one.schema == many.schema and len(many.columns) == 5
    assert {r["broken"] for r in many.collect()} == {False}


def test_more_columns_than_fit_into_one_number(spark):
    names = [f"c{i:02}" for i in range(70)]
    # Columns up to c39 follow from c00, save c05 and c35, which break the rule in one row of a thousand.
    df = spark.range(1000).selectExpr(*[
        f"CASE WHEN {i} >= 40 THEN hash(id, {i}) WHEN {i} IN (5, 35) AND id = 777 THEN -1 ELSE id % 100 * {i + 1} END AS {c}" for i, c in enumerate(names)])
    for trial_rows in (500_000, 100):
        found = {r["dependent"] for r in column_dependencies(df, 1, trial_rows).collect() if r["determinant"] == "c00"}
        assert found == {c for i, c in enumerate(names) if 0 < i < 40 and i not in (5, 35)}
