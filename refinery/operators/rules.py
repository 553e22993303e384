"""Validation rules: a rule is a name and a boolean column.

One rule drives three things: a filter that keeps the rows where it holds
(NULL counts as a failure), a list of the rows where it is false, and a count
of failures. An ordered list of rules also gives each rejected row the first
rule that removes it, in a single projection, so keeping, quarantining and
reconciling rows never needs more than one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import text as X

KEPT = "kept"


@dataclass(frozen=True)
class Rule:
    """A named condition a valid row satisfies."""

    name: str
    holds: Column

    def passes(self) -> Column:
        """True only when the condition is true; NULL counts as a failure."""
        return F.coalesce(self.holds, F.lit(False))


def all_hold(rules: Iterable[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [r.passes() for r in rules], F.lit(True))


def enforce(df: DataFrame, rules: Iterable[Rule] | Rule) -> DataFrame:
    """Keep the rows on which every rule holds."""
    rules = [rules] if isinstance(rules, Rule) else list(rules)
    return df.where(all_hold(rules))


def select_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """Project ``columns`` from the rows where ``condition`` is true, in one pass.

    A plain ``where`` above heavy projections is pushed below them by the
    optimizer, which copies every projected expression into the predicate and
    evaluates it twice (once to filter, once to project). Packing each row into
    a zero- or one-element array and expanding it with ``inline`` keeps the
    projection and the decision together, so each expression runs once per row.
    """
    packed = F.filter(F.array(F.struct(*columns)), lambda _: F.coalesce(condition, F.lit(False)))
    return df.select(F.inline(packed))


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows on which the rule is false; rows where it is NULL are not listed."""
    return df.where(~rule.holds)


def first_failure(rules: Sequence[Rule], kept: str = KEPT) -> Column:
    """The name of the first rule in order that fails, or ``kept`` when all hold."""
    expr = None
    for r in rules:
        expr = F.when(~r.passes(), F.lit(r.name)) if expr is None else expr.when(~r.passes(), F.lit(r.name))
    return F.lit(kept) if expr is None else expr.otherwise(F.lit(kept))


def failure_counts(df: DataFrame, rules: Sequence[Rule], name_col: str = "rule",
                   count_col: str = "n_failed") -> DataFrame:
    """One row per rule with the number of rows it fails, each rule checked alone.

    All rules are counted in one aggregation (partial aggregates per task, one
    tiny shuffle), then turned into rows.
    """
    agg = df.agg(*[F.count_if(~r.passes()).alias(f"c{i}") for i, r in enumerate(rules)])
    pairs = ", ".join(f"'{r.name}', c{i}" for i, r in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {pairs}) as (`{name_col}`, `{count_col}`)")


def matches_rule(name: str, column: str, pattern: str) -> Rule:
    return Rule(name, X.col(column).rlike(pattern))


def all_match_rule(name: str, columns: Iterable[str], pattern: str) -> Rule:
    """Every listed column fully matches ``pattern``."""
    return Rule(name, reduce(lambda a, b: a & b, [X.col(c).rlike(pattern) for c in columns], F.lit(True)))


def not_null_rule(name: str, columns: Iterable[str]) -> Rule:
    return Rule(name, reduce(lambda a, b: a & b, [X.col(c).isNotNull() for c in columns], F.lit(True)))
