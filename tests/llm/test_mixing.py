"""Source mixes against the method written out for one source at a time, on made-up documents."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import mixing


def _expected_targets(sizes, weights, repeats=3):
    """Shares by weight, the excess over the limit dealt again until there is none."""
    total, targets, full = sum(sizes), [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        rest = total - sum(repeats * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [repeats * s if i in full else rest * weights[i] / weight for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in full and targets[i] > repeats * s}
        if not over:
            break
        full |= over
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    """A hot source, small ones, a NULL one, one without words, equal sizes, a very long text and clashing columns."""
    random = np.random.default_rng(3)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", int(random.integers(0, 40)), "x") for i in range(4000)]
    rows += [(5000 + i, None, 5, None) for i in range(50)] + [(6000, "empty", 0, "x"), (6001, "empty", None, "x"), (6002, "s1", 3000, "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, size long, copies string")


def test_targets_and_copies(spark, docs):
    weights = mixing.repeating_weights(docs)
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    rows = mixed.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.collect())
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    names = [*sorted(s for s in by_source if s is not None), None]
    sizes = [sum(r["size"] or 0 for r in by_source[s]) for s in names]
    targets = _expected_targets(sizes, [i % 3 + 1 for i in range(len(names))])
    assert sum(targets) == pytest.approx(sum(sizes))
    for name, size, target in zip(names, sizes, targets):
        of = by_source[name]
        assert {r["source_size"] for r in of} == {size} and of[0]["target"] == pytest.approx(target)
        taken = sum((r["size"] or 0) * r["copies"] for r in of)
        # One document of the last draw at most, which are shorter than a hundredth of the target.
        assert abs(taken - target) <= 0.01 * target or len(of) < 100
        assert all(0 <= r["copies"] <= 3 for r in of)


def test_copies_are_the_whole_numbers_crossed(spark):
    random = np.random.default_rng(2)
    rows = [(i, "a" if i % 3 else None, int(random.integers(0, 9)), i * 7 % 1000, int(random.integers(0, 3 * mixing.UNIT + 1))) for i in range(1000)]
    table = spark.createDataFrame(rows, "row long, source string, size long, place long, stretch long")
    found = mixing.drawn_copies(table, 5, 1).collect()
    offsets = {r["source"]: r["o"] for r in table.select("source").distinct().withColumn("o", F.expr(f"pmod(xxhash64(source, 1), {mixing.UNIT}L)")).collect()}
    for source, at in offsets.items():
        line = sorted((r["size"], r["place"] % 5, r["place"], r["stretch"], r["copies"]) for r in found if r["source"] == source)
        assert len(line) == sum(r[1] == source for r in rows)
        for *_, stretch, copies in line:
            assert copies == (at + stretch) // mixing.UNIT - at // mixing.UNIT
            at += stretch


def test_same_mix_however_stored(docs):
    weights = mixing.repeating_weights(docs)
    first = {(r["doc_id"], r["copies"]) for r in mixing.mix_sources(docs, weights).collect()}
    again = {(r["doc_id"], r["copies"]) for r in mixing.mix_sources(docs.repartition(7, "size"), weights).collect()}
    other = {(r["doc_id"], r["copies"]) for r in mixing.mix_sources(docs, weights, seed=9).collect()}
    assert first == again != other


def test_repeated_rows_weights_and_empty_tables(spark, docs):
    repeated = docs.where("source = 's1'").union(docs.where("source = 's1'"))
    weights = spark.createDataFrame([("s1", 1.0), ("unknown", 5.0)], "source string, weight double")
    assert {r["copies"] for r in mixing.mix_sources(repeated, weights).collect()} == {1}
    assert mixing.mix_sources(docs.where("source = 's2'"), weights).agg(F.sum("copies")).first()[0] == 0
    assert mixing.mix_sources(docs.where("false"), weights).count() == 0
    rows = spark.createDataFrame([(1, 0), (2, 3), (3, 1)], "doc_id long, copies long")
    assert sorted(r["doc_id"] for r in mixing.repeat_rows(rows).collect()) == [2, 2, 2, 3]


def test_words_are_counted_between_ascii_white_space(spark):
    texts = [None, "", " \t\n", "a", " naïve x  b\x0b\x1cc\n", "w " * 5000]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", mixing.word_count(F.col("text")))
    assert [n for _, n in sorted(found.collect())] == [0, 0, 0, 1, 3, 5000]
