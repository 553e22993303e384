"""Vector codes against assignments and means written out in plain Python, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import vector_codes


def _nearest(part, book):
    """Index and squared distance of the nearest entry, the lower index on a tie."""
    return min(((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book)))[::-1]


def _brute(vectors, parts, entries, rounds):
    """Codebooks and codes of ``(id, vector)`` rows in order of id."""
    cut = [[[math.floor(256 * x) for x in v[p * len(v) // parts: (p + 1) * len(v) // parts]] for p in range(parts)] for _, v in sorted(vectors)]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [_nearest(row[p], book)[0] for row in cut]
            groups = [[row[p] for row, n in zip(cut, near) if n == i] for i in range(len(book))]
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
    return books, [[_nearest(row[p], books[p]) for p in range(parts)] for row in cut]


@pytest.mark.parametrize("dim, parts, entries", [(8, 4, 5), (6, 2, 8), (4, 4, 64)])
def test_codes_equal_brute_force(spark, dim, parts, entries):
    random = np.random.default_rng(dim)
    # Few distinct values give shared beginnings, repeated parts and ties.
    vectors = [(i, [float(x) / 256 + 0.001 for x in random.integers(-4, 5, dim)]) for i in range(200)]
    odd = [(900, None), (901, []), (902, [None] * dim), (903, [float("nan")] * dim), (904, [float("inf")] * dim), (905, [0.5] * (dim + 1))]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("code", F.lit("clash")).repartition(5)
    books = vector_codes.fit_codebooks(rows, parts=parts, entries=entries)
    expected, codes = _brute(vectors, parts, entries, 2)
    assert books.tolist() == expected
    found = {r["vec_id"]: r for r in vector_codes.encode_vectors(rows, books).collect()}
    assert all(found[i]["code"] is None and found[i]["error"] is None for i, _ in odd)
    for (i, _), code in zip(sorted(vectors), codes):
        assert list(found[i]["code"]) == [entry for entry, _ in code] and found[i]["error"] == sum(d for _, d in code)


def test_trie_shares_and_splits_levels(monkeypatch):
    random = np.random.default_rng(1)
    parts, entries = random.integers(-3, 3, (3000, 4)), random.integers(-3, 3, (20, 4))
    monkeypatch.setattr(vector_codes, "NODES", 7)
    found, distance = vector_codes.nearest_entries(parts, entries)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_decoded_vectors_and_odd_tables(spark):
    rows = spark.createDataFrame([(i, [i / 4, -i / 4]) for i in range(4)] * 2 + [(9, None)], "vec_id long, embedding array<double>")
    books = vector_codes.fit_codebooks(rows, parts=2, entries=8)
    decoded = vector_codes.decode_vectors(vector_codes.encode_vectors(rows, books), books).collect()
    assert len(decoded) == 9
    assert all(r["decoded"] is None if r["embedding"] is None else np.allclose(r["decoded"], r["embedding"], atol=1 / 256) for r in decoded)
    for none in (rows.where("false"), rows.where("vec_id = 9")):
        books = vector_codes.fit_codebooks(none, parts=2)
        assert books.size == 0 and vector_codes.encode_vectors(none, books).where("code IS NOT NULL").count() == 0
    huge = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert vector_codes.encode_vectors(huge, vector_codes.fit_codebooks(huge.where("vec_id = 2"), parts=2)).where("error < 0").count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(rows, entries=300)
