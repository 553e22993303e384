"""Neighbour means against all pairs, on made-up places with ties, shared positions, poles and the date line."""

import math

import numpy as np
import pytest

from refinery.operators.neighbours import neighbour_means


def _metres(a, b):
    h = math.sin(math.radians(a[0] - b[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1, h))) + 0.5)


def _expected(places, k):
    out = {}
    for i, lat, long, _ in places:
        away = sorted((_metres((lat, long), (p[1], p[2])), p[3]) for p in places if p[0] != i)
        near = [v for d, v in away if d <= away[min(k, len(away)) - 1][0]] if away else []
        out[i] = (len(near), sum(near) / len(near) if near else None)
    return out


def _town(n, spread, seed, at=(39.0, -94.0)):
    random = np.random.default_rng(seed)
    return [(at[0] + float(y), at[1] + float(x)) for y, x in random.normal(0, spread, (n, 2)).round(4)]


PLACES = {
    "towns and lone farms": _town(120, 0.001, 1) + _town(60, 0.05, 2) + _town(5, 3, 3),
    "one tower block": [(39.0, -94.0)] * 40 + _town(20, 0.01, 4),
    "a street of equal gaps": [(0.0, i / 100) for i in range(50)],
    "poles and date line": [(89.9 + i / 1000, i * 40.0 - 180) for i in range(9)] + [(10.0, 179.99 + i / 100) for i in range(-5, 2)] + [(10.0, -179.99)],
    "few": [(1.0, 1.0), (-1.0, -179.0)],
    "one": [(1.0, 1.0)],
}


@pytest.mark.parametrize("name", PLACES)
def test_means_equal_all_pairs(spark, name):
    places = [(i, lat, long, float(i * i % 97)) for i, (lat, long) in enumerate(PLACES[name])]
    odd = [(1000, None, 1.0, 5.0), (1001, float("nan"), 1.0, 5.0)]
    table = spark.createDataFrame(places + odd, "id long, lat double, long double, size double")
    found = {r["id"]: (r["n_neighbours"], r["size"]) for r in neighbour_means(table, ["size"], 15).collect()}
    assert found.pop(1000) == found.pop(1001) == (0, None)
    expected = _expected(places, 15)
    assert {i: n for i, (n, _) in found.items()} == {i: n for i, (n, _) in expected.items()}
    assert all(found[i][1] == pytest.approx(expected[i][1]) for i in found)
