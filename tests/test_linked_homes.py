"""Homes under several ids, on a made-up register with slips, chains, neighbours and gaps."""

import pytest

from refinery.operators.components import connected_components
from refinery.plans.linked_homes import linked_homes

NEAR = 0.0005  # about 55 metres


def test_spellings_slips_and_chains_are_one_home(spark):
    rows = [
        (10, "1420-B", "Oak Street", 39.0, -94.0), (4, "1420b", "OAK STRET", 39.0 + NEAR, -94.0), (30, "1420 B", "oak  street!", 39.0 + 4 * NEAR, -94.0),
        # Within reach of the second only, and two edits from it.
        (7, "1420B", "Oak Stet", 39.0 - 1.5 * NEAR, -94.0),
        (11, "1422", "Oak Street", 39.0, -94.0), (12, "1420B", "Elm Street", 39.0, -94.0),
        (13, "-", "Oak Street", 39.0, -94.0), (14, "-", "Oak Street", 39.0, -94.0), (15, "1420B", None, 39.0, -94.0),
        (16, "1420B", "Oak Street", None, -94.0), (17, "1420B", "Oak Street", float("nan"), -94.0),
    ] + [(100 + i, "5", "Ash Lane", 10.0, 10.0) for i in range(200)]
    register = spark.createDataFrame(rows, "id long, house_number string, street string, lat double, long double")
    found = {r["id"]: (r["home_id"], r["n_ids"]) for r in linked_homes(register).collect()}
    assert found == {i: (4, 3) for i in (4, 7, 10)} | {30: (30, 1)} | {i: (i, 1) for i in range(11, 18)} | {100 + i: (100, 200) for i in range(200)}
    assert linked_homes(register.where("false")).count() == 0


@pytest.mark.parametrize("edges, roots", [([(i, i + 1) for i in range(20)], {i: 0 for i in range(21)}), ([(5, 5), (None, 1)], {}), ([(2, 1), (4, 3)], {1: 1, 2: 1, 3: 3, 4: 3})])
def test_components(spark, edges, roots):
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["root"] for r in found} == roots
