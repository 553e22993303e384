"""Sale versions and lookups against states rebuilt from the messages, on made-up changes."""

import datetime

import numpy as np

from refinery.plans import history

START = datetime.datetime(2024, 1, 30, tzinfo=datetime.timezone.utc)


def _changes(spark):
    random = np.random.default_rng(7)
    prices = [100.0, 200.0, None, float("nan")]
    rows = []
    for i in range(300):
        withdrawn = bool(random.integers(0, 4) == 0)
        landed = START + datetime.timedelta(days=int(random.integers(0, 90)))
        price = None if withdrawn else prices[random.integers(0, 4)]
        rows.append((i, landed, int(random.integers(0, 12)), START - datetime.timedelta(days=int(random.integers(0, 2)) * 40), withdrawn,
                     price, None if withdrawn else 900.0, None, None if withdrawn else "64001"))
    return rows, spark.createDataFrame(rows, "change_id long, landed_at timestamp, id long, date timestamp, withdrawn boolean, price double,"
                                             " sqft_living double, grade double, zipcode string")


def _standing(rows, until, before=False):
    """Price text of each sale by the messages landed up to a moment."""
    state = {}
    for change, landed, home, date, withdrawn, price, *_ in sorted(rows, key=lambda r: (r[1], r[0])):
        if landed < until or landed == until and not before:
            state[home, date] = None if withdrawn else str(price)
    return {sale: price for sale, price in state.items() if price}


def test_any_moment_can_be_looked_up(spark):
    rows, changes = _changes(spark)
    kept = history.keep_history(changes)
    versions = kept.collect()
    for day in (0, 1, 17, 45, 89, 200):
        at = START + datetime.timedelta(days=day)
        found = {(r["id"], r["date"].replace(tzinfo=datetime.timezone.utc)): str(r["price"]) for r in history.known_at(kept, at.isoformat()).collect()}
        assert found == _standing(rows, at)
    # Neighbouring versions differ, or have a gap between them.
    by_sale = {}
    for r in sorted(versions, key=lambda r: (r["id"], r["date"], r["valid_from"])):
        last = by_sale.get((r["id"], r["date"]))
        assert last is None or last["valid_to"] < r["valid_from"] or last["valid_to"] == r["valid_from"] and str(last["price"]) != str(r["price"])
        by_sale[r["id"], r["date"]] = r


def test_restatements_count_what_stood_by_each_month(spark):
    rows, changes = _changes(spark)
    found = history.restatements(changes).collect()
    assert {(str(r["sale_month"]), str(r["known_at"])) for r in found} == {
        ("2023-12-01" if m == 12 else "2024-01-01", f"2024-{k:02}-01") for m in (12, 1) for k in range(1 if m == 12 else 2, 6)}
    for r in found:
        until = datetime.datetime.combine(r["known_at"], datetime.time(), datetime.timezone.utc)
        prices = [p for (_, date), p in _standing(rows, until, before=True).items() if f"{date:%Y-%m}" == f"{r['sale_month']:%Y-%m}"]
        assert r["n_sales"] == len(prices) and r["total_price"] == sum(float(p) for p in prices if p not in ("None", "nan"))
