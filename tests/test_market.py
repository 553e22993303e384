"""Price index, price model and market report on made-up sales, against direct computations."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.jobs import snapshot
from refinery.plans import market, price_model


def _quarter(date):
    return datetime.date(date.year, 3 * ((date.month - 1) // 3) + 1, 1)


def test_index_equals_dense_least_squares(spark):
    random = np.random.default_rng(4)
    rows = []
    for home in range(150):
        # Homes of one group are sold up to 2022 and those of the other from 2023 on, so no chain links the two.
        first = datetime.datetime(2020 if home % 3 else 2023, 1, 1, tzinfo=datetime.timezone.utc)
        for day in {int(d) for d in random.integers(0, 700, 1 + home % 4)}:
            rows.append((home, first + datetime.timedelta(days=day), float(random.integers(100, 900))))
    odd = [(0, rows[0][1], rows[0][2] + 5), rows[0], (1, rows[0][1], float("nan")), (1, rows[0][1], float("inf")), (2, rows[0][1], -1.0)]
    found = {r["quarter"]: r for r in market.repeat_sales_index(spark.createDataFrame(rows + odd, "id long, date timestamp, price double")).collect()}
    by_home = {}
    for home, date, price in sorted(rows):
        by_home.setdefault(home, []).append((_quarter(date), np.log(price)))
    pairs = [(a, b) for sales in by_home.values() for a, b in zip(sales, sales[1:])]
    quarters = sorted({q for sales in by_home.values() for q, _ in sales})
    assert sorted(found) == quarters
    linked = [q for q in quarters if q < datetime.date(2023, 1, 1)]
    base = min(a[0] for a, _ in pairs)
    matrix = np.zeros((len(pairs) + 1, len(linked)))
    right = np.zeros(len(pairs) + 1)
    for i, ((a, x), (b, y)) in enumerate(pairs):
        if a in linked:
            matrix[i, linked.index(b)] += 1
            matrix[i, linked.index(a)] -= 1
            right[i] = y - x
    matrix[-1, linked.index(base)] = 1
    levels = np.linalg.lstsq(matrix, right, rcond=None)[0]
    for q in quarters:
        assert found[q]["n_pairs"] == sum(b[0] == q for _, b in pairs)
        assert found[q]["price_index"] == (pytest.approx(100 * np.exp(levels[linked.index(q)])) if q in linked else None)


def test_index_without_pairs(spark):
    once = spark.sql("SELECT 1L AS id, timestamp'2024-01-05' AS date, 5D AS price")
    assert [tuple(r) for r in market.repeat_sales_index(once).collect()] == [(datetime.date(2024, 1, 1), 0, None)]
    assert market.repeat_sales_index(once.where("false")).collect() == []


def test_later_prices_inform_no_prediction(spark, sf_medium):
    silver = snapshot(spark, sf_medium)
    found = price_model.predicted_prices(silver).collect()
    assert len(found) == silver.where("date >= '2024-01-01'").count()
    assert all(0 < r["predicted_price"] < float("inf") for r in found)
    median = silver.where("date < '2024-01-01' AND price < double('inf')").agg(F.median("price")).first()[0]
    priced = [r for r in found if r["price"] < float("inf")]
    error = sum(abs(r["predicted_price"] - r["price"]) for r in priced) / sum(abs(median - r["price"]) for r in priced)
    assert error < 0.85
    changed = silver.withColumn("price", F.when(F.col("date") >= "2024-01-01", F.col("price") * 7 + 1).otherwise(F.col("price")))
    again = price_model.predicted_prices(changed).collect()
    assert np.allclose(*([p for *_, p in sorted((r["id"], r["date"], r["predicted_price"]) for r in rows)] for rows in (found, again)), rtol=1e-9)
    with pytest.raises(ValueError):
        price_model.predicted_prices(silver, "1990-01-01")
