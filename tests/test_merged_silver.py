"""Merging landed files into stored silver: any grouping, order or interruption of the runs gives the same sales."""

import os

import pytest

from refinery.plans import property_sales as P
from refinery.plans.merged_silver import MergedSilver
from tests.helpers import as_bag
from tests.test_rules import SALE


def _file(day, number, *sales):
    """Lines of a made-up landed file; columns run backwards in every second file."""
    names = P.RAW_COLUMNS[::-1] if number % 2 else P.RAW_COLUMNS
    rows = [names, *[[(SALE | s)[c] for c in names] for s in sales]]
    return [(f"landing/dt=2024-{day}/f_{number:03}.csv", i, ",".join(r)) for i, r in enumerate(rows, 1)]


FILES = [
    _file("02-01", 1, {"id": "1", "price": "100"}, {"id": "2", "price": "200"}, {"id": "ID-1", "price": "110"}),
    _file("02-01", 2, {"id": "2", "price": "210"}, {"id": "1", "date": "20240301T000000", "price": "130"}),
    # A broken re-delivery changes nothing; a sale of another month stays apart.
    _file("02-02", 3, {"id": "2", "price": "sold"}, {"id": "3", "price": "300", "date": "20240201T000000"}),
    _file("02-03", 4, {"id": "1", "price": "120"}),
    _file("02-03", 5),
]
EXPECTED = {(1, "2024-01", 120.0), (1, "2024-03", 130.0), (2, "2024-01", 210.0), (3, "2024-02", 300.0)}


def _lines(spark, *files):
    return spark.createDataFrame([line for f in files for line in f], "file_name string, line_no int, line string")


def _sales(silver):
    rows = silver.read("2026-06-24").collect()
    assert len({(r["id"], r["date"]) for r in rows}) == len(rows)
    return {(r["id"], f"{r['date']:%Y-%m}", r["price"]) for r in rows}


@pytest.mark.parametrize("runs", [[[0, 1, 2, 3, 4]], [[0], [1], [2], [3], [4]], [[3, 4], [0], [1, 2], [3]], [[0, 1], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4]]])
def test_any_grouping_of_files_gives_the_same_sales(spark, scratch, runs):
    silver = MergedSilver(spark, os.path.join(scratch, "silver"))
    assert _sales(silver) == set()
    for files in runs:
        silver.merge(_lines(spark, *[FILES[i] for i in files]))
    assert _sales(silver) == EXPECTED
    assert silver.merge(_lines(spark, *FILES)) == [] and _sales(silver) == EXPECTED


def test_only_touched_months_are_written(spark, scratch):
    silver = MergedSilver(spark, scratch)
    assert silver.merge(_lines(spark, *FILES[:3])) == ["2024-01", "2024-02", "2024-03"]
    before = silver.months()
    assert silver.merge(_lines(spark, *FILES)) == ["2024-01"]
    after = silver.months()
    assert {m for m in after if after[m] != before[m]} == {"2024-01"}


def test_a_stopped_run_leaves_no_trace(spark, scratch, monkeypatch):
    silver = MergedSilver(spark, scratch)
    silver.merge(_lines(spark, *FILES[:2]))
    before = as_bag(silver.read("2026-06-24").collect())

    def stop(self, *_):
        raise KeyboardInterrupt

    # Everything is written but for the log entry, which is the only single-partition write.
    with monkeypatch.context() as m:
        m.setattr(type(silver.merged_files()), "repartition", stop)
        with pytest.raises(KeyboardInterrupt):
            silver.merge(_lines(spark, *FILES))
    assert as_bag(silver.read("2026-06-24").collect()) == before
    silver.merge(_lines(spark, *FILES))
    assert _sales(silver) == EXPECTED
