"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from refinery.__main__ import find_job, main
from refinery.jobs import cleaning
from tests.helpers import as_bag


def test_runs_a_job_and_writes_its_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "bands")
    assert main(["silver_band_counts", sf_small, "--out", out, "--as-of", "2026-06-24"]) == 0
    got = spark.read.parquet(out).collect()
    assert as_bag(got) == as_bag(cleaning.silver_band_counts(spark, sf_small).collect())


def test_unknown_or_private_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("_keep")
