"""Incremental silver: stopping and restarting gives the batch result, with no file twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from refinery.plans import layers
from refinery.plans import property_sales as P
from refinery.streaming import incremental as S
from tests.helpers import as_bag


def _land(lines, landing):
    # One text file per landed file, its lines in order.
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.mode("append").partitionBy("file_name").text(landing))


def test_restart_gives_batch_result(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/property_sales_csv_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    half = names[: len(names) // 2]
    landing, silver, checkpoint = (os.path.join(scratch, p) for p in ("landing", "silver", "checkpoint"))

    _land(lines.where(F.col("file_name").isin(half)), landing)
    S.run_until_caught_up(spark, landing, silver, checkpoint, "2026-06-24", max_files_per_trigger=2)
    # A rerun with nothing new processes nothing.
    S.run_until_caught_up(spark, landing, silver, checkpoint, "2026-06-24", max_files_per_trigger=2)
    _land(lines.where(~F.col("file_name").isin(half)), landing)
    S.run_until_caught_up(spark, landing, silver, checkpoint, "2026-06-24", max_files_per_trigger=2)

    got = S.read_stream_silver(spark, silver)
    expected = P.silver_clean(layers.parse_landed(lines), "2026-06-24").collect()
    assert as_bag(got.collect()) == as_bag(expected)
    compacted = S.compact_stream_silver(spark, silver, os.path.join(scratch, "compacted"))
    assert as_bag(compacted.collect()) == as_bag(expected)
