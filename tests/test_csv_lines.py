"""Landed CSV lines parsed by each file's header, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

from refinery.plans import layers
from refinery.plans import property_sales as P
from tests.helpers import as_bag

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _python_parse(rows):
    """Brute force: group lines by file, read each file with the csv module, bind by header."""
    files = defaultdict(list)
    for r in rows:
        files[r["file_name"]].append((r["line_no"], r["line"]))
    out = []
    for lines in files.values():
        lines.sort()
        header = next(csv.reader([lines[0][1]]))
        for _, text in lines[1:]:
            raw_fields = _split_keep_quotes(text)
            values = next(csv.reader(io.StringIO(text))) if text else [""]
            cells = [None if f == "" else v for f, v in zip(raw_fields, values)]
            by_name = dict(zip(header, cells))
            out.append(tuple(by_name.get(c) for c in P.RAW_COLUMNS))
    return out


def _split_keep_quotes(text):
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def test_parse_matches_csv_module(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/property_sales_csv_lines.parquet")
    got = layers.parse_landed(lines).collect()
    assert as_bag(got) == as_bag(_python_parse(lines.collect()))
    assert len(got) == lines.where("line_no > 1").count()


def test_bronze_round_trip_keeps_cells(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/property_sales_csv_lines.parquet")
    storage = layers.Storage(scratch)
    first = layers.land_bronze(layers.parse_landed(lines), storage).collect()
    again = layers.land_bronze(layers.parse_landed(lines), storage).collect()
    parsed = layers.parse_landed(lines).collect()
    assert as_bag(first) == as_bag(parsed) == as_bag(again)


def test_landed_text_files_parse_like_the_lines(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/property_sales_csv_lines.parquet")
    landing = f"{scratch}/landing"
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.partitionBy("file_name").text(landing))
    # Small files are packed several to a split and large ones cut into many: both must keep headers right.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = layers.parse_landed_files(spark, landing).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert as_bag(got) == as_bag(layers.parse_landed(lines).collect())
