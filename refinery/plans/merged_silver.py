"""Stored silver that holds each sale once, kept up to date by merging newly landed files.

A sale is an id and a date. Files are delivered again, whole or in part, and
corrections land later, so the same sale comes in many lines. Its row is the
last line that cleaning keeps, by file name and then line number. Every stored
row remembers that line, so the outcome does not depend on which files one run
merges or on the order of the runs.

Rows lie in one folder per sale month and run. A run reads and writes only the
months that its new lines touch, under a folder of its own, and ends with one
small file in the log: the names of the merged files and of the months it
wrote. Nothing that readers use is changed before that file stands, so a run
that stops has no effect and is simply started again. Earlier months' folders
stay, for readers that still use them; remove them as storage needs it. One
run at a time may merge into a folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import text as X
from refinery.operators.rules import KEPT, select_where
from refinery.plans import property_sales as P
from refinery.session import join_path
from refinery.sources import csv_lines

_LOG_SCHEMA = "version long, run string, kind string, name string"
# The line a stored row came from, ahead of the silver columns so that rows of a sale compare by it first.
_ORIGIN = ["file_name", "line_no"]
_KEY = ["id", "date"]
_CELLS = [c for c in P.RAW_COLUMNS if c not in _KEY]


def delivered_sales(lines: DataFrame) -> DataFrame:
    """Landed lines that cleaning keeps: ``id``, ``date`` and ``latest``, the last line of each sale with its cells.

    Lines of one sale are merged inside each task before they move.
    """
    raw = csv_lines.parse_by_header(lines, P.RAW_COLUMNS, keep=_ORIGIN)
    tagged = P.classify(raw, carry=_ORIGIN)
    typed = P.silver_columns(P.RAW_COLUMNS, None)[:len(P.RAW_COLUMNS)]
    kept = select_where(tagged, F.col(P.OUTCOME) == F.lit(KEPT), [*[F.col(c) for c in _ORIGIN], *typed])
    return _last_lines(kept)


def _last_lines(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(F.max(F.struct(*_ORIGIN, *[X.col(c) for c in _CELLS])).alias("latest"))


class MergedSilver:
    """Merged sales below one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _log(self) -> DataFrame:
        path = join_path(self.folder, "log")
        # The first reader or writer starts the log; an existing one is left alone.
        self.spark.createDataFrame([], _LOG_SCHEMA).write.mode("ignore").parquet(path)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(path)

    def merged_files(self) -> DataFrame:
        """Names of all files merged so far."""
        return self._log().where("kind = 'file'").select(F.col("name").alias("file_name")).distinct()

    def months(self) -> dict[str, str]:
        """Every stored sale month with the run that last wrote it."""
        last = self._log().where("kind = 'month'").groupBy("name").agg(F.max_by("run", "version").alias("run"))
        return {r["name"]: r["run"] for r in last.collect()}

    def _read(self, months: dict[str, str]) -> DataFrame:
        types = P.SILVER_TYPES | {"file_name": T.StringType(), "line_no": T.IntegerType()}
        schema = T.StructType([T.StructField(c, types[c]) for c in [*_ORIGIN, *P.RAW_COLUMNS]])
        paths = [join_path(self.folder, "sales", f"run={run}", f"month={month}") for month, run in months.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, lines: DataFrame) -> list[str]:
        """Merge the files of ``lines`` that no earlier run has merged; returns the sale months written.

        ``lines`` holds whole files (``file_name``, ``line_no``, ``line``), old
        ones included or not. Lines that cleaning drops change nothing.
        """
        new = lines.join(self.merged_files(), "file_name", "left_anti")
        names = new.select("file_name").distinct()
        if names.isEmpty():
            return []
        run, version = uuid.uuid4().hex, (self._log().agg(F.max("version")).first()[0] or 0) + 1
        month = F.date_format("date", "yyyy-MM")
        # The new sales are stored, since they decide which months to read and are then merged into them.
        staged = join_path(self.folder, "work", run)
        delivered_sales(new).withColumn("month", month).write.parquet(staged)
        changed = self.spark.read.parquet(staged)
        touched = sorted(r["month"] for r in changed.select("month").distinct().collect())
        stored = self.months()
        earlier = self._read({m: stored[m] for m in touched if m in stored})
        if touched:
            both = earlier.unionByName(changed.select(*_KEY, "latest.*"))
            merged = _last_lines(both).select(*_KEY, "latest.*").withColumn("month", month)
            merged.hint("rebalance", "month").write.partitionBy("month").parquet(join_path(self.folder, "sales", f"run={run}"))
        done = names.select(F.lit("file").alias("kind"), F.col("file_name").alias("name"))
        if touched:
            done = done.union(changed.select(F.lit("month"), "month").distinct())
        # A single file, so the run counts as a whole or not at all.
        done.select(F.lit(version).cast("long").alias("version"), F.lit(run).alias("run"), "kind", "name").repartition(1).write.mode(
            "append").parquet(join_path(self.folder, "log"))
        return touched

    def read(self, as_of: _dt.date | str | None = None) -> DataFrame:
        """Every merged sale once, with the silver columns; ages count to ``as_of``."""
        return P.add_derived(self._read(self.months()).select(*[X.col(c) for c in P.RAW_COLUMNS]), as_of)
