"""Silver built incrementally as landed CSV files arrive, with Structured Streaming.

A text file stream picks up new files in the landing folder in arrival order;
each micro-batch holds whole files, so a file's header (its first line) is
always in the same batch as its data lines. The batch is parsed by header and
cleaned as in the batch job, and its silver rows are written to a folder named
for the batch. Progress lives in the checkpoint: a batch that is replayed
after a crash rewrites the same folder, so no file is processed twice or
skipped, and a restart resumes after the last committed batch. Reading the
silver folder gives every batch's rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.operators import derive
from refinery.plans import property_sales as P
from refinery.session import join_path
from refinery.sources import csv_lines, files

BATCH_COLUMN = "stream_batch"


def start_silver_stream(spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint_dir: str,
                        as_of: _dt.date | str, max_files_per_trigger: int = 10_000,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream from landed files to silver.

    With ``available_now`` the query processes every file present when it
    starts, in batches of at most ``max_files_per_trigger`` files, and stops.
    ``as_of`` is fixed for the whole stream.
    """
    as_of = derive.resolve_as_of(as_of)
    source = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(landing_dir)
              .select("value", "_metadata"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        silver = P.silver_clean(csv_lines.parse_text_files(batch, P.RAW_COLUMNS), as_of)
        files.write_parquet(silver, join_path(silver_dir, f"{BATCH_COLUMN}={batch_id}"))

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint_dir: str,
                        as_of: _dt.date | str, max_files_per_trigger: int = 10_000) -> None:
    """Process every landed file not yet processed, then stop."""
    query = start_silver_stream(spark, landing_dir, silver_dir, checkpoint_dir, as_of, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_stream_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """All silver rows the stream has appended, with the silver schema."""
    return spark.read.parquet(silver_dir).select(*[f.name for f in P.SILVER_SCHEMA.fields])


def compact_stream_silver(spark: SparkSession, silver_dir: str, target: str) -> DataFrame:
    """Rewrite every batch folder the stream appended into one silver dataset at ``target``.

    Run it between stream runs (the stream keeps appending to ``silver_dir``);
    ``target`` is replaced and read back with the silver schema.
    """
    files.write_parquet(read_stream_silver(spark, silver_dir), target)
    return files.read_parquet(spark, target, P.SILVER_SCHEMA)
