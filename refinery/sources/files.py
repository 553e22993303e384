"""File readers and writers for the layers: CSV in, Parquet in the middle, CSV and Parquet out.

Every writer replaces the target's earlier contents. Partitioned writes use
static overwrite, so a value the new data lacks leaves no directory behind,
and by default rebalance their rows on the partition columns first: adaptive
execution then cuts a hot value (most homes were never renovated) into
several files of the advisory size instead of one task writing it all, and
no task writes one small file per partition value. A layout with only a
handful of values can skip that shuffle (``rebalance=False``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import text as X
from refinery.session import run_dir

# Stands for NULL when CSV is read back. It never occurs in cell text, so an
# unquoted empty field reads as NULL and a quoted empty field ("") reads as
# the empty string.
_NULL_MARK = "\u0000"

# Timestamps are written with microseconds so a round trip loses nothing.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Cell text is kept exactly: no trimming on either side, in either direction.
_KEEP_WHITESPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, header: bool = False, options: Mapping[str, str] | None = None) -> None:
    """Replace the CSV files at ``path`` with ``df``; cell text is written exactly."""
    (df.write.mode("overwrite")
     .options(**_KEEP_WHITESPACE)
     .option("header", str(header).lower())
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .options(**dict(options or {}))
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, header: bool = True,
             infer: bool = False, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV files. With a schema, fields bind by position; otherwise every column
    is text unless ``infer`` asks Spark to infer types with an extra pass.

    NULL and the empty string stay distinct, and whitespace is kept.
    """
    reader = (spark.read.options(**_KEEP_WHITESPACE)
              .option("header", str(header).lower())
              .option("nullValue", _NULL_MARK)
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .options(**dict(options or {})))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str],
                     options: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV files with a header as text columns ``columns``.

    The header of every file is checked against ``columns``, so a file with
    another column order fails instead of binding cells to the wrong names.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema=schema, header=True,
                    options={"enforceSchema": "false", **dict(options or {})})


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True,
                  options: Mapping[str, str] | None = None) -> None:
    """Replace the Parquet dataset at ``path``, optionally partitioned by ``partition_by``."""
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a Parquet dataset, plain or partitioned.

    With ``schema`` the partition columns take their declared types (a boolean
    directory value comes back as a boolean) and the columns come back in the
    schema's order rather than with partition columns last.
    """
    reader = spark.read.options(**dict(options or {}))
    if schema is None:
        return reader.parquet(path)
    return reader.schema(schema).parquet(path).select(*[X.col(f.name) for f in schema.fields])


def bags_match(expected: DataFrame, candidates: Mapping[str, DataFrame], name_col: str = "name") -> DataFrame:
    """One row per candidate: its row count ``n`` and ``same``, true when it holds exactly
    ``expected``'s rows with the same multiplicities.

    All frames are tagged and counted in a single aggregation keyed by the full
    row (partial aggregation merges copies inside each task), so checking any
    number of candidates costs one shuffle. NaN equals NaN and NULL equals NULL.
    """
    names = list(expected.columns)
    cols = [X.col(c) for c in names]
    tag = "__source"
    tagged = expected.select(*cols, F.lit(-1).alias(tag))
    labels = list(candidates)
    for i, label in enumerate(labels):
        tagged = tagged.unionByName(candidates[label].select(*cols, F.lit(i).alias(tag)))
    per_row = tagged.groupBy(*cols).agg(
        F.count_if(F.col(tag) == F.lit(-1)).alias("__expected"),
        *[F.count_if(F.col(tag) == F.lit(i)).alias(f"__c{i}") for i in range(len(labels))])
    summary = per_row.agg(
        *[F.sum(f"__c{i}").alias(f"__n{i}") for i in range(len(labels))],
        *[F.count_if(F.col(f"__c{i}") != F.col("__expected")).alias(f"__bad{i}") for i in range(len(labels))])
    rows = F.array(*[F.struct(F.lit(label).alias(name_col),
                              F.coalesce(F.col(f"__n{i}"), F.lit(0)).cast("bigint").alias("n"),
                              (F.col(f"__bad{i}") == F.lit(0)).alias("same"))
                     for i, label in enumerate(labels)])
    return summary.select(F.inline(rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared folder and read back.

    What follows no longer depends on the work that made it: several readers
    share one computation, a lost executor costs a re-read, and joins know
    the table's size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
