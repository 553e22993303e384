"""Data-quality profiles over text columns, each computed in one pass.

Per-column counts are one global aggregation (partial aggregates per task, a
single-row shuffle). Frequency tables and distinct counts group on the value,
so a value held by a third of all rows is collapsed by the map-side partial
aggregate before anything moves. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import text as X


def empty_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: for each column, the number of cells equal to the empty string."""
    names = list(df.columns if columns is None else columns)
    return df.agg(*[F.count_if(X.col(c) == F.lit("")).alias(c) for c in names])


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: for each column, the number of NULL cells."""
    names = list(df.columns if columns is None else columns)
    return df.agg(*[F.count_if(X.col(c).isNull()).alias(c) for c in names])


def _to_long(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
             value_col: str = "value") -> DataFrame:
    """One row per (row, column): the column's name and its cell as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), X.col(c).cast("string").alias(value_col))
                      for c in columns])
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None,
                   numeric_pattern: str = X.UNSIGNED_DECIMAL) -> DataFrame:
    """One row per column: NULL, empty, distinct and numeric-looking counts, text bounds, longest cell.

    The cells are first counted per (column, value), which collapses repeated
    values before the shuffle, then folded per column. Text compares by code
    point and lengths count code points.
    """
    names = list(df.columns if columns is None else columns)
    spark = df.sparkSession
    per_value = (_to_long(df, names)
                 .groupBy("column_name", "value")
                 .agg(F.count(F.lit(1)).alias("cnt")))
    v, cnt = F.col("value"), F.col("cnt")
    per_column = per_value.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), cnt)).alias("n_null"),
        F.sum(F.when(v == F.lit(""), cnt)).alias("n_empty"),
        F.count(v).alias("n_distinct"),
        F.sum(F.when(v.rlike(numeric_pattern), cnt)).alias("n_unsigned_decimal"),
        F.min(v).alias("min_text"),
        F.max(v).alias("max_text"),
        F.max(F.length(v)).alias("max_length"),
    )
    # The column list is metadata, bounded by the schema, so it is broadcast.
    order = spark.createDataFrame([(c, i) for i, c in enumerate(names)], "column_name string, position int")
    out = F.broadcast(order).join(per_column, "column_name", "left")
    return out.select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_null", "n_empty", "n_distinct", "n_unsigned_decimal")],
        "min_text", "max_text",
        F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
    )


def cardinality_estimate(df: DataFrame, columns: Sequence[str] | None = None,
                         relative_sd: float = 0.03, buckets: int = 16) -> DataFrame:
    """One row per column: an estimate of its distinct non-NULL cells.

    Cells are expanded to (column, value) pairs and split into ``buckets``
    disjoint value buckets by a 32-bit Murmur3 hash, which is independent of
    the 64-bit hash inside the sketches. Each (column, bucket) is sketched with
    HyperLogLog++ at ``relative_sd``; each value lands in exactly one bucket,
    so the bucket estimates add up to the column's. The independent bucket
    errors average out (about relative_sd / sqrt(buckets) overall, well inside
    5%), small buckets are counted exactly by linear counting, and the final
    merge of per-task sketches is spread over columns x buckets reducers
    instead of one reducer per column. Counts of 0 and 1 are exact and the
    result does not depend on row order.
    """
    names = list(df.columns if columns is None else columns)
    bucket = F.pmod(F.hash(F.col("value")), F.lit(buckets))
    per_bucket = (_to_long(df, names)
                  .groupBy("column_name", bucket.alias("bucket"))
                  .agg(F.approx_count_distinct("value", relative_sd).alias("d")))
    per_column = per_bucket.groupBy("column_name").agg(F.sum("d").cast("double").alias("estimated_distinct"))
    order = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return F.broadcast(order).join(per_column, "column_name", "left").select(
        "column_name", F.coalesce(F.col("estimated_distinct"), F.lit(0.0)).alias("estimated_distinct"))


def _row_hashes(names: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row, ``k1`` and ``k2``. Each cell is hashed by itself, so that a NULL keeps its place."""
    return [F.xxhash64(*[F.xxhash64(F.lit(seed), X.col(c)) for c in names]).alias(f"k{seed}") for seed in (1, 2)]


def _repeated(rows: DataFrame) -> DataFrame:
    """The hashes ``k1`` and ``k2`` that occur more than once. Copies are merged inside each task before the shuffle."""
    return rows.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > F.lit(1)).select("k1", "k2")


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None, count_col: str = "n") -> DataFrame:
    """Each distinct full row that occurs more than once, with its number of copies.

    NULL equals NULL. Rows are first counted by a 128-bit hash, so that a task
    remembers a few bytes of each row and not its cells. Only rows whose hash
    occurs again are then compared in full, which keeps the result exact.
    """
    names = list(df.columns if columns is None else columns)
    hashes = _row_hashes(names)
    # The repeated hashes are the smaller side: held in memory, they let the rows stream past unsorted.
    repeated = _repeated(df.select(*hashes)).hint("shuffle_hash")
    rows = df.select(F.struct(*[X.col(c) for c in names]).alias("row"), *hashes).join(repeated, ["k1", "k2"], "left_semi")
    return (rows.select("row.*").groupBy(*[X.col(c) for c in names])
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > F.lit(1)))


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of distinct full rows that occur two or more times, told apart by 128-bit hashes."""
    names = list(df.columns if columns is None else columns)
    return _repeated(df.select(*_row_hashes(names))).agg(F.count(F.lit(1)).alias("n_groups"))


def format_label(c: Column, classes: Sequence[tuple[str, str]], otherwise: str) -> Column:
    """The label of the first pattern the text fully matches, else ``otherwise`` (NULL too)."""
    expr = None
    for label, pattern in classes:
        cond = F.coalesce(c.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def value_counts(df: DataFrame, column: Column | str, label: str = "value", count_col: str = "n") -> DataFrame:
    """Frequency table of one column or expression; NULL forms its own group."""
    return df.groupBy(X.as_column(column).alias(label)).agg(F.count(F.lit(1)).alias(count_col))


def multi_value_counts(df: DataFrame, columns: dict[str, Column], name_col: str = "column_name",
                       value_col: str = "value", count_col: str = "n") -> DataFrame:
    """Frequency tables of several columns or expressions in one scan.

    Each row is expanded into one (name, value) pair per table and the pairs
    are counted together.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias(name_col), v.cast("string").alias(value_col))
                      for k, v in columns.items()])
    return df.select(F.inline(pairs)).groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct cells of one column; NULL appears once if present."""
    return df.select(X.col(column)).distinct()


def count_where(df: DataFrame, condition: Column, name: str = "n") -> DataFrame:
    """One row: the number of rows on which ``condition`` is true."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias(name))


def describe_text_number(df: DataFrame, column: str) -> DataFrame:
    """Summary of a text column that holds numbers.

    n counts non-NULL cells; n_numeric, mean, sample standard deviation and the
    numeric bounds cover the cells that read as numbers; the text bounds compare
    the raw cells by code point.
    """
    c = X.col(column)
    x = X.number(c)
    return df.agg(
        F.count(c).alias("n"),
        F.count(x).alias("n_numeric"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(c).alias("min_text"),
        F.max(c).alias("max_text"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    Each task keeps only its own best ``k`` rows before they are merged, so at
    most ``k`` rows per task ever move; ranking the merged ``k`` rows needs no
    partitioning.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).alias(rank_col), *[X.col(c) for c in df.columns])
