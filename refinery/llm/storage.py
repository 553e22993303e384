"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import run_dir


def store(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    The result no longer depends on the work that made it, so losing an
    executor costs a re-read and not a recomputation, and a table that is
    used several times is computed once. ``zstd`` makes texts smaller than the
    default ``compression`` does, at some cost in time.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has no more: those whose id hashes into the needed share.

    The same ids are drawn however the table is stored, and no task or
    driver sorts them.
    """
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
