"""Publishing jobs: silver layouts, the serving table and gold, each written and read back.

Every job writes under a new folder of the session's shared folder, so runs
never collide, and returns what it reads back from storage. The serving table
lies in a database reached over JDBC if ``refinery.serving.url`` and
``refinery.serving.driver`` name one, else in Spark's catalog. Jobs take its
name; without one, each run gets a table of its own, so what a job returned
does not change when another one runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from refinery import jobs
from refinery.plans import layers, quality
from refinery.plans import property_sales as P
from refinery.session import join_path, run_dir, shared_dir
from refinery.sources import files, object_store, serving


def serving_table(spark: SparkSession, table: str | None = None) -> layers.ServingTable:
    """The serving table: in the database named by session settings, else in Spark's catalog.

    ``refinery.serving.url`` and ``refinery.serving.driver`` (with optional
    ``refinery.serving.user`` and ``refinery.serving.password``) select a
    database reached over JDBC. Without them the table is declared in the
    session's catalog and stored under the shared folder. Without a name, the
    table is a new one.
    """
    table = table or f"{layers.GOLD_TABLE}_{uuid.uuid4().hex[:12]}"
    url = spark.conf.get("refinery.serving.url", None)
    if url:
        props = {}
        for key in ("user", "password"):
            value = spark.conf.get(f"refinery.serving.{key}", None)
            if value:
                props[key] = value
        target = serving.JdbcTarget(url, spark.conf.get("refinery.serving.driver"), layers.GOLD_SCHEMA_NAME,
                                    table, props)
        return serving.JdbcServingTable(target)
    folder = join_path(shared_dir(spark), "serving")
    return serving.CatalogServingTable(layers.GOLD_SCHEMA_NAME, table,
                                       location=join_path(folder, layers.GOLD_SCHEMA_NAME, table),
                                       schema_location=join_path(folder, layers.GOLD_SCHEMA_NAME))


def _storage(spark: SparkSession, name: str) -> layers.Storage:
    return layers.Storage(run_dir(spark, name))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver read with its own schema, as the gold job reads it."""
    return jobs.snapshot(spark, data_dir)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver written as Parquet, replacing the target, and read back."""
    storage = _storage(spark, "sink_parquet")
    snap = jobs.snapshot(spark, data_dir)
    files.write_parquet(snap, storage.gold_parquet)
    return files.read_parquet(spark, storage.gold_parquet, snap.schema)


def _sink_layout(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    storage = _storage(spark, "sink_" + layout)
    snap = jobs.snapshot(spark, data_dir)
    keys, _ = layers.SILVER_LAYOUTS[layout]
    files.write_parquet(snap, storage.silver(layout), keys, rebalance=layout not in layers.FEW_VALUE_LAYOUTS)
    return layers.read_silver(spark, storage, snap.schema, layout)


def sink_partition_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver partitioned by age, one folder per idade_imovel, read back."""
    return _sink_layout(spark, data_dir, "idade_imovel")


def sink_partition_renovation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver partitioned by renovation flag then renovation year, read back."""
    return _sink_layout(spark, data_dir, "foi_renovado_yr_renovated")


def sink_partition_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver partitioned by lot-size band, read back."""
    return _sink_layout(spark, data_dir, "classificacao_tamanho_imovel")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver exported as headerless CSV and read back by position."""
    storage = _storage(spark, "sink_csv")
    snap = jobs.snapshot(spark, data_dir)
    files.write_csv(snap, storage.gold_csv, header=False)
    return layers.gold_csv(spark, storage, snap.schema)


def layout_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver written in all four layouts; per layout, its row count and whether it holds the same rows."""
    storage = _storage(spark, "layout_consistency")
    snap = jobs.snapshot(spark, data_dir)
    layers.write_silver(snap, storage)
    return layers.layout_consistency(spark, storage, snap)


def partition_pruned_read(spark: SparkSession, data_dir: str, band: str = "medio") -> DataFrame:
    """One size band read from the band-partitioned layout, scanning only that band's folder."""
    storage = _storage(spark, "partition_pruned_read")
    snap = jobs.snapshot(spark, data_dir)
    files.write_parquet(snap, storage.silver("classificacao_tamanho_imovel"), ["classificacao_tamanho_imovel"],
                        rebalance=False)
    return layers.read_band(spark, storage, snap.schema, band)


def silver_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from the raw records and stored in four layouts; the unpartitioned copy read back."""
    storage = _storage(spark, "silver_publish")
    return layers.publish_silver(jobs.raw(spark, data_dir), storage, jobs.run_date(spark))


def rerun_single_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt alone from stored bronze over silver an earlier run stored; stored silver read back."""
    storage = _storage(spark, "rerun_single_layer")
    layers.write_silver(jobs.snapshot(spark, data_dir), storage)
    layers.publish_silver(jobs.raw(spark, data_dir), storage, jobs.run_date(spark))
    return layers.read_silver(spark, storage, P.SILVER_SCHEMA)


def sink_declared_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stored silver loaded into the declared serving table, schema and table created if missing."""
    target = serving_table(spark, table)
    layers.declare_gold(spark, target)
    return layers.load_gold(jobs.snapshot(spark, data_dir), target)


def sink_jdbc_truncate(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stored silver loaded twice into the serving table by emptying and refilling it; the second load replaces the first."""
    target = serving_table(spark, table)
    layers.declare_gold(spark, target)
    snap = jobs.snapshot(spark, data_dir)
    layers.load_gold(snap, target)
    return layers.load_gold(snap, target)


def gold_publish(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stored silver published to the serving table, gold Parquet and a headerless gold CSV."""
    storage = _storage(spark, "gold_publish")
    target = serving_table(spark, table)
    layers.declare_gold(spark, target)
    return layers.publish_gold(jobs.snapshot(spark, data_dir), storage, target)


def zipcode_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and price quartiles per zip code over stored silver."""
    return quality.zipcode_price_summary(jobs.snapshot(spark, data_dir))


def resale_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale and the price change of every property sold more than once."""
    return quality.resale_price_change(jobs.snapshot(spark, data_dir))


def medallion_run(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bronze, silver, serving-table declaration and gold in order; the serving table read back."""
    storage = _storage(spark, "medallion_run")
    return layers.run_medallion(jobs.lines(spark, data_dir), storage, serving_table(spark, table), jobs.run_date(spark))


def object_store_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver written to and read back from object storage configured by session settings.

    The location is the shared folder, or ``refinery.objectstore.uri`` when set.
    """
    store = object_store.ObjectStore.from_conf(spark)
    base = spark.conf.get("refinery.objectstore.uri", None) or run_dir(spark, "object_store_io")
    uri = join_path(base, "silver", f"snapshot-{uuid.uuid4().hex[:8]}")
    snap = jobs.snapshot(spark, data_dir)
    object_store.write_parquet(snap, uri, store)
    return object_store.read_parquet(spark, uri, store, snap.schema)



# -- DuckDB statements of the results, over the input tables ------------------------------------------

def _snapshot_columns(floors_double: bool = False) -> str:
    out = []
    for c in layers.GOLD_COLUMNS:
        if c.name == "date":
            out.append('CAST("date" AS TIMESTAMP) AS "date"')
        elif c.name == "floors" and floors_double:
            out.append('CAST("floors" AS DOUBLE) AS "floors"')
        else:
            out.append(f'"{c.name}"')
    return ", ".join(out)


# Stored silver as it reads back from any file layout.
SNAPSHOT_SQL = f"SELECT {_snapshot_columns()} FROM sales_silver_snapshot"
# Stored silver as the serving table declares it: floors widened to double.
SERVED_SNAPSHOT_SQL = f"SELECT {_snapshot_columns(True)} FROM sales_silver_snapshot"

SCAN_PARQUET_SQL = SNAPSHOT_SQL
SINK_PARQUET_SQL = SNAPSHOT_SQL
SINK_PARTITION_AGE_SQL = SNAPSHOT_SQL
SINK_PARTITION_RENOVATION_SQL = SNAPSHOT_SQL
SINK_PARTITION_SIZE_SQL = SNAPSHOT_SQL
SINK_CSV_SQL = SNAPSHOT_SQL
OBJECT_STORE_IO_SQL = SNAPSHOT_SQL
SINK_DECLARED_TABLE_SQL = SERVED_SNAPSHOT_SQL
SINK_JDBC_TRUNCATE_SQL = SERVED_SNAPSHOT_SQL
GOLD_PUBLISH_SQL = SERVED_SNAPSHOT_SQL
PARTITION_PRUNED_READ_SQL = SNAPSHOT_SQL + " WHERE classificacao_tamanho_imovel = 'medio'"
LAYOUT_CONSISTENCY_CHECK_SQL = (
    "SELECT layout, (SELECT count(*) FROM sales_silver_snapshot) AS n, true AS same_rows FROM (VALUES "
    + ", ".join(f"('{name}')" for name in layers.SILVER_LAYOUTS) + ") t(layout)")
SILVER_PUBLISH_SQL = jobs.SILVER_CLEAN_SQL
RERUN_SINGLE_LAYER_SQL = jobs.SILVER_CLEAN_SQL
MEDALLION_RUN_SQL = ("SELECT " + ", ".join(
    f'CAST("{c.name}" AS DOUBLE) AS "{c.name}"' if c.name == "floors" else f'"{c.name}"' for c in layers.GOLD_COLUMNS)
    + f" FROM ({jobs.LANDED_SILVER_SQL}) s")

RESALE_PRICE_CHANGE_SQL = """
WITH daily AS (SELECT id, "date", min(price) AS price FROM sales_silver_snapshot GROUP BY id, "date"),
ends AS (SELECT id, min("date") AS first_date, arg_min(price, "date") AS first_price,
                max("date") AS last_date, arg_max(price, "date") AS last_price FROM daily GROUP BY id)
SELECT id, first_date, first_price, last_date, last_price,
       CASE WHEN isfinite(first_price) AND isfinite(last_price) THEN last_price - first_price END AS price_change
FROM ends WHERE first_date < last_date
"""
