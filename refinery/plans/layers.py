"""The bronze, silver and gold layers of the property-sales pipeline, as stored datasets.

Layers pass data only through storage, so any layer can be rerun on its own
from the stored layer before it, and a rerun replaces what it wrote before.

* Bronze: the landed CSV files, parsed by their own headers and written back
  as CSV with a header and every cell exactly as landed.
* Silver: cleaned rows, written once unpartitioned and then in three
  partitioned layouts. The layouts are built by reading the stored
  unpartitioned copy back, which cuts the lineage of the cleaning and costs a
  columnar scan instead of caching the whole table.
* Serving table: declared once (schema and table created if missing), then
  emptied and reloaded from stored silver.
* Gold: stored silver unchanged, published to the serving table, a Parquet
  dataset and a headerless CSV export.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import text as X
from refinery.operators import derive
from refinery.operators.rules import KEPT
from refinery.plans import property_sales as P
from refinery.session import join_path
from refinery.sources import csv_lines, files, serving
from refinery.sources.object_store import ObjectStore

# Silver layouts: name, partition columns and folder name.
SILVER_LAYOUTS = {
    "unpartitioned": ((), "silver"),
    "idade_imovel": (("idade_imovel",), "part_idade_imovel"),
    "foi_renovado_yr_renovated": (("foi_renovado", "yr_renovated"), "part_renovado_ano"),
    "classificacao_tamanho_imovel": (("classificacao_tamanho_imovel",), "part_tamanho_imovel"),
}

# Layouts whose partition values are few by construction (three size bands):
# each task writes at most that many files, so they are written without the
# rebalancing shuffle. Ages and renovation years have many values and are
# rebalanced first.
FEW_VALUE_LAYOUTS = {"classificacao_tamanho_imovel"}

GOLD_TABLE = "house_sales_gold"
GOLD_SCHEMA_NAME = "gold"
GOLD_PARQUET = "house_sales_gold_parquet"
GOLD_CSV = "house_sales_gold_csv"

# Serving-table declaration: stored silver's columns in stored order, floors widened
# to double, zipcode text of at most 20 characters and the size band at most 15.
GOLD_COLUMNS = [
    serving.DeclaredColumn("id", T.LongType()),
    serving.DeclaredColumn("date", T.TimestampType()),
    serving.DeclaredColumn("price", T.DoubleType()),
    serving.DeclaredColumn("bathrooms", T.IntegerType()),
    serving.DeclaredColumn("bedrooms", T.IntegerType()),
    serving.DeclaredColumn("sqft_living", T.DoubleType()),
    serving.DeclaredColumn("sqft_lot", T.DoubleType()),
    serving.DeclaredColumn("floors", T.DoubleType()),
    serving.DeclaredColumn("waterfront", T.BooleanType()),
    serving.DeclaredColumn("view", T.IntegerType()),
    serving.DeclaredColumn("condition", T.DoubleType()),
    serving.DeclaredColumn("grade", T.DoubleType()),
    serving.DeclaredColumn("sqft_above", T.DoubleType()),
    serving.DeclaredColumn("sqft_basement", T.DoubleType()),
    serving.DeclaredColumn("yr_built", T.IntegerType()),
    serving.DeclaredColumn("yr_renovated", T.IntegerType()),
    serving.DeclaredColumn("zipcode", T.StringType(), 20),
    serving.DeclaredColumn("lat", T.DoubleType()),
    serving.DeclaredColumn("long", T.DoubleType()),
    serving.DeclaredColumn("sqft_living15", T.DoubleType()),
    serving.DeclaredColumn("sqft_lot15", T.DoubleType()),
    serving.DeclaredColumn("idade_imovel", T.IntegerType()),
    serving.DeclaredColumn("foi_renovado", T.BooleanType()),
    serving.DeclaredColumn("tem_porao", T.BooleanType()),
    serving.DeclaredColumn("classificacao_tamanho_imovel", T.StringType(), 15),
]


@dataclass(frozen=True)
class Storage:
    """Folders of the layers under one base path or URI, and the object store that holds them, if any."""

    base: str
    store: ObjectStore | None = None

    @property
    def options(self) -> dict[str, str]:
        """Connection settings for every read and write of a layer."""
        return self.store.options() if self.store else {}

    @property
    def bronze(self) -> str:
        return join_path(self.base, "bronze", "property_sales")

    def silver(self, layout: str = "unpartitioned") -> str:
        return join_path(self.base, "silver", SILVER_LAYOUTS[layout][1])

    @property
    def gold_parquet(self) -> str:
        return join_path(self.base, "gold", GOLD_PARQUET)

    @property
    def gold_csv(self) -> str:
        return join_path(self.base, "gold", GOLD_CSV)

    @property
    def quarantine(self) -> str:
        return join_path(self.base, "quarantine", "property_sales")

    @property
    def tagged(self) -> str:
        """Every raw row of the last silver run with its outcome, kept for deriving silver and the quarantine."""
        return join_path(self.base, "work", "silver_tagged")


# -- bronze --------------------------------------------------------------------------------------

def parse_landed(lines: DataFrame) -> DataFrame:
    """Landed CSV lines to raw rows: one per data line, cells bound by each file's header."""
    return csv_lines.parse_by_header(lines, P.RAW_COLUMNS)


def parse_landed_files(spark: SparkSession, landing: str, store: ObjectStore | None = None) -> DataFrame:
    """Every file below ``landing``, read straight from storage, cells bound by each file's own header."""
    reader = spark.read.options(**(store.options() if store else {})).option("recursiveFileLookup", "true")
    return csv_lines.parse_text_files(reader.text(landing), P.RAW_COLUMNS)


def land_bronze(raw: DataFrame, storage: Storage) -> DataFrame:
    """Write the parsed rows to bronze as CSV with a header, replacing the last copy; return it read back."""
    files.write_csv(raw, storage.bronze, header=True, options=storage.options)
    return read_bronze(raw.sparkSession, storage)


def read_bronze(spark: SparkSession, storage: Storage) -> DataFrame:
    return files.read_csv_strings(spark, storage.bronze, P.RAW_COLUMNS, storage.options)


# -- silver --------------------------------------------------------------------------------------

def write_silver(silver: DataFrame, storage: Storage, schema: T.StructType | None = None) -> DataFrame:
    """Store silver in its four layouts, replacing earlier copies; return the unpartitioned copy.

    The partitioned layouts are written from the stored unpartitioned copy.
    """
    spark = silver.sparkSession
    schema = schema or silver.schema
    files.write_parquet(silver, storage.silver(), options=storage.options)
    stored = files.read_parquet(spark, storage.silver(), schema, storage.options)
    for layout, (keys, _) in SILVER_LAYOUTS.items():
        if keys:
            files.write_parquet(stored, storage.silver(layout), keys, layout not in FEW_VALUE_LAYOUTS, storage.options)
    return stored


def read_silver(spark: SparkSession, storage: Storage, schema: T.StructType,
                layout: str = "unpartitioned") -> DataFrame:
    """A stored silver layout read back with the declared schema and column order."""
    return files.read_parquet(spark, storage.silver(layout), schema, storage.options)


def publish_silver(raw: DataFrame, storage: Storage, as_of: _dt.date | str | None = None,
                   quarantine: bool = False) -> DataFrame:
    """Clean raw rows to silver and store all four layouts; optionally store the rejected rows too.

    With ``quarantine`` the rows are classified once: a tagged dataset holds,
    per raw row, its outcome and either its typed silver cells or its raw
    cells and first failing step. Silver and the quarantine are then read
    from it (nested-column pruning reads only the side each needs), so the
    CPU-heavy classification never runs twice.
    """
    as_of = derive.resolve_as_of(as_of)
    if not quarantine:
        silver = P.silver_clean(raw, as_of)
        return write_silver(silver, storage, silver.schema)
    spark = raw.sparkSession
    tagged = P.classify(raw)
    kept = F.col(P.OUTCOME) == F.lit(KEPT)
    raw_cells = [X.col(c) for c in raw.columns] + [F.col(P.OUTCOME).alias("rule")]
    packed = tagged.select(
        F.col(P.OUTCOME),
        F.when(kept, F.struct(*P.silver_columns(raw.columns, as_of))).alias("silver"),
        F.when(~kept, F.struct(*raw_cells)).alias("rejected"))
    files.write_parquet(packed, storage.tagged, options=storage.options)
    stored = files.read_parquet(spark, storage.tagged, options=storage.options)
    silver = stored.where(F.col(P.OUTCOME) == F.lit(KEPT)).select("silver.*")
    result = write_silver(silver, storage)
    files.write_parquet(stored.where(F.col(P.OUTCOME) != F.lit(KEPT)).select("rejected.*"), storage.quarantine,
                        options=storage.options)
    return result


def layout_consistency(spark: SparkSession, storage: Storage, expected: DataFrame) -> DataFrame:
    """One row per silver layout: its row count and whether it holds ``expected``'s rows as a bag.

    Every layout is read back with the expected schema and column order, and
    all of them are compared with ``expected`` in one aggregation.
    """
    stored = {layout: read_silver(spark, storage, expected.schema, layout) for layout in SILVER_LAYOUTS}
    return files.bags_match(expected, stored, "layout").select(
        "layout", "n", F.col("same").alias("same_rows"))


def read_band(spark: SparkSession, storage: Storage, schema: T.StructType, band: str) -> DataFrame:
    """Rows of one size band from the band-partitioned layout; only that band's folder is scanned."""
    stored = read_silver(spark, storage, schema, "classificacao_tamanho_imovel")
    return stored.where(F.col("classificacao_tamanho_imovel") == F.lit(band))


# -- gold ----------------------------------------------------------------------------------------

ServingTable = serving.CatalogServingTable | serving.JdbcServingTable


def declare_gold(spark: SparkSession, table: ServingTable) -> None:
    """Create the serving schema and table if missing."""
    table.declare(spark, GOLD_COLUMNS)


def load_gold(silver: DataFrame, table: ServingTable) -> DataFrame:
    """Empty the serving table and reload it from stored silver; returns the table read back."""
    return table.load(silver, GOLD_COLUMNS)


def publish_gold(silver: DataFrame, storage: Storage, table: ServingTable) -> DataFrame:
    """Publish stored silver unchanged to the serving table, gold Parquet and a headerless gold CSV.

    Returns the serving table read back.
    """
    served = load_gold(silver, table)
    files.write_parquet(silver, storage.gold_parquet, options=storage.options)
    files.write_csv(silver, storage.gold_csv, header=False, options=storage.options)
    return served


def gold_csv(spark: SparkSession, storage: Storage, schema: T.StructType) -> DataFrame:
    """The gold CSV export read back by position with ``schema``."""
    return files.read_csv(spark, storage.gold_csv, schema=schema, header=False, options=storage.options)


# -- the whole run -------------------------------------------------------------------------------

def run_medallion(lines: DataFrame, storage: Storage, table: ServingTable,
                  as_of: _dt.date | str | None = None, layers: Sequence[str] = ("bronze", "silver", "ddl", "gold")) -> DataFrame:
    """Run the layers in order, each reading what the previous one stored.

    ``layers`` selects a subset for a rerun; a layer that is skipped must have
    been stored by an earlier run. ``as_of`` is resolved once for the run.
    Returns what the last selected layer stored: after gold, the serving
    table read back.
    """
    spark = lines.sparkSession
    return _run_layers(spark, lambda: parse_landed(lines), storage, table, as_of, layers)


def run_medallion_from_files(spark: SparkSession, landing: str, storage: Storage, table: ServingTable,
                             as_of: _dt.date | str | None = None,
                             layers: Sequence[str] = ("bronze", "silver", "ddl", "gold")) -> DataFrame:
    """As :func:`run_medallion`, from the CSV text files below ``landing``.

    The settings of ``storage.store`` hold for the landed files too.
    """
    return _run_layers(spark, lambda: parse_landed_files(spark, landing, storage.store), storage, table, as_of, layers)


def _run_layers(spark: SparkSession, raw: Callable[[], DataFrame], storage: Storage, table: ServingTable,
                as_of: _dt.date | str | None, layers: Sequence[str]) -> DataFrame:
    as_of = derive.resolve_as_of(as_of)
    result = None
    if "bronze" in layers:
        result = land_bronze(raw(), storage)
    if "silver" in layers:
        result = publish_silver(read_bronze(spark, storage), storage, as_of)
    if "ddl" in layers:
        declare_gold(spark, table)
        result = table.read(spark)
    if "gold" in layers:
        result = publish_gold(read_silver(spark, storage, P.SILVER_SCHEMA), storage, table)
    if result is None:
        raise ValueError("name at least one of bronze, silver, ddl and gold")
    return result
