"""The serving table: a declared table in Spark's catalog or in a database reached over JDBC.

A load replaces every row of an existing table and never drops or redefines
it. Before anything is emptied, the input is checked against the declaration
in one aggregation pass: the columns must match by name, and every value must
fit its declared type and text length. Loading truncates and then inserts,
which is not atomic; rerunning the load repairs an interrupted one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import text as X


@dataclass(frozen=True)
class DeclaredColumn:
    """A column of a serving table: name, Spark type and, for text, a maximum length."""

    name: str
    data_type: T.DataType
    max_length: int | None = None

    def sql_type(self) -> str:
        if self.max_length is not None:
            return f"VARCHAR({self.max_length})"
        return self.data_type.simpleString().upper()


class SchemaMismatch(ValueError):
    """The input does not match the declared table, so nothing was loaded."""


def declared_struct(columns: Sequence[DeclaredColumn]) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.data_type) for c in columns])


def column_types_option(columns: Sequence[DeclaredColumn]) -> str:
    """The ``createTableColumnTypes`` option: every column with its declared SQL type."""
    return ", ".join(f"{c.name} {c.sql_type()}" for c in columns)


def check_fits(df: DataFrame, columns: Sequence[DeclaredColumn]) -> None:
    """Fail unless ``df`` has exactly the declared columns and every value fits.

    One aggregation counts, per column, the values that do not survive a cast
    to the declared type and the text longer than the declared length.
    """
    declared = [c.name for c in columns]
    missing = [c for c in declared if c not in df.columns]
    extra = [c for c in df.columns if c not in declared]
    if missing or extra:
        raise SchemaMismatch(f"input does not match the declared table: missing {missing}, extra {extra}")
    checks = []
    for c in columns:
        v = X.col(c.name)
        cast = v.try_cast(c.data_type)
        bad = v.isNotNull() & cast.isNull()
        if isinstance(df.schema[c.name].dataType, T.FractionalType) and isinstance(c.data_type, T.IntegralType):
            bad = bad | (cast != v)
        if c.max_length is not None:
            bad = bad | (F.length(v.cast("string")) > F.lit(c.max_length))
        checks.append(F.count_if(bad).alias(c.name))
    counts = df.agg(*checks).first()
    bad_cols = {k: v for k, v in counts.asDict().items() if v}
    if bad_cols:
        raise SchemaMismatch(f"values do not fit the declared table: {bad_cols}")


def conform(df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """The input's columns by name, in the declared order and types."""
    return df.select(*[X.col(c.name).cast(c.data_type).alias(c.name) for c in columns])


# -- Spark catalog -------------------------------------------------------------------------------

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def declare_catalog_table(spark: SparkSession, schema_name: str, table: str,
                          columns: Sequence[DeclaredColumn], location: str | None = None,
                          schema_location: str | None = None) -> str:
    """Create the schema and the Parquet table if missing; an existing table is left as it is."""
    where_schema = f" LOCATION '{schema_location}'" if schema_location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_ident(schema_name)}{where_schema}")
    cols = ", ".join(f"`{c.name}` {c.sql_type()}" for c in columns)
    where = f" LOCATION '{location}'" if location else ""
    full = f"{_ident(schema_name)}.{_ident(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet{where}")
    return full


def load_catalog_table(df: DataFrame, full_name: str, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """Check the input, then replace the table's rows with it, binding columns by name."""
    check_fits(df, columns)
    spark = df.sparkSession
    spark.sql(f"INSERT OVERWRITE TABLE {full_name} BY NAME SELECT * FROM {{source}}", source=conform(df, columns))
    return spark.table(full_name)


# -- JDBC ----------------------------------------------------------------------------------------

@dataclass(frozen=True)
class JdbcTarget:
    """Where the serving table lives: URL, driver class, schema, table and connection properties."""

    url: str
    driver: str
    schema_name: str
    table: str
    properties: Mapping[str, str] | None = None

    @property
    def dbtable(self) -> str:
        return f"{self.schema_name}.{self.table}"

    def options(self) -> dict:
        return {"url": self.url, "driver": self.driver, **dict(self.properties or {})}


def declare_jdbc_table(spark: SparkSession, target: JdbcTarget, columns: Sequence[DeclaredColumn]) -> None:
    """Create the database schema and table if missing, through Spark's JDBC table catalog.

    The catalog is registered under a name derived from the URL: a session
    keeps a catalog once loaded, so each database needs a name of its own.
    """
    catalog = "serving_jdbc_" + hashlib.sha1(target.url.encode()).hexdigest()[:12]
    prefix = f"spark.sql.catalog.{catalog}"
    spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    for k, v in target.options().items():
        spark.conf.set(f"{prefix}.{k}", v)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{_ident(target.schema_name)}")
    cols = ", ".join(f"{c.name} {c.sql_type()}" for c in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog}.{_ident(target.schema_name)}.{_ident(target.table)} ({cols})")


def read_jdbc_table(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    return spark.read.format("jdbc").options(**target.options()).option("dbtable", target.dbtable).load()


def load_jdbc_table(df: DataFrame, target: JdbcTarget, columns: Sequence[DeclaredColumn],
                    num_partitions: int | None = None, batch_size: int = 10000) -> DataFrame:
    """Check the input, empty the existing table and insert every row; returns the table read back.

    Each write task opens one connection and inserts its rows in batches, so
    ``num_partitions`` caps the connections the database sees.
    """
    check_fits(df, columns)
    out = conform(df, columns)
    if num_partitions:
        out = out.coalesce(num_partitions)
    (out.write.format("jdbc").mode("overwrite")
     .options(**target.options())
     .option("dbtable", target.dbtable)
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .option("createTableColumnTypes", column_types_option(columns))
     .save())
    return read_jdbc_table(df.sparkSession, target)


# -- one interface over both -----------------------------------------------------------------------

@dataclass(frozen=True)
class CatalogServingTable:
    """A serving table declared in Spark's catalog, stored as Parquet at ``location``."""

    schema_name: str
    table: str
    location: str | None = None
    schema_location: str | None = None

    @property
    def full_name(self) -> str:
        return f"{_ident(self.schema_name)}.{_ident(self.table)}"

    def declare(self, spark: SparkSession, columns: Sequence[DeclaredColumn]) -> None:
        declare_catalog_table(spark, self.schema_name, self.table, columns, self.location, self.schema_location)

    def load(self, df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
        return load_catalog_table(df, self.full_name, columns)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.full_name)


@dataclass(frozen=True)
class JdbcServingTable:
    """A serving table in a database reached over JDBC."""

    target: JdbcTarget

    def declare(self, spark: SparkSession, columns: Sequence[DeclaredColumn]) -> None:
        declare_jdbc_table(spark, self.target, columns)

    def load(self, df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
        return load_jdbc_table(df, self.target, columns)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_jdbc_table(spark, self.target)
