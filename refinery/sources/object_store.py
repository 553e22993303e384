"""S3-compatible object storage for the layers.

The connection settings travel with each read and write as data source
options, which Spark copies into the Hadoop configuration of that one
operation, so two jobs in one session can talk to different stores. Nothing
here is fixed: endpoint, key pair, path-style access, TLS and fast upload are
all passed in. Any Hadoop URI works; ``s3a://`` needs the hadoop-aws
connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from refinery.sources import files


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings of an S3-compatible store."""

    endpoint: str | None = None
    access_key: str | None = None
    secret_key: str | None = None
    path_style_access: bool = True
    ssl_enabled: bool = False
    fast_upload: bool = True

    def options(self) -> dict[str, str]:
        """The ``fs.s3a.*`` settings for one read or write."""
        out = {
            "fs.s3a.path.style.access": str(self.path_style_access).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.ssl_enabled).lower(),
            "fs.s3a.fast.upload": str(self.fast_upload).lower(),
        }
        if self.endpoint:
            out["fs.s3a.endpoint"] = self.endpoint
        if self.access_key:
            out["fs.s3a.access.key"] = self.access_key
        if self.secret_key:
            out["fs.s3a.secret.key"] = self.secret_key
        return out

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = "refinery.objectstore.") -> ObjectStore:
        """Settings read from session configuration keys under ``prefix``."""
        def get(key, default=None):
            return spark.conf.get(prefix + key, default)

        def flag(key, default):
            return str(get(key, str(default))).lower() == "true"

        return cls(endpoint=get("endpoint"), access_key=get("accessKey"), secret_key=get("secretKey"),
                   path_style_access=flag("pathStyleAccess", True), ssl_enabled=flag("sslEnabled", False),
                   fast_upload=flag("fastUpload", True))


def write_parquet(df: DataFrame, uri: str, store: ObjectStore, partition_by=(), extra: Mapping[str, str] | None = None) -> None:
    files.write_parquet(df, uri, partition_by, options={**store.options(), **dict(extra or {})})


def read_parquet(spark: SparkSession, uri: str, store: ObjectStore, schema: T.StructType | None = None) -> DataFrame:
    return files.read_parquet(spark, uri, schema, options=store.options())
