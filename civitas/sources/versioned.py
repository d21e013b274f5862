"""Keyed tables stored as immutable versions.

A write never replaces files in place: each build lands in a new version
folder ``<table>/v=<stamp>-<id>`` and becomes current once Spark has committed
it (``_SUCCESS`` present).  Readers of an older version are never disturbed,
and a failed write leaves the current version as it was.  Old versions are
left for the storage retention policy to expire.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from civitas.session import new_run_dir


def filesystem(spark: SparkSession, path: str):
    """The file system that holds ``path``, the path itself, and the JVM it lives in."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = filesystem(spark, path)
    return fs.exists(p)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of this run and read back, for rows that several steps need."""
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        """Committed versions, oldest first."""
        fs, p, jvm = filesystem(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(name)
        return [f"{self.path}/{n}" for n in sorted(out)]

    def current_path(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame | None:
        cur = self.current_path()
        return self.spark.read.parquet(cur) if cur else None

    def write(self, df: DataFrame, partition_by=None) -> str:
        """Write ``df`` as a new version and return its path."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target = f"{self.path}/v={stamp}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def replace(self, df: DataFrame, partition_by=None) -> DataFrame:
        """Write a new version and return it as read back."""
        return self.spark.read.parquet(self.write(df, partition_by))
