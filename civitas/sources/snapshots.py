"""Dated snapshot datasets: Parquet partitioned by a date column.

``write_dated`` replaces the partition of every day it has rows of and leaves the
others alone (dynamic partition overwrite), so a rerun of a day never doubles it.
``LandedDays`` also replaces a day that has no rows any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.dates import path_date
from civitas.sources.versioned import path_exists


def _under(path: str, root: str) -> bool:
    strip = lambda p: p.split("://", 1)[-1].rstrip("/") + "/"
    return strip(path).startswith(strip(root)) or strip(root).startswith(strip(path))


def write_dated(df: DataFrame, path: str, date_column: str = "scraped_date", reading=()) -> str:
    """Write ``df`` under ``path`` partitioned by ``date_column``; each date
    present replaces its partition, other dates are untouched.

    ``reading`` names the folders ``df`` is read from; writing into or above
    one of them is refused, so a dataset is never rewritten while it is the
    input (checked on the declared roots, without listing their files).
    """
    clash = [r for r in reading if _under(path, r)]
    if clash:
        raise ValueError(f"refusing to write {path}: the rows being written are read from {clash}")
    # Cluster rows by date before writing so each date gets few files;
    # adaptive execution splits a date that is too large for one task.
    clustered = df.hint("rebalance", date_column)
    with small_write_partitions(df.sparkSession):
        (clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(date_column).parquet(path))
    return path


@contextmanager
def small_write_partitions(spark: SparkSession, min_size: str = "16k"):
    """Let adaptive execution keep small write partitions apart.

    A partitioned write pays per file, so a small batch spanning many dates
    is faster spread over all cores than coalesced into one task.  Large
    batches are unaffected: their partitions reach the advisory size anyway.
    """
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key, None)
    spark.conf.set(key, min_size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class LandedDays:
    """A dated dataset where landing a day again replaces all of it.

    Every landing writes a folder of its own, partitioned by day, and then one
    small file that names the days it covers, with rows or without.  That file
    makes the landing valid as a whole, and each day is read from the latest
    landing that covers it.  Nothing is overwritten or deleted, so readers are
    never disturbed, and a landing that broke off is never seen.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str = "scraped_date", folders: bool = True):
        """``folders`` gives each day a folder of its own; leave it out where a day has a few rows only."""
        self.spark, self.path, self.date_column, self.folders = spark, path.rstrip("/"), date_column, folders

    def land(self, rows: DataFrame, days: DataFrame, reading=()) -> None:
        """Replace the ``days`` (one date column) by ``rows``, which may have none of some."""
        landing = f"landing={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        if self.folders:
            write_dated(rows, f"{self.path}/rows/{landing}", self.date_column, reading)
        else:
            rows.write.parquet(f"{self.path}/rows/{landing}")
        days.toDF("day").where("day IS NOT NULL").distinct().coalesce(1).write.parquet(f"{self.path}/days/{landing}")

    def read(self, schema: T.StructType, days: list[dt.date] | None = None) -> DataFrame:
        """The rows of every day's latest landing (or of ``days`` only), in the columns of ``schema``."""
        if not path_exists(self.spark, f"{self.path}/days"):
            return self.spark.createDataFrame([], schema)
        landings = self.spark.read.schema("day date, landing string").parquet(f"{self.path}/days")
        # One row a day: the calendar bounds what comes back, and only those folders are read.
        latest = {day: landing for day, landing in landings.groupBy("day").agg(F.max("landing")).collect() if days is None or day in set(days)}
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("landing", T.StringType())]))
        folder = F.concat_ws("/", "landing", F.col(self.date_column).cast("string"))
        rows = stored.parquet(f"{self.path}/rows").where(folder.isin([f"{landing}/{day}" for day, landing in latest.items()]))
        return rows.select(*schema.names)


def read_dated(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_day(spark: SparkSession, path: str, day: dt.date, date_column: str = "scraped_date") -> DataFrame:
    """One day of a dated dataset; the filter prunes the other partitions."""
    return spark.read.parquet(path).where(F.col(date_column) == F.lit(day))


def relayout_by_path_date(df: DataFrame, path_column: str = "source_file", drop=("index",),
                          date_column: str = "scraped_date") -> DataFrame:
    """Rows of both landing layouts with the date their landed path spells
    (``.../YYYY/MM/DD/...`` or ``..._YYYY_MM_DD_...``) and without the
    positional column of the old layout; names lose their dots."""
    out = df.drop(*[c for c in drop if c in df.columns]).withColumn(date_column, path_date(path_column))
    return out.toDF(*[c.replace(".", "_") for c in out.columns])


def migrate_files(spark: SparkSession, old_root: str, new_root: str, drop=("index",),
                  date_column: str = "scraped_date") -> DataFrame:
    """Re-lay every Parquet file below ``old_root`` (both landing layouts,
    any depth) into ``new_root`` partitioned by the date each file's path
    spells; one recursive scan, the path read from the file metadata.
    Returns the new dataset."""
    # Layouts differ in columns; every column of any file is kept.
    files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(old_root)
    with_path = files.withColumn("__path", F.col("_metadata.file_path"))
    moved = relayout_by_path_date(with_path, "__path", drop, date_column).drop("__path")
    write_dated(moved, new_root, date_column, reading=(old_root,))
    return spark.read.schema(moved.schema).parquet(new_root)
