"""Incremental load of landed files as a stream.

The file source tracks which input files each micro-batch consumed in the
checkpoint, and the Parquet file sink records committed batches in its own
log, so stopping and restarting (or rerunning over the same input) neither
loses nor repeats a row.  The load keeps no other state, so rows arriving
long after they were written are loaded like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.dates import parse_full_instant, utc_date


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream under a declared schema."""
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single landed file: name it by a glob matching only itself, since
        # the file source takes a plain path as the folder to list.
        path = path[:-len(".parquet")] + "[.]parquet"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_incremental_load(spark: SparkSession, source_path: str, schema: T.StructType, target_path: str,
                           checkpoint_path: str, transform: Callable[[DataFrame], DataFrame],
                           partition_by=(), spread_by: str | None = None, writers_per_value: int = 4, available_now: bool = True,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start the stream and return its ``StreamingQuery``.

    At most ``writers_per_value`` tasks write one partition value of a
    micro-batch; raise it where one day's messages are too many for so few."""
    stream = transform(file_stream(spark, source_path, schema, max_files_per_trigger))
    if partition_by:
        # Few writers per partition value keep files few; a column that differs
        # between its rows lets them share a busy value.
        spread = [F.pmod(F.xxhash64(spread_by), F.lit(writers_per_value))] if spread_by else []
        stream = stream.repartition(*partition_by, *spread)
    writer = (stream.writeStream.format("parquet").option("path", target_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def message_rows(messages: DataFrame) -> DataFrame:
    """Chat messages as loaded: typed send time and day, flat author id."""
    sent = parse_full_instant("timestamp")
    return messages.select("message_id", "channel_id", F.col("author.id").alias("author_id"), "content",
                           sent.alias("sent_at"), utc_date(sent).alias("sent_date"), "fetched_at")
