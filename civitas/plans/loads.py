"""Loading jobs: dated snapshots, layout migration, resumable and streaming loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import utc_date
from civitas.plans.chat import ID_TIMESTAMP_SHIFT
from civitas.plans.common import start, tables
from civitas.session import new_run_dir
from civitas.sources.periods import PeriodTable, load_by_period
from civitas.sources.snapshots import LandedDays, relayout_by_path_date, write_dated
from civitas.sources.versioned import path_exists
from civitas.streaming.archive import start_archive
from civitas.streaming.incremental_load import message_rows, start_incremental_load
from civitas.tables import (CHAT_MESSAGE_SCHEMA, SOCIAL_READING_SCHEMA, SPACE_PROFILE_SCHEMA, read_declared,
                            table_path)

LOAD_START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
LOAD_STOP = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
REFRESH_START = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)
REFRESH_STOP = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
LOADED_SOCIAL_COLUMNS = ["screen_name", "user_id", "followers_count", "friends_count", "listed_count",
                         "favourites_count", "statuses_count", "scraped_at", "source_file"]


def write_daily_snapshot(spark: SparkSession, root: str, out: str | None = None,
                         rerun_day: dt.date | None = None) -> DataFrame:
    """Write every profile reading as a dated snapshot, then write one day
    again (default: the latest) as a rerun would, and read the dataset back.
    The rerun replaces that day only."""
    start(spark)
    path = out or f"{new_run_dir(spark, 'snapshots')}/space_profiles"
    profiles = read_declared(spark, table_path(root, "space_profiles"), SPACE_PROFILE_SCHEMA)
    profiles = profiles.withColumn("scraped_date", utc_date("scraped_at"))
    source = (table_path(root, "space_profiles"),)
    write_dated(profiles, path, reading=source)
    if rerun_day is None:
        rerun_day = profiles.agg(F.max("scraped_date")).first()[0]
    if rerun_day is not None:
        write_dated(profiles.where(F.col("scraped_date") == F.lit(rerun_day)), path, reading=source)
    return spark.read.schema(profiles.schema).parquet(path).select(*profiles.columns)


def migrate_snapshot_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Social readings of both layouts re-laid by the date in their landed path."""
    start(spark)
    path = out or f"{new_run_dir(spark, 'migration')}/social_readings"
    readings = read_declared(spark, table_path(root, "social_readings"), SOCIAL_READING_SCHEMA)
    moved = relayout_by_path_date(readings)
    write_dated(moved, path, reading=(table_path(root, "social_readings"),))
    return spark.read.schema(moved.schema).parquet(path).select(*moved.columns)


def insert_by_period_load(spark: SparkSession, root: str, out: str | None = None,
                          start_at: dt.datetime = LOAD_START, stop_at: dt.datetime = LOAD_STOP,
                          period: str = "week") -> DataFrame:
    """Load the social readings into an empty target week by week and return
    the target."""
    start(spark)
    readings = tables(spark, root, "social_readings")[0].select(*LOADED_SOCIAL_COLUMNS)
    target = PeriodTable(spark, out or f"{new_run_dir(spark, 'period-load')}/social_readings", readings.schema)
    load_by_period(readings, target, "scraped_at", start_at, stop_at, period)
    return target.read()


def refresh_by_month(messages: DataFrame, target: PeriodTable, start_at: dt.datetime = REFRESH_START, stop_at: dt.datetime = REFRESH_STOP) -> DataFrame:
    """Discard the target's rows, load all messages again month by month, and return each month's rows."""
    return load_by_period(messages, target, "fetched_at", start_at, stop_at, "month", full_refresh=True)


def _read_target(spark: SparkSession, path: str, loaded: DataFrame) -> DataFrame:
    """A load's target; without a single loaded row there is none, and no rows come back."""
    return spark.read.schema(loaded.schema).parquet(path) if path_exists(spark, path) else loaded.limit(0)


STREAMED_COLUMNS = ["message_id", "channel_id", "author_id", "content", "sent_at", "sent_date", "fetched_at"]


def stream_incremental_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the chat messages into a target partitioned by send day and
    return the committed target."""
    start(spark)
    base = out or new_run_dir(spark, "message-stream")
    q = start_incremental_load(spark, table_path(root, "chat_messages"), CHAT_MESSAGE_SCHEMA,
                               f"{base}/messages", f"{base}/_checkpoint", message_rows, partition_by=["sent_date"],
                               spread_by="message_id")
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    loaded = message_rows(spark.createDataFrame([], CHAT_MESSAGE_SCHEMA))
    return _read_target(spark, f"{base}/messages", loaded).select(*STREAMED_COLUMNS)


ARCHIVED_COLUMNS = ["message_id", "channel_id", "author_id", "content", "edited_timestamp", "fetched_at"]
# Of two versions of a message, the one fetched later counts; the rest only settles ties.
VERSION_ORDER = ["fetched_at", "edited_timestamp", "content", "channel_id", "author_id"]


def archived_rows(messages: DataFrame, part: str = "month") -> DataFrame:
    """Messages as archived, in parts by the time that their id encodes, which no edit changes.

    A batch rewrites the parts it touches; choose ``week`` where a month is too much."""
    day = F.date_from_unix_date((F.shiftright("message_id", ID_TIMESTAMP_SHIFT) / 86_400_000).cast("int"))
    return messages.select("message_id", "channel_id", F.col("author.id").alias("author_id"), "content", "edited_timestamp",
                           "fetched_at", F.trunc(day, part).alias("id_time"))


def stream_message_archive(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Merge new chat messages from a stream into an archive that holds each message's
    latest version, and return the archive.  Run it again with the same ``out`` to go on."""
    start(spark)
    base = out or new_run_dir(spark, "message-archive")
    archive = LandedDays(spark, f"{base}/messages", "id_time")
    query = start_archive(spark, table_path(root, "chat_messages"), CHAT_MESSAGE_SCHEMA, archive, f"{base}/_checkpoint",
                          archived_rows, "message_id", VERSION_ORDER, max_files)
    query.awaitTermination()
    schema = archived_rows(spark.createDataFrame([], CHAT_MESSAGE_SCHEMA)).schema
    return archive.read(schema).select(*ARCHIVED_COLUMNS)


# ------------------------------------------------- the same rules in DuckDB SQL

_PATH_DATE = """strptime(regexp_replace(regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}'), '[/_]', '-', 'g'),
  '%Y-%m-%d')::date"""

LOADS_SQL = {
    "insert_by_period_load": """select screen_name, user_id, followers_count, friends_count, listed_count, favourites_count,
        statuses_count, scraped_at, source_file from social_readings
        where scraped_at > timestamptz '2023-01-01 00:00:00+00'
          and scraped_at < timestamptz '2025-01-01 00:00:00+00' - interval 1 millisecond""",
    "migrate_snapshot_layout": "select * exclude (\"index\"), " + _PATH_DATE + " as scraped_date from social_readings",
    "write_daily_snapshot": """select *, cast(timezone('UTC', scraped_at) as date) as scraped_date from space_profiles""",
    "stream_incremental_load": """select message_id, channel_id, author.id as author_id, content,
        try_cast(timestamp as timestamptz) as sent_at, cast(timezone('UTC', try_cast(timestamp as timestamptz)) as date) as sent_date,
        fetched_at from chat_messages""",
    "stream_message_archive": """select message_id, channel_id, author.id as author_id, content, edited_timestamp, fetched_at
        from chat_messages qualify row_number() over (partition by message_id order by fetched_at desc nulls last,
          edited_timestamp desc nulls last, content desc nulls last, channel_id desc nulls last, author.id desc nulls last) = 1""",
}
