"""Building blocks shared by the jobs: keys, reading times, current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import leading_date, parse_utc_instant, path_date, utc_date
from civitas.operators.latest import latest_per_key
from civitas.session import prepare
from civitas.tables import read_table

# Default "now" of jobs whose results depend on the clock, so reruns agree.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def start(spark: SparkSession) -> SparkSession:
    """Runtime settings every job relies on (UTC session, adaptive execution)."""
    return prepare(spark)


def space_key() -> Column:
    """A statistics reading's space: ``id``, or ``index`` in old-layout rows."""
    return F.coalesce(F.col("id"), F.col("index"))


def stats_with_key(stats: DataFrame) -> DataFrame:
    """Statistics readings with ``space_key``, ``reading_at`` (the stamp text
    read as a UTC instant) and ``scraped_date`` (its first ten characters)."""
    return stats.withColumns({
        "space_key": space_key(),
        "reading_at": parse_utc_instant(F.col("scraped_at")),
        "scraped_date": leading_date(F.col("scraped_at")),
    })


def latest_stats(stats: DataFrame, columns=None, ties=()) -> DataFrame:
    """The latest statistics reading of every space key, with ``columns``
    (all of them by default).  Naming the columns matters: the latest row is
    picked as one struct, and only the columns named here are read.  ``ties``
    settles readings of one instant: the greatest counts."""
    keyed = stats_with_key(stats)
    if columns is not None:
        keyed = keyed.select("space_key", "reading_at", *[c for c in columns if c not in ("space_key", "reading_at")])
    return latest_per_key(keyed, "space_key", ["reading_at", *ties])


def latest_profiles(profiles: DataFrame, columns=None) -> DataFrame:
    """The latest profile reading of every space id, with ``columns``."""
    if columns is not None:
        profiles = profiles.select("id", "scraped_at", *[c for c in columns if c not in ("id", "scraped_at")])
    return latest_per_key(profiles, "id", ["scraped_at"])


def social_reading_date() -> Column:
    """UTC date of the stamp, or the date in the landed path when unstamped."""
    return F.coalesce(utc_date(F.col("scraped_at")), path_date(F.col("source_file")))


def latest_social(readings: DataFrame, key: str = "screen_name", columns=None) -> DataFrame:
    """The latest social reading per ``key``, with ``columns``; an unstamped
    reading is older than any stamped one, and unstamped ones order by their
    landed date."""
    if columns is not None:
        keep = [key, "scraped_at", "source_file"]
        readings = readings.select(*keep, *[c for c in columns if c not in keep])
    ordered = readings.withColumn("__landed", path_date(F.col("source_file")))
    return latest_per_key(ordered, key, ["scraped_at", "__landed", "source_file"]).drop("__landed")


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
