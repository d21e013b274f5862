"""Number series and calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_STEP = {"day": dt.timedelta(days=1), "hour": dt.timedelta(hours=1),
         "minute": dt.timedelta(minutes=1), "second": dt.timedelta(seconds=1),
         "week": dt.timedelta(weeks=1)}


def _instant(day: dt.date) -> dt.datetime:
    """A date's midnight, or the instant itself, in UTC unless it has a zone."""
    at = day if isinstance(day, dt.datetime) else dt.datetime.combine(day, dt.time())
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def date_spine(spark: SparkSession, datepart: str, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """``date_<part>`` = start + i parts for every i with the result before
    ``end_date`` (end excluded), generated in parallel with ``range``.

    Steps of a day or more between dates give dates; between instants they keep
    the time of day and give instants, as shorter steps always do."""
    part = datepart.lower()
    name = f"date_{part}"
    first, stop = _instant(start_date), _instant(end_date)
    months = {"month": 1, "quarter": 3, "year": 12}.get(part)
    if months:
        n = ((stop.year - first.year) * 12 + stop.month - first.month) // months + 1
        at = F.timestamp_add("MONTH", (F.col("id") * months).cast("int"), F.lit(first))
    else:
        step = _STEP[part]
        n = int((stop - first) / step) + 1
        at = F.timestamp_micros(F.unix_micros(F.lit(first)) + F.col("id") * (step // dt.timedelta(microseconds=1)))
    spine = spark.range(0, max(n, 0)).select(at.alias(name)).where(F.col(name) < F.lit(stop))
    by_date = months or part in ("day", "week")
    instants = isinstance(start_date, dt.datetime) or isinstance(end_date, dt.datetime)
    return spine.select(F.col(name).cast("date").alias(name)) if by_date and not instants else spine


def day_spine_between(bounds: DataFrame, start: Column, end: Column, name: str = "date_day") -> DataFrame:
    """Days from ``start`` inclusive to ``end`` exclusive for each row of
    ``bounds``.  The rows a bound pair yields are limited by the calendar
    (one per day), so they are generated next to the pair."""
    seq = F.when(end > start, F.sequence(start, F.date_sub(end, 1))).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.explode(seq).alias(name))
