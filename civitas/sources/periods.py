"""Tables that are loaded period by period, and can be loaded afresh.

Every period is written to a folder of its own, whose name holds the period's
bounds.  Spark's commit of that folder is the log entry as well: rows and log
cannot disagree, and a period that was interrupted is simply not there.  A full
refresh starts a new load beside the earlier one, which is no longer read; no
file is ever changed, so readers of the earlier load are not disturbed.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.sources.snapshots import small_write_partitions
from civitas.sources.versioned import filesystem

_FIXED = {"hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1), "week": dt.timedelta(weeks=1)}
_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_EDGE = dt.timedelta(milliseconds=1)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_NAME = "%Y%m%dT%H%M%S.%f"


def _micros(at: dt.datetime) -> int:
    return (at - _EPOCH) // dt.timedelta(microseconds=1)


def period_edge(start: dt.datetime, period: str, number: int) -> dt.datetime:
    """Where period ``number`` after ``start`` begins; months that are too short end earlier."""
    if period in _FIXED:
        return start + number * _FIXED[period]
    months = start.year * 12 + start.month - 1 + number * _MONTHS[period]
    year, month = divmod(months, 12)
    return start.replace(year=year, month=month + 1, day=min(start.day, calendar.monthrange(year, month + 1)[1]))


def period_number(at: Column, start: dt.datetime, period: str) -> Column:
    """The period, from 0, that holds an instant; the end of a period belongs to it, its start doesn't."""
    before = F.unix_micros(at) - 1
    if period in _FIXED:
        since, step = before - _micros(start), _FIXED[period] // dt.timedelta(microseconds=1)
        return ((since - F.pmod(since, F.lit(step))) / step).cast("long")
    moment, width = F.timestamp_micros(before), _MONTHS[period]
    number = F.floor((F.year(moment) * 12 + F.month(moment) - (start.year * 12 + start.month)) / width)
    return number - (F.timestamp_add("MONTH", (number * width).cast("int"), F.lit(start)) > moment).cast("long")


class PeriodTable:
    """A table at ``path``, whose rows lie in one folder a period and load."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _folders(self, path: str, prefix: str, mark: str) -> list[str]:
        files, folder, jvm = filesystem(self.spark, path)
        if not files.exists(folder):
            return []
        found = [status.getPath() for status in files.listStatus(folder) if status.isDirectory()]
        return sorted(p.getName() for p in found if p.getName().startswith(prefix) and files.exists(jvm.org.apache.hadoop.fs.Path(p, mark)))

    def current_load(self) -> str | None:
        loads = self._folders(self.path, "load=", "_STARTED")
        return f"{self.path}/{loads[-1]}" if loads else None

    def start_load(self) -> str:
        """Begin an empty load, which takes the place of the earlier one at once."""
        load = f"{self.path}/load={dt.datetime.now(dt.timezone.utc):{_NAME}}-{uuid.uuid4().hex[:8]}"
        files, mark, _ = filesystem(self.spark, f"{load}/_STARTED")
        files.create(mark).close()
        return load

    def periods(self) -> list[tuple[str, dt.datetime, dt.datetime]]:
        """Folder, start and end of every part that was committed in the current load."""
        load = self.current_load()
        names = self._folders(load, "period=", "_SUCCESS") if load else []
        at = lambda text: dt.datetime.strptime(text, _NAME).replace(tzinfo=dt.timezone.utc)
        return [(name, *map(at, name.removeprefix("period=").split("-")[:2])) for name in names]

    def append(self, rows: DataFrame, start: dt.datetime, end: dt.datetime) -> None:
        """Add rows of one period; they and their log entry are committed together."""
        load = self.current_load() or self.start_load()
        rows.write.parquet(f"{load}/period={start:{_NAME}}-{end:{_NAME}}-{uuid.uuid4().hex[:8]}")

    def _stored(self) -> DataFrame | None:
        folders = [name.removeprefix("period=") for name, _, _ in self.periods()]
        if not folders:
            return None
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("period", T.StringType())]))
        return stored.parquet(self.current_load()).where(F.col("period").isin(folders))

    def read(self) -> DataFrame:
        stored = self._stored()
        return self.spark.createDataFrame([], self.schema) if stored is None else stored.select(*self.schema.names)

    def log(self) -> DataFrame:
        """``(period_start, period_end, rows_loaded)`` of every period loaded, those without rows included."""
        # One entry a period, so the calendar bounds this list.
        entries = self.spark.createDataFrame([(name.removeprefix("period="), start, end) for name, start, end in self.periods()],
                                             "period string, period_start timestamp, period_end timestamp")
        stored = self._stored()
        if stored is not None:
            counts = stored.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
            entries = entries.join(counts, "period", "left")
        else:
            entries = entries.withColumn("rows", F.lit(0))
        return entries.groupBy("period_start", "period_end").agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_loaded"))


def load_by_period(source: DataFrame, target: PeriodTable, timestamp_field: str, start: dt.datetime, stop: dt.datetime | None = None,
                   period: str = "week", full_refresh: bool = False, transform: Callable[[DataFrame], DataFrame] | None = None,
                   max_periods: int | None = None) -> DataFrame:
    """Append ``source`` to ``target`` one period at a time and return the target's log.

    Period i covers timestamps in ``(start + i periods, start + (i+1) periods]``;
    nothing at or after ``stop`` (now, if not given) minus one millisecond is
    loaded, nor are rows without a timestamp or exactly at ``start``.  A load goes
    on after the target's latest timestamp, so one that was stopped is resumed by
    running it again.  With ``full_refresh`` the target's earlier rows are
    discarded first; resume a stopped refresh without it.  ``max_periods`` ends the
    run after that many periods.
    """
    limit = (stop or dt.datetime.now(dt.timezone.utc)) - _EDGE
    if full_refresh:
        target.start_load()
    # Read back as epoch microseconds: a collected timestamp would be converted to the machine's local time.
    latest = target.read().agg(F.max(F.unix_micros(timestamp_field))).first()[0]
    resume = max(start, _EPOCH + dt.timedelta(microseconds=latest)) if latest is not None else start

    # One pass over the source stages the rows by period, so that each append reads only its own.
    at = F.col(timestamp_field)
    tagged = source.where((at > F.lit(resume)) & (at < F.lit(limit))).withColumn("__period", period_number(at, start, period))
    staged = f"{target.path}/_staging/{uuid.uuid4().hex}"
    with small_write_partitions(source.sparkSession):
        tagged.hint("rebalance", "__period").write.partitionBy("__period").parquet(staged)
    rows = source.sparkSession.read.schema(tagged.schema).parquet(staged)
    filled = {r[0] for r in rows.select("__period").distinct().collect()}

    logged, number, done = {begin for _, begin, _ in target.periods()}, 0, 0
    while (begin := period_edge(start, period, number)) < limit and (max_periods is None or done < max_periods):
        if number in filled or begin not in logged:
            own = rows.where(F.col("__period") == number) if number in filled else rows.limit(0)
            target.append((transform or (lambda df: df))(own.drop("__period")), begin, period_edge(start, period, number + 1))
            done += 1
        number += 1
    return target.log()
