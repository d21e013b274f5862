"""Landing jobs: landed API responses to dated snapshot datasets.

Each job reads ``api_payloads`` under its declared schema, keeps the
responses it may load, turns them into typed rows and writes them partitioned
by collection day.  Landing a day again replaces all of it, even where the new
responses give no rows.  Responses that must not be loaded are listed with a
reason in a quarantine table so they can be fetched again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import utc_date
from civitas.operators.latest import first_per_key
from civitas.operators.reshape import unify_missing
from civitas.plans.common import start
from civitas.session import new_run_dir
from civitas.sources import payloads as pl
from civitas.sources.snapshots import LandedDays, write_dated
from civitas.sources.versioned import VersionedTable
from civitas.tables import API_PAYLOAD_SCHEMA, read_table, table_path

EXPLORE_COLUMNS = ["id", "name", "avatar", "private", "categories", *pl.EXPLORE_COUNTERS, "scraped_at", "scraped_date"]
SPACE_COLUMNS = [f.name for f in pl.SPACE_RECORD_SCHEMA.fields] + ["scraped_date"]
SOCIAL_COLUMNS = ["payload_id", "id", "screen_name", "name", "location", "description", "created_at",
                  "profile_image_url", "followers_count", "friends_count", "listed_count", "favourites_count",
                  "statuses_count", "status_created_at", "status_text", "scraped_at", "scraped_date"]
MESSAGE_COLUMNS = ["payload_id", "message_id", "channel_id", "author_id", "author_username", "author_bot", "content",
                   "type", "sent_at", "edited_at", "fetched_at"]


def _payloads(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    p = read_table(spark, root, "api_payloads", API_PAYLOAD_SCHEMA)
    if day is not None:
        lo = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
        p = p.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(lo + dt.timedelta(days=1))))
    return p


def space_pages(payloads: DataFrame) -> DataFrame:
    """One profile row per (id, collection day): the record seen first across
    overlapping pages, by page, position in the page, then payload."""
    rows = pl.space_page_rows(payloads)
    first = first_per_key(rows, ["id", "scraped_date"], ["page", "pos", "payload_id"])
    return first.select(*SPACE_COLUMNS)


def landed_days(payloads: DataFrame, day: dt.date | None, *endpoints: str) -> DataFrame:
    """The days that a landing replaces: ``day``, or all on which the endpoints answered, usably or not."""
    if day is not None:
        return payloads.sparkSession.createDataFrame([(day,)], "day date")
    answered = payloads.where(F.col("endpoint").isin(*endpoints)) if endpoints else payloads
    return answered.select(utc_date("fetched_at").alias("day")).distinct()


def _land(spark, rows: DataFrame, path: str, days: DataFrame, reading, folders: bool = True) -> DataFrame:
    landed = LandedDays(spark, path, folders=folders)
    rows = unify_missing(rows)
    landed.land(rows, days, reading)
    return landed.read(rows.schema)


def _out(spark, out):
    return out or new_run_dir(spark, "landing")


def write_quarantine(spark: SparkSession, payloads: DataFrame, out: str, day: dt.date | None = None, name: str = "quarantine") -> DataFrame:
    reasons = pl.quarantine_reasons(payloads).withColumn("scraped_date", utc_date("fetched_at"))
    return _land(spark, reasons, f"{out}/{name}", landed_days(payloads, day), (), folders=False).drop("scraped_date")


def land_explore(spark: SparkSession, payloads: DataFrame, out: str, reading=(), day: dt.date | None = None) -> DataFrame:
    rows = pl.explore_rows(payloads).select(*EXPLORE_COLUMNS)
    return _land(spark, rows, f"{out}/explore", landed_days(payloads, day, "explore"), reading)


def land_spaces(spark: SparkSession, payloads: DataFrame, out: str, reading=(), day: dt.date | None = None) -> DataFrame:
    return _land(spark, space_pages(payloads), f"{out}/spaces", landed_days(payloads, day, "spaces"), reading)


def land_users(spark: SparkSession, payloads: DataFrame, out: str, reading=(), day: dt.date | None = None) -> DataFrame:
    rows = pl.social_profile_rows(payloads).select(*SOCIAL_COLUMNS)
    return _land(spark, rows, f"{out}/users", landed_days(payloads, day, "users"), reading)


def land_chat(spark: SparkSession, payloads: DataFrame, out: str, reading=(), day: dt.date | None = None) -> DataFrame:
    for name, schema in (("guild", pl.GUILD_RECORD_SCHEMA), ("channel", pl.CHANNEL_RECORD_SCHEMA)):
        objs = pl.object_rows(payloads, name, schema).withColumn("scraped_date", utc_date("fetched_at"))
        _land(spark, objs, f"{out}/{name}s", landed_days(payloads, day, name), reading)
    msgs = pl.chat_message_rows(payloads).withColumn("scraped_date", utc_date("fetched_at"))
    return _land(spark, msgs, f"{out}/messages", landed_days(payloads, day, "messages"), reading).select(*MESSAGE_COLUMNS)


def land_explore_snapshot(spark: SparkSession, root: str, out: str | None = None,
                          day: dt.date | None = None) -> DataFrame:
    """Land explore responses as typed statistics rows; unusable explore
    responses are set aside in the quarantine."""
    start(spark)
    out = _out(spark, out)
    p = _payloads(spark, root, day)
    write_quarantine(spark, p.where(F.col("endpoint") == "explore"), out, day, "explore_quarantine")
    return land_explore(spark, p, out, (table_path(root, "api_payloads"),), day)


def land_space_pages(spark: SparkSession, root: str, out: str | None = None,
                     day: dt.date | None = None) -> DataFrame:
    """Land paged profile responses: the first record per space and day."""
    start(spark)
    return land_spaces(spark, _payloads(spark, root, day), _out(spark, out), (table_path(root, "api_payloads"),), day)


def land_social_profiles(spark: SparkSession, root: str, out: str | None = None,
                         day: dt.date | None = None) -> DataFrame:
    """Land batches of nested social profiles as flat rows."""
    start(spark)
    return land_users(spark, _payloads(spark, root, day), _out(spark, out), (table_path(root, "api_payloads"),), day)


def land_chat_payloads(spark: SparkSession, root: str, out: str | None = None,
                       day: dt.date | None = None) -> DataFrame:
    """Messages one row per message per page; server and channel objects
    land as side tables beside them."""
    start(spark)
    return land_chat(spark, _payloads(spark, root, day), _out(spark, out), (table_path(root, "api_payloads"),), day)


def quarantine_bad_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine of landed responses that must not be loaded, with reasons."""
    start(spark)
    return write_quarantine(spark, _payloads(spark, root), _out(spark, out))


def requests_to_repeat(payloads: DataFrame) -> DataFrame:
    """The requests of each day that brought nothing usable, with the attempts made and how the last one failed."""
    day = utc_date("fetched_at").alias("fetch_date")
    bad = pl.quarantine_reasons(payloads).select("payload_id", "reason")
    tried = payloads.select("payload_id", "endpoint", "request", "page", "fetched_at", day).join(bad, "payload_id", "left")
    last = F.max(F.struct("fetched_at", "payload_id", "reason"))
    asked = tried.groupBy("endpoint", "request", "page", "fetch_date").agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.count("reason").alias("bad"), last.alias("last"))
    return asked.where("bad = failed_attempts").select(
        "endpoint", "request", "page", "fetch_date", "failed_attempts", F.col("last.reason").alias("last_reason"),
        F.col("last.fetched_at").alias("last_failed_at"))


def refetch_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the plan of requests that must be sent again, and return it."""
    start(spark)
    return VersionedTable(spark, f"{_out(spark, out)}/refetch").replace(requests_to_repeat(_payloads(spark, root)))


REFETCH_SQL = "with q as (" + pl.QUARANTINE_SQL + """),
t as (select p.*, q.reason, cast(timezone('UTC', p.fetched_at) as date) as fetch_date from api_payloads p left join q on q.payload_id = p.payload_id)
select endpoint, request, page, fetch_date, count(*)::bigint as failed_attempts, arg_max(reason, (fetched_at, payload_id)) as last_reason,
  max(fetched_at) as last_failed_at
from t group by endpoint, request, page, fetch_date having count(reason) = count(*)
"""


def stage_payloads(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Parse every body once and keep it as a Variant, partitioned by
    endpoint, so the landings that follow read only their endpoint and never
    parse a body again."""
    write_dated(pl.parsed(payloads).drop("body"), path, "endpoint")
    return spark.read.parquet(path)


def daily_collection_run(spark: SparkSession, root: str, day: dt.date | None = None,
                         out: str | None = None) -> DataFrame:
    """Land every endpoint's payloads (one day, or all days when ``day`` is
    None), write the quarantine, and report rows landed per dataset and day.

    The payloads are read and parsed once into a staging table partitioned
    by endpoint; every landing and the quarantine read from it."""
    start(spark)
    out = _out(spark, out)
    # Each run stages for itself, so none lands what an earlier one left.
    staged = stage_payloads(spark, _payloads(spark, root, day), f"{out}/_staged_payloads/run={uuid.uuid4().hex}")
    landed = {
        "explore": land_explore(spark, staged, out, day=day),
        "spaces": land_spaces(spark, staged, out, day=day),
        "users": land_users(spark, staged, out, day=day),
    }
    msgs = land_chat(spark, staged, out, day=day)
    quarantine = write_quarantine(spark, staged, out, day)

    def per_day(name: str, df: DataFrame, day_col) -> DataFrame:
        return (df.groupBy(day_col.alias("scraped_date")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("dataset"), "scraped_date", "rows"))

    parts = [per_day(n, df, F.col("scraped_date")) for n, df in landed.items()]
    parts.append(per_day("messages", msgs, utc_date("fetched_at")))
    parts.append(per_day("quarantine", quarantine, utc_date("fetched_at")))
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary
