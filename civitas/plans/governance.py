"""Analyses of the governance statistics readings (``space_stats``).

Every reading belongs to a space key (``id``, or ``index`` in old-layout
rows); its stamp is ISO text in one of three spellings, read as a UTC
instant, and its reading day is the date in the stamp's first ten characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.dates import last_day, leading_date, month_start, parse_utc_instant, path_date, period_number
from civitas.functions.keys import surrogate_key
from civitas.functions.numeric import safe_add
from civitas.functions.text import split_part, text_right
from civitas.operators.latest import flag_latest, latest_per_key
from civitas.operators.reshape import unpivot
from civitas.operators.series import day_spine_between
from civitas.plans.common import latest_stats, start, stats_with_key, tables
from civitas.tables import SPACE_STATS_SCHEMA, read_declared, table_path

# The counters that the long (field, value) form carries, in this order.
STATS_COUNTERS = ["proposals", "followers", "activeProposals", "followers_1d", "voters_1d", "proposals_1d"]


def daily_activity(stats: DataFrame) -> DataFrame:
    """Voters plus proposals plus follower change of each reading, NULL as 0."""
    s = stats_with_key(stats)
    return s.select("space_key", "scraped_at",
                    safe_add("voters_1d", "proposals_1d", "followers_1d").cast("long").alias("activity"))


def latest_flags(stats: DataFrame) -> DataFrame:
    """Every reading with ``is_latest``: no reading of its key is later."""
    s = stats_with_key(stats).select("space_key", "reading_at", "followers")
    # A key holds one reading per collection run, so a per-key window is bounded.
    return flag_latest(s, "space_key", "reading_at", per_key_window=True)


def monthly_last(stats: DataFrame) -> DataFrame:
    """Each key's last reading of every month it was read."""
    s = stats_with_key(stats).withColumn("month", month_start("scraped_date"))
    last = latest_per_key(s.select("space_key", "month", "reading_at", "followers", "proposals"),
                          ["space_key", "month"], ["reading_at"])
    return last.select("space_key", "month", last_day("month").alias("month_end"), "followers", "proposals")


def monthly_growth(stats: DataFrame) -> DataFrame:
    """Per space and month: followers at the month's first and last reading
    and the growth between them (NULL when either count is missing).  Both
    ends are ``min_by``/``max_by`` aggregations, combined map-side."""
    s = stats_with_key(stats).withColumn("month", month_start("scraped_date"))
    ends = s.groupBy("space_key", "month").agg(
        F.min_by("followers", "reading_at").alias("followers_start"),
        F.max_by("followers", "reading_at").alias("followers_end"),
        F.count(F.lit(1)).alias("reading_count"))
    return ends.withColumn("growth", F.col("followers_end") - F.col("followers_start"))


def reading_gaps(stats: DataFrame) -> DataFrame:
    """Days strictly between a key's first and last reading day without a
    reading, each with the length of its run of missing days."""
    days = stats_with_key(stats).select("space_key", F.col("scraped_date").alias("day")).distinct()
    w = Window.partitionBy("space_key").orderBy("day")
    nxt = days.withColumn("next_day", F.lead("day").over(w))
    gaps = nxt.where(F.datediff("next_day", "day") > 1)
    return gaps.select(
        "space_key",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("missing_date"),
        (F.datediff("next_day", "day") - 1).cast("int").alias("gap_length"))


_UNITS = ["year", "quarter", "month", "week", "day", "hour"]


def reading_span(stats: DataFrame) -> DataFrame:
    """Boundaries of each unit crossed between a key's first and last reading."""
    s = stats_with_key(stats)
    span = s.groupBy("space_key").agg(F.min("reading_at").alias("first_at"), F.max("reading_at").alias("last_at"))
    return span.select("space_key", "first_at", "last_at", *[
        (period_number("last_at", u) - period_number("first_at", u)).cast("long").alias(u + "s")
        for u in _UNITS])


def reading_keys(stats: DataFrame) -> DataFrame:
    """A surrogate key per reading from id, index and stamp."""
    return stats.select(surrogate_key("id", "index", "scraped_at").alias("reading_key"), "id", "index", "scraped_at")


def reading_spine(stats: DataFrame) -> DataFrame:
    """Every day from the first reading day up to, not including, the last."""
    bounds = stats.agg(F.min(leading_date("scraped_at")).alias("s"), F.max(leading_date("scraped_at")).alias("e"))
    return day_spine_between(bounds, F.col("s"), F.col("e"), "date_day")


def id_parts(stats: DataFrame) -> DataFrame:
    """Name part, suffix and last four characters of every space key."""
    keys = stats_with_key(stats).select("space_key").distinct()
    return keys.select("space_key", split_part("space_key", ".", 1).alias("name_part"),
                       split_part("space_key", ".", 2).alias("suffix"),
                       text_right("space_key", 4).alias("tail"))


def dropped_between(stats: DataFrame, day_a=None, day_b=None) -> DataFrame:
    """Keys read on ``day_a`` but not on ``day_b`` (defaults: the second-latest
    and latest reading days).

    The table is reduced once to distinct (key, day) pairs.  The two default
    days are the top two of the distinct days (a top-2, so only two dates
    reach the driver); each key's presence on them is one aggregation.
    """
    pairs = stats_with_key(stats).select("space_key", F.col("scraped_date").alias("day")).distinct()
    if day_a is None or day_b is None:
        top = [r[0] for r in pairs.select("day").distinct().orderBy(F.col("day").desc()).limit(2).collect()]
        latest, second = (top + [None, None])[:2]
        day_b = day_b if day_b is not None else latest
        day_a = day_a if day_a is not None else second
    if day_a is None or day_b is None:
        return pairs.select("space_key").where(F.lit(False))
    a, b = F.lit(day_a).cast("date"), F.lit(day_b).cast("date")
    seen = pairs.where(F.col("day").isin(a, b)).groupBy("space_key").agg(
        F.max(F.col("day") == a).alias("on_a"), F.max(F.col("day") == b).alias("on_b"))
    return seen.where(F.col("on_a") & ~F.col("on_b")).select("space_key")


def keys_in_stats_and_profiles(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Space ids known to both tables; NULL never matches."""
    a = stats_with_key(stats).select("space_key").where(F.col("space_key").isNotNull())
    b = profiles.select(F.col("id").alias("space_key")).where(F.col("space_key").isNotNull())
    return a.intersect(b)


def top_by_followers(stats: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-followed keys by their latest reading, ties by key.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of k rows
    per partition, so only the ranked rows meet in one task.
    """
    cur = latest_stats(stats, ["name", "followers", "scraped_date"]).where(F.col("followers").isNotNull())
    top = cur.orderBy(F.col("followers").desc(), F.col("space_key").asc()).limit(k)
    w = Window.orderBy(F.col("followers").desc(), F.col("space_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "space_key", "name", "followers",
                      "scraped_date")


def counters_long(stats: DataFrame) -> DataFrame:
    """One (field, value) row per counter of every reading, NULLs kept."""
    s = stats_with_key(stats).select("space_key", "scraped_at", *STATS_COUNTERS)
    return unpivot(s, exclude=["space_key", "scraped_at"], field_name="field_name", value_name="value",
                   cast_to="string")


def explore_history(stats: DataFrame) -> DataFrame:
    """Old and new layouts reconciled into one typed table."""
    s = stats.withColumns({
        "space_key": F.coalesce("id", "index"),
        "scraped_at_ts": parse_utc_instant("scraped_at"),
        "scraped_date": leading_date("scraped_at"),
        "landed_date": path_date("source_file"),
    })
    return s.select("space_key", "name", "private", "network", "proposals", "followers", "activeProposals",
                    "followers_1d", "voters_1d", "proposals_1d", F.col("scraped_at_ts").alias("scraped_at"),
                    "scraped_date", "landed_date",
                    F.coalesce(F.col("landed_date") > F.col("scraped_date"), F.lit(False)).alias("is_late"))


# ---------------------------------------------------------------- jobs

def _stats(spark, root):
    start(spark)
    return tables(spark, root, "space_stats")[0]


def daily_activity_score(spark: SparkSession, root: str) -> DataFrame:
    """One-day activity (voters + proposals + follower change, missing parts as 0) of every statistics reading."""
    return daily_activity(_stats(spark, root))


def flag_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Every statistics reading, flagged when it is its space's latest."""
    return latest_flags(_stats(spark, root))


def monthly_last_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each space's last statistics reading of every month, with the month's first and last day."""
    return monthly_last(_stats(spark, root))


def monthly_follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Followers at each space's first and last reading of every month and the growth between them."""
    return monthly_growth(_stats(spark, root))


def reading_gaps_by_space(spark: SparkSession, root: str) -> DataFrame:
    """Days between a space's first and last reading day without a reading, with each gap's length."""
    return reading_gaps(_stats(spark, root))


def reading_span_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Year, quarter, month, week, day and hour boundaries between each space's first and last reading."""
    return reading_span(_stats(spark, root))


def reading_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """A surrogate key for every statistics reading, hashed from id, index and stamp."""
    return reading_keys(_stats(spark, root))


def reading_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first reading day up to, not including, the last."""
    return reading_spine(_stats(spark, root))


def space_id_parts(spark: SparkSession, root: str) -> DataFrame:
    """Name part, suffix and last four characters of every space key."""
    return id_parts(_stats(spark, root))


def spaces_dropped_between_days(spark: SparkSession, root: str, day_a=None, day_b=None) -> DataFrame:
    """Spaces read on one day but not on a later one (default: the last two reading days)."""
    return dropped_between(_stats(spark, root), day_a, day_b)


def spaces_in_stats_and_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Space ids known to both the statistics and the profile readings."""
    stats = _stats(spark, root)
    return keys_in_stats_and_profiles(stats, tables(spark, root, "space_profiles")[0])


def top_spaces_by_followers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most-followed spaces by their latest reading, ranked."""
    return top_by_followers(_stats(spark, root), k)


def unpivot_space_counters(spark: SparkSession, root: str) -> DataFrame:
    """The counters of every statistics reading as long (field, value) rows."""
    return counters_long(_stats(spark, root))


def load_explore_history(spark: SparkSession, root: str) -> DataFrame:
    """The statistics history read under its declared schema, layouts reconciled."""
    start(spark)
    return explore_history(read_declared(spark, table_path(root, "space_stats"), SPACE_STATS_SCHEMA))


# ------------------------------------------------- the same rules in DuckDB SQL

_KEYED = """
with s as (
  select *, coalesce(id, "index") as space_key,
         case when regexp_matches(scraped_at, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') then scraped_at::timestamptz
              else (scraped_at || 'Z')::timestamptz end as reading_at,
         substr(scraped_at, 1, 10)::date as scraped_date
  from space_stats)
"""

DAILY_ACTIVITY_SQL = _KEYED + """
select space_key, scraped_at, coalesce(voters_1d, 0) + coalesce(proposals_1d, 0) + coalesce(followers_1d, 0) as activity
from s"""

FLAG_LATEST_SQL = _KEYED + """
select space_key, reading_at, followers, reading_at = max(reading_at) over (partition by space_key) as is_latest
from s"""

MONTHLY_LAST_SQL = _KEYED + """
select space_key, date_trunc('month', scraped_date)::date as month, last_day(scraped_date) as month_end, followers, proposals
from s qualify row_number() over (partition by space_key, date_trunc('month', scraped_date) order by reading_at desc) = 1"""

MONTHLY_GROWTH_SQL = _KEYED + """
select space_key, date_trunc('month', scraped_date)::date as month,
  arg_min_null(followers, reading_at) as followers_start, arg_max_null(followers, reading_at) as followers_end,
  count(*) as reading_count, arg_max_null(followers, reading_at) - arg_min_null(followers, reading_at) as growth
from s group by all"""

READING_GAPS_SQL = _KEYED + """,
d as (select distinct space_key, scraped_date as day from s),
n as (select *, lead(day) over (partition by space_key order by day) as next_day from d)
select space_key, unnest(generate_series(day + 1, next_day - 1, interval 1 day))::date as missing_date,
       (next_day - day - 1)::int as gap_length
from n where next_day - day > 1"""

READING_SPAN_SQL = _KEYED + """,
b as (select space_key, min(reading_at) as first_at, max(reading_at) as last_at from s group by 1)
select space_key, first_at, last_at,
  year(last_at) - year(first_at) as years,
  (year(last_at) * 4 + quarter(last_at)) - (year(first_at) * 4 + quarter(first_at)) as quarters,
  (year(last_at) * 12 + month(last_at)) - (year(first_at) * 12 + month(first_at)) as months,
  floor((last_at::date - date '1970-01-04') / 7) - floor((first_at::date - date '1970-01-04') / 7) as weeks,
  (last_at::date - date '1970-01-01') - (first_at::date - date '1970-01-01') as days,
  floor(epoch(last_at) / 3600) - floor(epoch(first_at) / 3600) as hours
from b"""

READING_KEYS_SQL = """
select md5(coalesce(id, '') || '-' || coalesce("index", '') || '-' || coalesce(scraped_at, '')) as reading_key,
       id, "index", scraped_at
from space_stats"""

READING_SPINE_SQL = """
with b as (select min(substr(scraped_at, 1, 10)::date) as s, max(substr(scraped_at, 1, 10)::date) as e from space_stats)
select unnest(generate_series(s, e - 1, interval 1 day))::date as date_day from b where e > s"""

ID_PARTS_SQL = """
select distinct coalesce(id, "index") as space_key,
  split_part(coalesce(id, "index"), '.', 1) as name_part,
  split_part(coalesce(id, "index"), '.', 2) as suffix,
  right(coalesce(id, "index"), 4) as tail
from space_stats"""

DROPPED_BETWEEN_SQL = _KEYED + """,
days as (select distinct scraped_date as day from s),
b as (select max(day) as b from days),
a as (select max(day) as a from days, b where day < b.b)
select distinct space_key from s, a where scraped_date = a.a
except
select distinct space_key from s, b where scraped_date = b.b"""

IN_BOTH_SQL = """
select coalesce(id, "index") as space_key from space_stats where coalesce(id, "index") is not null
intersect
select id from space_profiles where id is not null"""

TOP_BY_FOLLOWERS_SQL = _KEYED + """,
cur as (select * from s qualify row_number() over (partition by space_key order by reading_at desc) = 1)
select (row_number() over (order by followers desc, space_key))::int as rank, space_key, name, followers, scraped_date
from cur where followers is not null order by followers desc, space_key limit 100"""

COUNTERS_LONG_SQL = _KEYED + """
select space_key, scraped_at, field_name, value from (
  select space_key, scraped_at, f.field_name, f.value from s,
  lateral (values ('proposals', proposals::varchar), ('followers', followers::varchar),
                  ('activeProposals', activeProposals::varchar), ('followers_1d', followers_1d::varchar),
                  ('voters_1d', voters_1d::varchar), ('proposals_1d', proposals_1d::varchar)) f(field_name, value))"""

EXPLORE_HISTORY_SQL = _KEYED + """
select space_key, name, private, network, proposals, followers, activeProposals, followers_1d, voters_1d,
  proposals_1d, reading_at as scraped_at, scraped_date,
  strptime(regexp_replace(regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}'), '[/_]', '-', 'g'), '%Y-%m-%d')::date as landed_date,
  coalesce(strptime(regexp_replace(regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}'), '[/_]', '-', 'g'), '%Y-%m-%d')::date > scraped_date, false) as is_late
from s"""
