"""The community star schema: one dimension and four fact tables.

dimension        current statistics + current profile + fallback handle +
                 matched social profile, for communities with enough followers
fact_governance  current totals and one-day activity per dimension row
fact_governance_history  every landed reading of each dimension community
fact_social      current social totals and account age per matched community
fact_social_history  distinct daily readings per handle with their changes

Builders take DataFrames and return DataFrames; ``build_*`` jobs read a
folder of tables, write the mart as a new version and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import days_between, parse_social_date
from civitas.functions.text import fallback_on_empty, fallback_on_null
from civitas.functions.urls import rewrite_ipfs_avatar
from civitas.operators.ordered import counter_deltas
from civitas.plans.common import (latest_profiles, latest_social, latest_stats, social_reading_date,
                                  start, stats_with_key, tables)
from civitas.session import new_run_dir, shared_dir
from civitas.sources.versioned import VersionedTable

# Gateway that ipfs:// avatars are rewritten to, and the default threshold.
IPFS_GATEWAY = "https://ipfs.example/ipfs/"
MIN_FOLLOWERS = 50
AS_OF_DATE = dt.date(2025, 1, 1)

DIM_COLUMNS = ["dao_id", "name", "symbol", "location", "about", "twitter", "twitter_created_date",
               "github", "website", "avatar", "network"]

# Social totals as named in the readings, and their names in the facts.
SOCIAL_TOTALS = {
    "followers_count": "total_followers", "friends_count": "total_friends",
    "listed_count": "total_listed", "favourites_count": "total_favourites",
    "statuses_count": "total_statuses",
}
# Each total's change column in the social history fact.
SOCIAL_CHANGES = {
    "total_followers": "followers", "total_friends": "friends", "total_listed": "listed",
    "total_favourites": "favourites", "total_statuses": "statuses",
}


GOVERNANCE_CURRENT = ["followers", "proposals", "voters_1d", "proposals_1d", "followers_1d"]
SOCIAL_CURRENT = ["location", "description", "created_at", "profile_image_url", *SOCIAL_TOTALS]


def current_stats(stats: DataFrame) -> DataFrame:
    """Latest statistics reading per space key with the columns the marts use."""
    return latest_stats(stats, GOVERNANCE_CURRENT)


def current_social(readings: DataFrame) -> DataFrame:
    """Latest social reading per screen name with the columns the marts use."""
    return latest_social(readings, columns=SOCIAL_CURRENT)


def dim_community(stats: DataFrame, profiles: DataFrame, handles: DataFrame, readings: DataFrame,
                  min_followers: int = MIN_FOLLOWERS, gateway: str = IPFS_GATEWAY,
                  current: DataFrame | None = None, social: DataFrame | None = None, carry=()) -> DataFrame:
    """The community dimension.

    The governance profile wins for handle and location (the social profile
    fills NULLs), the social description replaces an empty ('') about, and
    the social image (without '_normal') wins for the avatar.  Statistics
    without a profile keep a row with a NULL id; rows are distinct.
    ``current`` / ``social`` may pass precomputed current snapshots; ``carry``
    names further columns of theirs to keep, NULL in rows without an id.
    """
    e = current if current is not None else latest_stats(stats, ["followers"])
    e = e.where(F.col("followers") >= min_followers).select("space_key", *[c for c in carry if c in e.columns])
    p = latest_profiles(profiles, ["name", "symbol", "location", "about", "twitter", "github", "website",
                                   "avatar", "network"]).alias("p")
    h = handles.select(F.col("id").alias("h_id"), F.col("twitter").alias("h_twitter"))
    u = social if social is not None else latest_social(
        readings, columns=["location", "description", "created_at", "profile_image_url"])
    u = u.select(
        F.col("screen_name").alias("u_screen_name"), F.col("location").alias("u_location"),
        F.col("description").alias("u_description"), F.col("created_at").alias("u_created_at"),
        F.col("profile_image_url").alias("u_image"), *[c for c in carry if c in u.columns])
    joined = (e.join(p, F.col("p.id") == F.col("space_key"), "left")
              .join(h, F.col("h_id") == F.col("p.id"), "left"))
    joined = joined.withColumn("__twitter", fallback_on_null("p.twitter", "h_twitter"))
    joined = joined.join(u, F.col("u_screen_name") == F.col("__twitter"), "left")
    avatar = F.coalesce(F.replace(F.col("u_image"), F.lit("_normal"), F.lit("")),
                        rewrite_ipfs_avatar("p.avatar", gateway))
    return joined.select(
        F.col("p.id").alias("dao_id"), F.col("p.name").alias("name"), F.col("p.symbol").alias("symbol"),
        fallback_on_null("p.location", "u_location").alias("location"),
        fallback_on_empty("p.about", "u_description").alias("about"),
        F.col("__twitter").alias("twitter"),
        parse_social_date("u_created_at").alias("twitter_created_date"),
        F.col("p.github").alias("github"), F.col("p.website").alias("website"),
        avatar.alias("avatar"), F.col("p.network").alias("network"),
        *[F.when(F.col("p.id").isNotNull(), F.col(c)).alias(c) for c in carry],
    ).distinct()


def fact_governance(dim: DataFrame, stats: DataFrame | None, carry=(), current: DataFrame | None = None) -> DataFrame:
    """Current totals and one-day activity for every dimension row; ``carry``
    names dimension columns to keep beside them (metrics group by them)."""
    e = (current if current is not None else current_stats(stats)).select(
        "space_key", F.col("followers").alias("total_followers"),
        F.col("proposals").alias("total_proposals"), F.col("voters_1d").alias("voters"),
        F.col("proposals_1d").alias("proposals"), F.col("followers_1d").alias("followers"))
    return (dim.select("dao_id", *carry).join(e, F.col("dao_id") == F.col("space_key"), "left")
            .select("dao_id", "total_followers", "total_proposals", "voters", "proposals", "followers", *carry))


def fact_governance_history(dim: DataFrame, stats: DataFrame) -> DataFrame:
    """Every landed reading of each dimension community (repeats kept); a
    community without readings keeps one row of NULLs."""
    s = stats_with_key(stats).select(
        "space_key", "scraped_date", F.col("followers").alias("total_followers"),
        F.col("proposals").alias("total_proposals"), F.col("activeProposals").alias("active_proposals"),
        F.col("voters_1d").alias("voters"), F.col("proposals_1d").alias("proposals"),
        F.col("followers_1d").alias("followers"))
    return (dim.select("dao_id").join(s, F.col("dao_id") == F.col("space_key"), "left")
            .select("dao_id", "scraped_date", "total_followers", "total_proposals", "active_proposals",
                    "voters", "proposals", "followers"))


def fact_social(dim: DataFrame, readings: DataFrame | None, as_of: dt.date = AS_OF_DATE, carry=(),
                social: DataFrame | None = None) -> DataFrame:
    """Current social totals and account age for dimension rows whose handle
    matches a social profile that has a creation date; ``carry`` names
    dimension columns to keep."""
    u = social if social is not None else latest_social(readings, columns=["created_at", *SOCIAL_TOTALS])
    u = u.where(F.col("created_at").isNotNull())
    u = u.select(F.col("screen_name"), F.col("created_at"),
                 *[F.col(src).alias(dst) for src, dst in SOCIAL_TOTALS.items()])
    joined = dim.select("dao_id", "twitter", *carry).join(u, F.col("twitter") == F.col("screen_name"), "inner")
    age = days_between(parse_social_date("created_at"), F.lit(as_of)).cast("int")
    return joined.select("dao_id", "created_at", age.alias("days_since_created"), *SOCIAL_TOTALS.values(), *carry)


def fact_social_history(readings: DataFrame) -> DataFrame:
    """Distinct daily readings per handle, each total with its change since
    the handle's previous reading.

    The readings are hash-partitioned by handle once; the de-duplication and
    the change window both reuse that partitioning, so the plan has a single
    shuffle.  A handle's rows are bounded by the collection runs.
    """
    daily = readings.select(
        "screen_name", social_reading_date().alias("scraped_date"),
        *[F.col(src).alias(dst) for src, dst in SOCIAL_TOTALS.items()])
    distinct = daily.repartition("screen_name").distinct()
    order = [F.col("scraped_date").asc()] + [F.col(t).asc_nulls_first() for t in SOCIAL_CHANGES]
    return counter_deltas(distinct, "screen_name", order, SOCIAL_CHANGES)


# ---------------------------------------------------------------- jobs

def warehouse(spark: SparkSession, location: str | None = None) -> str:
    return (location or f"{shared_dir(spark)}/civitas/warehouse").rstrip("/")


def _inputs(spark: SparkSession, root: str):
    return tables(spark, root, "space_stats", "space_profiles", "space_handles", "social_readings")


def _write(spark, location, name, df) -> DataFrame:
    return VersionedTable(spark, f"{warehouse(spark, location)}/{name}").replace(df)


def _dimension(spark: SparkSession, root: str, location: str | None) -> DataFrame:
    stats, profiles, handles, readings = _inputs(spark, root)
    return _write(spark, location, "dim_community", dim_community(stats, profiles, handles, readings))


def build_dim_community(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild the dimension as a new version and return it."""
    start(spark)
    return _dimension(spark, root, location)


def build_fact_governance(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild the dimension, then the current governance fact from it."""
    start(spark)
    dim = _dimension(spark, root, location)
    stats = tables(spark, root, "space_stats")[0]
    return _write(spark, location, "fact_governance", fact_governance(dim, stats))


def build_fact_governance_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild the dimension, then every landed reading of its communities."""
    start(spark)
    dim = _dimension(spark, root, location)
    stats = tables(spark, root, "space_stats")[0]
    return _write(spark, location, "fact_governance_history", fact_governance_history(dim, stats))


def build_fact_social(spark: SparkSession, root: str, location: str | None = None,
                      as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Rebuild the dimension, then current social totals and account age of matched communities."""
    start(spark)
    dim = _dimension(spark, root, location)
    readings = tables(spark, root, "social_readings")[0]
    return _write(spark, location, "fact_social", fact_social(dim, readings, as_of))


def build_fact_social_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild the social history fact: daily readings per handle with their changes."""
    start(spark)
    readings = tables(spark, root, "social_readings")[0]
    return _write(spark, location, "fact_social_history", fact_social_history(readings))


def refresh_all_marts(spark: SparkSession, root: str, location: str | None = None,
                      as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Rebuild the dimension, then the four facts, each as a new version, in
    dependency order; the facts read the dimension version just written.

    The current statistics and social snapshots (one row per space, one per
    handle) are computed once, written to the shared folder and read by every
    mart that needs them, so the large reading tables are aggregated once.
    Returns one row per mart: its name, version path and row count."""
    start(spark)
    stats, profiles, handles, readings = _inputs(spark, root)
    base = warehouse(spark, location)
    staging = new_run_dir(spark, "mart-staging")
    current_path, social_path = f"{staging}/current_stats", f"{staging}/current_social"
    current_stats(stats).write.parquet(current_path)
    current_social(readings).write.parquet(social_path)
    current, social = spark.read.parquet(current_path), spark.read.parquet(social_path)

    def build(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = VersionedTable(spark, f"{base}/{name}").write(df)
        return path, spark.read.parquet(path)

    built = {}
    built["dim_community"] = build("dim_community", dim_community(stats, profiles, handles, readings,
                                                                  current=current, social=social))
    dim = built["dim_community"][1]
    built["fact_governance"] = build("fact_governance", fact_governance(dim, None, current=current))
    built["fact_governance_history"] = build("fact_governance_history", fact_governance_history(dim, stats))
    built["fact_social"] = build("fact_social", fact_social(dim, None, as_of, social=social))
    built["fact_social_history"] = build("fact_social_history", fact_social_history(readings))
    summary = None
    for name, (path, df) in built.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart"), F.lit(path).alias("version_path"), "row_count")
        summary = row if summary is None else summary.unionByName(row)
    return summary


# ------------------------------------------------- the same rules in DuckDB SQL
# Independent statements of what the marts hold, used by the tests.

_CURRENT_SQL = """
with stats as (
  select *, coalesce(id, "index") as space_key,
         case when regexp_matches(scraped_at, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') then scraped_at::timestamptz
              else (scraped_at || 'Z')::timestamptz end as reading_at
  from space_stats),
e as (select * from stats qualify row_number() over (partition by space_key order by reading_at desc) = 1),
p as (select * from space_profiles qualify row_number() over (partition by id order by scraped_at desc) = 1),
u as (select * from social_readings
      qualify row_number() over (partition by screen_name order by scraped_at desc nulls last,
        regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}') desc, source_file desc) = 1)
"""

DIM_COMMUNITY_SQL = _CURRENT_SQL + """,
dim as (
select distinct p.id as dao_id, p.name, p.symbol, coalesce(p.location, u.location) as location,
  case when p.about = '' then u.description else p.about end as about,
  coalesce(p.twitter, h.twitter) as twitter,
  try_strptime(substr(u.created_at, 5, 6) || ' ' || substr(u.created_at, 27, 4), '%b %d %Y')::date as twitter_created_date,
  p.github, p.website,
  coalesce(replace(u.profile_image_url, '_normal', ''),
           case when lower(p.avatar) like '%ipfs%' then replace(p.avatar, 'ipfs://', 'https://ipfs.example/ipfs/') end) as avatar,
  p.network
from e left join p on p.id = e.space_key
       left join space_handles h on h.id = p.id
       left join u on u.screen_name = coalesce(p.twitter, h.twitter)
where e.followers >= 50)
"""

FACT_GOVERNANCE_SQL = DIM_COMMUNITY_SQL + """
select d.dao_id, e.followers as total_followers, e.proposals as total_proposals, e.voters_1d as voters,
       e.proposals_1d as proposals, e.followers_1d as followers
from dim d left join e on e.space_key = d.dao_id
"""

FACT_GOVERNANCE_HISTORY_SQL = DIM_COMMUNITY_SQL + """
select d.dao_id, substr(s.scraped_at, 1, 10)::date as scraped_date, s.followers, s.proposals,
       s.activeProposals, s.voters_1d, s.proposals_1d, s.followers_1d
from dim d left join stats s on s.space_key = d.dao_id
"""

FACT_SOCIAL_SQL = DIM_COMMUNITY_SQL + """
select d.dao_id, u.created_at,
       date_diff('day', try_strptime(substr(u.created_at, 5, 6) || ' ' || substr(u.created_at, 27, 4), '%b %d %Y')::date,
                 date '2025-01-01')::int as days_since_created,
       u.followers_count, u.friends_count, u.listed_count, u.favourites_count, u.statuses_count
from dim d join u on u.screen_name = d.twitter
where u.created_at is not null
"""

FACT_SOCIAL_HISTORY_SQL = """
with daily as (
  select distinct screen_name,
    coalesce(cast(timezone('UTC', scraped_at) as date),
             strptime(regexp_replace(regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}'), '[/_]', '-', 'g'), '%Y-%m-%d')::date) as scraped_date,
    followers_count as total_followers, friends_count as total_friends, listed_count as total_listed,
    favourites_count as total_favourites, statuses_count as total_statuses
  from social_readings)
select *,
  total_followers - lag(total_followers) over w as followers,
  total_friends - lag(total_friends) over w as friends,
  total_listed - lag(total_listed) over w as listed,
  total_favourites - lag(total_favourites) over w as favourites,
  total_statuses - lag(total_statuses) over w as statuses
from daily
window w as (partition by screen_name order by scraped_date, total_followers asc nulls first,
  total_friends asc nulls first, total_listed asc nulls first, total_favourites asc nulls first,
  total_statuses asc nulls first)
"""

DIM_COMMUNITY_SQL_FINAL = DIM_COMMUNITY_SQL + "select * from dim"
