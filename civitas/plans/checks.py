"""Data-quality checks bound to the community tables.

Each job returns the violations of one rule (empty when the data is fine).
The rules are built from the generic checks in ``civitas.operators.quality``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import utc_date
from civitas.operators import quality as q
from civitas.plans.common import latest_profiles, start, stats_with_key, tables

# Chain ids a profile may name, and test networks readings must not use.
SUPPORTED_NETWORKS = ["1", "137", "56", "10", "42161", "100"]
DEPRECATED_NETWORKS = [3, 4, 5, 42]
RECENCY_AS_OF = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)


def _t(spark, root, *names):
    start(spark)
    return tables(spark, root, *names)


def check_followers_change_range(spark: SparkSession, root: str) -> DataFrame:
    """One-day follower change below zero."""
    s = stats_with_key(_t(spark, root, "space_stats")[0])
    return q.check_accepted_range(s, "followers_1d", min_value=0).select("space_key", "scraped_at", "followers_1d")


def check_active_within_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Public spaces whose active proposals exceed all proposals."""
    s = stats_with_key(_t(spark, root, "space_stats")[0])
    bad = q.check_expression_is_true(s, F.col("activeProposals") <= F.col("proposals"),
                                     condition=~F.col("private"))
    return bad.select("space_key", "scraped_at", "proposals", "activeProposals")


def check_activity_windows_exclusive(spark: SparkSession, root: str) -> DataFrame:
    """One-day windows ending at each reading that overlap the next window."""
    s = stats_with_key(_t(spark, root, "space_stats")[0])
    w = s.select("space_key", F.col("reading_at").alias("upper_bound"))
    w = w.withColumn("lower_bound", F.col("upper_bound") - F.expr("INTERVAL 1 DAY"))
    bad = q.check_mutually_exclusive_ranges(w, "lower_bound", "upper_bound", ["space_key"],
                                            gaps="allowed", zero_length_range_allowed=False)
    return bad.select("space_key", "lower_bound", "upper_bound", "next_lower_bound")


def check_network_not_deprecated(spark: SparkSession, root: str) -> DataFrame:
    """Deprecated test networks found in statistics readings, with counts."""
    s = _t(spark, root, "space_stats")[0]
    return q.check_not_accepted_values(s, "network", DEPRECATED_NETWORKS)


def check_item_not_constant(spark: SparkSession, root: str) -> DataFrame:
    """One row when the explore item column holds a single distinct value."""
    return q.check_not_constant(_t(spark, root, "space_stats")[0], "item")


def check_directory_domains_exist(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-sourced documents naming a space no reading knows."""
    directory, stats = _t(spark, root, "directory_entries", "space_stats")
    parents = stats_with_key(stats)
    orphans = q.check_relationships_where(directory, "ensDomain", parents, "space_key",
                                          from_condition=F.col("source") == "snapshot")
    return orphans.select("object_id", "ensDomain")


def check_daily_runs_sequential(spark: SparkSession, root: str) -> DataFrame:
    """Reading days that do not follow the previous reading day by one day."""
    s = stats_with_key(_t(spark, root, "space_stats")[0])
    days = s.select(F.col("scraped_date").alias("reading_date")).distinct()
    bad = q.check_sequential_values(days, "reading_date", 1, "day", previous_name="previous_date", few=True)
    return bad.select("reading_date", "previous_date")


def check_followers_not_null_public(spark: SparkSession, root: str) -> DataFrame:
    """Public spaces' readings that report no followers."""
    s = stats_with_key(_t(spark, root, "space_stats")[0])
    return q.check_not_null_where(s, "followers", where=~F.col("private")).select("space_key", "scraped_at")


def check_location_at_least_one(spark: SparkSession, root: str) -> DataFrame:
    """One row when no profile reading carries a location."""
    return q.check_at_least_one(_t(spark, root, "space_profiles")[0], "location")


def check_directory_equality(spark: SparkSession, root: str) -> DataFrame:
    """Directory (domain, name) pairs against current profiles' (id, name)."""
    directory, profiles = _t(spark, root, "directory_entries", "space_profiles")
    a = directory.select("ensDomain", "name").distinct()
    b = latest_profiles(profiles, ["name"]).select(F.col("id").alias("ensDomain"), "name").distinct()
    return q.check_equality(a, b, ["ensDomain", "name"])


def check_followers_agree(spark: SparkSession, root: str) -> DataFrame:
    """Profile follower counts against the statistics of the same day."""
    profiles, stats = _t(spark, root, "space_profiles", "space_stats")
    p = profiles.select("id", utc_date("scraped_at").alias("scraped_date"),
                        F.col("followersCount").alias("profile_followers"))
    s = stats_with_key(stats).select("space_key", F.col("scraped_date").alias("s_date"),
                                     F.col("followers").alias("stats_followers"))
    pairs = p.join(s, (F.col("space_key") == F.col("id")) & (F.col("s_date") == F.col("scraped_date")))
    bad = q.check_columns_equal(pairs, "profile_followers", "stats_followers")
    return bad.select("id", "scraped_date", "profile_followers", "stats_followers")


def check_about_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Profile readings whose description is the empty string."""
    return q.check_not_empty_string(_t(spark, root, "space_profiles")[0], "about").select("id", "scraped_at")


def check_network_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Profile networks outside the supported chain ids, with counts."""
    return q.check_accepted_values(_t(spark, root, "space_profiles")[0], "network", SUPPORTED_NETWORKS)


def check_handle_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Space ids counted differently in the handle sheet and the directory."""
    handles, directory = _t(spark, root, "space_handles", "directory_entries")
    return q.check_cardinality_equality(handles, "id", directory, "ensDomain")


def check_equal_rowcount(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the handle sheet and the directory, and their difference."""
    handles, directory = _t(spark, root, "space_handles", "directory_entries")
    return q.check_equal_rowcount(handles, directory)


def check_fewer_rows_than(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the handle sheet and the directory, failing unless the sheet is smaller."""
    handles, directory = _t(spark, root, "space_handles", "directory_entries")
    return q.check_fewer_rows_than(handles, directory)


def check_location_proportion(spark: SparkSession, root: str) -> DataFrame:
    """The share of social readings with a location, when below three quarters."""
    return q.check_not_null_proportion(_t(spark, root, "social_readings")[0], "location", 0.75, 1.0)


def check_social_recency(spark: SparkSession, root: str, as_of: dt.datetime = RECENCY_AS_OF) -> DataFrame:
    """The newest social reading, when older than three days before the check time."""
    return q.check_recency(_t(spark, root, "social_readings")[0], "scraped_at", "day", 3, as_of)


def check_reading_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Handles with more than one social reading for the same stamp."""
    return q.check_unique_combination(_t(spark, root, "social_readings")[0], ["screen_name", "scraped_at"])


def check_unedited_message_unique(spark: SparkSession, root: str) -> DataFrame:
    """Message ids landed more than once without an edit."""
    m = _t(spark, root, "chat_messages")[0]
    return q.check_unique_where(m, "message_id", where=F.col("edited_timestamp").isNull())


# ------------------------------------------------- the same rules in DuckDB SQL

_KEYED = """
with s as (
  select *, coalesce(id, "index") as space_key,
         case when regexp_matches(scraped_at, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') then scraped_at::timestamptz
              else (scraped_at || 'Z')::timestamptz end as reading_at,
         substr(scraped_at, 1, 10)::date as scraped_date
  from space_stats)
"""

CHECK_SQL = {
    "check_followers_change_range": _KEYED + "select space_key, scraped_at, followers_1d from s where followers_1d < 0",
    "check_active_within_proposals": _KEYED + """select space_key, scraped_at, proposals, activeProposals from s
        where not private and not (activeProposals <= proposals)""",
    "check_activity_windows_exclusive": _KEYED + """,
        w as (select space_key, reading_at - interval 1 day as lower_bound, reading_at as upper_bound from s),
        n as (select *, lead(lower_bound) over (partition by space_key order by lower_bound, upper_bound) as next_lower_bound from w)
        select space_key, lower_bound, upper_bound, next_lower_bound from n
        where not coalesce(lower_bound < upper_bound, false)
           or (next_lower_bound is not null and not coalesce(upper_bound <= next_lower_bound, false))""",
    "check_network_not_deprecated": """select network, count(*) as n_records from space_stats
        where network in (3, 4, 5, 42) group by network""",
    "check_item_not_constant": """select * from (select count(distinct item) as distinct_count from space_stats)
        where distinct_count = 1""",
    "check_directory_domains_exist": """select object_id, ensDomain from directory_entries d
        where source = 'snapshot' and ensDomain is not null
          and not exists (select 1 from space_stats s where coalesce(s.id, s."index") = d.ensDomain)""",
    "check_daily_runs_sequential": """with d as (select distinct substr(scraped_at, 1, 10)::date as reading_date from space_stats),
        p as (select reading_date, lag(reading_date) over (order by reading_date) as previous_date from d)
        select * from p where previous_date is not null and reading_date <> previous_date + 1""",
    "check_followers_not_null_public": _KEYED + "select space_key, scraped_at from s where not private and followers is null",
    "check_location_at_least_one": """select * from (select count(location) as non_null_count from space_profiles)
        where non_null_count = 0""",
    "check_directory_equality": """with a as (select distinct ensDomain, name from directory_entries),
        b as (select distinct id as ensDomain, name from (select * from space_profiles
              qualify row_number() over (partition by id order by scraped_at desc) = 1))
        select 'a_minus_b' as which_diff, * from (select * from a except select * from b)
        union all
        select 'b_minus_a', * from (select * from b except select * from a)""",
    "check_followers_agree": _KEYED + """
        select p.id, cast(timezone('UTC', p.scraped_at) as date) as scraped_date, p.followersCount as profile_followers,
               s.followers as stats_followers
        from space_profiles p join s on s.space_key = p.id and s.scraped_date = cast(timezone('UTC', p.scraped_at) as date)
        where p.followersCount <> s.followers""",
    "check_about_not_empty": "select id, scraped_at from space_profiles where about = ''",
    "check_network_accepted": """select network, count(*) as n_records from space_profiles
        where network is not null and network not in ('1', '137', '56', '10', '42161', '100') group by network""",
    "check_handle_cardinality": """with a as (select id as value, count(*) as num from space_handles group by id),
        b as (select ensDomain as value, count(*) as num from directory_entries group by ensDomain)
        (select * from a except select * from b) union all (select * from b except select * from a)""",
    "check_equal_rowcount": """select a.n as count_a, b.n as count_b, abs(a.n - b.n) as diff_count
        from (select count(*) n from space_handles) a, (select count(*) n from directory_entries) b""",
    "check_fewer_rows_than": """select a.n as count_a, b.n as count_b,
        case when a.n > b.n then a.n - b.n when a.n = b.n then 1 else 0 end as row_count_delta
        from (select count(*) n from space_handles) a, (select count(*) n from directory_entries) b""",
    "check_location_proportion": """select * from (select count(location) / count(*) as non_null_proportion
        from social_readings) where non_null_proportion < 0.75 or non_null_proportion > 1""",
    "check_social_recency": """select * from (select max(scraped_at) as most_recent,
        timestamptz '2025-01-10 00:00:00+00' - interval 3 day as threshold from social_readings)
        where most_recent < threshold""",
    "check_reading_unique_combination": """select screen_name, scraped_at, count(*) as n_records from social_readings
        group by all having count(*) > 1""",
    "check_unedited_message_unique": """select message_id, count(*) as n_records from chat_messages
        where edited_timestamp is null and message_id is not null group by 1 having count(*) > 1""",
}
