"""Series over time: communities day by day, chat hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.dates import parse_full_instant, utc_date
from civitas.operators.asof import as_of_join
from civitas.plans import marts
from civitas.plans.common import social_reading_date, start, stats_with_key, tables


def audiences_by_day(communities: DataFrame, stats: DataFrame, readings: DataFrame) -> DataFrame:
    """Governance followers of every community on each of its reading days, and the
    social followers last known by then with the day they were read."""
    daily = stats_with_key(stats).where("scraped_date IS NOT NULL").groupBy("space_key", "scraped_date").agg(
        F.max(F.struct("reading_at", "followers")).alias("latest"))
    days = communities.where("dao_id IS NOT NULL").select("dao_id", "twitter").distinct().join(daily, F.col("dao_id") == F.col("space_key"))
    days = days.select("dao_id", "twitter", "scraped_date", F.col("latest.followers").alias("governance_followers"))
    social = readings.where("followers_count IS NOT NULL").groupBy("screen_name", social_reading_date().alias("social_date")).agg(
        F.max(F.struct("scraped_at", "followers_count")).alias("latest"))
    social = social.where("social_date IS NOT NULL").withColumn("social_followers", F.col("latest.followers_count"))
    return as_of_join(days, social, "twitter", "screen_name", "scraped_date", "social_date", ["social_followers", "social_date"])


def messages_by_hour(messages: DataFrame) -> DataFrame:
    """Distinct messages of every hour from the first to the last, and the change since the same hour a week before."""
    sent = messages.groupBy("message_id").agg(F.min(parse_full_instant("timestamp", zone_needed=True)).alias("sent_at"))
    counts = sent.where("sent_at IS NOT NULL").groupBy(F.date_trunc("hour", "sent_at").alias("hour")).agg(F.count(F.lit(1)).alias("message_count"))
    # One row holds all hours of the span; the calendar bounds them.
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    hours = span.select("first", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    week = F.expr("INTERVAL 168 HOURS")
    before = counts.select((F.col("hour") + week).alias("hour"), F.col("message_count").alias("week_before"))
    joined = hours.join(counts, "hour", "left").join(before, "hour", "left")
    count = F.coalesce("message_count", F.lit(0))
    change = F.when(F.col("hour") >= F.col("first") + week, count - F.coalesce("week_before", F.lit(0)))
    return joined.select("hour", count.alias("message_count"), change.alias("week_change"))


def retention_by_cohort(messages: DataFrame) -> DataFrame:
    """How many of the people who first wrote in a month wrote in each month after it.

    Rows are reduced to one a person and month before anything else, in every task."""
    month = F.trunc(utc_date(parse_full_instant("timestamp", zone_needed=True)), "month")
    people = messages.where(F.col("author.id").isNotNull() & ~F.coalesce("author.bot", F.lit(False)))
    active = people.select(F.col("author.id").alias("author_id"), month.alias("month")).where("month IS NOT NULL").distinct()
    # A person's months are bounded by the calendar.
    months = active.groupBy("author_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    each = months.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("authors"))
    # Everyone wrote in their first month, so that month holds the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("authors"))).over(Window.partitionBy("cohort_month"))
    return each.select("cohort_month", "months_since", "authors", (F.col("authors") / size).alias("share"))


# ---------------------------------------------------------------- jobs

def community_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Both audiences of every community on each reading day."""
    start(spark)
    stats, profiles, handles, readings = tables(spark, root, "space_stats", "space_profiles", "space_handles", "social_readings")
    return audiences_by_day(marts.dim_community(stats, profiles, handles, readings), stats, readings)


def hourly_chat_volume(spark: SparkSession, root: str) -> DataFrame:
    """Chat messages hour by hour, without gaps, and their change within a week."""
    start(spark)
    return messages_by_hour(tables(spark, root, "chat_messages")[0])


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the people who first wrote in a given month, how many still write in each later month."""
    start(spark)
    return retention_by_cohort(tables(spark, root, "chat_messages")[0])


# ------------------------------------------------- the same rules in DuckDB SQL

TIMELINE_SQL = {
    "community_timeline": marts.DIM_COMMUNITY_SQL + """,
        g as (select space_key, substr(scraped_at, 1, 10)::date as scraped_date, followers from stats
          qualify row_number() over (partition by space_key, substr(scraped_at, 1, 10) order by reading_at desc, followers desc nulls last) = 1),
        s as (select screen_name, followers_count, scraped_at, coalesce(cast(timezone('UTC', scraped_at) as date),
            strptime(replace(regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}'), '_', '/'), '%Y/%m/%d')::date) as social_date
          from social_readings where followers_count is not null),
        sd as (select * from s qualify row_number() over (partition by screen_name, social_date
          order by scraped_at desc nulls last, followers_count desc) = 1),
        d as (select distinct dao_id, twitter from dim where dao_id is not null)
        select d.dao_id, d.twitter, g.scraped_date, g.followers, sd.followers_count, sd.social_date
        from d join g on g.space_key = d.dao_id asof left join sd on sd.screen_name = d.twitter and sd.social_date <= g.scraped_date""",
    "hourly_chat_volume": """with m as (select message_id, min(try_cast(timestamp as timestamptz)) as sent from chat_messages
          where regexp_full_match(timestamp, '[0-9-]{10}[T ][0-9]{2}:[0-9]{2}(:[0-9.]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') group by 1),
        c as (select date_trunc('hour', sent) as hour, count(*) as n from m where sent is not null group by 1),
        h as (select unnest(generate_series(min(hour), max(hour), interval 1 hour)) as hour, min(hour) as first from c)
        select h.hour, coalesce(c.n, 0) as message_count,
          case when h.hour >= h.first + interval 168 hours then coalesce(c.n, 0) - coalesce(b.n, 0) end as week_change
        from h left join c on c.hour = h.hour left join c b on b.hour = h.hour - interval 168 hours""",
    "author_retention": """with a as (select distinct author.id as id, date_trunc('month', timezone('UTC', try_cast(timestamp as timestamptz)))::date as month
          from chat_messages where author.id is not null and not coalesce(author.bot, false)
            and regexp_full_match(timestamp, '[0-9-]{10}[T ][0-9]{2}:[0-9]{2}(:[0-9.]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')),
        f as (select id, min(month) as cohort from a where month is not null group by id)
        select f.cohort as cohort_month, date_diff('month', f.cohort, a.month)::int as months_since, count(*)::bigint as authors,
          count(*) / (select count(*) from f g where g.cohort = f.cohort) as share
        from a join f using (id) where a.month is not null group by f.cohort, a.month""",
}
