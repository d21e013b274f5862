"""Analyses of chat servers, channels and messages.

Messages arrive page by page, so the same message can be landed several
times (overlapping pages, re-fetches after an edit).  Per-message questions
use the latest fetch of each message id.  Wherever possible the needed value
(a length, a link) is computed before the de-duplicating shuffle, so message
bodies never cross the network.  Channels and authors are heavily skewed;
everything keyed by them is a combinable aggregation, never a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import parse_full_instant, utc_date
from civitas.functions.keys import hash_column
from civitas.functions.numeric import haversine_distance, width_bucket
from civitas.functions.text import text_length
from civitas.functions.urls import first_link, url_host, url_parameter
from civitas.operators.ordered import previous_in_global_order
from civitas.plans.common import start, tables
from civitas.sources.versioned import stored

# Histogram of message lengths: 20 equal buckets over [0, 2000).
LENGTH_MIN, LENGTH_MAX, LENGTH_BUCKETS = 0, 2000, 20
# Bits below the millisecond timestamp in a time-ordered 64-bit id.
ID_TIMESTAMP_SHIFT = 22


def latest_value_per_message(messages: DataFrame, value) -> DataFrame:
    """(message_id, value) where value is computed on each landed row and
    taken from the message's latest fetch."""
    rows = messages.select("message_id", "fetched_at", value.alias("value"))
    return rows.groupBy("message_id").agg(F.max_by("value", "fetched_at").alias("value"))


def length_histogram(messages: DataFrame) -> DataFrame:
    lengths = latest_value_per_message(messages, text_length("content"))
    bucket = width_bucket("value", LENGTH_MIN, LENGTH_MAX, LENGTH_BUCKETS).cast("int")
    return lengths.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("message_count"))


def _links(messages: DataFrame) -> DataFrame:
    return latest_value_per_message(messages, first_link("content")).where(F.col("value").isNotNull())


def link_hosts(messages: DataFrame) -> DataFrame:
    return _links(messages).groupBy(url_host("value").alias("host")).agg(F.count(F.lit(1)).alias("message_count"))


def link_sources(messages: DataFrame) -> DataFrame:
    src = url_parameter("value", "utm_source")
    return _links(messages).groupBy(src.alias("utm_source")).agg(F.count(F.lit(1)).alias("message_count"))


def per_channel_author(messages: DataFrame) -> DataFrame:
    """Distinct messages and landed rows per (channel, author).  The distinct
    count is planned as a partial aggregation on (channel, author, message),
    so the busiest channel is spread over many tasks."""
    return (messages.groupBy("channel_id", F.col("author.id").alias("author_id"))
            .agg(F.count_distinct("message_id").alias("message_count"), F.count(F.lit(1)).alias("row_count")))


def previous_messages(messages: DataFrame) -> DataFrame:
    ids = stored(messages.select("message_id").distinct(), "message-ids")
    prev = previous_in_global_order(ids, "message_id", "previous_message_id")
    gap = (F.shiftright("message_id", ID_TIMESTAMP_SHIFT) - F.shiftright("previous_message_id", ID_TIMESTAMP_SHIFT))
    return prev.select("message_id", "previous_message_id", gap.alias("gap_ms"))


def pseudonymized(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", "channel_id", hash_column(F.col("author.id")).alias("author_hash"),
                           "timestamp")


def message_times(messages: DataFrame) -> DataFrame:
    sent = parse_full_instant("timestamp", zone_needed=True)
    edited = parse_full_instant("edited_timestamp", zone_needed=True)
    delay = F.floor((F.unix_micros(edited) - F.unix_micros(sent)) / F.lit(1_000_000))
    return messages.select("message_id", sent.alias("sent_at"), edited.alias("edited_at"),
                           delay.cast("long").alias("edit_delay_seconds"),
                           F.col("edited_timestamp").isNotNull().alias("is_edited"))


def stand_in_coordinates(guilds: DataFrame) -> DataFrame:
    """Deterministic stand-in coordinates from a server id (degrees)."""
    lat = (F.pmod(F.col("guild_id"), F.lit(180001)) / 1000.0) - 90.0
    # Exact integer floor division: a double quotient loses digits of 64-bit ids.
    floor_div7 = F.expr("(guild_id - pmod(guild_id, 7)) div 7")
    lon = (F.pmod(floor_div7, F.lit(360001)) / 1000.0) - 180.0
    return guilds.withColumns({"lat": lat, "lon": lon})


def distances_to_hub(guilds: DataFrame) -> DataFrame:
    """Distance from every server to the largest one (ties: smallest id)."""
    g = stand_in_coordinates(guilds)
    hub = g.agg(F.max_by(F.struct("lat", "lon"),
                         F.struct(F.col("approximate_member_count"), -F.col("guild_id"))).alias("hub")).first()[0]
    if hub is None:
        return g.select("guild_id", "lat", "lon", F.lit(None).cast("double").alias("distance_mi"),
                        F.lit(None).cast("double").alias("distance_km"))
    # The hub is two numbers; they enter the plan as literals.
    hub_lat, hub_lon = F.lit(hub["lat"]), F.lit(hub["lon"])
    return g.select("guild_id", "lat", "lon",
                    haversine_distance("lat", "lon", hub_lat, hub_lon, "mi").alias("distance_mi"),
                    haversine_distance("lat", "lon", hub_lat, hub_lon, "km").alias("distance_km"))


def stamped(guilds: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Every server row stamped with one run instant (``as_of`` when given)."""
    run_at = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return guilds.select("guild_id", run_at.alias("run_at"))


def channel_day_activity(messages: DataFrame) -> DataFrame:
    """Per channel and UTC day of sending: distinct messages, distinct
    authors and distinct messages by bot accounts.

    Repeated rows are first reduced to one a message, with its authors (nearly
    always one), so that only the authors are left to be counted as distinct
    and no row is copied once a figure.  Both steps spread the busiest channel
    over many tasks."""
    sent_day = utc_date(parse_full_instant("timestamp"))
    each = messages.groupBy("channel_id", sent_day.alias("sent_date"), "message_id").agg(
        F.bool_or("author.bot").alias("by_bot"), F.collect_set("author.id").alias("authors"))
    rows = each.select("channel_id", "sent_date", "by_bot", F.posexplode_outer("authors").alias("place", "author_id"))
    once = F.coalesce("place", F.lit(0)) == 0
    return rows.groupBy("channel_id", "sent_date").agg(
        F.count_if(once).alias("message_count"), F.count_distinct("author_id").alias("author_count"),
        F.count_if(once & F.col("by_bot")).alias("bot_message_count"))


def guild_activity(guilds: DataFrame, channels: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per server: its channels, the distinct messages and authors
    in them, and the first and last day a message was sent.

    Messages are reduced to distinct (channel, author, message, day) before
    meeting the channel table, which is a fixed reference table; servers
    without messages keep zero counts."""
    sent_day = utc_date(parse_full_instant("timestamp"))
    activity = messages.select("channel_id", F.col("author.id").alias("author_id"), "message_id",
                               sent_day.alias("sent_date")).distinct()
    per_guild = (activity.join(channels.select("channel_id", "guild_id"), "channel_id")
                 .groupBy("guild_id")
                 .agg(F.count_distinct("message_id").alias("message_count"),
                      F.count_distinct("author_id").alias("author_count"),
                      F.min("sent_date").alias("first_sent_date"), F.max("sent_date").alias("last_sent_date")))
    channel_counts = channels.groupBy("guild_id").agg(F.count(F.lit(1)).alias("channel_count"))
    out = (guilds.select("guild_id", "name").join(channel_counts, "guild_id", "left")
           .join(per_guild, "guild_id", "left"))
    return out.select("guild_id", "name", F.coalesce("channel_count", F.lit(0)).alias("channel_count"),
                      F.coalesce("message_count", F.lit(0)).alias("message_count"),
                      F.coalesce("author_count", F.lit(0)).alias("author_count"),
                      "first_sent_date", "last_sent_date")


# ---------------------------------------------------------------- jobs

def _messages(spark, root):
    start(spark)
    return tables(spark, root, "chat_messages")[0]


def message_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Messages by length in twenty equal buckets plus under- and overflow."""
    return length_histogram(_messages(spark, root))


def link_hosts_in_messages(spark: SparkSession, root: str) -> DataFrame:
    """Web hosts that chat messages link to, counted by message."""
    return link_hosts(_messages(spark, root))


def link_utm_sources(spark: SparkSession, root: str) -> DataFrame:
    """Campaign sources of the links in chat messages, counted by message."""
    return link_sources(_messages(spark, root))


def messages_per_channel_author(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages and landed rows per channel and author."""
    return per_channel_author(_messages(spark, root))


def previous_message_gap(spark: SparkSession, root: str) -> DataFrame:
    """For every message, the previous message in the whole table and the time between them."""
    return previous_messages(_messages(spark, root))


def pseudonymize_authors(spark: SparkSession, root: str) -> DataFrame:
    """Chat messages with author ids replaced by a stable hash."""
    return pseudonymized(_messages(spark, root))


def parse_message_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed send and edit times of every chat message and the edit delay."""
    return message_times(_messages(spark, root))


def guild_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every chat server to the largest one."""
    start(spark)
    return distances_to_hub(tables(spark, root, "chat_guilds")[0])


def stamp_query_time(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every chat server stamped with one run instant."""
    start(spark)
    return stamped(tables(spark, root, "chat_guilds")[0], as_of)


def channel_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages, authors and bot messages per channel and day."""
    return channel_day_activity(_messages(spark, root))


def guild_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Channels, messages, authors and active days of every chat server."""
    start(spark)
    guilds, channels, messages = tables(spark, root, "chat_guilds", "chat_channels", "chat_messages")
    return guild_activity(guilds, channels, messages)


# ------------------------------------------------- the same rules in DuckDB SQL

_LATEST = """
with m as (select * from chat_messages qualify row_number() over (partition by message_id order by fetched_at desc) = 1),
l as (select message_id,
        case when strpos(content, 'http') > 0 then split_part(substr(content, strpos(content, 'http')), ' ', 1) end as link
      from m)
"""

CHAT_SQL = {
    "message_length_histogram": _LATEST + """select (case when length(content) >= 2000 then 21
          else 1 + floor(length(content) / 100) end)::int as bucket, count(*) as message_count from m group by 1""",
    "link_hosts_in_messages": _LATEST + """select split_part(split_part(replace(replace(replace(link, 'android-app://', ''),
          'http://', ''), 'https://', ''), '/', 1), '?', 1) as host, count(*) as message_count
        from l where link is not null group by 1""",
    "link_utm_sources": _LATEST + """select nullif(split_part(split_part(link, 'utm_source=', 2), '&', 1), '') as utm_source,
        count(*) as message_count from l where link is not null group by 1""",
    "messages_per_channel_author": """select channel_id, author.id as author_id, count(distinct message_id) as message_count,
        count(*) as row_count from chat_messages group by 1, 2""",
    "previous_message_gap": """with d as (select distinct message_id from chat_messages)
        select message_id, lag(message_id) over (order by message_id) as previous_message_id,
          (message_id >> 22) - (lag(message_id) over (order by message_id) >> 22) as gap_ms from d""",
    "pseudonymize_authors": "select message_id, channel_id, md5(author.id::varchar) as author_hash, timestamp from chat_messages",
    "parse_message_times": """select message_id, try_cast(timestamp as timestamptz) as sent_at,
          try_cast(edited_timestamp as timestamptz) as edited_at,
          floor((epoch_us(try_cast(edited_timestamp as timestamptz)) - epoch_us(try_cast(timestamp as timestamptz))) / 1000000)::bigint
            as edit_delay_seconds,
          edited_timestamp is not null as is_edited from chat_messages""",
    "guild_distance": """with g as (select guild_id, approximate_member_count,
          (guild_id % 180001) / 1000.0 - 90 as lat, ((guild_id // 7) % 360001) / 1000.0 - 180 as lon from chat_guilds),
        h as (select lat as hlat, lon as hlon from g order by approximate_member_count desc, guild_id limit 1),
        d as (select guild_id, lat, lon, 2 * 3961 * asin(sqrt(least(1, pow(sin(radians(hlat - lat) / 2), 2)
          + cos(radians(lat)) * cos(radians(hlat)) * pow(sin(radians(hlon - lon) / 2), 2)))) as distance_mi from g, h)
        select guild_id, lat, lon, distance_mi, distance_mi * 1.60934 as distance_km from d""",
    "channel_daily_activity": """select channel_id, cast(timezone('UTC', try_cast(timestamp as timestamptz)) as date) as sent_date,
          count(distinct message_id) as message_count, count(distinct author.id) as author_count,
          count(distinct case when author.bot then message_id end) as bot_message_count
        from chat_messages group by 1, 2""",
    "guild_activity_summary": """with a as (select distinct m.channel_id, m.author.id as author_id, m.message_id,
            cast(timezone('UTC', try_cast(m.timestamp as timestamptz)) as date) as sent_date from chat_messages m),
        g as (select c.guild_id, count(distinct a.message_id) as message_count, count(distinct a.author_id) as author_count,
            min(a.sent_date) as first_sent_date, max(a.sent_date) as last_sent_date
          from a join chat_channels c on c.channel_id = a.channel_id group by 1),
        cc as (select guild_id, count(*) as channel_count from chat_channels group by 1)
        select gu.guild_id, gu.name, coalesce(cc.channel_count, 0), coalesce(g.message_count, 0),
          coalesce(g.author_count, 0), g.first_sent_date, g.last_sent_date
        from chat_guilds gu left join cc on cc.guild_id = gu.guild_id left join g on g.guild_id = gu.guild_id""",
}
