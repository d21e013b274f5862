"""Schema-tolerant unions of related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civitas.functions.dates import parse_utc_instant
from civitas.operators.combine import union_by_prefix, union_relations
from civitas.plans.common import start, tables
from civitas.tables import register_tables


def _text_to_type(column, source_type):
    """Cast for a union column: instants spelled as text are read as UTC."""
    if isinstance(source_type, T.StringType):
        return parse_utc_instant(column)
    return column


def union_chat_tables(spark: SparkSession, root: str) -> DataFrame:
    """Servers and channels over the superset of their columns, tagged."""
    start(spark)
    guilds, channels = tables(spark, root, "chat_guilds", "chat_channels")
    return union_relations({"chat_guilds": guilds, "chat_channels": channels}, exclude=["features"])


def union_space_tables_by_prefix(spark: SparkSession, root: str, prefix: str = "space_") -> DataFrame:
    """Every catalog table named ``prefix...`` unioned, tagged with its name.

    The folder's tables are exposed in the catalog first; a column keeps the
    type of the first table holding it, and later values are cast to it (a
    stamp spelled as text is read as a UTC instant).
    """
    start(spark)
    register_tables(spark, root)
    return union_by_prefix(spark, prefix, cast_fns={"scraped_at": _text_to_type})


UNION_SQL = {
    "union_chat_tables": """select 'chat_guilds' as source_relation, guild_id, name, description, owner_id,
          approximate_member_count, approximate_presence_count, premium_tier, preferred_locale, fetched_at,
          null::bigint channel_id, null::int type, null::varchar topic, null::int position, null::bigint parent_id,
          null::boolean nsfw, null::int rate_limit_per_user from chat_guilds
        union all
        select 'chat_channels', guild_id, name, null, null, null, null, null, null, null, channel_id, type, topic,
          position, parent_id, nsfw, rate_limit_per_user from chat_channels""",
    "union_space_tables_by_prefix": """
        select 'space_handles' as source_relation, "id", "twitter", null::varchar as "name", null::varchar as
          "symbol", null::varchar as "about", null::varchar as "location", null::varchar as "avatar",
          null::varchar as "network", null::varchar as "email", null::varchar as "domain", null::varchar as
          "github", null::varchar as "website", null::varchar as "skin", null::varchar as "terms",
          null::varchar[] as "categories", null::varchar[] as "admins", null::varchar[] as "members",
          null::bigint as "followersCount", null::bigint as "proposalsCount", null::boolean as "private",
          null::timestamptz as "scraped_at", null::varchar as "index", null::varchar as "item", null::bigint
          as "networks", null::bigint as "strategies", null::bigint as "skins", null::bigint as "plugins",
          null::bigint as "validations", null::bigint as "proposals", null::bigint as "followers",
          null::bigint as "activeProposals", null::bigint as "followers_1d", null::bigint as "voters_1d",
          null::bigint as "proposals_1d", null::varchar as "source_file" from space_handles
        union all
        select 'space_profiles' as source_relation, "id", "twitter", "name", "symbol", "about", "location",
          "avatar", "network", "email", "domain", "github", "website", "skin", "terms", "categories",
          "admins", "members", "followersCount", "proposalsCount", "private", "scraped_at", null::varchar as
          "index", null::varchar as "item", null::bigint as "networks", null::bigint as "strategies",
          null::bigint as "skins", null::bigint as "plugins", null::bigint as "validations", null::bigint as
          "proposals", null::bigint as "followers", null::bigint as "activeProposals", null::bigint as
          "followers_1d", null::bigint as "voters_1d", null::bigint as "proposals_1d", null::varchar as
          "source_file" from space_profiles
        union all
        select 'space_stats' as source_relation, "id", null::varchar as "twitter", "name", null::varchar as
          "symbol", null::varchar as "about", null::varchar as "location", "avatar", network::varchar as
          "network", null::varchar as "email", null::varchar as "domain", null::varchar as "github",
          null::varchar as "website", null::varchar as "skin", "terms", "categories", null::varchar[] as
          "admins", null::varchar[] as "members", null::bigint as "followersCount", null::bigint as
          "proposalsCount", "private", case when regexp_matches(scraped_at, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
          then scraped_at::timestamptz else (scraped_at || 'Z')::timestamptz end as "scraped_at", "index",
          "item", "networks", "strategies", "skins", "plugins", "validations", "proposals", "followers",
          "activeProposals", "followers_1d", "voters_1d", "proposals_1d", "source_file" from space_stats""",
}
