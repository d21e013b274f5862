"""Metrics over the star schema: counts and sums by dimension attributes.

Facts are aggregated to the entity before they meet each other, so joining
a one-to-many history never repeats the values of a one-to-one fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import month_start
from civitas.plans import marts
from civitas.plans.common import start, tables

GOVERNANCE_MEASURES = {"total_followers": "sum_total_followers", "total_proposals": "sum_total_proposals",
                       "voters": "sum_voters", "proposals": "sum_proposals", "followers": "sum_followers"}
SOCIAL_MEASURES = {"total_followers": "sum_total_followers", "total_friends": "sum_total_friends",
                   "total_listed": "sum_total_listed", "total_favourites": "sum_total_favourites",
                   "total_statuses": "sum_total_statuses", "days_since_created": "sum_days_since_created"}
HISTORY_MEASURES = {"followers": "sum_followers", "friends": "sum_friends", "listed": "sum_listed",
                    "favourites": "sum_favourites", "statuses": "sum_statuses"}


def entity_count(dim: DataFrame) -> DataFrame:
    """Dimension rows by network and month of social account creation."""
    return (dim.groupBy("network", month_start("twitter_created_date").alias("created_month"))
            .agg(F.count(F.lit(1)).alias("entity_count")))


def governance_measures(dim: DataFrame, stats: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Governance fact rows by their dimension row's network."""
    fact = marts.fact_governance(dim, stats, carry=["network"], current=current)
    return fact.groupBy("network").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(c).cast("long").alias(out) for c, out in GOVERNANCE_MEASURES.items()])


def social_measures(dim: DataFrame, readings: DataFrame, as_of: dt.date = marts.AS_OF_DATE,
                    social: DataFrame | None = None) -> DataFrame:
    """Social fact rows by their dimension row's network."""
    fact = marts.fact_social(dim, readings, as_of, carry=["network"], social=social)
    return fact.groupBy("network").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(c).cast("long").alias(out) for c, out in SOCIAL_MEASURES.items()])


def social_history_measures(history: DataFrame) -> DataFrame:
    return (history.groupBy("screen_name", month_start("scraped_date").alias("period"))
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 *[F.sum(c).cast("long").alias(out) for c, out in HISTORY_MEASURES.items()]))


def across_facts(dim: DataFrame, stats: DataFrame, readings: DataFrame,
                 as_of: dt.date = marts.AS_OF_DATE, current: DataFrame | None = None,
                 social: DataFrame | None = None) -> DataFrame:
    """Governance followers, social followers and summed follower changes
    side by side per network, each fact summed per entity first."""
    entities = dim.where(F.col("dao_id").isNotNull()).select("dao_id", "twitter", "network").distinct()
    gov = (marts.fact_governance(dim, stats, current=current).groupBy("dao_id")
           .agg(F.sum("total_followers").alias("governance_followers")))
    soc = (marts.fact_social(dim, readings, as_of, social=social).groupBy("dao_id")
           .agg(F.sum("total_followers").alias("social_followers")))
    hist = (marts.fact_social_history(readings).groupBy("screen_name")
            .agg(F.sum("followers").alias("follower_change")))
    per_entity = (entities.join(gov, "dao_id", "left").join(soc, "dao_id", "left")
                  .join(hist, F.col("twitter") == F.col("screen_name"), "left"))
    return per_entity.groupBy("network").agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.sum("governance_followers").cast("long").alias("governance_followers"),
        F.sum("social_followers").cast("long").alias("social_followers"),
        F.sum("follower_change").cast("long").alias("follower_change"))


def drill_down(dim: DataFrame, network: str = "1", month: dt.date | None = None) -> DataFrame:
    """The dimension rows behind one (network, creation month) cell; by
    default the network's fullest month (earliest on ties)."""
    rows = dim.where(F.col("network") == F.lit(network)).withColumn(
        "created_month", month_start("twitter_created_date"))
    if month is None:
        counts = rows.where(F.col("created_month").isNotNull()).groupBy("created_month").agg(
            F.count(F.lit(1)).alias("n"))
        cell = counts.agg(F.max_by("created_month", F.struct("n", -F.unix_date("created_month"))).alias("m"))
    else:
        cell = dim.sparkSession.range(1).select(F.lit(month).cast("date").alias("m"))
    return rows.join(F.broadcast(cell), F.col("created_month") == F.col("m")).select("dao_id", "name")


# ---------------------------------------------------------------- jobs

class _Star:
    """The dimension with the current snapshots it was built from, so facts
    built beside it share those subplans (and their shuffles)."""

    def __init__(self, spark, root):
        start(spark)
        self.stats, profiles, handles, self.readings = tables(
            spark, root, "space_stats", "space_profiles", "space_handles", "social_readings")
        self.current = marts.current_stats(self.stats)
        self.social = marts.current_social(self.readings)
        self.dim = marts.dim_community(self.stats, profiles, handles, self.readings,
                                       current=self.current, social=self.social)


def metric_entity_count(spark: SparkSession, root: str) -> DataFrame:
    """Dimension communities by network and month of social account creation."""
    return entity_count(_Star(spark, root).dim)


def metric_governance(spark: SparkSession, root: str) -> DataFrame:
    """Governance fact measures by network."""
    star = _Star(spark, root)
    return governance_measures(star.dim, star.stats, star.current)


def metric_social(spark: SparkSession, root: str, as_of: dt.date = marts.AS_OF_DATE) -> DataFrame:
    """Social fact measures by network."""
    star = _Star(spark, root)
    return social_measures(star.dim, star.readings, as_of, star.social)


def metric_social_history(spark: SparkSession, root: str) -> DataFrame:
    """Readings and summed audience changes per handle and month."""
    start(spark)
    return social_history_measures(marts.fact_social_history(tables(spark, root, "social_readings")[0]))


def metric_across_facts(spark: SparkSession, root: str) -> DataFrame:
    """Governance, social and social-history measures side by side per network."""
    star = _Star(spark, root)
    return across_facts(star.dim, star.stats, star.readings, current=star.current, social=star.social)


def metric_drill_down(spark: SparkSession, root: str, network: str = "1", month: dt.date | None = None) -> DataFrame:
    """The communities behind one cell of the entity count."""
    return drill_down(_Star(spark, root).dim, network, month)


# ------------------------------------------------- the same rules in DuckDB SQL

_DIM = marts.DIM_COMMUNITY_SQL
_SOCIAL_FACT = """, sf as (
  select d.dao_id, d.network, u.followers_count as total_followers, u.friends_count as total_friends,
    u.listed_count as total_listed, u.favourites_count as total_favourites, u.statuses_count as total_statuses,
    date_diff('day', try_strptime(substr(u.created_at, 5, 6) || ' ' || substr(u.created_at, 27, 4), '%b %d %Y')::date,
              date '2025-01-01') as days_since_created
  from dim d join u on u.screen_name = d.twitter where u.created_at is not null)
"""
_HISTORY = marts.FACT_SOCIAL_HISTORY_SQL

METRIC_SQL = {
    "metric_entity_count": _DIM + """select network, date_trunc('month', twitter_created_date)::date as created_month,
        count(*) as entity_count from dim group by all""",
    "metric_governance": _DIM + """select d.network, count(*) as row_count, sum(e.followers)::bigint, sum(e.proposals)::bigint,
        sum(e.voters_1d)::bigint, sum(e.proposals_1d)::bigint, sum(e.followers_1d)::bigint
        from dim d left join e on e.space_key = d.dao_id group by d.network""",
    "metric_social": _DIM + _SOCIAL_FACT + """select network, count(*), sum(total_followers)::bigint, sum(total_friends)::bigint,
        sum(total_listed)::bigint, sum(total_favourites)::bigint, sum(total_statuses)::bigint,
        sum(days_since_created)::bigint from sf group by network""",
    "metric_social_history": "with h as (" + _HISTORY + """)
        select screen_name, date_trunc('month', scraped_date)::date as period, count(*) as reading_count,
          sum(followers)::bigint, sum(friends)::bigint, sum(listed)::bigint, sum(favourites)::bigint, sum(statuses)::bigint
        from h group by all""",
    "metric_across_facts": _DIM + _SOCIAL_FACT + """, h as (""" + _HISTORY + """),
        ent as (select distinct dao_id, twitter, network from dim where dao_id is not null),
        g as (select d.dao_id, sum(e.followers) as v from dim d left join e on e.space_key = d.dao_id group by 1),
        so as (select dao_id, sum(total_followers) as v from sf group by 1),
        hi as (select screen_name, sum(followers) as v from h group by 1)
        select ent.network, count(*) as entity_count, sum(g.v)::bigint, sum(so.v)::bigint, sum(hi.v)::bigint
        from ent left join g on g.dao_id = ent.dao_id left join so on so.dao_id = ent.dao_id
          left join hi on hi.screen_name = ent.twitter group by ent.network""",
    "metric_drill_down": _DIM + """, c as (select date_trunc('month', twitter_created_date)::date as m, count(*) as n
          from dim where network = '1' and twitter_created_date is not null group by 1 order by n desc, m limit 1)
        select dao_id, name from dim, c where network = '1' and date_trunc('month', twitter_created_date)::date = c.m""",
}
