"""Metrics on request: any measure by any attributes of the communities.

A request names a measure, the attributes to group by, equality filters and,
for measures with a date, a time grain and a range of dates.  All requests are
answered together.  Each landed table is read once: every handle's readings are
folded into one row with its changes, every space's into its latest figures, and
both travel along while the community dimension is put together.  Each community
then gives one cell for every request it belongs to, and the cells are summed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import path_date
from civitas.operators.reshape import group_by_ordinals
from civitas.plans import marts
from civitas.plans.common import social_reading_date, start, tables

GRAINS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class MetricRequest:
    """One question of a dashboard; ``first`` and ``last`` are both part of the range."""

    name: str
    measure: str
    dimensions: Sequence[str] = ()
    filters: dict[str, object] = field(default_factory=dict)
    grain: str | None = None
    first: dt.date | None = None
    last: dt.date | None = None


@dataclass(frozen=True)
class Measure:
    """A summed value, of a community or of each of the changes in its social
    history, and the date it belongs to, if it has one."""

    value: Callable[[Column], Column]
    date: Callable[[Column], Column] | None = None
    per_change: bool = False


def _of(group: str, name: str) -> Measure:
    return Measure(lambda _: F.col(group)[name])


def _change(name: str) -> Measure:
    return Measure(lambda change: change[name], lambda change: change["scraped_date"], per_change=True)


MEASURES = {
    "entity_count": Measure(lambda _: F.lit(1), lambda _: F.col("twitter_created_date")),
    # Current figures of governance, as in the governance fact.
    "total_followers": _of("governance", "followers"),
    "total_proposals": _of("governance", "proposals"),
    "voters_1d": _of("governance", "voters_1d"),
    "proposals_1d": _of("governance", "proposals_1d"),
    "followers_1d": _of("governance", "followers_1d"),
    # Current figures of the social account, as in the social fact.
    **{f"social_{name}": _of("social", name) for name in marts.SOCIAL_TOTALS.values()},
    # Changes from reading to reading, as in the social history.
    "follower_change": _change("followers"),
    "friend_change": _change("friends"),
    "listed_change": _change("listed"),
    "favourite_change": _change("favourites"),
    "status_change": _change("statuses"),
}

DASHBOARD = (
    MetricRequest("new_accounts", "entity_count", filters={"network": "1"}, grain="year"),
    MetricRequest("audience_by_place", "total_followers", ["network", "location"]),
    MetricRequest("weekly_growth", "follower_change", ["network"], grain="week",
                  first=dt.date(2024, 1, 1), last=dt.date(2024, 12, 31)),
)


def check_request(request: MetricRequest) -> None:
    """Raise a ValueError that says what is wrong with a request."""
    wrong = [c for c in (*request.dimensions, *request.filters) if c not in marts.DIM_COLUMNS]
    if request.measure not in MEASURES:
        raise ValueError(f"{request.name}: no measure {request.measure!r}; there are {', '.join(MEASURES)}")
    if wrong:
        raise ValueError(f"{request.name}: communities have no {', '.join(wrong)}")
    if request.grain and request.grain not in GRAINS:
        raise ValueError(f"{request.name}: the grain is one of {', '.join(GRAINS)}, not {request.grain!r}")
    if (request.grain or request.first or request.last) and MEASURES[request.measure].date is None:
        raise ValueError(f"{request.name}: {request.measure} is a current figure and has no date")


def handle_histories(readings: DataFrame) -> DataFrame:
    """One row per handle: its latest reading, with the totals in ``social``, and
    ``changes``, its distinct daily readings as changes since the one before.

    A handle's readings are bounded by the collection runs, and each task folds
    its own before the shuffle.
    """
    profile = ["location", "description", "created_at", "profile_image_url"]
    totals = [F.col(old).alias(new) for old, new in marts.SOCIAL_TOTALS.items()]
    latest = F.max_by(F.struct(*profile, F.struct(*totals).alias("social")),
                      F.struct("scraped_at", path_date("source_file").alias("landed"), "source_file"))
    days = F.sort_array(F.collect_set(F.struct(social_reading_date().alias("scraped_date"), *totals)))
    folded = readings.groupBy("screen_name").agg(latest.alias("latest"), days.alias("days"))

    def since_last(day: Column, place: Column) -> Column:
        before = F.get("days", place - 1)
        return F.struct(day["scraped_date"], *((day[total] - before[total]).alias(change) for total, change in marts.SOCIAL_CHANGES.items()))

    social = F.when(F.col("latest.created_at").isNotNull(), F.col("latest.social")).alias("social")
    return folded.select("screen_name", *(f"latest.{c}" for c in profile), social, F.transform("days", since_last).alias("changes"))


def communities_with_figures(stats: DataFrame, profiles: DataFrame, handles: DataFrame, readings: DataFrame) -> DataFrame:
    """The community dimension with ``governance``, ``social`` and ``changes`` beside each row."""
    current = marts.current_stats(stats).withColumn("governance", F.struct(*marts.GOVERNANCE_CURRENT))
    return marts.dim_community(stats, profiles, handles, readings, current=current, social=handle_histories(readings),
                               carry=("governance", "social", "changes"))


def answers(communities: DataFrame, requests: Sequence[MetricRequest]) -> DataFrame:
    """``(request, measure, period, <dimensions>, value)``: one row per request and group with rows.

    The columns are all dimensions that some request groups by; a request leaves
    the others NULL.  NULL attributes form a group of their own.  ``period`` is the
    first day of the grain; sums pass over NULLs, and are NULL where all values are.
    """
    for request in requests:
        check_request(request)
    used = list(dict.fromkeys(c for request in requests for c in request.dimensions))
    types = dict(communities.dtypes)

    def cell(request: MetricRequest, change: Column | None) -> Column:
        measure = MEASURES[request.measure]
        period = F.trunc(measure.date(change), request.grain) if request.grain not in (None, "day") else measure.date(change) if request.grain else F.lit(None)
        groups = [(F.col(c) if c in request.dimensions else F.lit(None).cast(types[c])).alias(c) for c in used]
        return F.struct(F.lit(request.name).alias("request"), F.lit(request.measure).alias("measure"), period.cast("date").alias("period"),
                        *groups, measure.value(change).cast("long").alias("value"))

    def in_range(request: MetricRequest, change: Column | None) -> Column:
        inside = F.lit(True)
        if request.first:
            inside &= MEASURES[request.measure].date(change) >= F.lit(request.first)
        if request.last:
            inside &= MEASURES[request.measure].date(change) <= F.lit(request.last)
        return F.coalesce(inside, F.lit(False))

    def cells(request: MetricRequest) -> Column:
        wanted = F.lit(True)
        for name, value in request.filters.items():
            wanted &= F.col(name).eqNullSafe(F.lit(value))
        if MEASURES[request.measure].per_change:
            changes = F.filter("changes", lambda change: in_range(request, change))
            return F.when(wanted, F.transform(changes, lambda change: cell(request, change)))
        return F.when(wanted & in_range(request, None), F.array(cell(request, None)))

    given = F.flatten(F.filter(F.array(*map(cells, requests)), lambda found: found.isNotNull()))
    rows = communities.select(F.explode(given).alias("cell")).select("cell.*")
    # All columns before the value are groups.
    return group_by_ordinals(rows, len(rows.columns) - 1, F.sum("value").alias("value"))


# ---------------------------------------------------------------- jobs

def answer_metric_requests(spark: SparkSession, root: str, requests: Sequence[MetricRequest] = DASHBOARD) -> DataFrame:
    """Answer a dashboard's metric requests, each by its own groups, filters and dates, in one table."""
    start(spark)
    return answers(communities_with_figures(*tables(spark, root, "space_stats", "space_profiles", "space_handles", "social_readings")), requests)


# ------------------------------------------------- the dashboard's requests in DuckDB SQL

DASHBOARD_SQL = marts.DIM_COMMUNITY_SQL + ", history as (" + marts.FACT_SOCIAL_HISTORY_SQL + """),
governance as (select d.network, d.location, e.followers from dim d left join e on e.space_key = d.dao_id),
growth as (select d.network, date_trunc('week', h.scraped_date)::date as period, h.followers
  from (select distinct dao_id, twitter, network from dim where dao_id is not null) d join history h on h.screen_name = d.twitter
  where h.scraped_date between date '2024-01-01' and date '2024-12-31')
select 'new_accounts' as request, 'entity_count' as measure, date_trunc('year', twitter_created_date)::date as period,
  null::varchar as network, null::varchar as location, count(*)::bigint as value from dim where network = '1' group by all
union all
select 'audience_by_place', 'total_followers', null, network, location, sum(followers)::bigint from governance group by network, location
union all
select 'weekly_growth', 'follower_change', period, network, null, sum(followers)::bigint from growth group by period, network
"""
