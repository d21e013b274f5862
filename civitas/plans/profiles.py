"""Analyses of the governance profile readings (``space_profiles``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.dates import add_months_keep_time, utc_date
from civitas.functions.text import bool_to_text, slugify_labels, slugify_names
from civitas.functions.urls import url_host, url_path
from civitas.operators.merge import latest_non_null_per_key
from civitas.operators.reshape import distinct_by_label, nullcheck, pivot
from civitas.operators.topk import top_column_values
from civitas.plans.common import latest_profiles, latest_stats, start, tables
from civitas.session import shared_dir
from civitas.sources.versioned import VersionedTable

# Category values the network cross-tab counts, compared exactly.
PIVOT_CATEGORIES = ["protocol", "social", "investment", "grant", "service", "media", "creator",
                    "collector", "gaming", "defi", "nft"]
# Fields the profile merge keeps, each from its latest non-NULL reading.
MERGED_FIELDS = ["name", "symbol", "about", "location", "avatar", "network", "github", "twitter", "website",
                 "members", "followersCount", "proposalsCount", "private"]
BLANKED_COLUMNS = ["id", "name", "symbol", "about", "location", "avatar", "network", "email", "domain", "github",
                   "twitter", "website", "skin", "terms", "categories", "followersCount", "scraped_at"]
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def blank_strings(profiles: DataFrame) -> DataFrame:
    return nullcheck(profiles).select(*BLANKED_COLUMNS)


def category_label_counts(profiles: DataFrame) -> DataFrame:
    """Each raw category of the current profiles, its label and its count."""
    cats = latest_profiles(profiles, ["categories"]).select(F.explode("categories").alias("raw")).where(F.col("raw").isNotNull())
    return cats.groupBy("raw").agg(F.count(F.lit(1)).alias("profile_count")) \
        .select("raw", slugify_labels("raw").alias("label"), "profile_count")


def networks(profiles: DataFrame) -> DataFrame:
    return profiles.select("network").distinct()


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """One current profile per id, each field from its latest non-NULL reading."""
    return latest_non_null_per_key(profiles, "id", "scraped_at", MERGED_FIELDS)


def profile_due(profiles: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    last = profiles.groupBy("id").agg(F.max("scraped_at").alias("last_scraped_at"))
    due = last.withColumn("next_due", add_months_keep_time("last_scraped_at", 1))
    return due.withColumn("overdue", F.col("next_due") < F.lit(as_of).cast("timestamp"))


def categories_by_network(profiles: DataFrame) -> DataFrame:
    cur = latest_profiles(profiles, ["network", "categories"])
    return pivot(cur, "network", "categories", PIVOT_CATEGORIES, agg="sum", cmp="contains").select(
        "network", *[F.col(c).cast("long").alias(c) for c in PIVOT_CATEGORIES])


def privacy_text(profiles: DataFrame) -> DataFrame:
    return profiles.select("id", "scraped_at", bool_to_text("private").alias("private_text"))


def name_slugs(profiles: DataFrame) -> DataFrame:
    """Slug of every current name (the id when it slugs to nothing) and how
    many ids share it; the count is an aggregate joined back, not a window,
    so a popular slug does not gather its rows in one task."""
    cur = latest_profiles(profiles, ["name"]).select("id", "name", slugify_names("name", fallback="id").alias("slug"))
    counts = cur.groupBy("slug").agg(F.count(F.lit(1)).alias("slug_count"))
    return cur.join(counts, "slug").select("id", "name", "slug", "slug_count")


def common_categories(profiles: DataFrame, k: int = 10) -> DataFrame:
    cats = latest_profiles(profiles, ["categories"]).select(F.explode("categories").alias("category"))
    return top_column_values(cats, "category", k, count_name="profile_count")


def website_parts(profiles: DataFrame) -> DataFrame:
    cur = latest_profiles(profiles, ["website"]).where(F.col("website").isNotNull())
    return cur.select("id", "website", url_host("website").alias("host"), url_path("website").alias("path"))


def followers_by_name(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Current profiles with the followers of every current statistics
    reading of the same name (NULL names match each other), fan-out kept."""
    left = latest_profiles(profiles, ["name"]).select("id", "name")
    right = latest_stats(stats, ["name", "followers"]).select(F.col("name").alias("s_name"), "followers")
    return left.join(right, left["name"].eqNullSafe(right["s_name"]), "left").select("id", "name", "followers")


def profile_day(profiles: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Rows read on UTC day ``day`` (default: the latest day in the table).

    The day becomes an instant range on ``scraped_at`` so the Parquet reader
    skips row groups outside it.
    """
    if day is None:
        latest = profiles.agg(F.max(utc_date("scraped_at"))).first()[0]
        if latest is None:
            return profiles.limit(0)
        day = latest
    lo = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    return profiles.where((F.col("scraped_at") >= F.lit(lo)) & (F.col("scraped_at") < F.lit(hi)))


def reach_by_category(profiles: DataFrame) -> DataFrame:
    """Distinct members of each network's current communities, in all and per category.

    Categories are compared without case and outer blanks."""
    cur = latest_profiles(profiles, ["network", "categories", "members"])
    cur = cur.withColumn("categories", F.transform("categories", lambda c: F.lower(F.trim(c))))
    return distinct_by_label(cur, "network", "members", "categories", {c: c for c in PIVOT_CATEGORIES}, "all_members")


def version_history(profiles: DataFrame, tracked=("name", "symbol", "location", "network")) -> DataFrame:
    """One row per id and run of neighbouring readings that agree in the ``tracked`` columns,
    with the time from which it held and the time at which the next one began.

    A space is read once a collection run, so its readings are bounded by the calendar."""
    in_time = Window.partitionBy("id").orderBy("scraped_at")
    values = F.struct(*tracked)
    changed = ~values.eqNullSafe(F.lag(values).over(in_time))
    numbered = profiles.select("id", "scraped_at", *tracked, changed.cast("int").alias("changed"))
    numbered = numbered.withColumn("version", F.sum("changed").over(in_time).cast("int"))
    versions = numbered.groupBy("id", "version", *tracked).agg(F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("readings"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", *tracked, "valid_from", valid_to.alias("valid_to"), "readings")


# ---------------------------------------------------------------- jobs

def _profiles(spark, root):
    start(spark)
    return tables(spark, root, "space_profiles")[0]


def blank_strings_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Profile readings with every empty string turned into NULL."""
    return blank_strings(_profiles(spark, root))


def category_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw categories of the current profiles with identifier-safe labels and counts."""
    return category_label_counts(_profiles(spark, root))


def distinct_networks(spark: SparkSession, root: str) -> DataFrame:
    """The set of networks the profile readings use."""
    return networks(_profiles(spark, root))


def merge_profile_updates(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Fold the readings into current profiles and store them as a new
    version of the keyed profile table."""
    merged = merged_profiles(_profiles(spark, root))
    base = (location or f"{shared_dir(spark)}/civitas/warehouse").rstrip("/")
    return VersionedTable(spark, f"{base}/current_profiles").replace(merged)


def next_profile_due(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """When each space's profile is next due for collection, and whether it is overdue."""
    return profile_due(_profiles(spark, root), as_of)


def pivot_categories_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Current profiles per network, one count column per category."""
    return categories_by_network(_profiles(spark, root))


def profile_flags_as_text(spark: SparkSession, root: str) -> DataFrame:
    """The privacy flag of every profile reading as text."""
    return privacy_text(_profiles(spark, root))


def space_name_slugs(spark: SparkSession, root: str) -> DataFrame:
    """URL slug of each current space name, with how many spaces share it."""
    return name_slugs(_profiles(spark, root))


def top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most common categories of the current profiles."""
    return common_categories(_profiles(spark, root), k)


def website_hosts_and_paths(spark: SparkSession, root: str) -> DataFrame:
    """Host and path of each current space website."""
    return website_parts(_profiles(spark, root))


def followers_by_name_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Current profiles with the followers of every space of the same name."""
    profiles = _profiles(spark, root)
    return followers_by_name(profiles, tables(spark, root, "space_stats")[0])


def scan_profile_day(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The profile readings of one UTC day (default: the latest)."""
    return profile_day(_profiles(spark, root), day).select("id", "name", "twitter", "followersCount", "scraped_at")


def profile_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every community's profile history as versions with a period of validity."""
    start(spark)
    return version_history(tables(spark, root, "space_profiles")[0])


def member_reach_by_category(spark: SparkSession, root: str) -> DataFrame:
    """How many different people each kind of community reaches per network."""
    start(spark)
    return reach_by_category(tables(spark, root, "space_profiles")[0])


# ------------------------------------------------- the same rules in DuckDB SQL

_LATEST = """
with p as (select * from space_profiles qualify row_number() over (partition by id order by scraped_at desc) = 1)
"""

PROFILE_SQL = {
    "blank_strings_to_null": """select nullif(id, '') id, nullif(name, '') name, nullif(symbol, '') symbol,
        nullif(about, '') about, nullif(location, '') location, nullif(avatar, '') avatar, nullif(network, '') network,
        nullif(email, '') email, nullif(domain, '') domain, nullif(github, '') github, nullif(twitter, '') twitter,
        nullif(website, '') website, nullif(skin, '') skin, nullif(terms, '') terms, categories, followersCount, scraped_at
        from space_profiles""",
    "category_labels": _LATEST + """select raw, regexp_replace(regexp_replace(lower(raw), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') as label,
        count(*) as profile_count from (select unnest(categories) as raw from p) where raw is not null group by raw""",
    "distinct_networks": "select distinct network from space_profiles",
    "next_profile_due": """select id, max(scraped_at) as last_scraped_at, max(scraped_at) + interval 1 month as next_due,
        max(scraped_at) + interval 1 month < timestamptz '2025-01-01 00:00:00+00' as overdue from space_profiles group by id""",
    "pivot_categories_by_network": _LATEST + "select network, " + ", ".join(
        f"sum(case when list_contains(categories, '{c}') then 1 else 0 end)::bigint as \"{c}\""
        for c in PIVOT_CATEGORIES) + " from p group by network",
    "profile_flags_as_text": """select id, scraped_at, case when private then 'true' when not private then 'false' end
        as private_text from space_profiles""",
    "top_categories": _LATEST + """select category, count(*) as profile_count from (select unnest(categories) as category from p)
        group by category order by profile_count desc, category asc nulls first limit 10""",
    "website_hosts_and_paths": _LATEST + """, u as (select id, website,
          replace(replace(website, 'http://', ''), 'https://', '') as s from p where website is not null)
        select id, website,
          split_part(split_part(replace(replace(replace(website, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as host,
          split_part(case when length(s) - coalesce(nullif(strpos(s, '/'), 0), strpos(s, '?') - 1) <= 0 then ''
                          else right(s, (length(s) - coalesce(nullif(strpos(s, '/'), 0), strpos(s, '?') - 1))::int) end, '?', 1) as path
        from u""",
    "followers_by_name_fanout": _LATEST + """, s as (select *, coalesce(id, "index") as space_key,
          case when regexp_matches(scraped_at, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') then scraped_at::timestamptz
               else (scraped_at || 'Z')::timestamptz end as reading_at from space_stats),
        e as (select * from s qualify row_number() over (partition by space_key order by reading_at desc) = 1)
        select p.id, p.name, e.followers from p left join e on p.name is not distinct from e.name""",
    "space_name_slugs": _LATEST + """, s as (select id, name, coalesce(nullif(regexp_replace(regexp_replace(
          strip_accents(lower(name)), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), id) as slug from p)
        select id, name, slug, count(*) over (partition by slug) as slug_count from s""",
    "scan_profile_day": """select id, name, twitter, followersCount, scraped_at from space_profiles
        where cast(timezone('UTC', scraped_at) as date) = (select max(cast(timezone('UTC', scraped_at) as date)) from space_profiles)""",
    "merge_profile_updates": """select id, arg_max(name, scraped_at) as name, arg_max(symbol, scraped_at) as symbol, arg_max(about, scraped_at) as about, arg_max(location, scraped_at) as location, arg_max(avatar, scraped_at) as avatar, arg_max(network, scraped_at) as network, arg_max(github, scraped_at) as github, arg_max(twitter, scraped_at) as twitter, arg_max(website, scraped_at) as website, arg_max(members, scraped_at) as members, arg_max(followersCount, scraped_at) as followersCount, arg_max(proposalsCount, scraped_at) as proposalsCount, arg_max(private, scraped_at) as private,
        max(scraped_at) as scraped_at from space_profiles group by id""",
    "member_reach_by_category": """
        with p as (select network, members, list_transform(coalesce(categories, []), lambda c: lower(trim(c))) as cats from space_profiles
          qualify row_number() over (partition by id order by scraped_at desc) = 1),
        m as (select network, cats, unnest(members) as member from p)
        select n.network, """ + ", ".join(["count(distinct member)"] + [f"count(distinct case when list_contains(cats, '{c}') then member end)"
                                                                       for c in PIVOT_CATEGORIES]) + """
        from (select distinct network from p) n left join m on m.network is not distinct from n.network group by n.network""",
    "profile_versions": """
        with r as (select *, lag(struct_pack(a := name, b := symbol, c := location, d := network)) over w as before,
            row_number() over w as place from space_profiles window w as (partition by id order by scraped_at)),
        v as (select *, sum(case when place = 1 or before is distinct from struct_pack(a := name, b := symbol, c := location, d := network) then 1 else 0 end)
            over (partition by id order by scraped_at) as version from r),
        g as (select id, version::int as version, any_value(name) as name, any_value(symbol) as symbol, any_value(location) as location,
            any_value(network) as network, min(scraped_at) as valid_from, count(*) as readings from v group by id, version)
        select id, version, name, symbol, location, network, valid_from, lead(valid_from) over (partition by id order by version) as valid_to, readings from g""",
}
