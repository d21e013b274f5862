"""Analyses of the social-account readings (``social_readings``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import days_between, parse_social_date
from civitas.operators.reshape import star
from civitas.plans.common import latest_social, social_reading_date, start, tables

# Columns the shared extract leaves out (matched ignoring case), and its prefix.
EXCLUDED_COLUMNS = ["DESCRIPTION", "status_text", "Index"]
EXTRACT_PREFIX = "sr_"
AS_OF_DATE = dt.date(2025, 1, 1)


def account_ages(readings: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Creation date and age of every account, from its latest reading that
    carries a creation text."""
    dated = readings.where(F.col("created_at").isNotNull())
    cur = latest_social(dated, key="user_id", columns=["created_at"]).select("user_id", "created_at")
    d = parse_social_date("created_at")
    return cur.select("user_id", "created_at", d.alias("created_date"),
                      days_between(d, F.lit(as_of)).cast("int").alias("age_days"))


def handle_renames(readings: DataFrame) -> DataFrame:
    """Every screen name of accounts seen under more than one (case counts),
    with the first and last day and the number of readings under each.

    The history fact keys series by screen name, so a renamed account shows
    up as separate series; this lists the accounts concerned.  Two
    aggregations keyed by account and by (account, name); no window.
    """
    day = social_reading_date()
    per_name = readings.groupBy("user_id", "screen_name").agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count(F.lit(1)).alias("reading_count"))
    renamed = (per_name.groupBy("user_id").agg(F.count(F.lit(1)).alias("names"))
               .where(F.col("names") > 1).select("user_id"))
    return per_name.join(renamed, "user_id", "left_semi")


def select_star_except(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with all columns but the excluded ones, prefixed."""
    start(spark)
    return star(tables(spark, root, "social_readings")[0], exclude=EXCLUDED_COLUMNS, prefix=EXTRACT_PREFIX)


def social_account_ages(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Creation date and age in days of every social account."""
    start(spark)
    return account_ages(tables(spark, root, "social_readings")[0], as_of)


def social_handle_renames(spark: SparkSession, root: str) -> DataFrame:
    """Accounts seen under more than one screen name."""
    start(spark)
    return handle_renames(tables(spark, root, "social_readings")[0])


SOCIAL_SQL = {
    "select_star_except": """select screen_name sr_screen_name, user_id sr_user_id, name sr_name, location sr_location,
        url sr_url, profile_image_url sr_profile_image_url, created_at sr_created_at, followers_count sr_followers_count,
        friends_count sr_friends_count, listed_count sr_listed_count, favourites_count sr_favourites_count,
        statuses_count sr_statuses_count, verified sr_verified, protected sr_protected,
        status_created_at sr_status_created_at, scraped_at sr_scraped_at, source_file sr_source_file
        from social_readings""",
    "social_account_ages": """with u as (select * from social_readings where created_at is not null
          qualify row_number() over (partition by user_id order by scraped_at desc nulls last,
            regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}') desc, source_file desc) = 1),
        d as (select user_id, created_at,
          try_strptime(substr(created_at, 5, 6) || ' ' || substr(created_at, 27, 4), '%b %d %Y')::date as created_date from u)
        select *, date_diff('day', created_date, date '2025-01-01')::int as age_days from d""",
    "social_handle_renames": """with r as (select user_id, screen_name,
          coalesce(cast(timezone('UTC', scraped_at) as date),
            strptime(regexp_replace(regexp_extract(source_file, '[0-9]{4}[/_][0-9]{2}[/_][0-9]{2}'), '[/_]', '-', 'g'), '%Y-%m-%d')::date) as d
          from social_readings),
        n as (select user_id, screen_name, min(d) as first_date, max(d) as last_date, count(*) as reading_count from r group by 1, 2)
        select * from n where user_id in (select user_id from n group by 1 having count(*) > 1)""",
}
