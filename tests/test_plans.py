"""Physical plans: everything stays in the JVM, and no window sorts a whole
table of data rows in one task."""

import re

import pytest

from civitas.plans import chat, checks, governance, marts, metrics, profiles, social, unions

LAZY_JOBS = [
    governance.daily_activity_score, governance.flag_latest_reading, governance.monthly_last_reading,
    governance.monthly_follower_growth,
    governance.reading_gaps_by_space, governance.reading_span_by_unit, governance.reading_surrogate_keys,
    governance.reading_date_spine, governance.space_id_parts, governance.spaces_dropped_between_days,
    governance.spaces_in_stats_and_profiles, governance.top_spaces_by_followers, governance.unpivot_space_counters,
    governance.load_explore_history, profiles.blank_strings_to_null, profiles.category_labels,
    profiles.distinct_networks, profiles.next_profile_due, profiles.pivot_categories_by_network,
    profiles.profile_flags_as_text, profiles.space_name_slugs, profiles.top_categories,
    profiles.website_hosts_and_paths, profiles.followers_by_name_fanout, profiles.scan_profile_day,
    social.select_star_except, social.social_account_ages, social.social_handle_renames, unions.union_chat_tables,
    chat.message_length_histogram, chat.link_hosts_in_messages, chat.link_utm_sources,
    chat.messages_per_channel_author, chat.previous_message_gap, chat.pseudonymize_authors,
    chat.parse_message_times, chat.guild_distance, chat.channel_daily_activity, chat.guild_activity_summary,
    metrics.metric_entity_count, metrics.metric_governance, metrics.metric_social, metrics.metric_social_history,
    metrics.metric_across_facts, metrics.metric_drill_down,
] + [getattr(checks, n) for n in sorted(checks.CHECK_SQL)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs in a plan that have no partition columns."""
    found = []
    for spec in re.findall(r"windowspecdefinition\(([^\n]*?)specifiedwindowframe", plan):
        first = spec.split(", ")[0].strip()
        if not first or re.search(r" (ASC|DESC)\b", first):
            found.append(spec)
    return found


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_stays_in_jvm_and_partitions_windows(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    # Allowed unpartitioned windows: over the one-row-per-range summary of a
    # bucketed order, or over rows already cut to a top-k.
    for spec in unpartitioned_windows(plan):
        assert "__bucket" in spec or job is governance.top_spaces_by_followers, (job.__name__, spec[:200])


def test_detector_sees_a_whole_table_window(spark, small_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from civitas.tables import read_table

    df = read_table(spark, small_root, "chat_messages")
    plan = _plan(df.withColumn("p", F.lag("message_id").over(Window.orderBy("message_id"))))
    assert unpartitioned_windows(plan)
    plan = _plan(df.withColumn("p", F.lag("message_id").over(Window.partitionBy("channel_id").orderBy("message_id"))))
    assert not unpartitioned_windows(plan)


def test_social_history_shuffles_once(spark, small_root):
    from civitas.tables import read_table

    plan = _plan(marts.fact_social_history(read_table(spark, small_root, "social_readings")))
    assert plan.count("Exchange") == 1
