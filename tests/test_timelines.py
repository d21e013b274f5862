"""Series over time, by hand and against SQL."""

import datetime as dt

import pytest

from civitas.operators.asof import as_of_join
from civitas.plans import timelines
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(timelines.TIMELINE_SQL))
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_duckdb_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    assert_same_rows(getattr(timelines, name)(spark, root), duck(root), timelines.TIMELINE_SQL[name])


def test_last_known_value(spark):
    asked = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("a", 9), ("b", 5), (None, 5), ("a", None)], "who string, at int")
    known = spark.createDataFrame([("a", 3, "x", None), ("a", 8, None, 2), ("c", 1, "z", 1), (None, 1, "n", 1)], "key string, since int, v string, w int")
    found = as_of_join(asked, known, "who", "key", "at", "since", ["v", "w", "since"]).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("a", 1, None, None, None), ("a", 3, "x", None, 3), ("a", 3, "x", None, 3), ("a", 9, None, 2, 8),
        ("b", 5, None, None, None), (None, 5, None, None, None), ("a", None, None, None, None)], key=repr)


def test_hours_without_messages_are_there(spark):
    hour = lambda h: f"2024-01-01T{h:02d}:59:59Z" if h < 24 else f"2024-01-{1 + h // 24:02d}T{h % 24:02d}:00:00+00:00"
    rows = [(1, hour(0)), (1, hour(5)), (2, hour(0)), (3, hour(169)), (4, "yesterday"), (5, None)]
    found = timelines.messages_by_hour(spark.createDataFrame(rows, "message_id long, timestamp string")).orderBy("hour").collect()
    assert len(found) == 170 and sum(r["message_count"] for r in found) == 3
    assert [(r["message_count"], r["week_change"]) for r in (found[0], found[167], found[168], found[169])] == [(2, None), (0, None), (0, -2), (1, 1)]
    assert timelines.messages_by_hour(spark.createDataFrame([], "message_id long, timestamp string")).count() == 0


def test_retention_by_hand(spark):
    """Made up: ann and bob start in January, ann comes back in March; the bot and the message without a time don't count."""
    rows = [(1, "2024-01-05T00:00:00Z"), (1, "2024-03-31T23:00:00Z"), (1, "2024-03-31T23:00:00Z"), (2, "2024-01-31T23:30:00-01:00"),
            (2, "2024-01-31T00:00:00Z"), (3, "2024-02-01T00:00:00Z"), (9, "2024-01-01T00:00:00Z"), (3, "never")]
    messages = spark.createDataFrame([((who, who == 9), when) for who, when in rows], "author struct<id: long, bot: boolean>, timestamp string")
    found = {(r["cohort_month"].month, r["months_since"]): (r["authors"], r["share"]) for r in timelines.retention_by_cohort(messages).collect()}
    assert found == {(1, 0): (2, 1.0), (1, 1): (1, 0.5), (1, 2): (1, 0.5), (2, 0): (1, 1.0)}
