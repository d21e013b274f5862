"""Metric requests: against SQL, by hand, and by the law that groups add up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civitas.plans import metric_requests as mr
from civitas.tables import SOCIAL_READING_SCHEMA, SPACE_PROFILE_SCHEMA, SPACE_STATS_SCHEMA
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_dashboard_matches_duckdb_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(mr.answer_metric_requests(spark, root), duck(root), mr.DASHBOARD_SQL)


def table(spark, schema, rows):
    """Rows given by name, all other columns NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


@pytest.fixture(scope="module")
def communities(spark):
    """Made up: two spaces share a handle, one has none, and one is known from statistics only."""
    at = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    stats = [dict(id=i, scraped_at="2024-01-09T00:00:00Z", followers=n, private=False) for i, n in
             (("a.eth", 100), ("b.eth", 60), ("c.eth", 70), ("unknown.eth", 900), ("small.eth", 3))]
    profiles = [dict(id="a.eth", name="A", network="1", location="Rome", twitter="both", scraped_at=at(1)),
                dict(id="b.eth", name="B", network="1", twitter="both", scraped_at=at(1)),
                dict(id="c.eth", name="C", network="10", location="Oslo", scraped_at=at(1)),
                dict(id="small.eth", name="S", network="1", scraped_at=at(1))]
    readings = [dict(screen_name="both", followers_count=n, location="Bonn", created_at="Wed Oct 10 20:19:24 +0000 2018",
                     scraped_at=at(day), source_file="x") for day, n in ((1, 10), (2, 14), (8, 11), (8, 11))]
    handles = spark.createDataFrame([("c.eth", None), ("a.eth", "other")], "id string, twitter string")
    return mr.communities_with_figures(table(spark, SPACE_STATS_SCHEMA, stats), table(spark, SPACE_PROFILE_SCHEMA, profiles),
                                       handles, table(spark, SOCIAL_READING_SCHEMA, readings)).cache()


def test_requests_by_hand(communities):
    asked = [mr.MetricRequest("all", "entity_count"),
             mr.MetricRequest("places", "total_followers", ["location"]),
             mr.MetricRequest("weeks", "follower_change", ["network"], grain="week"),
             mr.MetricRequest("second day", "follower_change", filters={"name": "A"}, first=dt.date(2024, 1, 2), last=dt.date(2024, 1, 2)),
             mr.MetricRequest("nobody", "entity_count", filters={"network": "99"})]
    found = {(r["request"], r["period"], r["location"], r["network"]): r["value"] for r in mr.answers(communities, asked).collect()}
    assert found == {
        ("all", None, None, None): 4,
        ("places", None, "Rome", None): 100, ("places", None, "Bonn", None): 60, ("places", None, "Oslo", None): 70,
        ("places", None, None, None): None,
        ("weeks", dt.date(2024, 1, 1), None, "1"): 8, ("weeks", dt.date(2024, 1, 8), None, "1"): -6,
        ("second day", None, None, None): 4,
    }


@pytest.mark.parametrize("measure", ["entity_count", "total_followers", "social_total_followers", "follower_change"])
def test_groups_add_up_to_the_total(communities, measure):
    asked = [mr.MetricRequest("-".join(by) or "total", measure, by) for by in ([], ["network"], ["location", "name"], ["dao_id"])]
    sums = mr.answers(communities, asked).groupBy("request").agg(F.sum("value")).collect()
    assert len(sums) == 4 and len({r[1] for r in sums}) == 1


def test_impossible_requests_are_refused(communities):
    for wrong in (dict(measure="likes"), dict(measure="entity_count", dimensions=["colour"]), dict(measure="entity_count", filters={"colour": 1}),
                  dict(measure="total_followers", grain="week"), dict(measure="entity_count", grain="fortnight")):
        with pytest.raises(ValueError):
            mr.answers(communities, [mr.MetricRequest("wrong", **wrong)])
