"""Marts that are checked before they are published."""

import pytest

from civitas.plans import publishing
from civitas.sources.versioned import VersionedTable
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_report_matches_duckdb_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(publishing.publish_checked_marts(spark, root), duck(root), publishing.PUBLISH_SQL)


def test_rows_without_one_community_are_held_back(spark, tmp_path):
    """Made up: b is listed twice, and one row has no key."""
    keys = lambda *ids: spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "dao_id string, n int")
    built = {"dim_community": keys("a", "b", "b", None, "c"), "fact_governance": keys("a", "b", "c", "c", None),
             "fact_governance_history": keys("a", "a", "b", None), "fact_social": keys("a", "x"), "fact_social_history": keys(None, "q")}
    report = {r["mart"]: tuple(r)[1:] for r in publishing.publish(built, str(tmp_path)).collect()}
    assert report == {"dim_community": (5, 1, 2, 0, 2), "fact_governance": (5, 1, 2, 1, 1), "fact_governance_history": (4, 1, 0, 1, 2),
                      "fact_social": (2, 0, 0, 1, 1), "fact_social_history": (2, 0, 0, 0, 2)}
    published = lambda name: VersionedTable(spark, f"{tmp_path}/published/{name}").read()
    assert sorted(r["dao_id"] for r in published("dim_community").collect()) == ["a", "c"]
    assert published("fact_governance").columns == ["dao_id", "n"]
    held = VersionedTable(spark, f"{tmp_path}/held_back/fact_governance").read()
    assert {(r["mart"], r["dao_id"], r["reason"]) for r in held.collect()} == {
        ("fact_governance", "b", "unknown_community"), ("fact_governance", "c", "repeated_key"), ("fact_governance", None, "no_key")}
