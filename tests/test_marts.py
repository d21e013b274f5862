import pytest

from civitas.plans import marts
from tests.oracle import assert_same_rows, duck

CASES = [
    (marts.build_dim_community, marts.DIM_COMMUNITY_SQL_FINAL),
    (marts.build_fact_governance, marts.FACT_GOVERNANCE_SQL),
    (marts.build_fact_governance_history, marts.FACT_GOVERNANCE_HISTORY_SQL),
    (marts.build_fact_social, marts.FACT_SOCIAL_SQL),
    (marts.build_fact_social_history, marts.FACT_SOCIAL_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_mart_matches_duckdb_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_changes_sum_to_last_minus_first(spark, root):
    from pyspark.sql import functions as F

    hist = marts.build_fact_social_history(spark, root)
    per_handle = hist.groupBy("screen_name").agg(
        F.sum("followers").alias("s"),
        F.max_by("total_followers", F.struct("scraped_date", "total_followers")).alias("last"),
        F.min_by("total_followers", F.struct("scraped_date", "total_followers")).alias("first"),
        F.count_if(F.col("followers").isNull()).alias("nulls"))
    # Only handles whose totals are never NULL obey the telescoping law exactly.
    clean = per_handle.where(F.col("nulls") == 1)
    bad = clean.where(F.col("s") != F.col("last") - F.col("first")).count()
    assert bad == 0


def test_refresh_all_marts_writes_every_mart(spark, small_root):
    out = {r["mart"]: r["row_count"] for r in marts.refresh_all_marts(spark, small_root).collect()}
    assert set(out) == {"dim_community", "fact_governance", "fact_governance_history", "fact_social",
                        "fact_social_history"}
    assert out["fact_governance"] == out["dim_community"]


def test_refresh_all_marts_matches_single_builds(spark, root):
    out = {r["mart"]: r["version_path"] for r in marts.refresh_all_marts(spark, root).collect()}
    con = duck(root)
    for name, sql in [("dim_community", marts.DIM_COMMUNITY_SQL_FINAL), ("fact_governance", marts.FACT_GOVERNANCE_SQL),
                      ("fact_social", marts.FACT_SOCIAL_SQL)]:
        assert_same_rows(spark.read.parquet(out[name]), con, sql)
