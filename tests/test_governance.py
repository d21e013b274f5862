import pytest

from civitas.plans import governance as g
from tests.oracle import assert_same_rows, duck

CASES = [
    (g.daily_activity_score, g.DAILY_ACTIVITY_SQL),
    (g.flag_latest_reading, g.FLAG_LATEST_SQL),
    (g.monthly_last_reading, g.MONTHLY_LAST_SQL),
    (g.monthly_follower_growth, g.MONTHLY_GROWTH_SQL),
    (g.reading_gaps_by_space, g.READING_GAPS_SQL),
    (g.reading_span_by_unit, g.READING_SPAN_SQL),
    (g.reading_surrogate_keys, g.READING_KEYS_SQL),
    (g.reading_date_spine, g.READING_SPINE_SQL),
    (g.space_id_parts, g.ID_PARTS_SQL),
    (g.spaces_dropped_between_days, g.DROPPED_BETWEEN_SQL),
    (g.spaces_in_stats_and_profiles, g.IN_BOTH_SQL),
    (g.top_spaces_by_followers, g.TOP_BY_FOLLOWERS_SQL),
    (g.unpivot_space_counters, g.COUNTERS_LONG_SQL),
    (g.load_explore_history, g.EXPLORE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_duckdb_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_declared_schema_rejects_drift(spark, tmp_path):
    from civitas.tables import SPACE_STATS_SCHEMA, read_declared

    path = str(tmp_path / "drifted")
    spark.createDataFrame([("a", 1)], "id string, followers string").write.parquet(path)
    with pytest.raises(ValueError, match="declared schema"):
        read_declared(spark, path, SPACE_STATS_SCHEMA)
