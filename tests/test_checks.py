import pytest

from civitas.plans import checks
from tests.oracle import assert_same_rows, duck

NAMES = sorted(checks.CHECK_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_check_matches_duckdb_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    assert_same_rows(getattr(checks, name)(spark, root), duck(root), checks.CHECK_SQL[name])


def test_checks_fail_and_pass_on_made_up_rows(spark):
    from civitas.operators import quality as q

    df = spark.createDataFrame([(1, 2.0), (2, None), (3, -1.0)], "id int, v double")
    assert q.check_accepted_range(df, "v", min_value=0).count() == 1
    assert q.check_accepted_range(df, "v", min_value=-5).count() == 0
    assert q.check_at_least_one(df.where("v is null"), "v").count() == 1
    assert q.check_at_least_one(df.limit(0), "v").count() == 1
    assert q.check_not_constant(df.limit(0), "v").count() == 0
    assert q.check_not_null_proportion(df.limit(0), "v", 0.5).count() == 0
    assert q.check_not_null_proportion(df, "v", 0.9).first()[0] == pytest.approx(2 / 3)
    seq = spark.createDataFrame([(0,), (2,), (4,), (4,), (8,)], "n int")
    bad = sorted(r[0] for r in q.check_sequential_values(seq, "n", 2).collect())
    assert bad == [4, 8]


def test_mutually_exclusive_ranges_without_partition(spark):
    import datetime as dt

    from civitas.operators import quality as q

    d = dt.date
    df = spark.createDataFrame([(d(2024, 1, 1), d(2024, 1, 5)), (d(2024, 1, 4), d(2024, 1, 6)),
                                (d(2024, 1, 6), d(2024, 1, 6))], "lo date, hi date")
    bad = {(r["lo"], r["hi"]) for r in q.check_mutually_exclusive_ranges(df, "lo", "hi").collect()}
    assert bad == {(d(2024, 1, 1), d(2024, 1, 5)), (d(2024, 1, 6), d(2024, 1, 6))}
