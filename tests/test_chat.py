import datetime as dt

import pytest

from civitas.plans import chat
from tests.oracle import assert_same_rows, duck

CASES = [(getattr(chat, n), sql) for n, sql in chat.CHAT_SQL.items()]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_matches_duckdb_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_stamp_query_time(spark, root):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = chat.stamp_query_time(spark, root).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r["run_at"] for r in rows}
    assert len(stamps) == 1 and before - dt.timedelta(seconds=1) <= stamps.pop() <= after
    fixed = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    assert {r["run_at"] for r in chat.stamp_query_time(spark, root, fixed).collect()} == {fixed.replace(tzinfo=None)}


def test_global_order_matches_brute_force(spark):
    """Bucketed neighbour lookup against a plain sort, on made-up values
    with a dense hot range and repeats."""
    from civitas.operators.ordered import previous_in_global_order

    values = list(range(0, 50, 7)) + [1000 + i for i in range(300)] + [5, 5, 2_000_000_000_000]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = sorted((r["v"], r["p"]) for r in previous_in_global_order(df, "v", "p", num_buckets=6).collect())
    ordered = sorted(values)
    want = sorted(zip(ordered, [None] + ordered[:-1]))
    assert got == want
