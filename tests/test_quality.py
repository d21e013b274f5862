"""Each generic check on a passing, a failing and an empty made-up input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civitas.operators import quality as q

D = dt.date


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


CASES = {
    "accepted_range": (lambda df: q.check_accepted_range(df, "v", 0, 10), "v int", [(0,), (10,), (None,)], [(11,), (5,)], 1),
    "accepted_range_exclusive": (lambda df: q.check_accepted_range(df, "v", 0, 10, inclusive=False), "v int",
                                 [(1,), (9,)], [(0,), (10,)], 2),
    "accepted_range_column_bound": (lambda df: q.check_accepted_range(df, "v", max_value=F.col("w")), "v int, w int",
                                    [(1, 2)], [(3, 2)], 1),
    "not_null_where": (lambda df: q.check_not_null_where(df, "v", "d"), "v int, d boolean",
                       [(None, False), (1, True)], [(None, True)], 1),
    "unique_where": (lambda df: q.check_unique_where(df, "v", "d"), "v int, d boolean",
                     [(1, True), (1, False), (None, True), (None, True)], [(1, True), (1, True)], 1),
    "unique_combination": (lambda df: q.check_unique_combination(df, ["a", "b"]), "a int, b string",
                           [(1, "x"), (1, "y")], [(1, None), (1, None)], 1),
    "columns_equal": (lambda df: q.check_columns_equal(df, "a", "b"), "a int, b int", [(1, 1), (None, 2)], [(1, 2)], 1),
    "not_empty_string": (lambda df: q.check_not_empty_string(df, "s"), "s string", [(" ",), (None,)], [("",)], 1),
    "accepted_values": (lambda df: q.check_accepted_values(df, "s", ["a", "b"]), "s string", [("a",), (None,)],
                        [("c",), ("c",)], 1),
    "not_accepted_values": (lambda df: q.check_not_accepted_values(df, "n", [3, 4]), "n int", [(1,), (None,)],
                            [(3,), (3,), (4,)], 2),
    "expression_is_true": (lambda df: q.check_expression_is_true(df, "a + b = c", "a > 0"), "a int, b int, c int",
                           [(1, 1, 2), (0, 5, 1), (1, None, 3)], [(1, 1, 3)], 1),
    "recency": (lambda df: q.check_recency(df, "t", "day", 3, dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)),
                "t timestamp", [(dt.datetime(2024, 1, 8),)], [(dt.datetime(2024, 1, 1),)], 1),
    "sequential_values": (lambda df: q.check_sequential_values(df, "d", 1, "day"), "d date",
                          [(D(2024, 1, 1),), (D(2024, 1, 2),)], [(D(2024, 1, 1),), (D(2024, 1, 3),)], 1),
    "mutually_exclusive_ranges": (lambda df: q.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"]),
                                  "k string, lo int, hi int", [("a", 1, 2), ("a", 2, 3), ("b", 1, 5)],
                                  [("a", 1, 3), ("a", 2, 4), ("b", 1, None)], 2),
    "mutually_exclusive_required_gaps": (
        lambda df: q.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps="required"),
        "k string, lo int, hi int", [("a", 1, 2), ("a", 3, 4)], [("a", 1, 2), ("a", 2, 3)], 1),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_check_passes_fails_and_handles_empty(spark, name):
    check, schema, passing, failing, failures = CASES[name]
    assert check(frame(spark, passing, schema)).count() == 0
    assert check(frame(spark, failing, schema)).count() == failures
    assert check(frame(spark, [], schema)).count() == 0


def test_one_row_checks(spark):
    a = frame(spark, [(1,), (2,)], "v int")
    b = frame(spark, [(1,)], "v int")
    assert q.check_equal_rowcount(a, b).first().asDict() == {"count_a": 2, "count_b": 1, "diff_count": 1}
    assert q.check_equal_rowcount(a.limit(0), b.limit(0)).first()["diff_count"] == 0
    assert q.check_fewer_rows_than(a, b).first()["row_count_delta"] == 1
    assert q.check_fewer_rows_than(b, b).first()["row_count_delta"] == 1
    assert q.check_fewer_rows_than(b, a).first()["row_count_delta"] == 0
    assert q.failure_count(q.check_fewer_rows_than(a, b), "row_count_delta") == 1


def test_set_checks(spark):
    a = frame(spark, [(1, "x"), (1, "x"), (2, None)], "id int, s string")
    b = frame(spark, [(1, "x"), (2, None), (3, "z")], "id int, s string")
    diff = {(r["which_diff"], r["id"]) for r in q.check_equality(a, b).collect()}
    assert diff == {("b_minus_a", 3)}
    card = {(r["value"], r["num"]) for r in q.check_cardinality_equality(a, "id", b, "id").collect()}
    assert card == {(1, 2), (1, 1), (3, 1)}
    orphans = q.check_relationships_where(b, "id", a, "id", from_condition=F.col("id") > 1)
    assert [r["id"] for r in orphans.collect()] == [3]


def test_value_checks(spark):
    one = frame(spark, [("a",), ("a",), (None,)], "s string")
    assert q.check_not_constant(one, "s").first()["distinct_count"] == 1
    assert q.check_not_constant(frame(spark, [("a",), ("b",)], "s string"), "s").count() == 0
    assert q.check_at_least_one(one, "s").count() == 0
    share = q.check_not_null_proportion(one, "s", at_least=0.9).first()["non_null_proportion"]
    assert share == pytest.approx(2 / 3)
    assert q.check_not_null_proportion(one, "s", at_least=0.5).count() == 0
