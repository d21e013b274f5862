"""Generic operators on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.operators import combine, latest, reshape
from civitas.sources import payloads


def test_flatten_and_sanitize(spark):
    df = spark.createDataFrame([(1, ("a", (2, [3])))], "id int, status struct<text:string, m:struct<n:int, xs:array<int>>>")
    flat = reshape.flatten_records(df)
    assert flat.columns == ["id", "status_text", "status_m_n", "status_m_xs"]
    assert flat.first() == (1, "a", 2, [3])
    dotted = spark.createDataFrame([(1, 2)], "`a.b` int, c int")
    assert reshape.sanitize_column_names(dotted).columns == ["a_b", "c"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    with pytest.raises(ValueError):
        reshape.sanitize_column_names(clash)


def test_missing_numbers_and_audit(spark):
    df = spark.createDataFrame([(float("nan"), "1"), (2.0, "x")], "v double, n string")
    assert [r[0] for r in reshape.unify_missing(df).collect()] == [None, 2.0]
    assert [r["n"] for r in reshape.coerce_numeric(df, ["n"], strict=False).collect()] == [1, None]
    with pytest.raises(Exception):
        reshape.coerce_numeric(df, ["n"]).collect()
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    audited = reshape.add_audit_columns(df, at, "snapshot").first()
    assert audited["verified"] is False and audited["source"] == "snapshot"
    assert audited["createdAt"] == audited["updatedAt"] == dt.datetime(2024, 1, 1)
    assert reshape.filter_threshold(spark.createDataFrame([(1,), (None,), (5,)], "f int"), "f", 2).count() == 1
    stamped = reshape.stamp_load_time(df, at).select("scraped_at").distinct().collect()
    assert stamped == [(dt.datetime(2024, 1, 1),)]


def test_grouping_and_sets(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("b", "y", 3)], "k string, j string, v int")
    got = {(r[0], r[1]): r[2] for r in reshape.group_by_ordinals(df, 2, F.sum("v")).collect()}
    assert got == {("a", "x"): 3, ("b", "y"): 3}
    a = spark.createDataFrame([(1, "p"), (1, "p"), (2, None)], "id int, s string")
    b = spark.createDataFrame([(2, None), (3, "q")], "id int, t string")
    both = combine.append_batches([a, b])
    assert both.columns == ["id", "s", "t"] and both.count() == 5
    aa = a.select("id")
    bb = b.select("id")
    assert sorted(r[0] for r in combine.except_distinct(aa, bb).collect()) == [1]
    assert sorted(r[0] for r in combine.intersect_distinct(aa, bb).collect()) == [2]


def test_relations_by_pattern_and_prefix(spark):
    for name, rows in (("events_20180101", [(1, "play")]), ("events_20180102", [(2, "stop")]),
                       ("other_events", [(3, "x")])):
        spark.createDataFrame(rows, "user_id int, event string").createOrReplaceTempView(name)
    rels = combine.relations_by_pattern(spark, "events_2018%", exclude="%0102")
    assert list(rels) == ["events_20180101"]
    out = combine.union_by_prefix(spark, "events_")
    assert sorted(r["source_relation"] for r in out.collect()) == ["events_20180101", "events_20180102"]


def test_first_and_best_rows(spark):
    df = spark.createDataFrame([("k", 2, 1, "late"), ("k", 1, 5, "early"), ("j", 1, 1, "only")],
                               "key string, page int, pos int, v string")
    first = {r["key"]: r["v"] for r in latest.first_per_key(df, "key", ["page", "pos"]).collect()}
    assert first == {"k": "early", "j": "only"}
    scores = spark.createDataFrame([("s", 10, "b"), ("s", 10, "a"), ("s", 3, "c")], "slug string, score int, id string")
    assert latest.best_row_per_key(scores, "slug", "score", "id").first()["id"] == "a"
    readings = spark.createDataFrame([("k", None, 1), ("k", dt.datetime(2024, 1, 1), 2)], "key string, t timestamp, v int")
    assert latest.latest_per_key(readings, "key", ["t"]).first()["v"] == 2


def test_generic_json_ingestion(spark):
    # Made-up payload bodies for the test.
    bodies = spark.createDataFrame([(1, '{"items": {"a": {"n": "5", "s": {"x": "q"}}, "b": {}}}'),
                                    (2, '{"items": [1, 2]}'), (3, "not json")], "pid long, body string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StructType([T.StructField("x", T.StringType())]))])
    keyed = {r["id"]: (r["n"], r["s_x"]) for r in payloads.ingest_keyed_json(bodies, "$.items", schema).collect()}
    assert keyed == {"a": (5, "q"), "b": (None, None)}
    arr = payloads.ingest_json_array(
        spark.createDataFrame([(1, '[{"n": 1}, {"n": 2}]')], "pid long, body string"), "$",
        T.StructType([T.StructField("n", T.LongType())]))
    assert [(r["pos"], r["n"]) for r in arr.orderBy("pos").collect()] == [(0, 1), (1, 2)]


def test_distinct_members_of_overlapping_labels(spark):
    labels = [f"l{i}" for i in range(70)]
    rows = [("1", ["l0", "l69"], ["ann", "bob", "ann"]), ("1", ["l1"], ["ann", None]), ("1", None, ["cid"]), (None, ["l0"], []), ("2", ["l0"], None)]
    df = spark.createDataFrame(rows, "network string, labels array<string>, members array<string>")
    out = {r["network"]: r for r in reshape.distinct_by_label(df, "network", "members", "labels", {l: l for l in labels}, "people").collect()}
    assert [out["1"][c] for c in ("people", "l0", "l1", "l2", "l69")] == [3, 2, 1, 0, 2]
    assert [(out[n]["people"], out[n]["l0"]) for n in (None, "2")] == [(0, 0), (0, 0)]


def test_pivot_of_distinct_values_with_safe_names(spark):
    df = spark.createDataFrame([("a", "Web 3", 5), ("a", "Web 3", 5), ("a", "Web 3", 2), ("b", "x", 1)], "k string, c string, n int")
    out = reshape.pivot(df, "k", "c", ["Web 3"], then_value=df["n"], distinct=True, safe_names=True)
    assert {r["k"]: r["web_3"] for r in out.collect()} == {"a": 7, "b": 0}


def test_spine_between_instants_keeps_the_time(spark):
    import datetime as dt

    from civitas.operators.series import date_spine

    at = lambda *when: dt.datetime(*when)
    days = date_spine(spark, "day", at(2024, 1, 1, 10), at(2024, 1, 3, 10)).collect()
    assert [r[0] for r in days] == [at(2024, 1, 1, 10), at(2024, 1, 2, 10)]
    months = date_spine(spark, "month", at(2024, 1, 31, 9), at(2024, 3, 31, 10)).collect()
    assert [r[0] for r in months] == [at(2024, 1, 31, 9), at(2024, 2, 29, 9), at(2024, 3, 31, 9)]


def test_values_in_the_order_of_another_aggregate(spark):
    from pyspark.sql import functions as F

    from civitas.operators.topk import top_column_values

    df = spark.createDataFrame([("often", 1), ("often", 1), ("large", 9), ("none", None)], "v string, n int")
    assert [tuple(r) for r in top_column_values(df, "v", order_by=F.sum("n")).collect()] == [("large", 9), ("often", 2), ("none", None)]


def test_tables_of_several_databases_by_pattern(spark):
    import pytest

    from civitas.operators import combine

    for database, table in (("shards_a", "rows_1"), ("shards_b", "rows_2"), ("shards_b", "rows_backup"), ("elsewhere", "rows_3")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT '{table}' AS name, 1 AS {database}")
    found = combine.union_by_pattern(spark, "Rows%", exclude="%BACKUP", database="SHARDS__")
    assert sorted(map(tuple, found.select("source_relation", "name", "shards_a", "shards_b").collect())) == [
        ("shards_a.rows_1", "rows_1", 1, None), ("shards_b.rows_2", "rows_2", None, 1)]
    with pytest.raises(ValueError, match="no table"):
        combine.union_by_pattern(spark, "nothing%", database="shards%")


def test_neighbours_of_few_values(spark):
    from civitas.operators.ordered import previous_of_few

    df = spark.createDataFrame([(3,), (1,), (None,), (7,), (3,)], "n int")
    assert sorted(map(tuple, previous_of_few(df, "n", "before").collect()), key=str) == sorted([(1, None), (3, 1), (3, 3), (7, 3)], key=str)
    assert previous_of_few(df.limit(0), "n", "before").count() == 0


def test_order_over_many_small_ranges(spark, monkeypatch):
    from civitas.operators import ordered

    monkeypatch.setattr(ordered, "RANGE_ROWS", 100)
    rows = spark.range(5000).selectExpr("id * id AS n")
    plan = ordered.previous_in_global_order(rows, "n", "before")
    assert plan.where("before != pow(round(sqrt(n)) - 1, 2)").count() == 0 and plan.count() == 5000
