"""Inputs at the edge of what the jobs accept, with results worked out by hand.

All rows, responses and files are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from civitas.functions.dates import parse_full_instant
from civitas.functions.urls import url_parameter
from civitas.operators.combine import relations_by_pattern
from civitas.operators.quality import check_mutually_exclusive_ranges
from civitas.operators.series import date_spine
from civitas.plans.loads import insert_by_period_load, stream_incremental_load
from civitas.sources.payloads import parsed
from civitas.sources.seeds import load_csv_seed
from civitas.sources.snapshots import migrate_files
from civitas.tables import CHAT_MESSAGE_SCHEMA, SOCIAL_READING_SCHEMA


def test_only_whole_json_bodies_parse(spark):
    bodies = ['{"a": 1}', '{"a": 1} oops', "[1, 2]", "[1, 2]]", "1, 2", "", '{"a": 1, "a": 2}', '{"a": ']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = parsed(rows).orderBy("i").select(F.to_json("doc")).collect()
    assert [r[0] for r in found] == ['{"a":1}', None, "[1,2]", None, None, None, '{"a":2}', None]


def test_instants_need_a_date_and_a_time(spark):
    texts = ["2024-05-01T10:00:00+00:00", "2024-05-01 10:00", "12:30", "2024", "2024-05-01", "2024-13-01T10:00:00Z", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(parse_full_instant("t").isNotNull(), parse_full_instant("t", zone_needed=True).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(True, True), (True, False)] + [(False, False)] * 5


def test_csv_cells_hold_quotes_and_line_breaks(spark, tmp_path):
    (tmp_path / "seed.csv").write_text('id,note\n1,"say ""hi"", ok"\n2,"two\nlines"\n')
    found = load_csv_seed(spark, str(tmp_path / "seed.csv"), {"id": "int"}).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 'say "hi", ok'), (2, "two\nlines")]


def test_parameter_ends_at_the_next_ampersand(spark):
    row = spark.createDataFrame([("http://a.example/?utm_source=x-utm_source=y&b=1", "http://a.example/")], "u string, v string")
    assert tuple(row.select(url_parameter("u", "utm_source"), url_parameter("v", "utm_source")).first()) == ("x-utm_source=y", None)


def test_hourly_spine_keeps_the_time_of_day(spark):
    found = date_spine(spark, "hour", dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 13))
    assert [r[0] for r in found.select(F.date_format("date_hour", "HH:mm")).orderBy("date_hour").collect()] == ["10:00", "11:00", "12:00"]


def test_temporary_views_belong_to_no_database(spark):
    spark.range(1).createOrReplaceTempView("edge_view")
    assert relations_by_pattern(spark, "edge_view%", database="default") == {}
    assert list(relations_by_pattern(spark, "edge_view%")) == ["edge_view"]


def test_ranges_without_bounds_fail_in_a_global_order(spark):
    rows = spark.createDataFrame([(1, 2), (2, 5), (2, 3), (None, 9), (7, 8)], "a int, b int")
    found = check_mutually_exclusive_ranges(rows, "a", "b").select("a", "b").collect()
    assert sorted(map(str, map(tuple, found))) == ["(2, 3)", "(None, 9)"]


def test_migration_keeps_the_columns_of_both_layouts(spark, tmp_path):
    old, new = tmp_path / "landed", tmp_path / "dated"
    spark.createDataFrame([(1, "a")], "index int, x string").write.parquet(f"{old}/2022/01/02/users.parquet")
    spark.createDataFrame([("b", "t")], "x string, stamp string").write.parquet(f"{old}/users/2023_01_02_users.parquet")
    found = migrate_files(spark, str(old), str(new)).orderBy("x").select("x", "stamp", F.col("scraped_date").cast("string")).collect()
    assert [tuple(r) for r in found] == [("a", None, "2022-01-02"), ("b", "t", "2023-01-02")]


def test_loads_of_empty_tables_have_no_rows(spark, tmp_path):
    spark.createDataFrame([], SOCIAL_READING_SCHEMA).write.parquet(f"{tmp_path}/social_readings.parquet")
    spark.createDataFrame([], CHAT_MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/chat_messages.parquet")
    assert insert_by_period_load(spark, str(tmp_path)).count() == 0
    assert stream_incremental_load(spark, str(tmp_path)).count() == 0
