"""Column functions and generic operators on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civitas.functions import dates, keys, numeric, text, urls
from civitas.operators import combine, reshape, series, topk


def one(spark, expr, schema="x string", rows=(("a",),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_date_diff_counts_boundaries(spark):
    rows = [(dt.datetime(2018, 12, 31, 23, 59, 59, 999999), dt.datetime(2019, 1, 1), "year"),
            (dt.datetime(2019, 12, 31), dt.datetime(2020, 1, 6), "week"),
            (dt.datetime(2020, 1, 6), dt.datetime(2019, 12, 31), "week"),
            (dt.datetime(2019, 3, 31), dt.datetime(2019, 4, 1), "quarter"),
            (dt.datetime(2019, 1, 1, 10), dt.datetime(2019, 1, 1, 11, 59), "hour")]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp, part string")
    got = [df.where(F.col("part") == p).select(dates.date_diff("a", "b", p)).collect()
           for p in ("year", "week", "quarter", "hour")]
    assert [r[0] for r in got[0]] == [1]
    assert sorted(r[0] for r in got[1]) == [-1, 1]
    assert [r[0] for r in got[2]] == [1] and [r[0] for r in got[3]] == [1]


def test_month_arithmetic_clamps(spark):
    ts = dt.datetime(2024, 1, 31, 10, 0)
    assert one(spark, dates.add_months_keep_time("t"), "t timestamp", [(ts,)]) == [dt.datetime(2024, 2, 29, 10, 0)]
    d = dt.date(2020, 2, 12)
    assert one(spark, dates.last_day("d", "month"), "d date", [(d,)]) == [dt.date(2020, 2, 29)]
    assert one(spark, dates.last_day("d", "quarter"), "d date", [(d,)]) == [dt.date(2020, 3, 31)]
    assert one(spark, dates.last_day("d", "year"), "d date", [(d,)]) == [dt.date(2020, 12, 31)]


def test_parsers(spark):
    assert one(spark, dates.parse_social_date("x"), rows=[("Wed Oct 10 20:19:24 +0000 2018",), (None,), ("junk",)]) == \
        [dt.date(2018, 10, 10), None, None]
    assert one(spark, dates.path_date("x"), rows=[("twitter/2022/07/01/a.parquet",), ("t/users/2023_02_03_a.parquet",)]) == \
        [dt.date(2022, 7, 1), dt.date(2023, 2, 3)]
    got = one(spark, dates.parse_utc_instant("x"), rows=[("2024-01-02 03:04:05",), ("2024-01-02T03:04:05Z",),
                                                         ("2024-01-02T05:04:05+02:00",), ("nope",)])
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5)] * 3 + [None]


def test_numbers(spark):
    rows = [(-50.0,), (0.0,), (10.0,), (39.9,), (40.0,), (50.0,)]
    assert one(spark, numeric.width_bucket("v", 0.0, 40.0, 4), "v double", rows) == [0, 1, 2, 4, 5, 5]
    assert one(spark, numeric.safe_add("a", "b", "c"), "a long, b long, c long", [(None, None, None), (1, None, 2)]) == [0, 3]
    paris_amsterdam = [(48.864716, 2.349014, 52.379189, 4.899431)]
    km = one(spark, numeric.haversine_distance("a", "b", "c", "d", "km"), "a double, b double, c double, d double",
             paris_amsterdam)[0]
    mi = one(spark, numeric.haversine_distance("a", "b", "c", "d"), "a double, b double, c double, d double",
             paris_amsterdam)[0]
    assert round(km) == 430 and round(mi) == 267
    with pytest.raises(ValueError):
        numeric.haversine_distance("a", "b", "c", "d", "yards")


def test_url_cuts(spark):
    rows = [("https://www.example.com/a/b?x=1",), ("example.com:8080/x",), ("android-app://com.app/path",),
            ("http://x.example?q=1",), ("www.example.com",), ("http://x.example/",)]
    assert one(spark, urls.url_host("x"), rows=rows) == [
        "www.example.com", "example.com:8080", "com.app", "x.example", "www.example.com", "x.example"]
    assert one(spark, urls.url_path("x"), rows=rows) == [
        "a/b", "x", "/com.app/path", "", "www.example.com", ""]
    params = [("https://x.example/?utm_source=news&a=1",), ("https://x.example/?a=1",), ("https://x.example/?utm_source=&a",)]
    assert one(spark, urls.url_parameter("x", "utm_source"), rows=params) == ["news", None, None]
    assert one(spark, urls.first_link("x"), rows=[("see https://a.example/x?y=1 now",), ("no link",)]) == \
        ["https://a.example/x?y=1", None]


def test_text(spark):
    assert one(spark, text.slugify_labels("x"), rows=[("Social",), (" media",), ("De-Fi  Stuff!",)]) == \
        ["social", "_media", "de_fi_stuff"]
    assert one(spark, text.split_part("x", "|", 2), rows=[("a|b|c",), ("a",)]) == ["b", ""]
    assert one(spark, text.text_right("x", 0), rows=[("abc",)]) == [""]
    assert one(spark, text.text_position("lo", "x"), rows=[("hello",), ("abc",)]) == [4, 0]
    assert one(spark, text.coerce_flag("x"), rows=[("true",), ("True",), (None,), ("false",)]) == [True, False, False, False]
    assert one(spark, text.bool_to_text("b"), "b boolean", [(True,), (False,), (None,)]) == ["true", "false", None]
    assert one(spark, text.fallback_on_empty("a", "b"), "a string, b string", [("", "x"), (None, "x"), ("y", "x")]) == \
        ["x", None, "y"]
    assert one(spark, text.safe_cast("x", "bigint"), rows=[("12",), ("n/a",)]) == [12, None]


def test_keys(spark):
    import hashlib

    got = one(spark, keys.surrogate_key("a", "b", "c"), "a string, b string, c long", [(None, None, None), ("x", "", 1)])
    assert got == [hashlib.md5(b"--").hexdigest(), hashlib.md5(b"x--1").hexdigest()]
    assert one(spark, keys.hash_column("a"), "a long", [(5,), (None,)]) == [hashlib.md5(b"5").hexdigest(), None]


def test_series(spark):
    assert [r[0] for r in series.generate_series(spark, 10).collect()] == list(range(1, 11))
    days = [r[0] for r in series.date_spine(spark, "day", dt.date(2020, 1, 1), dt.date(2020, 1, 10)).collect()]
    assert days == [dt.date(2020, 1, d) for d in range(1, 10)]
    months = [r[0] for r in series.date_spine(spark, "month", dt.date(2020, 1, 1), dt.date(2020, 4, 1)).collect()]
    assert months == [dt.date(2020, m, 1) for m in (1, 2, 3)]
    with pytest.raises(ValueError):
        series.generate_series(spark, 0)


def test_reshape(spark):
    df = spark.createDataFrame([("a", "b", "c")], "field_1 string, field_2 string, FIELD_3 string")
    assert reshape.star(df, exclude=["field_3"], prefix="p_", suffix="_s").columns == ["p_field_1_s", "p_field_2_s"]
    blanks = spark.createDataFrame([("", " ", 1)], "a string, b string, n long")
    assert reshape.nullcheck(blanks).first() == (None, " ", 1)
    wide = spark.createDataFrame([(1, "open", None), (2, None, "x")], "id int, status string, segment string")
    long = reshape.unpivot(wide, exclude=["ID"], field_name="f", value_name="v")
    assert long.count() == 4 and long.where("v is null").count() == 2
    sizes = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    piv = {r["size"]: (r["red"], r["blue"]) for r in reshape.pivot(sizes, "size", "color", ["red", "blue"]).collect()}
    assert piv == {"S": (1, 1), "M": (1, 0)}


def test_union_relations_first_type_wins(spark):
    a = spark.createDataFrame([(1, "x", "5")], "id long, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 7)], "id long, favorite_color string, favorite_number long")
    out = combine.union_relations({"a": a, "b": b})
    assert out.columns == ["source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert sorted(r["favorite_number"] for r in out.collect()) == ["5", "7"]
    with pytest.raises(ValueError):
        combine.union_relations({"a": a}, include=["id"], exclude=["name"])


def test_top_values_ties(spark):
    rows = [("a",)] * 5 + [(v,) for v in "gfedcb"] + [(None,)]
    out = topk.top_column_values(spark.createDataFrame(rows, "v string"), "v", 3).collect()
    assert [r["v"] for r in out] == ["a", None, "b"]


def test_top_values_of_missing_table(spark):
    out = topk.top_values_of_table(spark, "no_such_table_here", "v", 3, default=["fallback"])
    assert [r["v"] for r in out.collect()] == ["fallback"]
    spark.createDataFrame([("a",), ("a",), ("b",)], "v string").createOrReplaceTempView("some_values")
    assert [r["v"] for r in topk.top_values_of_table(spark, "some_values", "v", 1).collect()] == ["a"]


def test_more_text_helpers(spark):
    rows = [("a", "b"), ("a", None), (None, None)]
    assert one(spark, text.concat_columns("x", "y"), "x string, y string", rows) == ["ab", None, None]
    assert one(spark, text.text_length("x"), rows=[("héllo",), ("",), (None,)]) == [5, 0, None]
    assert one(spark, text.text_replace("x", "_normal", ""), rows=[("img_normal.png",), ("plain",)]) == \
        ["img.png", "plain"]
    parts = spark.createDataFrame([("a,b,c", ","), ("a.b", "."), ("x|y", "|")], "parts string, d string")
    assert [r[0] for r in parts.select(text.split_part("parts", F.col("d"), 2)).collect()] == ["b", "b", "y"]


def test_date_add_and_trunc(spark):
    base = dt.datetime(2018, 1, 1, 1, 0)
    rows = [(base, 1, "day"), (base, 1, "month"), (base, 2, "hour"), (base, 30, "minute"), (base, None, "day")]
    df = spark.createDataFrame(rows, "t timestamp, n int, part string")
    got = {}
    for part in ("day", "month", "hour", "minute"):
        got[part] = [r[0] for r in df.where(F.col("part") == part).select(dates.date_add(part, F.col("n"), "t")).collect()]
    assert got["day"] == [dt.datetime(2018, 1, 2, 1, 0), None]
    assert got["month"] == [dt.datetime(2018, 2, 1, 1, 0)]
    assert got["hour"] == [dt.datetime(2018, 1, 1, 3, 0)]
    assert got["minute"] == [dt.datetime(2018, 1, 1, 1, 30)]
    ts = [(dt.datetime(2018, 1, 5, 12, 34),), (None,)]
    assert one(spark, dates.date_trunc("day", "t"), "t timestamp", ts) == [dt.datetime(2018, 1, 5), None]
    assert one(spark, dates.date_trunc("month", "t"), "t timestamp", ts) == [dt.datetime(2018, 1, 1), None]
