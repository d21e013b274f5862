import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from civitas.plans import loads
from civitas.sources.periods import PeriodTable, load_by_period, period_edge, period_number
from civitas.sources.snapshots import LandedDays
from civitas.streaming import archive
from civitas.tables import CHAT_MESSAGE_SCHEMA, read_table
from tests.oracle import assert_same_rows, duck


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_daily_snapshot_rerun_replaces_only_that_day(spark, odd_root, tmp_path):
    src = read_table(spark, odd_root, "space_profiles")
    out = loads.write_daily_snapshot(spark, odd_root, out=str(tmp_path / "snap"))
    assert out.count() == src.count()
    assert _same(out.drop("scraped_date"), src)
    # A rerun of another day changes nothing either.
    before = sorted(map(repr, out.collect()))
    first_day = out.agg(F.min("scraped_date")).first()[0]
    again = loads.write_daily_snapshot(spark, odd_root, out=str(tmp_path / "snap"), rerun_day=first_day)
    assert sorted(map(repr, again.collect())) == before


def test_migrate_snapshot_layout(spark, odd_root, tmp_path):
    src = read_table(spark, odd_root, "social_readings")
    out = loads.migrate_snapshot_layout(spark, odd_root, out=str(tmp_path / "m"))
    assert "index" not in out.columns and out.count() == src.count()
    assert out.where(F.col("scraped_date").isNull()).count() == 0
    rerun = loads.migrate_snapshot_layout(spark, odd_root, out=str(tmp_path / "m"))
    assert rerun.count() == src.count()


def _expected_period_rows(src):
    lo = dt.datetime(2023, 1, 1)
    hi = dt.datetime(2025, 1, 1) - dt.timedelta(milliseconds=1)
    return src.where((F.col("scraped_at") > F.lit(lo)) & (F.col("scraped_at") < F.lit(hi))).select(
        *loads.LOADED_SOCIAL_COLUMNS)


def test_period_load_resumes_without_doubles(spark, root, tmp_path):
    src = read_table(spark, root, "social_readings")
    want = _expected_period_rows(src)
    target = PeriodTable(spark, str(tmp_path / "target"), want.schema)
    load = lambda **more: load_by_period(src, target, "scraped_at", loads.LOAD_START, loads.LOAD_STOP,
                                         transform=lambda df: df.select(*loads.LOADED_SOCIAL_COLUMNS), **more)
    assert load(max_periods=5).count() == 5
    load()
    assert _same(target.read(), want)
    # Running again loads nothing new.
    log = load()
    assert _same(target.read(), want) and log.agg(F.sum("rows_loaded")).first()[0] == want.count()


@pytest.fixture
def moments(spark):
    """Made-up instants on and beside the edges of months, one of them twice."""
    at = ["2024-01-31 00:00:00", "2024-01-31 00:00:00.000001", "2024-02-01 00:00:00", "2024-02-29 00:00:00", "2024-02-29 00:00:00.000001",
          "2024-04-30 12:00:00", "2024-04-30 12:00:00", "2024-05-31 23:59:59.998", "2024-05-31 23:59:59.999", None]
    return spark.createDataFrame([(i, t) for i, t in enumerate(at)], "n int, t string").select("n", F.col("t").cast("timestamp").alias("at"))


def test_full_refresh_by_month(spark, moments, tmp_path):
    target = PeriodTable(spark, str(tmp_path / "target"), moments.schema)
    utc = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    target.append(moments, utc(2020, 1, 1), utc(2021, 1, 1))
    args = (moments, target, "at", utc(2024, 1, 31), utc(2024, 6, 1), "month")

    def whole():
        log = target.log().orderBy("period_start").select(F.date_format("period_start", "MM-dd"), F.date_format("period_end", "MM-dd"), "rows_loaded")
        return sorted(r["n"] for r in target.read().collect()), [tuple(r) for r in log.collect()]

    # Months that lack day 31 end on their last day.
    want = [1, 2, 3, 4, 5, 6, 7], [("01-31", "02-29", 3), ("02-29", "03-31", 1), ("03-31", "04-30", 0), ("04-30", "05-31", 2), ("05-31", "06-30", 1)]
    for _ in range(2):
        load_by_period(*args, full_refresh=True)
        assert whole() == want

    # Killed while the second month is written: some files are there, but no commit.
    load_by_period(*args, full_refresh=True, max_periods=1)
    moments.write.parquet(f"{target.current_load()}/period=20240229T000000.000000-20240331T000000.000000-killed")
    (tmp_path / "target" / target.current_load().split("/")[-1] / "period=20240229T000000.000000-20240331T000000.000000-killed" / "_SUCCESS").unlink()
    assert whole()[0] == [1, 2, 3]
    load_by_period(*args)
    assert whole() == want


@pytest.mark.parametrize("period", ["hour", "day", "week", "month", "quarter", "year"])
def test_every_instant_lies_within_its_period(spark, period):
    start = dt.datetime(2023, 11, 30, 7, tzinfo=dt.timezone.utc)
    instants = [start + dt.timedelta(hours=h, microseconds=us) for h in range(0, 12_000, 317) for us in (0, 1)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(instants) if t > start], "i int, at timestamp")
    for i, number in rows.select("i", period_number(F.col("at"), start, period)).collect():
        assert period_edge(start, period, number) < instants[i] <= period_edge(start, period, number + 1)


def test_insert_by_period_load_job(spark, small_root):
    src = read_table(spark, small_root, "social_readings")
    assert _same(loads.insert_by_period_load(spark, small_root), _expected_period_rows(src))


def test_stream_load_restarts_without_loss_or_doubles(spark, odd_root, tmp_path):
    from civitas.streaming.incremental_load import message_rows, start_incremental_load
    from civitas.tables import CHAT_MESSAGE_SCHEMA

    src = read_table(spark, odd_root, "chat_messages")
    # Split the table into several files so the stream can stop between them.
    landing = str(tmp_path / "landing")
    src.repartition(4).write.parquet(landing)
    args = (spark, landing, CHAT_MESSAGE_SCHEMA, str(tmp_path / "t"), str(tmp_path / "ck"), message_rows)
    q = start_incremental_load(*args, partition_by=["sent_date"], max_files_per_trigger=1,
                               available_now=False, processing_time="1 second")
    deadline = time.time() + 60
    while q.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    partial = spark.read.parquet(str(tmp_path / "t")).count()
    assert 0 < partial <= src.count()
    for _ in range(2):
        q = start_incremental_load(*args, partition_by=["sent_date"])
        q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "t")).select(*loads.STREAMED_COLUMNS)
    assert _same(got, message_rows(src).select(*loads.STREAMED_COLUMNS))


def test_stream_incremental_load_job(spark, small_root):
    src = read_table(spark, small_root, "chat_messages")
    from civitas.streaming.incremental_load import message_rows

    assert _same(loads.stream_incremental_load(spark, small_root), message_rows(src).select(*loads.STREAMED_COLUMNS))


def test_migrate_files_reads_dates_from_paths(spark, tmp_path):
    from civitas.sources.snapshots import migrate_files

    old = tmp_path / "landed"
    rows = {"twitter/2022/07/01/twitter_users.parquet": [("a", 1, 0), ("b", 2, 1)],
            "twitter/users/2023_02_03_twitter_users.parquet": [("a", 1, None)]}
    for rel, data in rows.items():
        spark.createDataFrame(data, "screen_name string, user_id long, index long").coalesce(1) \
            .write.parquet(str(old / rel))
    out = migrate_files(spark, str(old), str(tmp_path / "relaid"))
    assert "index" not in out.columns
    got = sorted((r["screen_name"], r["scraped_date"]) for r in out.collect())
    assert got == [("a", dt.date(2022, 7, 1)), ("a", dt.date(2023, 2, 3)), ("b", dt.date(2022, 7, 1))]


def test_dated_write_refuses_its_own_input(spark, tmp_path):
    from civitas.sources.snapshots import write_dated

    src = str(tmp_path / "src")
    spark.createDataFrame([(1, dt.date(2024, 1, 1))], "v int, scraped_date date").write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError, match="refusing"):
        write_dated(df, src, reading=(src,))
    with pytest.raises(ValueError, match="refusing"):
        write_dated(df, src + "/inner", reading=(src,))
    write_dated(df, str(tmp_path / "out"), reading=(src,))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


@pytest.mark.parametrize("name", sorted(loads.LOADS_SQL))
def test_load_matches_duckdb_sql(spark, odd_root, name):
    from tests.oracle import assert_same_rows, duck

    assert_same_rows(getattr(loads, name)(spark, odd_root), duck(odd_root), loads.LOADS_SQL[name])


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_message_archive_matches_duckdb_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(loads.stream_message_archive(spark, root), duck(root), loads.LOADS_SQL["stream_message_archive"])


def test_archive_does_not_depend_on_the_order_of_arrival(spark, odd_root, tmp_path):
    messages = read_table(spark, odd_root, "chat_messages")
    found = []
    half = F.pmod(F.xxhash64("message_id", "fetched_at"), F.lit(2))
    for name, parts in (("one", (0, 1)), ("other", (1, 0))):
        source, out = tmp_path / name, str(tmp_path / f"{name}-out")
        source.mkdir()
        # The source grows between two runs, and each run takes its files one by one.
        for part in parts:
            messages.where(half == part).repartition(2).write.mode("append").parquet(str(source / "chat_messages.parquet"))
            kept = loads.stream_message_archive(spark, str(source), out, max_files=1)
        found.append(sorted(map(repr, kept.collect())))
    assert found[0] == found[1] == sorted(map(repr, loads.stream_message_archive(spark, odd_root).collect()))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    """As after a failure between the merge and the stream's own log."""
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = lambda *versions: loads.archived_rows(spark.createDataFrame(
        [(1 << 40, 5, (7, "x", "x", False), text, "", edited, 0, False, False, [], 0, None, at + dt.timedelta(days=day)) for text, edited, day in versions],
        CHAT_MESSAGE_SCHEMA))
    store = LandedDays(spark, str(tmp_path / "a"), "id_time")
    for batch in (rows(("new", "e", 3)), rows(("old", None, 1), ("older", None, 0)), rows(("new", "e", 3)), rows(("new too", None, 3))):
        archive.merge_into(store, batch, "message_id", loads.VERSION_ORDER)
    assert [r["content"] for r in store.read(batch.schema).collect()] == ["new"]
