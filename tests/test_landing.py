"""Landing jobs against a plain-Python reading of the same payloads."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civitas.plans import landing
from civitas.sources.payloads import EXPLORE_COUNTERS
from tests.conftest import data_dir
from tests.oracle import rows_of_spark

INT_TEXT = re.compile(r"^-?[0-9]+$")


def _payloads(root):
    return pq.read_table(f"{root}/api_payloads.parquet").to_pylist()


def _json(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _counter_ok(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and bool(INT_TEXT.match(v))


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def expected_quarantine(payloads):
    out = []
    for p in payloads:
        doc = _json(p["body"])
        if p["status_code"] != 200:
            reason = "status"
        elif doc is None:
            reason = "invalid_json"
        elif p["endpoint"] == "explore" and any(
                not _counter_ok(r.get(c)) for r in (doc.get("spaces") or {}).values() for c in EXPLORE_COUNTERS):
            reason = "bad_counter"
        else:
            continue
        out.append((p["payload_id"], p["endpoint"], _utc(p["fetched_at"]), reason))
    return out


def expected_explore(payloads):
    bad = {q[0] for q in expected_quarantine(payloads)}
    out = []
    for p in payloads:
        if p["endpoint"] != "explore" or p["payload_id"] in bad:
            continue
        for key, r in _json(p["body"])["spaces"].items():
            priv = r.get("private") is True or r.get("private") == "true"
            counters = [None if r.get(c) is None else int(r[c]) for c in EXPLORE_COUNTERS]
            ts = _utc(p["fetched_at"])
            out.append((key, _text(r.get("name")), _text(r.get("avatar")), priv,
                        None if r.get("categories") is None else tuple(r["categories"]), *counters, ts, ts.date()))
    return out


def expected_pages(payloads):
    from civitas.sources.payloads import SPACE_RECORD_SCHEMA

    fields = [f.name for f in SPACE_RECORD_SCHEMA.fields]
    best = {}
    for p in payloads:
        if p["endpoint"] != "spaces" or p["status_code"] != 200:
            continue
        doc = _json(p["body"])
        if doc is None:
            continue
        day = _utc(p["fetched_at"]).date()
        for pos, r in enumerate(((doc.get("data") or {}).get("spaces")) or []):
            order = (p["page"], pos, p["payload_id"])
            key = (r.get("id"), day)
            if key not in best or order < best[key][0]:
                vals = [tuple(r[f]) if isinstance(r.get(f), list) else r.get(f) for f in fields]
                best[key] = (order, (*vals, day))
    return [v for _, v in best.values()]


def expected_users(payloads):
    out = []
    for p in payloads:
        if p["endpoint"] != "users" or p["status_code"] != 200:
            continue
        doc = _json(p["body"])
        if not isinstance(doc, list):
            continue
        ts = _utc(p["fetched_at"])
        for r in doc:
            st = r.get("status") or {}
            out.append((p["payload_id"], r.get("id"), r.get("screen_name"), r.get("name"), r.get("location"),
                        r.get("description"), r.get("created_at"), r.get("profile_image_url"),
                        r.get("followers_count"), r.get("friends_count"), r.get("listed_count"),
                        r.get("favourites_count"), r.get("statuses_count"), st.get("created_at"), st.get("text"),
                        ts, ts.date()))
    return out


def expected_messages(payloads):
    out = []
    for p in payloads:
        if p["endpoint"] != "messages" or p["status_code"] != 200:
            continue
        doc = _json(p["body"])
        if not isinstance(doc, list):
            continue
        for m in doc:
            a = m.get("author") or {}
            parse = lambda t: None if t is None else _utc(dt.datetime.fromisoformat(t))
            out.append((p["payload_id"], int(m["id"]), int(m["channel_id"]), int(a["id"]) if a.get("id") else None,
                        a.get("username"), bool(a.get("bot", False)), m.get("content"), m.get("type"),
                        parse(m.get("timestamp")), parse(m.get("edited_timestamp")), _utc(p["fetched_at"])))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, repr(x)) for x in r))


SCALES = ["sf0.1", "odd"]


def _root(scale):
    import os

    return data_dir(scale) if scale.startswith("sf") else os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine(spark, scale):
    root = _root(scale)
    got = rows_of_spark(landing.quarantine_bad_payloads(spark, root))
    assert _sorted(got) == _sorted(expected_quarantine(_payloads(root)))


@pytest.mark.parametrize("scale", SCALES)
def test_explore(spark, scale):
    root = _root(scale)
    out = landing.land_explore_snapshot(spark, root)
    assert out.columns == landing.EXPLORE_COLUMNS and all("." not in c for c in out.columns)
    assert _sorted(rows_of_spark(out)) == _sorted(expected_explore(_payloads(root)))


@pytest.mark.parametrize("scale", SCALES)
def test_space_pages(spark, scale):
    root = _root(scale)
    got = rows_of_spark(landing.land_space_pages(spark, root))
    assert _sorted(got) == _sorted(expected_pages(_payloads(root)))


@pytest.mark.parametrize("scale", SCALES)
def test_social_profiles(spark, scale):
    root = _root(scale)
    got = rows_of_spark(landing.land_social_profiles(spark, root))
    assert _sorted(got) == _sorted(expected_users(_payloads(root)))


@pytest.mark.parametrize("scale", SCALES)
def test_chat_messages(spark, scale):
    root = _root(scale)
    got = rows_of_spark(landing.land_chat_payloads(spark, root))
    assert _sorted(got) == _sorted(expected_messages(_payloads(root)))


def test_rerunning_a_day_replaces_it(spark, tmp_path, odd_root):
    out = str(tmp_path / "landed")
    first = landing.land_explore_snapshot(spark, odd_root, out=out).count()
    days = [r[0] for r in landing.land_explore_snapshot(spark, odd_root, out=out).select("scraped_date").distinct().collect()]
    again = landing.land_explore_snapshot(spark, odd_root, out=out, day=days[0])
    assert again.count() == first


def payloads_of(spark, rows):
    """Made-up responses: (endpoint, day of March 2024, status, body)."""
    from civitas.tables import API_PAYLOAD_SCHEMA

    at = lambda day: dt.datetime(2024, 3, day, 9, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, e, "/", 0, at(day), status, body) for i, (e, day, status, body) in enumerate(rows)], API_PAYLOAD_SCHEMA)


def explore_body(*names):
    return json.dumps({"spaces": {name: {"name": name, "followers": 3} for name in names}})


def test_a_rerun_replaces_its_day_and_no_other(spark, tmp_path):
    out, ids = str(tmp_path / "landed"), lambda df: sorted((r["id"], r["scraped_date"].day) for r in df.collect())
    first = payloads_of(spark, [("explore", 1, 200, explore_body("a", "b")), ("explore", 2, 200, explore_body("a", "b"))])
    assert ids(landing.land_explore(spark, first, out)) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    fresh = payloads_of(spark, [("explore", 2, 200, explore_body("c"))])
    for _ in range(2):
        assert ids(landing.land_explore(spark, fresh, out)) == [("a", 1), ("b", 1), ("c", 2)]
    # Nothing usable came back, so the day has no rows any more.
    failed = payloads_of(spark, [("explore", 2, 429, "{}")])
    assert ids(landing.land_explore(spark, failed, out)) == [("a", 1), ("b", 1)]
    assert ids(landing.land_explore(spark, failed.limit(0), out, day=dt.date(2024, 3, 1))) == []


def test_a_landing_that_broke_off_is_not_seen(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "landed")
    landing.land_explore(spark, payloads_of(spark, [("explore", 1, 200, explore_body("a"))]), out)
    whole = landing.landed_days
    monkeypatch.setattr(landing, "landed_days", lambda *a: whole(*a).select(F.raise_error(F.lit("stopped")).cast("date")))
    again = payloads_of(spark, [("explore", 1, 200, explore_body("b"))])
    with pytest.raises(Exception, match="stopped"):
        landing.land_explore(spark, again, out)
    monkeypatch.undo()
    kept = landing.land_explore(spark, payloads_of(spark, [("explore", 2, 200, explore_body("c"))]), out)
    assert sorted(r["id"] for r in kept.collect()) == ["a", "c"]


def test_collection_days_in_one_folder_do_not_meet(spark, tmp_path):
    root, out = tmp_path / "root", str(tmp_path / "run")
    rows = [("explore", 1, 200, explore_body("a")), ("channel", 1, 200, '{"id": 1}'), ("users", 1, 500, "[]"),
            ("explore", 2, 200, explore_body("a")), ("users", 2, 200, "[")]
    payloads_of(spark, rows).write.parquet(f"{root}/api_payloads.parquet")
    for day in (1, 2, 2):
        summary = landing.daily_collection_run(spark, str(root), dt.date(2024, 3, day), out)
    assert {(r["dataset"], r["scraped_date"].day): r["rows"] for r in summary.collect()} == {
        ("explore", 1): 1, ("explore", 2): 1, ("quarantine", 1): 1, ("quarantine", 2): 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_long_bodies_are_read_record_by_record(spark, scale, monkeypatch):
    from civitas.sources import payloads as sources

    monkeypatch.setattr(sources, "LONG_BODY", 100)
    root = _root(scale)
    jobs = [(landing.quarantine_bad_payloads, expected_quarantine), (landing.land_explore_snapshot, expected_explore),
            (landing.land_space_pages, expected_pages), (landing.land_social_profiles, expected_users),
            (landing.land_chat_payloads, expected_messages)]
    for job, expected in jobs:
        assert _sorted(rows_of_spark(job(spark, root))) == _sorted(expected(_payloads(root)))


def test_text_after_a_long_body_makes_it_invalid(spark, monkeypatch):
    from civitas.sources import payloads as sources

    monkeypatch.setattr(sources, "LONG_BODY", 10)
    rows = [("explore", 1, 200, explore_body("a") + tail) for tail in ("", " ", " x", ', "end": "end of body"}', "}")]
    rows += [("users", 1, 200, '{"errors": ["none"]}'), ("users", 1, 200, "[1, 2, 3, 4, 5")]
    reasons = {r["payload_id"]: r["reason"] for r in sources.quarantine_reasons(payloads_of(spark, rows)).collect()}
    assert reasons == {i: "invalid_json" for i in (2, 3, 4, 6)}


def test_collection_run_reports_every_dataset(spark, small_root):
    out = landing.daily_collection_run(spark, small_root)
    assert {r["dataset"] for r in out.collect()} >= {"explore", "spaces", "users", "messages"}


def test_collection_run_lands_what_the_single_jobs_land(spark, odd_root, tmp_path):
    out = str(tmp_path / "run")
    summary = {(r["dataset"], r["scraped_date"]): r["rows"] for r in
               landing.daily_collection_run(spark, odd_root, out=out).collect()}
    single = landing.land_explore_snapshot(spark, odd_root, out=str(tmp_path / "single"))
    per_day = {r[0]: r[1] for r in single.groupBy("scraped_date").count().collect()}
    assert {d: n for (ds, d), n in summary.items() if ds == "explore"} == per_day
    staged = spark.read.parquet(out + "/_staged_payloads")
    assert "body" not in staged.columns and dict(staged.dtypes)["doc"] == "variant"


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_duckdb_sql(spark, scale):
    from civitas.sources.payloads import QUARANTINE_SQL
    from tests.oracle import assert_same_rows, duck

    root = _root(scale)
    assert_same_rows(landing.quarantine_bad_payloads(spark, root), duck(root), QUARANTINE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_explore_matches_duckdb_sql(spark, scale):
    from civitas.sources.payloads import EXPLORE_ROWS_SQL
    from tests.oracle import assert_same_rows, duck

    root = _root(scale)
    assert_same_rows(landing.land_explore_snapshot(spark, root), duck(root), EXPLORE_ROWS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_social_profiles_match_duckdb_sql(spark, scale):
    from civitas.sources.payloads import SOCIAL_PROFILE_ROWS_SQL
    from tests.oracle import assert_same_rows, duck

    root = _root(scale)
    assert_same_rows(landing.land_social_profiles(spark, root), duck(root), SOCIAL_PROFILE_ROWS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_refetch_plan_matches_duckdb_sql(spark, scale):
    from tests.oracle import assert_same_rows, duck

    root = _root(scale)
    assert_same_rows(landing.refetch_plan(spark, root), duck(root), landing.REFETCH_SQL)


def test_only_requests_without_any_good_answer_are_repeated(spark):
    rows = [("users", 1, 500, "[]"), ("users", 1, 200, "["), ("users", 2, 429, "{}"), ("users", 2, 200, "[]"), ("guild", 2, 404, "{}")]
    plan = landing.requests_to_repeat(payloads_of(spark, rows)).collect()
    assert {(r["endpoint"], r["fetch_date"].day, r["failed_attempts"], r["last_reason"]) for r in plan} == {
        ("users", 1, 2, "invalid_json"), ("guild", 2, 1, "status")}
