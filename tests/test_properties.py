"""Property tests: column functions against plain-Python statements of the
same rules, on generated values evaluated in one Spark job per example batch."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civitas.functions import dates, text, urls

URL_ALPHABET = "abcxyz019./?&=:_-# " + "é"
url_text = st.text(alphabet=URL_ALPHABET, max_size=25).map(
    lambda s: s) | st.builds(lambda sch, rest: sch + rest, st.sampled_from(["http://", "https://", "android-app://", ""]),
                             st.text(alphabet=URL_ALPHABET, max_size=20))


def py_host(u):
    for p in ("android-app://", "http://", "https://"):
        u = u.replace(p, "")
    return u.split("/")[0].split("?")[0]


def py_path(u):
    s = u.replace("http://", "").replace("https://", "")
    slash = s.find("/") + 1
    p = slash if slash > 0 else s.find("?") + 1 - 1
    n = len(s) - p
    tail = "" if n <= 0 else s[-n:] if n < len(s) else s
    return tail.split("?")[0]


def py_param(u, name):
    parts = u.split(name + "=")
    if len(parts) < 2:
        return None
    v = parts[1].split("&")[0]
    return v or None


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(url_text, min_size=1, max_size=40))
def test_url_cuts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    got = df.select(urls.url_host("u"), urls.url_path("u"), urls.url_parameter("u", "a")).collect()
    assert [tuple(r) for r in got] == [(py_host(v), py_path(v), py_param(v, "a")) for v in values]


def py_periods(t: dt.datetime, part: str) -> int:
    epoch = dt.datetime(1970, 1, 1)
    days = (t.date() - epoch.date()).days
    return {"year": t.year, "quarter": t.year * 4 + (t.month - 1) // 3, "month": t.year * 12 + t.month - 1,
            "week": (days - 3) // 7, "day": days,
            "hour": int((t - epoch).total_seconds() // 3600)}[part]


instants = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2040, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(instants, instants), min_size=1, max_size=30),
       st.sampled_from(["year", "quarter", "month", "week", "day", "hour"]))
def test_date_diff_counts_boundaries(spark, pairs, part):
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(dates.date_diff("a", "b", part)).collect()]
    assert got == [py_periods(b, part) - py_periods(a, part) for a, b in pairs]


@SETTINGS
@given(st.lists(st.text(alphabet="Ab -_9!é", max_size=12) | st.none(), min_size=1, max_size=30))
def test_labels_are_identifier_safe(spark, values):
    import re

    df = spark.createDataFrame([(v,) for v in values], "v string")
    for (label,), v in zip(df.select(text.slugify_labels("v")).collect(), values):
        if v is None:
            assert label is None
        else:
            assert re.fullmatch(r"[a-z0-9_]*", label)
            assert label == re.sub(r"[^a-z0-9_]", "", re.sub(r"[ -]+", "_", v.lower()))
