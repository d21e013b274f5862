"""Date and time expressions.

Instants are ``timestamp`` columns.  Calendar parts are computed in UTC from
the epoch offset, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions._util import col, lit

_MICROS_PER = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000,
}


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER["day"])).cast("int"))


def parse_utc_instant(text) -> Column:
    """ISO text to an instant; text without a zone is read as UTC; text that
    does not parse gives NULL."""
    t = col(text)
    zoned = t.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    return F.try_to_timestamp(F.when(zoned, t).otherwise(F.concat(t, F.lit("Z"))))


def parse_full_instant(text, zone_needed: bool = False) -> Column:
    """ISO 8601 text with a date and a time of day to an instant; anything
    less gives NULL, and so does a missing offset if ``zone_needed``."""
    t = col(text)
    full = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
            r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)" + ("$" if zone_needed else "?$"))
    return F.try_to_timestamp(F.when(t.rlike(full), t))


def leading_date(text) -> Column:
    """The date spelled by the first ten characters of a text."""
    return F.substring(col(text), 1, 10).try_cast("date")


def path_date(path) -> Column:
    """Date spelled in a landed path as YYYY/MM/DD or YYYY_MM_DD."""
    m = F.regexp_extract(col(path), r"([0-9]{4})[/_]([0-9]{2})[/_]([0-9]{2})", 0)
    return F.nullif(F.regexp_replace(m, r"[/_]", "-"), F.lit("")).try_cast("date")


def parse_social_date(text) -> Column:
    """'Wed Oct 10 20:19:24 +0000 2018' to 2018-10-10; the offset is ignored."""
    t = col(text)
    pattern = r"^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+([0-9]{1,2})\s.*\s([0-9]{4})\s*$"
    spelled = F.concat_ws(" ", F.regexp_extract(t, pattern, 1), F.regexp_extract(t, pattern, 2),
                          F.regexp_extract(t, pattern, 3))
    return F.to_date(F.try_to_timestamp(spelled, F.lit("MMM d yyyy")))


def days_between(start_date, end_date) -> Column:
    """Whole days from ``start_date`` to ``end_date``."""
    return F.datediff(col(end_date), col(start_date))


def date_add(datepart: str, interval, ts) -> Column:
    """Add ``interval`` units; month steps clamp at the month end."""
    unit = datepart.upper()
    return F.timestamp_add(unit, lit(interval), col(ts))


def add_months_keep_time(ts, months: int = 1) -> Column:
    """Same time of day, ``months`` calendar months later (clamped to month end)."""
    return F.timestamp_add("MONTH", F.lit(months), col(ts))


def period_number(ts, datepart: str) -> Column:
    """Index of the period holding an instant, counted from the epoch in UTC.

    Differences of these numbers count boundaries crossed: one microsecond
    across New Year is one year.  Weeks start on Sunday (1970-01-04).
    """
    part = datepart.lower()
    micros = F.unix_micros(col(ts))
    if part in _MICROS_PER:
        return F.floor(micros / F.lit(_MICROS_PER[part]))
    day = F.floor(micros / F.lit(_MICROS_PER["day"]))
    if part == "week":
        return F.floor((day - F.lit(3)) / F.lit(7))
    d = F.date_from_unix_date(day.cast("int"))
    if part == "year":
        return F.year(d).cast("long")
    if part == "quarter":
        return (F.year(d) * 4 + F.quarter(d) - 1).cast("long")
    if part == "month":
        return (F.year(d) * 12 + F.month(d) - 1).cast("long")
    raise ValueError(f"unknown datepart {datepart!r}")


def date_diff(first, second, datepart: str) -> Column:
    """Period boundaries crossed from ``first`` to ``second``."""
    return period_number(second, datepart) - period_number(first, datepart)


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def last_day(d, datepart: str = "month") -> Column:
    """Last date of the month, quarter or year holding ``d``."""
    part = datepart.lower()
    months = {"month": 1, "quarter": 3, "year": 12}
    if part not in months:
        raise ValueError(f"last_day supports month, quarter and year, not {datepart!r}")
    return F.date_sub(F.add_months(F.trunc(col(d), part), months[part]), 1)


def current_time(as_of=None) -> Column:
    """The query's run instant (one value for every row), or ``as_of``."""
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def date_trunc(datepart: str, d) -> Column:
    """Start of the period holding ``d`` (weeks start on Monday)."""
    return F.date_trunc(datepart, col(d))
