"""Calendar periods, wall-clock parsing and duration formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start times arrive as wall-clock text such as 2026-10-03T07:12:09Z. The trailing Z is a
# literal and shifts nothing; every field has a fixed width of ASCII digits.
START_TEXT_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` text to ``timestamp_ntz``; null when the text is
    null, has another layout, or names an impossible time (such as 31 November)."""
    text = _col(text)
    parts = [F.regexp_extract(text, START_TEXT_PATTERN, i).try_cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = parts
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(text.rlike(START_TEXT_PATTERN) & in_range, stamp)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 by the wall clock. Every day has 24 hours, whatever the session's zone."""
    ts = _col(ts)
    minutes = F.unix_date(F.to_date(ts)) * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def week_start(ts: Column | str) -> Column:
    """Monday that starts the week of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday."""
    return F.weekday(F.to_date(_col(ts))) + F.lit(1)


def in_report_period(week: Column | str, after_year: int) -> Column:
    """Weekly report filter: weeks of a year after ``after_year``, and also every week that
    is ISO week 1 (so the week starting on the last Monday of ``after_year`` counts)."""
    week = _col(week)
    return (F.year(week) > after_year) | (F.weekofyear(week) == 1)


def hms_to_seconds(text: Column | str) -> Column:
    """Colon-separated duration text to seconds, fields aligned to the right
    (``19:05`` -> 1145, ``1:25:30`` -> 5130). Null when any field is empty or not a number."""
    fields = F.split(_col(text), ":")
    return F.aggregate(fields, F.lit(0).cast("bigint"),
                       lambda acc, x: acc * 60 + x.try_cast("bigint"))


def format_minutes_seconds(seconds: Column | str) -> Column:
    """Seconds as ``M:SS`` with whole minutes and no hours field (3765 -> ``62:45``)."""
    s = _col(seconds)
    return F.when(s.isNotNull(), F.format_string("%d:%02d", F.floor(s / 60), F.pmod(s, F.lit(60))))


def date_text(ts: Column | str) -> Column:
    """Calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(F.to_date(_col(ts)), "yyyy-MM-dd")
