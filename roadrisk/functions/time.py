"""Date-time expressions: parsing messy time text and naming calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_SHAPE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def first_datetime(col: Column | str) -> Column:
    """The first valid ``yyyy-MM-dd HH:mm:ss`` date-time in a text column as a zone-less timestamp."""
    col = F.col(col) if isinstance(col, str) else col
    first = F.regexp_extract(col, DATETIME_SHAPE, 0).try_cast("timestamp_ntz")
    # Only text whose first date is not a real one is searched for others.
    read = F.transform(F.regexp_extract_all(col, F.lit(DATETIME_SHAPE), F.lit(0)), lambda t: t.try_cast("timestamp_ntz"))
    return F.coalesce(first, F.get(F.filter(read, lambda t: t.isNotNull()), F.lit(0)))


def parse_local_time(col: Column | str) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp, NULL when unreadable."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike("^" + DATETIME_SHAPE + "$"), col).try_cast("timestamp_ntz")


def parse_example_time(col: Column | str) -> Column:
    """Example times: ``yyyy-MM-dd HH:mm:ss``, or else ``M/d/yyyy H:mm``, as zone-less timestamps."""
    col = F.col(col) if isinstance(col, str) else col
    us_shape = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"

    def part(i: int, width: int) -> Column:
        return F.lpad(F.regexp_extract(col, us_shape, i), width, "0")

    us_text = F.concat(part(3, 4), F.lit("-"), part(1, 2), F.lit("-"), part(2, 2), F.lit(" "),
                       part(4, 2), F.lit(":"), part(5, 2), F.lit(":00"))
    us = F.when(col.rlike(us_shape), us_text).try_cast("timestamp_ntz")
    return F.coalesce(parse_local_time(col), us)


def hour_floor(ts: Column | str) -> Column:
    """A zone-less timestamp cut to the start of its hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def month_name(month: Column | str) -> Column:
    """Full English month name of a month number 1-12."""
    month = F.col(month) if isinstance(month, str) else month
    return F.date_format(F.make_date(F.lit(2001), month, F.lit(1)), "MMMM")


def weekday_name(day_of_week: Column | str) -> Column:
    """Full English day name of a Sunday-first day number 1-7 (Spark's ``dayofweek``)."""
    day = F.col(day_of_week) if isinstance(day_of_week, str) else day_of_week
    # 2023-01-01 was a Sunday.
    return F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), day - 1), "EEEE")


def local_seconds(ts: Column | str) -> Column:
    """Seconds of a zone-less timestamp since 1970 on its own clock, whatever the session's zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
