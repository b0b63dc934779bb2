"""Wall-clock time helpers.

Every timestamp in this library is a zone-less wall-clock value
(``timestamp_ntz``).  None of these expressions consult the session time
zone, so a job gives the same answer on every cluster.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR = dt.timedelta(hours=1)


def parse_bound(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Turn a period bound given as text, date or datetime into a naive datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError(f"period bounds are wall-clock times, got an aware value {value!r}")
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def check_hourly_period(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Validate a ``[start, end)`` period: both bounds on the hour, start before end."""
    s, e = parse_bound(start), parse_bound(end)
    for name, b in (("start", s), ("end", e)):
        if (b.minute, b.second, b.microsecond) != (0, 0, 0):
            raise ValueError(f"period {name} {b} is not on the hour")
    if not s < e:
        raise ValueError(f"period start {s} must be before end {e}")
    return s, e


def hours_between(start, end) -> int:
    s, e = check_hourly_period(start, end)
    return int((e - s) / HOUR)


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal.

    The value goes in as text and is cast, because a Python datetime literal
    would become a session-zone timestamp.
    """
    return F.lit(parse_bound(value).isoformat(sep=" ")).cast("timestamp_ntz")


def floor_hour(ts: Column) -> Column:
    """Floor a wall-clock time to its hour.

    ``date_trunc`` would return a session-zone timestamp and shift hours that
    do not exist in that zone, so the hour is rebuilt from its parts.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    return (F.weekday(ts) >= 5).cast("int")


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Place a periodic integer on the unit circle: (sin, cos) of 2*pi*value/period."""
    angle = value.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def plus_hours(ts: Column, hours) -> Column:
    """Add a whole number of hours (a column or an int) to a wall-clock time."""
    h = hours if isinstance(hours, Column) else F.lit(int(hours))
    return ts + F.make_dt_interval(F.lit(0), h.cast("int"))


def hour_spine(spark: SparkSession, start, end, col: str = "bucket_ts") -> DataFrame:
    """Every hour of ``[start, end)`` as one column, generated by ``spark.range``.

    The spine comes from the period alone, never from the data, so a quiet
    hour still gets its row.
    """
    n = hours_between(start, end)
    return spark.range(0, n).select(plus_hours(ntz(start), F.col("id")).alias(col))


def hour_sequence(start, end) -> Column:
    """The hours of ``[start, end)`` as an array literal, for ``explode``."""
    s, e = check_hourly_period(start, end)
    return F.sequence(ntz(s), ntz(e - HOUR), F.expr("INTERVAL 1 HOUR"))


def as_event_time(ts: Column) -> Column:
    """A wall-clock time as a ``TIMESTAMP`` that reads it as UTC.

    Structured Streaming watermarks need that type.  The mapping ignores the
    session time zone and keeps order and distances, so a watermark delay in
    hours means the same number of wall-clock hours.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.timestamp_micros(micros)
