"""Column expressions for actions, ratios, time bounds and calendar keys.

All timestamps are zone-free wall-clock values (``TIMESTAMP_NTZ``). Literals are built
from text so that the session time zone never shifts them, and so that Catalyst can
fold them and push range predicates down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact action values that count as a like or a view; case and spaces matter.
LIKE = "like"
VIEW = "view"

BUCKET_MINUTES = 15


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_like(action: str | Column = "action") -> Column:
    return col(action) == F.lit(LIKE)


def is_view(action: str | Column = "action") -> Column:
    return col(action) == F.lit(VIEW)


def ratio(num: str | Column, den: str | Column) -> Column:
    """Floating-point ``num / den``; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def parse_moment(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Accept ``'YYYY-MM-DD[ HH:MM[:SS]]'``, a date or a datetime; return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def parse_day(value: str | dt.datetime | dt.date) -> dt.date:
    return parse_moment(value).date()


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def floor_bucket(moment: dt.datetime, minutes: int = BUCKET_MINUTES) -> dt.datetime:
    """Start of the ``minutes``-long bucket, aligned to midnight, that contains ``moment``."""
    start = midnight(moment.date())
    offset = (moment - start) // dt.timedelta(minutes=minutes)
    return start + offset * dt.timedelta(minutes=minutes)


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    moment = parse_moment(value)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: str | dt.datetime | dt.date) -> Column:
    return F.lit(parse_day(value).isoformat()).cast("date")


def in_time_range(time: str | Column, lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    """``lo <= time < hi`` on raw timestamps, so the bounds reach the scan as pushed filters."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col(time) >= ntz(lo))
    if hi is not None:
        cond = cond & (col(time) < ntz(hi))
    return cond


# A log stored partitioned by day carries this column, equal to the date of ``time``.
PARTITION_DATE = "event_date"


def within(log, lo: dt.datetime | None, hi: dt.datetime | None):
    """Rows of ``log`` with ``lo <= time < hi``.

    When the log is stored partitioned by ``event_date`` (the date of ``time``), the same
    bounds are also put on that column, so whole date partitions are pruned before any
    file is opened; inside the kept partitions the ``time`` bounds reach the Parquet
    row-group filters. The result has the log's own columns, without the partition column.
    """
    out = log.where(in_time_range("time", lo, hi))
    if PARTITION_DATE in log.columns:
        if lo is not None:
            out = out.where(F.col(PARTITION_DATE) >= date_lit(lo))
        if hi is not None:
            out = out.where(F.col(PARTITION_DATE) <= date_lit(hi))
    return out.drop(PARTITION_DATE)


def event_date(time: str | Column = "time") -> Column:
    return F.to_date(col(time))


def bucket_start(time: str | Column = "time", minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the tumbling bucket holding ``time``; buckets are aligned to midnight."""
    return F.window(col(time), f"{minutes} minutes").start


def hour_minute(ts: str | Column) -> Column:
    """24-hour ``HH:mm`` label of a timestamp.

    Built from ``hour`` and ``minute``, which read zone-free values as they are;
    ``date_format`` would pass through the session time zone and shift a wall-clock
    time that falls in a daylight-saving gap.
    """
    return F.format_string("%02d:%02d", F.hour(col(ts)), F.minute(col(ts)))


def days_before(ts: str | Column, days: int) -> Column:
    """Timestamp or date exactly ``days`` calendar days earlier."""
    return col(ts) - F.make_dt_interval(F.lit(days))


def gender_label(gender: str | Column = "gender") -> Column:
    """Code 0 reads as ``male``; every other code, and a missing one, as ``female``."""
    return F.when(col(gender) == 0, F.lit("male")).otherwise(F.lit("female"))


_DAY_MICROS = 86_400_000_000


def to_micros(ts: str | Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``, independent of any zone.

    Built from the date and the time-of-day fields, which read zone-free values as they
    are; Spark's timestamp difference would pass through the session zone.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    micros = (seconds * 1_000_000).cast("long")
    return days * _DAY_MICROS + F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000 + micros


def ntz_to_instant(ts: str | Column) -> Column:
    """Map a wall-clock value to the instant with the same digits in UTC (for watermarks)."""
    return F.timestamp_micros(to_micros(ts))


def instant_to_ntz(ts: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`, built from fields so no zone applies."""
    micros = F.unix_micros(col(ts))
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("long")
    rest = micros - days * _DAY_MICROS
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    hours = (rest / 3_600_000_000).cast("int")
    minutes = ((rest % 3_600_000_000) / 60_000_000).cast("int")
    seconds = ((rest % 60_000_000).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hours, minutes, seconds)
