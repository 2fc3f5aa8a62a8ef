"""Time and group windows over a log.

Bounds are literals on the raw ``time`` column, half-open, so Catalyst folds them and
the Parquet scan skips row groups (and date partitions) outside the window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import PARTITION_DATE, date_lit, floor_bucket, in_time_range, midnight, parse_day, parse_moment, within


def trailing_window(as_of, days: int) -> tuple[dt.datetime, dt.datetime]:
    """``[D - days 00:00, D 00:00)`` for the date ``D`` of ``as_of``."""
    day = parse_day(as_of)
    return midnight(day - dt.timedelta(days=days)), midnight(day)


def trailing_days(log: DataFrame, as_of, days: int) -> DataFrame:
    """Rows of the ``days`` whole days before the date of ``as_of``; midnight of that date is excluded."""
    lo, hi = trailing_window(as_of, days)
    return within(log, lo, hi)


def closed_window(as_of, days: int = 8, minutes: int = 15) -> tuple[dt.datetime, dt.datetime]:
    """From ``D - days`` 00:00 up to the start of the bucket still filling at ``as_of``."""
    moment = parse_moment(as_of)
    return midnight(moment.date() - dt.timedelta(days=days)), floor_bucket(moment, minutes)


def closed_buckets(log: DataFrame, as_of, days: int = 8, minutes: int = 15) -> DataFrame:
    """Rows of the alert scan: whole days of history, excluding the bucket containing ``as_of``."""
    lo, hi = closed_window(as_of, days, minutes)
    return within(log, lo, hi)


def experiment_window(feed: DataFrame, start, end, groups: Iterable[int] | None = None) -> DataFrame:
    """Feed rows dated ``start`` to ``end`` inclusive, optionally only the listed groups."""
    lo = midnight(parse_day(start))
    hi = midnight(parse_day(end) + dt.timedelta(days=1))
    out = within(feed, lo, hi)
    if groups is not None:
        out = out.where(F.col("exp_group").isin([int(g) for g in groups]))
    return out


def within_any(log: DataFrame, spans: Iterable[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Rows in any of the half-open time ranges ``spans``; the scan skips the gaps between them."""
    spans = list(spans)
    out = log.where(reduce(or_, (in_time_range("time", lo, hi) for lo, hi in spans), F.lit(False)))
    if PARTITION_DATE in log.columns:
        last = [hi - dt.timedelta(microseconds=1) for _, hi in spans]
        dates = (F.col(PARTITION_DATE).between(date_lit(lo), date_lit(end)) for (lo, _), end in zip(spans, last))
        out = out.where(reduce(or_, dates, F.lit(False)))
    return out.drop(PARTITION_DATE)


def on_days(log: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Rows dated on any of ``days``; days in a row make one time range."""
    one = dt.timedelta(days=1)
    days = sorted(set(days))
    starts = [d for d in days if d - one not in days]
    ends = [d + one for d in days if d + one not in days]
    return within_any(log, [(midnight(a), midnight(b)) for a, b in zip(starts, ends)])
