"""The daily slice table: activity sliced by OS, gender and age, one partition per day.

A load replaces whole days, so a rerun leaves the table unchanged and a backfill of a
range equals the daily loads of its days. Only the rows of the loaded days are read
from the logs: the time bounds reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import event_date, in_time_range, midnight, parse_day
from pulsemetrics.operators.filters import on_days
from pulsemetrics.operators.slices import dimension_slices, user_activity
from pulsemetrics.sinks.tables import create_table_if_missing, replace_days
from pulsemetrics.sources.logs import SLICE_SCHEMA, read_slices


def day_range(start, end) -> list[dt.date]:
    lo, hi = parse_day(start), parse_day(end)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def slices_for_days(feed: DataFrame, messages: DataFrame, days: list[dt.date]) -> DataFrame:
    """The slice rows of ``days`` over both logs, reading only those days' rows."""
    return dimension_slices(user_activity(on_days(feed, days), on_days(messages, days)))


def load_slice_days(
    feed: DataFrame,
    messages: DataFrame,
    table_path: str,
    days: list[dt.date],
    archive: DataFrame | None = None,
) -> None:
    """Replace ``days`` in the slice table at ``table_path``, creating it (from ``archive``) if missing."""
    spark = feed.sparkSession
    create_table_if_missing(spark, table_path, SLICE_SCHEMA, "event_date", archive)
    replace_days(slices_for_days(feed, messages, days), table_path, days)


def daily_slice_load(
    feed: DataFrame,
    messages: DataFrame,
    table_path: str,
    as_of,
    archive: DataFrame | None = None,
) -> DataFrame:
    """The nightly load: replaces the day before ``as_of``'s date and returns the whole table."""
    run_day = parse_day(as_of) - dt.timedelta(days=1)
    load_slice_days(feed, messages, table_path, [run_day], archive)
    return read_slices(feed.sparkSession, table_path)


def slice_backfill(
    feed: DataFrame,
    messages: DataFrame,
    table_path: str,
    start,
    end,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Rebuilds the days ``start`` to ``end`` inclusive in one run and returns the whole table."""
    load_slice_days(feed, messages, table_path, day_range(start, end), archive)
    return read_slices(feed.sparkSession, table_path)


def touched_days(feed: DataFrame, messages: DataFrame, last_run, as_of) -> list[dt.date]:
    """The dates of all rows that landed from the day of ``last_run`` up to the day of ``as_of``.

    Logs are stored as rows land, so the bound on ``received_at`` skips most row groups.
    """
    landed = in_time_range("received_at", midnight(parse_day(last_run)), midnight(parse_day(as_of)))
    dates = [log.where(landed).select(event_date("time").alias("event_date")) for log in (feed, messages)]
    found = dates[0].unionByName(dates[1]).where("event_date is not null").distinct()
    return sorted(r["event_date"] for r in found.collect())


def late_slice_reload(
    feed: DataFrame,
    messages: DataFrame,
    table_path: str,
    last_run,
    as_of,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Rebuilds the days that rows landed on since ``last_run``; returns the whole table.

    A day is rebuilt from all its rows that landed before the day of ``as_of``. Rows that
    landed later wait for the next run, so consecutive runs give the table of one long run,
    and a rerun changes nothing. The days before ``last_run`` without new rows aren't touched.
    """
    spark = feed.sparkSession
    create_table_if_missing(spark, table_path, SLICE_SCHEMA, "event_date", archive)
    days = touched_days(feed, messages, last_run, as_of)
    if days:
        known = in_time_range("received_at", None, midnight(parse_day(as_of)))
        replace_days(slices_for_days(feed.where(known), messages.where(known), days), table_path, days)
    return read_slices(spark, table_path)
