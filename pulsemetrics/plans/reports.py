"""Morning reports of the feed and of the whole app, their chart data and message texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import date_lit, midnight, ntz, parse_day
from pulsemetrics.functions.formatting import fixed, percent, signed_percent
from pulsemetrics.operators.filters import trailing_days
from pulsemetrics.operators.kpis import (
    app_daily_metrics,
    dau_by_platform,
    feed_daily_kpis,
    message_daily_kpis,
    new_users_by_source,
)
from pulsemetrics.operators.seasonal import period_change, unpivot_metrics
from pulsemetrics.operators.series import latest_period, trend_series

FEED_TREND_METRICS = ["dau", "views", "likes", "ctr"]
APP_PANELS = {
    "events": ["events_all"],
    "dau": ["users", "users_ios", "users_android"],
    "new_users": ["new_users", "new_users_ads", "new_users_organic"],
}
CHANGE_METRICS = [
    "users", "users_ios", "users_android", "new_users", "new_users_organic", "new_users_ads",
    "likes", "views", "mpu",
]
APP_REPORT_METRICS = CHANGE_METRICS + ["events_all"]


def feed_report_text() -> Column:
    """Message text of a day's feed KPIs."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Feed report for "), F.col("event_date").cast("string")),
        F.concat(F.lit("DAU: "), F.col("dau").cast("string")),
        F.concat(F.lit("Views: "), F.col("views").cast("string")),
        F.concat(F.lit("Likes: "), F.col("likes").cast("string")),
        F.concat(F.lit("CTR: "), F.coalesce(percent("ctr"), F.lit("n/a"))),
    )


def feed_report(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The latest day with feed rows among the ``days`` before ``as_of``: DAU, views, likes, CTR, text.

    That day may be earlier than yesterday when recent days are empty; no row when the
    whole window is.
    """
    daily = latest_period(feed_daily_kpis(trailing_days(feed, as_of, days)), "event_date")
    return daily.select(F.col("event_date").alias("report_date"), "dau", "views", "likes", "ctr", feed_report_text().alias("text"))


def feed_trend_series(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """``(metric, event_date, value)`` of DAU, views, likes and CTR for each day with feed rows."""
    daily = feed_daily_kpis(trailing_days(feed, as_of, days))
    return trend_series(daily, {"feed": FEED_TREND_METRICS}).select("metric", "event_date", "value")


def app_trend_series(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """``(panel, metric, event_date, value)``: events, DAU by platform and new users by source."""
    return trend_series(app_daily_metrics(feed, messages, as_of, days), APP_PANELS)


def daily_metrics_long(feed: DataFrame, messages: DataFrame, as_of, days: int = 8, with_events: bool = False) -> DataFrame:
    """``(event_date, metric, value)`` of the app metrics over the window, each from its own table."""
    recent_feed = trailing_days(feed, as_of, days)
    recent_msgs = trailing_days(messages, as_of, days)
    f = feed_daily_kpis(recent_feed)
    m = message_daily_kpis(recent_msgs)
    parts = [
        unpivot_metrics(dau_by_platform(recent_feed, recent_msgs), ["event_date"], ["users", "users_ios", "users_android"], False),
        unpivot_metrics(new_users_by_source(feed, messages, as_of, days), ["event_date"], ["new_users", "new_users_organic", "new_users_ads"], False),
        unpivot_metrics(f, ["event_date"], ["likes", "views"], False),
        unpivot_metrics(m, ["event_date"], ["mpu"], False),
    ]
    if with_events:
        events = f.select("event_date", "likes", "views").join(m.select("event_date", "msgs"), "event_date", "full")
        events = events.select(
            "event_date",
            (F.coalesce("likes", F.lit(0)) + F.coalesce("views", F.lit(0)) + F.coalesce("msgs", F.lit(0))).alias("events_all"),
        )
        parts.append(unpivot_metrics(events, ["event_date"], ["events_all"], False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def app_period_change(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Day-over-day and week-over-week change of nine app metrics for each day of the window."""
    long = daily_metrics_long(feed, messages, as_of, days).where(F.col("value").isNotNull())
    return period_change(long)


def app_report(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Ten metric rows for yesterday (the calendar day before ``as_of``) with both changes.

    Every metric has a row, with NULL values when its day has no data. ``events_all`` is
    views + likes + messages of the day.
    """
    spark = feed.sparkSession
    day = parse_day(as_of) - dt.timedelta(days=1)
    long = daily_metrics_long(feed, messages, as_of, days, with_events=True)

    def on(offset: int):
        return F.max(F.when(F.col("event_date") == date_lit(day - dt.timedelta(days=offset)), F.col("value")))

    values = long.groupBy("metric").agg(on(0).alias("value"), on(1).alias("day_ago"), on(7).alias("week_ago"))
    names = spark.createDataFrame([(i, m) for i, m in enumerate(APP_REPORT_METRICS)], "position int, metric string")
    out = F.broadcast(names).join(values, "metric", "left")

    def change(base: str):
        return F.try_divide(F.col("value") - F.col(base), F.col(base))

    return out.select(
        "position",
        date_lit(day).alias("report_date"),
        "metric",
        "value",
        "day_ago",
        "week_ago",
        change("day_ago").alias("change_day"),
        change("week_ago").alias("change_week"),
    )


def app_report_text(report: DataFrame) -> DataFrame:
    """One message text for an app report: a line per metric with both changes."""
    value_text = F.when(F.col("metric") == "mpu", fixed("value", 2)).otherwise(fixed("value", 0))
    line = F.concat(
        F.lit("- "),
        F.col("metric"),
        F.lit(": "),
        F.coalesce(value_text, F.lit("n/a")),
        F.lit(" ("),
        F.coalesce(signed_percent("change_day"), F.lit("n/a")),
        F.lit(" d/d, "),
        F.coalesce(signed_percent("change_week"), F.lit("n/a")),
        F.lit(" w/w)"),
    )
    lines = report.groupBy("report_date").agg(F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("_l"))
    body = F.array_join(F.transform("_l", lambda s: s["line"]), "\n")
    return lines.select(
        "report_date",
        F.concat(F.lit("App report for "), F.col("report_date").cast("string"), F.lit("\n"), body).alias("text"),
    )


def report_messages(texts: DataFrame, kind: str, as_of) -> DataFrame:
    """Outbox candidates ``(kind, period, metric, text)`` of a morning report run at ``as_of``."""
    period = midnight(parse_day(as_of))
    return texts.select(F.lit(kind).alias("kind"), ntz(period).alias("period"), F.lit("report").alias("metric"), "text")
