"""All reports and alerts that were due on a range of run days, computed in one pass.

A scheduler that was down for days leaves reports and alerts unsent. Running each missed job
again reads the same weeks of logs once per run day. Here every daily figure is computed once
and handed to the run days that report it. Only new users depend on the run day itself: a user
counts as new on a date if they were away since before the run day's lookback, so the number
of days since their previous activity decides for each run day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import date_lit, event_date, in_time_range, midnight, parse_day, within
from pulsemetrics.operators.activity import union_activity
from pulsemetrics.operators.buckets import ALERT_METRICS, bucket_metrics
from pulsemetrics.operators.kpis import feed_daily_kpis, message_daily_kpis
from pulsemetrics.operators.seasonal import detect_anomalies, relative_change, unpivot_metrics
from pulsemetrics.plans.alerts import alert_text
from pulsemetrics.plans.reports import APP_REPORT_METRICS, app_report_text, feed_report_text

#: Days between a run day and the dates it reports: yesterday, and a day and a week before.
OFFSETS = {"value": 1, "day_ago": 2, "week_ago": 8}
NEW_USER_METRICS = ["new_users", "new_users_organic", "new_users_ads"]
MESSAGE_COLUMNS = ["kind", "period", "metric", "report_date", "value", "text"]


def user_day_gaps(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user and active date: platforms and sources seen, and days_away, the number
    of days since the user's previous active date (null on the first one)."""
    stacked = union_activity(feed, messages, ["user_id", "time", "os", "source"])
    per_source = stacked.groupBy(event_date("time").alias("event_date"), "user_id", "source").agg(
        F.bool_or(F.col("os") == "iOS").alias("ios"), F.bool_or(F.col("os") == "Android").alias("android")
    )
    per_day = per_source.groupBy("event_date", "user_id").agg(
        F.bool_or("ios").alias("ios"),
        F.bool_or("android").alias("android"),
        F.count("*").alias("sources"),
        F.bool_or(F.col("source") == "organic").alias("organic"),
        F.bool_or(F.col("source") == "ads").alias("ads"),
    )
    previous = F.lag("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    return per_day.withColumn("days_away", F.datediff("event_date", previous))


def daily_user_counts(user_days: DataFrame, lookback: int) -> DataFrame:
    """Per date the users by platform, and new users as seen by each run day that reports it.

    The latter are in ``as_reported``, with one entry per offset between run day and date.
    """

    def new_users(offset: int) -> list:
        away = F.col("days_away")
        new = F.col("user_id").isNotNull() & (away.isNull() | (away > lookback - offset))
        counts = [F.sum(F.when(new, F.col("sources"))), F.count_if(new & F.col("organic")), F.count_if(new & F.col("ads"))]
        # A date without any new user has no figures.
        return [F.when(F.count_if(new) > 0, c).alias(m) for c, m in zip(counts, NEW_USER_METRICS)]

    return user_days.groupBy("event_date").agg(
        F.count("*").alias("users"),
        F.count_if("ios").alias("users_ios"),
        F.count_if("android").alias("users_android"),
        F.array(*(F.struct(F.lit(k).alias("offset"), *new_users(k)) for k in OFFSETS.values())).alias("as_reported"),
    )


def due_feed_reports(daily: DataFrame, first: dt.date, last: dt.date, days: int = 7) -> DataFrame:
    """The feed report of every run day: the latest of the ``days`` dates before it with feed rows."""
    seen_by = F.explode(F.sequence(F.date_add("event_date", 1), F.date_add("event_date", days)))
    columns = ["event_date", "dau", "views", "likes", "ctr"]
    latest = (
        daily.select(seen_by.alias("run_date"), F.struct(*columns).alias("day"))
        .where(F.col("run_date").between(date_lit(first), date_lit(last)))
        .groupBy("run_date")
        .agg(F.max("day").alias("day"))
        .select("run_date", "day.*")
    )
    return latest.select(
        "run_date", F.col("event_date").alias("report_date"), F.col("dau").cast("double").alias("value"), feed_report_text().alias("text")
    )


def due_app_reports(users: DataFrame, feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The app report of every run day, from daily tables with one row per date."""
    spark = users.sparkSession
    daily = users.join(feed.select("event_date", "likes", "views"), "event_date", "left").join(
        messages.select("event_date", "msgs", "mpu"), "event_date", "left"
    )
    events = F.coalesce("likes", F.lit(0)) + F.coalesce("views", F.lit(0)) + F.coalesce("msgs", F.lit(0))
    seen = daily.withColumn("events_all", events).select("*", F.inline("as_reported"))
    long = unpivot_metrics(seen.withColumn("run_date", F.expr("date_add(event_date, offset)")), ["run_date", "offset"], APP_REPORT_METRICS)
    values = long.groupBy("run_date", "metric").agg(
        *(F.max(F.when(F.col("offset") == k, F.col("value"))).alias(name) for name, k in OFFSETS.items())
    )
    run_dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    wanted = spark.createDataFrame(
        [(d, i, m) for d in run_dates for i, m in enumerate(APP_REPORT_METRICS)], "run_date date, position int, metric string"
    )
    rows = wanted.join(values, ["run_date", "metric"], "left").select(
        "*",
        F.date_sub("run_date", 1).alias("report_date"),
        relative_change("value", "day_ago").alias("change_day"),
        relative_change("value", "week_ago").alias("change_week"),
    )
    events_all = F.coalesce(F.max(F.when(F.col("metric") == "events_all", F.col("value"))), F.lit(0.0))
    totals = rows.groupBy("report_date").agg(events_all.alias("value"))
    return app_report_text(rows).join(totals, "report_date").withColumn("run_date", F.date_add("report_date", 1))


def due_alerts(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date, threshold: float, link: str | None = None) -> DataFrame:
    """Every alert on a quarter hour of the run days, with baselines from the week before."""
    lo, hi = midnight(first), midnight(last + dt.timedelta(days=1))
    week_ago = lo - dt.timedelta(days=7)
    buckets = bucket_metrics(within(feed, week_ago, hi), within(messages, week_ago, hi))
    scored = detect_anomalies(buckets, ALERT_METRICS, threshold).where(F.col("is_alert") & in_time_range("ts", lo, hi))
    return scored.withColumn("direction", F.coalesce("direction", F.lit("down"))).select(
        F.lit("alert").alias("kind"),
        F.col("ts").alias("period"),
        "metric",
        F.to_date("ts").alias("report_date"),
        F.col("current_value").alias("value"),
        alert_text(link).alias("text"),
    )


def due_messages(
    feed: DataFrame, messages: DataFrame, first_day, last_day, threshold: float = 0.25, lookback: int = 100, link: str | None = None
) -> DataFrame:
    """(kind, period, metric, report_date, value, text) of all that was due on the run days
    ``first_day`` to ``last_day``, inclusive: morning reports and quarter-hour alerts.

    ``value`` is the feed's DAU, the app's number of events, or the alerting value.
    """
    first, last = parse_day(first_day), parse_day(last_day)
    earliest, hi = midnight(first - dt.timedelta(days=lookback)), midnight(last)
    recent = midnight(first - dt.timedelta(days=max(OFFSETS.values())))
    daily_feed = feed_daily_kpis(within(feed, recent, hi))
    daily_messages = message_daily_kpis(within(messages, recent, hi))
    user_days = user_day_gaps(within(feed, earliest, hi), within(messages, earliest, hi))
    users = daily_user_counts(user_days.where(F.col("event_date") >= date_lit(recent)), lookback)

    def reports(kind: str, rows: DataFrame) -> DataFrame:
        keys = [F.lit(kind).alias("kind"), F.col("run_date").cast("timestamp_ntz").alias("period"), F.lit("report").alias("metric")]
        return rows.select(*keys, "report_date", "value", "text")

    return (
        reports("feed_report", due_feed_reports(daily_feed, first, last))
        .unionByName(reports("app_report", due_app_reports(users, daily_feed, daily_messages, first, last)))
        .unionByName(due_alerts(feed, messages, first, last, threshold, link))
        .select(*MESSAGE_COLUMNS)
    )
