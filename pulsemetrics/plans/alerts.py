"""The quarter-hour anomaly alert job and the intraday overlay shown beside an alert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import BUCKET_MINUTES, bucket_start, date_lit, hour_minute, in_time_range, midnight, parse_day, within
from pulsemetrics.functions.formatting import fixed, signed_percent
from pulsemetrics.operators.buckets import ALERT_METRICS, bucket_metrics
from pulsemetrics.operators.filters import closed_window, within_any
from pulsemetrics.operators.seasonal import score_anomalies, seasonal_baselines, unpivot_metrics
from pulsemetrics.operators.series import latest_period

ALERT_COLUMNS = ["ts", "metric", "current_value", "diff_day", "diff_week", "direction", "text"]


def latest_shared_bucket(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> dt.datetime | None:
    """Start of the latest closed bucket with rows in both logs, at most ``days`` days back.

    Nearly always that is the one just closed, which two small reads show. Only after an
    outage are the buckets before it looked through.
    """
    lo, hi = closed_window(as_of, days)
    newest = hi - dt.timedelta(minutes=BUCKET_MINUTES)
    if not any(within(log, newest, hi).isEmpty() for log in (feed, messages)):
        return newest
    starts = [within(log, lo, hi).select(bucket_start("time").alias("ts")).distinct() for log in (feed, messages)]
    return starts[0].join(starts[1], "ts").agg(F.max("ts")).first()[0]


def alert_text(link: str | None = None):
    """Message text of one alert row."""
    parts = [
        F.lit("Alert: "),
        F.col("metric"),
        F.lit(" in the "),
        hour_minute("ts"),
        F.lit(" bucket of "),
        F.to_date("ts").cast("string"),
        F.lit(" is "),
        F.col("direction"),
        F.lit(".\nCurrent value "),
        fixed("current_value", 2),
        F.lit(". Change vs day ago "),
        signed_percent("diff_day"),
        F.lit(", vs week ago "),
        signed_percent("diff_week"),
        F.lit("."),
    ]
    if link:
        parts += [F.lit("\nDashboard: "), F.lit(link)]
    return F.concat(*parts)


def judge_latest_bucket(
    buckets: DataFrame,
    as_of,
    threshold: float = 0.25,
    metrics: list[str] | None = None,
    link: str | None = None,
    days: int = 8,
) -> DataFrame:
    """Judges the latest closed bucket of a bucket table on each metric; one row per alert.

    ``buckets`` has the bucket columns (``ts`` and the six metrics) and may be a stored
    bucket history, such as the one the streaming bucket job appends to; only the scan
    window of ``as_of`` is read, so a quarter-hour run needs no rescan of the logs.
    """
    metrics = metrics or ALERT_METRICS
    lo, hi = closed_window(as_of, days)
    window = buckets.where(in_time_range("ts", lo, hi))
    series = unpivot_metrics(window, ["ts"], metrics)
    scored = score_anomalies(seasonal_baselines(series), threshold)
    latest = latest_period(scored.select("ts", "metric", "value", "day_ago", "week_ago", "diff_day", "diff_week", "is_alert", "direction"), "ts")
    alerts = latest.where("is_alert").select(
        "ts",
        "metric",
        F.col("value").alias("current_value"),
        "diff_day",
        "diff_week",
        F.when(F.col("direction") == "up", F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )
    return alerts.withColumn("text", alert_text(link)).select(*ALERT_COLUMNS)


def anomaly_alerts(
    feed: DataFrame,
    messages: DataFrame,
    as_of,
    threshold: float = 0.25,
    metrics: list[str] | None = None,
    link: str | None = None,
) -> DataFrame:
    """Judges the latest closed bucket on each metric; one row per alerting metric.

    A bucket empty in either log is absent from the scan, so it is never judged; the
    alert then concerns the latest bucket present. Only that bucket and its two baselines
    are read.
    """
    latest = latest_shared_bucket(feed, messages, as_of)
    starts = [latest - dt.timedelta(days=k) for k in (0, 1, 7)] if latest else []
    spans = [(start, start + dt.timedelta(minutes=BUCKET_MINUTES)) for start in starts]
    buckets = bucket_metrics(within_any(feed, spans), within_any(messages, spans))
    return judge_latest_bucket(buckets, as_of, threshold, metrics, link)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Outbox candidates of alert rows: kind 'alert', period = the bucket, metric = the metric."""
    return alerts.select(F.lit("alert").alias("kind"), F.col("ts").alias("period"), "metric", "text")


def alert_overlay(feed: DataFrame, messages: DataFrame, as_of, metric: str = "users_feed") -> DataFrame:
    """Intraday curves of ``metric`` for today, yesterday and a week ago, aligned on ``HH:mm``."""
    if metric not in ALERT_METRICS:
        raise ValueError(f"unknown alert metric {metric!r}")
    day = parse_day(as_of)
    series = {"today": day, "day_ago": day - dt.timedelta(days=1), "week_ago": day - dt.timedelta(days=7)}
    label = F.lit(None).cast("string")
    for name, d in series.items():
        label = F.when(F.col("date") == date_lit(d), F.lit(name)).otherwise(label)
    closed = closed_window(as_of)[1]
    spans = [(midnight(d), min(midnight(d + dt.timedelta(days=1)), closed)) for d in series.values()]
    rows = bucket_metrics(within_any(feed, spans), within_any(messages, spans)).select(label.alias("series"), "hm", F.col(metric).cast("double").alias("value"))
    return rows.where(F.col("series").isNotNull() & F.col("value").isNotNull())
