"""Jobs for the quarter-hour series, anomaly scoring and the alert job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsemetrics.functions.columns import parse_day
from pulsemetrics.jobs import common
from pulsemetrics.operators import buckets, drivers, filters, seasonal, series
from pulsemetrics.plans import alerts
from pulsemetrics.session import materialize, new_work_dir
from pulsemetrics.sinks.outbox import publish, write_outbox
from pulsemetrics.sources.logs import OUTBOX_SCHEMA, table_path

THRESHOLD = 0.25
OVERLAY_METRIC = "users_feed"


def feed_bucket_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour feed series over the whole log: distinct users, likes, views, CTR."""
    return buckets.feed_bucket_metrics(common.feed(spark, tables_dir))


def message_bucket_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour messenger series over the whole log: messages and distinct senders."""
    return buckets.message_bucket_metrics(common.messages(spark, tables_dir))


def bucket_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour buckets active in both logs, with the six alert metrics."""
    return buckets.bucket_metrics(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket series in time order (no preview limit)."""
    return series.ordered_series(bucket_metrics(spark, tables_dir), ["ts"])


def seasonal_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bucket and metric with its value exactly one day and one week earlier."""
    long = seasonal.unpivot_metrics(bucket_metrics(spark, tables_dir), ["ts"], buckets.ALERT_METRICS)
    return seasonal.seasonal_baselines(long)


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bucket and metric scored by the anomaly rule at threshold 0.25."""
    return seasonal.detect_anomalies(bucket_metrics(spark, tables_dir), buckets.ALERT_METRICS, THRESHOLD)


def alert_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drove each alert of the whole history: the metric by OS, gender and age."""
    found = materialize(detect_anomalies(spark, tables_dir).where("is_alert"))
    return drivers.alert_drivers(found, common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def seeded_outbox(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A fresh outbox holding the messages already sent, as they are stored: in one piece."""
    path = new_work_dir(spark, name) + "/outbox"
    sent = spark.read.schema(OUTBOX_SCHEMA).parquet(table_path(tables_dir, "sent_messages"))
    write_outbox(sent, path, by_date=False)
    return path


def anomaly_alerts(
    spark: SparkSession, tables_dir: str, as_of: str = common.ALERT_AS_OF, outbox: str | None = None
) -> DataFrame:
    """One alert job run: judge the latest closed bucket, publish new alerts, return the alert rows.

    Runs that share the path ``outbox`` publish each alert once; without one, a new outbox
    starts from the stored messages.
    """
    found = materialize(
        alerts.anomaly_alerts(common.feed(spark, tables_dir), common.messages(spark, tables_dir), as_of, THRESHOLD)
    )
    publish(alerts.alert_messages(found), outbox or seeded_outbox(spark, tables_dir, "alerts"))
    return found


def alerts_from_bucket_history(
    spark: SparkSession, tables_dir: str, as_of: str = common.ALERT_AS_OF, outbox: str | None = None
) -> DataFrame:
    """The alert job fed by the stored bucket history, which spares it the scan of both logs."""
    history = common.table(spark, tables_dir, "bucket_history")
    found = materialize(alerts.judge_latest_bucket(history, as_of, THRESHOLD))
    publish(alerts.alert_messages(found), outbox or seeded_outbox(spark, tables_dir, "alerts"))
    return found


def alert_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users-per-bucket curves of the alert day, the day before and a week before, by time of day."""
    return alerts.alert_overlay(
        common.feed(spark, tables_dir), common.messages(spark, tables_dir), common.ALERT_AS_OF, OVERLAY_METRIC
    )


def buckets_sql(where: str = "TRUE") -> str:
    return f"""
WITH fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
         CAST(count_if(action = 'like') AS BIGINT) AS likes, CAST(count_if(action = 'view') AS BIGINT) AS views
  FROM feed_actions WHERE {where} GROUP BY 1),
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, CAST(count(*) AS BIGINT) AS messages,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users_messages
  FROM message_actions WHERE {where} GROUP BY 1)
SELECT CAST(ts AS DATE) AS date, ts, strftime(ts, '%H:%M') AS hm, users_feed, users_messages, likes, views,
       CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr, messages
FROM fb JOIN mb USING (ts)"""


FEED_BUCKETS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
       CAST(count_if(action = 'like') AS BIGINT) AS likes, CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY 1"""

MESSAGE_BUCKETS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_messages
FROM message_actions GROUP BY 1"""

BOTH_LOG_BUCKETS_SQL = buckets_sql()
BUCKETS_IN_TIME_ORDER_SQL = BOTH_LOG_BUCKETS_SQL + "\nORDER BY ts"


def long_buckets_sql(bucket_query: str) -> str:
    parts = [f"SELECT ts, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM b" for m in buckets.ALERT_METRICS]
    return f"WITH b AS ({bucket_query}), s AS (" + " UNION ALL ".join(parts) + ")"


def _deviation_sql(cur: str, base: str) -> str:
    return (
        f"CASE WHEN {cur} IS NULL OR {base} IS NULL THEN NULL WHEN {cur} = 0 AND {base} = 0 THEN NULL "
        f"WHEN {cur} <= {base} THEN {cur} / {base} - 1 ELSE {base} / {cur} - 1 END"
    )


def scored_sql(bucket_query: str, threshold: float = THRESHOLD) -> str:
    dd, dw = _deviation_sql("s.value", "d.value"), _deviation_sql("s.value", "w.value")
    return long_buckets_sql(bucket_query) + f"""
SELECT s.ts, s.metric, s.value AS current_value, d.value AS day_ago, w.value AS week_ago,
       {dd} AS diff_day, {dw} AS diff_week,
       coalesce(NOT (least(d.value, w.value) <= s.value AND s.value <= greatest(d.value, w.value))
                AND abs({dd}) >= {threshold} AND abs({dw}) >= {threshold}, false) AS is_alert,
       CASE WHEN s.value > d.value AND s.value > w.value THEN 'up'
            WHEN s.value < d.value AND s.value < w.value THEN 'down' END AS direction
FROM s
LEFT JOIN s d ON d.metric = s.metric AND d.ts = s.ts - INTERVAL 1 DAY
LEFT JOIN s w ON w.metric = s.metric AND w.ts = s.ts - INTERVAL 7 DAY
WHERE s.value IS NOT NULL"""


SCORED_BUCKETS_SQL = scored_sql(BOTH_LOG_BUCKETS_SQL)

_SLICES_SQL = """unnest([{'d': 'os', 'v': os}, {'d': 'gender', 'v': if(gender = 0, 'male', 'female')},
                          {'d': 'age', 'v': CAST(age AS VARCHAR)}], recursive := true)"""

ALERT_DRIVERS_SQL = f"""
WITH a AS (SELECT * FROM ({SCORED_BUCKETS_SQL}) WHERE is_alert),
f AS (
  SELECT ts, d, v, count(DISTINCT user_id) AS users_feed, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
  FROM (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, user_id, action, {_SLICES_SQL} FROM feed_actions) GROUP BY ALL),
m AS (
  SELECT ts, d, v, count(DISTINCT user_id) AS users_messages, count(*) AS messages
  FROM (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, user_id, {_SLICES_SQL} FROM message_actions) GROUP BY ALL),
s AS (
  SELECT ts, d, v, 'users_feed' AS metric, CAST(users_feed AS DOUBLE) AS value FROM f
  UNION ALL SELECT ts, d, v, 'likes', likes FROM f UNION ALL SELECT ts, d, v, 'views', views FROM f
  UNION ALL SELECT ts, d, v, 'ctr', likes / nullif(views, 0) FROM f
  UNION ALL SELECT ts, d, v, 'users_messages', users_messages FROM m UNION ALL SELECT ts, d, v, 'messages', messages FROM m),
r AS (
  SELECT a.ts, a.metric, s.d, s.v, if(a.metric = 'ctr', NULL, 0) AS none,
         coalesce(max(value) FILTER (s.ts = a.ts), none) AS cur,
         coalesce(max(value) FILTER (s.ts = a.ts - INTERVAL 1 DAY), none) AS day,
         coalesce(max(value) FILTER (s.ts = a.ts - INTERVAL 7 DAY), none) AS week,
         any_value(current_value - day_ago) AS by_day, any_value(current_value - week_ago) AS by_week
  FROM a JOIN s ON s.metric = a.metric AND s.ts IN (a.ts, a.ts - INTERVAL 1 DAY, a.ts - INTERVAL 7 DAY) GROUP BY 1, 2, 3, 4)
SELECT ts, metric, d AS dimensions, v AS dimensions_value, cur AS current_value, day AS day_ago, week AS week_ago,
       if(metric = 'ctr', NULL, (cur - day) / by_day) AS share_day, if(metric = 'ctr', NULL, (cur - week) / by_week) AS share_week
FROM r"""

BUCKET_BASELINES_SQL = long_buckets_sql(BOTH_LOG_BUCKETS_SQL) + """
SELECT s.ts, s.metric, s.value, d.value AS day_ago, w.value AS week_ago
FROM s
LEFT JOIN s d ON d.metric = s.metric AND d.ts = s.ts - INTERVAL 1 DAY AND d.value IS NOT NULL
LEFT JOIN s w ON w.metric = s.metric AND w.ts = s.ts - INTERVAL 7 DAY AND w.value IS NOT NULL
WHERE s.value IS NOT NULL"""

_scan_lo, _scan_hi = filters.closed_window(common.ALERT_AS_OF, 8)
_SCAN = f"time >= TIMESTAMP '{_scan_lo}' AND time < TIMESTAMP '{_scan_hi}'"

LATEST_BUCKET_ALERTS_SQL = f"""
WITH a AS ({scored_sql(buckets_sql(_SCAN))})
SELECT ts, metric, current_value, diff_day, diff_week,
       CASE WHEN direction = 'up' THEN 'up' ELSE 'down' END AS direction
FROM a WHERE is_alert AND ts = (SELECT max(ts) FROM a)"""

_day = parse_day(common.ALERT_AS_OF)
OVERLAY_SQL = f"""
WITH b AS ({buckets_sql(_SCAN)})
SELECT CASE date WHEN DATE '{_day}' THEN 'today' WHEN DATE '{_day - dt.timedelta(days=1)}' THEN 'day_ago'
                 WHEN DATE '{_day - dt.timedelta(days=7)}' THEN 'week_ago' END AS series,
       hm, CAST({OVERLAY_METRIC} AS DOUBLE) AS value
FROM b
WHERE date IN (DATE '{_day}', DATE '{_day - dt.timedelta(days=1)}', DATE '{_day - dt.timedelta(days=7)}')
  AND {OVERLAY_METRIC} IS NOT NULL"""
