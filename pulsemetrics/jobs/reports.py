"""Jobs for the morning feed and app reports and their chart data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsemetrics.functions.columns import parse_day
from pulsemetrics.jobs import common
from pulsemetrics.jobs.alerts import SCORED_BUCKETS_SQL, THRESHOLD, seeded_outbox
from pulsemetrics.jobs.kpis import APP_DAILY_METRICS_SQL, APP_METRICS_BY_DAY_CTE, time_between, feed_kpis_sql, message_kpis_sql
from pulsemetrics.operators import filters
from pulsemetrics.plans import backfill, reports
from pulsemetrics.session import materialize
from pulsemetrics.sinks.outbox import publish

APP_REPORT_COLUMNS = ["report_date", "metric", "value", "day_ago", "week_ago", "change_day", "change_week"]


def feed_report(
    spark: SparkSession, tables_dir: str, as_of: str = common.REPORT_AS_OF, outbox: str | None = None
) -> DataFrame:
    """Builds the morning feed report, publishes its text once per run day, returns the report row."""
    report = materialize(reports.feed_report(common.feed(spark, tables_dir), as_of))
    publish(reports.report_messages(report, "feed_report", as_of), outbox or seeded_outbox(spark, tables_dir, "feed_report"))
    return report


def app_report(
    spark: SparkSession, tables_dir: str, as_of: str = common.REPORT_AS_OF, outbox: str | None = None
) -> DataFrame:
    """Builds the morning app report, publishes one text once per run day, returns the ten metric rows."""
    rows = reports.app_report(common.feed(spark, tables_dir), common.messages(spark, tables_dir), as_of)
    rows = materialize(rows)
    text = reports.app_report_text(rows)
    publish(reports.report_messages(text, "app_report", as_of), outbox or seeded_outbox(spark, tables_dir, "app_report"))
    return rows.orderBy("position").select(*APP_REPORT_COLUMNS)


def outbox_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = common.OUTBOX_START,
    last_day: str = common.OUTBOX_END,
    outbox: str | None = None,
) -> DataFrame:
    """Publishes every report and alert of the run days that was not sent yet, and returns them.

    Runs that share the path ``outbox`` send each message once; without one, a new outbox
    starts from the stored messages.
    """
    due = backfill.due_messages(common.feed(spark, tables_dir), common.messages(spark, tables_dir), first_day, last_day, THRESHOLD)
    sent = publish(materialize(due), outbox or seeded_outbox(spark, tables_dir, "outbox_backfill"))
    return sent.select(*backfill.MESSAGE_COLUMNS)


def feed_trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of the feed report: DAU, views, likes and CTR per day."""
    return reports.feed_trend_series(common.feed(spark, tables_dir), common.REPORT_AS_OF)


def app_trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of the app report: events, users by platform and new users by source."""
    return reports.app_trend_series(common.feed(spark, tables_dir), common.messages(spark, tables_dir), common.REPORT_AS_OF)


_lo7, _hi7 = filters.trailing_window(common.REPORT_AS_OF, 7)
_lo8, _hi8 = filters.trailing_window(common.REPORT_AS_OF, 8)
_y = parse_day(common.REPORT_AS_OF) - dt.timedelta(days=1)

FEED_REPORT_VALUES_SQL = f"""
WITH d AS ({feed_kpis_sql(time_between(_lo7, _hi7))})
SELECT event_date AS report_date, dau, views, likes, ctr FROM d WHERE event_date = (SELECT max(event_date) FROM d)"""

FEED_TREND_SQL = f"""
WITH d AS ({feed_kpis_sql(time_between(_lo7, _hi7))})
SELECT 'dau' AS metric, event_date, CAST(dau AS DOUBLE) AS value FROM d
UNION ALL SELECT 'views', event_date, CAST(views AS DOUBLE) FROM d
UNION ALL SELECT 'likes', event_date, CAST(likes AS DOUBLE) FROM d
UNION ALL SELECT 'ctr', event_date, ctr FROM d"""

_PANELS = [("events", "events_all"), ("dau", "users"), ("dau", "users_ios"), ("dau", "users_android"),
           ("new_users", "new_users"), ("new_users", "new_users_ads"), ("new_users", "new_users_organic")]

APP_TREND_SQL = f"WITH a AS ({APP_DAILY_METRICS_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT '{p}' AS panel, '{m}' AS metric, event_date, CAST({m} AS DOUBLE) AS value FROM a" for p, m in _PANELS
)

_EVENTS = f"""
, fe AS ({feed_kpis_sql(time_between(_lo8, _hi8))}), me AS ({message_kpis_sql(time_between(_lo8, _hi8))}),
ev AS (SELECT coalesce(fe.event_date, me.event_date) AS event_date,
              CAST(coalesce(fe.likes, 0) + coalesce(fe.views, 0) + coalesce(me.msgs, 0) AS DOUBLE) AS value
       FROM fe FULL OUTER JOIN me USING (event_date)),
all_long AS (SELECT * FROM long UNION ALL SELECT event_date, 'events_all', value FROM ev),
names AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{m}')" for i, m in enumerate(reports.APP_REPORT_METRICS))}) t(position, metric))"""

APP_REPORT_SQL = APP_METRICS_BY_DAY_CTE + _EVENTS + f"""
, picked AS (
SELECT n.position, n.metric,
       max(CASE WHEN l.event_date = DATE '{_y}' THEN l.value END) AS v0,
       max(CASE WHEN l.event_date = DATE '{_y - dt.timedelta(days=1)}' THEN l.value END) AS v1,
       max(CASE WHEN l.event_date = DATE '{_y - dt.timedelta(days=7)}' THEN l.value END) AS v7
FROM names n LEFT JOIN all_long l ON l.metric = n.metric
GROUP BY n.position, n.metric)
SELECT DATE '{_y}' AS report_date, metric, v0 AS value, v1 AS day_ago, v7 AS week_ago,
       (v0 - v1) / NULLIF(v1, 0) AS change_day, (v0 - v7) / NULLIF(v7, 0) AS change_week
FROM picked ORDER BY position"""

# The texts of missed messages are open; this gives everything else about them.
MISSED_MESSAGES_SQL = f"""
WITH run AS (SELECT CAST(unnest(generate_series(DATE '{common.OUTBOX_START}', DATE '{common.OUTBOX_END}', INTERVAL 1 DAY)) AS DATE) AS d),
fd AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau, count_if(action IN ('view', 'like')) AS events FROM feed_actions GROUP BY 1),
md AS (SELECT CAST(time AS DATE) AS day, count(*) AS msgs FROM message_actions GROUP BY 1),
due AS (
  SELECT 'feed_report' AS kind, CAST(d AS TIMESTAMP) AS period, 'report' AS metric, max(day) AS report_date, CAST(max_by(dau, day) AS DOUBLE) AS value
  FROM run JOIN fd ON day BETWEEN d - 7 AND d - 1 GROUP BY d
  UNION ALL
  SELECT 'app_report', CAST(d AS TIMESTAMP), 'report', d - 1, CAST(coalesce(fd.events, 0) + coalesce(md.msgs, 0) AS DOUBLE)
  FROM run LEFT JOIN fd ON fd.day = d - 1 LEFT JOIN md ON md.day = d - 1
  UNION ALL
  SELECT 'alert', ts, metric, CAST(ts AS DATE), current_value FROM ({SCORED_BUCKETS_SQL})
  WHERE is_alert AND CAST(ts AS DATE) BETWEEN DATE '{common.OUTBOX_START}' AND DATE '{common.OUTBOX_END}')
SELECT * FROM due WHERE NOT EXISTS (
  SELECT 1 FROM sent_messages s WHERE s.kind = due.kind AND s.period = due.period AND s.metric = due.metric)"""
