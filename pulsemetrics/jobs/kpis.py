"""Jobs for the daily KPI tables of the feed, the messenger and the whole app."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemetrics.functions import formatting
from pulsemetrics.jobs import common
from pulsemetrics.operators import filters, kpis, series
from pulsemetrics.plans import reports
from pulsemetrics.session import new_work_dir
from pulsemetrics.sinks.tables import write_partitioned

_LOOKBACK = 100
_NEW_USER_DAYS = 8
_FEED_REPORT_DAYS = 7


def feed_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily feed KPIs over the whole log."""
    return kpis.feed_daily_kpis(common.feed(spark, tables_dir))


def message_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily messenger KPIs over the whole log."""
    return kpis.message_daily_kpis(common.messages(spark, tables_dir))


def dau_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users of the app, in total and per platform."""
    return kpis.dau_by_platform(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first active date in the 100 days before the report day."""
    return kpis.first_seen(common.feed(spark, tables_dir), common.messages(spark, tables_dir), common.REPORT_AS_OF, _LOOKBACK)


def first_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-days of the report window that fall on the user's first date, with source."""
    return kpis.first_day_activity(
        common.feed(spark, tables_dir), common.messages(spark, tables_dir), common.REPORT_AS_OF, _NEW_USER_DAYS, _LOOKBACK
    )


def new_users_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per day of the report window, in total and by source."""
    return kpis.new_users_by_source(
        common.feed(spark, tables_dir), common.messages(spark, tables_dir), common.REPORT_AS_OF, _NEW_USER_DAYS, _LOOKBACK
    )


def app_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide daily row of feed, messenger, new-user and platform metrics for the app chart."""
    return kpis.app_daily_metrics(common.feed(spark, tables_dir), common.messages(spark, tables_dir), common.REPORT_AS_OF)


def period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day and week-over-week changes of nine app metrics in the report window."""
    return reports.app_period_change(common.feed(spark, tables_dir), common.messages(spark, tables_dir), common.REPORT_AS_OF)


def daily_kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills the daily app KPI table over the whole log into a date-partitioned table."""
    history = kpis.daily_kpi_history(common.feed(spark, tables_dir), common.messages(spark, tables_dir))
    out = new_work_dir(spark, "daily_kpi_history")
    write_partitioned(history, out, "event_date")
    return spark.read.parquet(out).select(*kpis.HISTORY_COLUMNS)


def latest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest day with feed rows in the week before the report day."""
    week = filters.trailing_days(common.feed(spark, tables_dir), common.REPORT_AS_OF, _FEED_REPORT_DAYS)
    return series.latest_period(kpis.feed_daily_kpis(week), "event_date")


def format_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text pieces per date: CTR percent, LPU with two decimals, DAU to three digits and its change."""
    daily = kpis.feed_daily_kpis(common.feed(spark, tables_dir))
    prev = daily.select(F.date_add("event_date", 1).alias("event_date"), F.col("dau").alias("prev_dau"))
    joined = daily.join(prev, "event_date", "left")
    change = F.try_divide((F.col("dau") - F.col("prev_dau")).cast("double"), F.col("prev_dau").cast("double"))
    return joined.select(
        "event_date",
        formatting.percent("ctr").alias("ctr_pct"),
        formatting.fixed("lpu", 2).alias("lpu_2dp"),
        formatting.significant("dau", 3).alias("dau_3sig"),
        formatting.signed_percent(change).alias("dau_change"),
    )


# Reference SQL over DuckDB views named like the tables.

def _window(as_of: str, days: int) -> tuple[dt.datetime, dt.datetime]:
    return filters.trailing_window(as_of, days)


_lo100, _hi100 = _window(common.REPORT_AS_OF, _LOOKBACK)
_lo8, _hi8 = _window(common.REPORT_AS_OF, _NEW_USER_DAYS)
_lo7, _hi7 = _window(common.REPORT_AS_OF, _FEED_REPORT_DAYS)

_ACTIVITY = """(SELECT user_id, time, os, source FROM feed_actions
  UNION ALL SELECT user_id, time, os, source FROM message_actions)"""


def feed_kpis_sql(where: str = "TRUE") -> str:
    return f"""
SELECT CAST(time AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') + count_if(action = 'view') AS BIGINT) AS events,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS lpu,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions WHERE {where} GROUP BY 1"""


def message_kpis_sql(where: str = "TRUE") -> str:
    return f"""
SELECT CAST(time AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) AS BIGINT) AS msgs,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS mpu
FROM message_actions WHERE {where} GROUP BY 1"""


def platform_sql(where: str = "TRUE") -> str:
    return f"""
SELECT CAST(time AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN os = 'iOS' THEN user_id END) AS BIGINT) AS users_ios,
       CAST(count(DISTINCT CASE WHEN os = 'Android' THEN user_id END) AS BIGINT) AS users_android
FROM {_ACTIVITY} WHERE {where} GROUP BY 1"""


def time_between(lo, hi) -> str:
    return f"time >= TIMESTAMP '{lo}' AND time < TIMESTAMP '{hi}'"


FIRST_SEEN_SQL = f"""
SELECT user_id, CAST(min(time) AS DATE) AS start_date
FROM {_ACTIVITY} WHERE {time_between(_lo100, _hi100)} GROUP BY user_id"""

FIRST_DAY_ACTIVITY_SQL = f"""
WITH starts AS ({FIRST_SEEN_SQL}),
days AS (SELECT DISTINCT CAST(time AS DATE) AS event_date, user_id, source FROM {_ACTIVITY} WHERE {time_between(_lo8, _hi8)})
SELECT d.event_date, d.user_id, d.source FROM days d JOIN starts s ON d.user_id = s.user_id AND d.event_date = s.start_date"""

NEW_USERS_BY_SOURCE_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS new_users,
       CAST(count(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS BIGINT) AS new_users_organic,
       CAST(count(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS BIGINT) AS new_users_ads
FROM ({FIRST_DAY_ACTIVITY_SQL}) GROUP BY event_date"""

DAILY_FEED_KPIS_SQL = feed_kpis_sql()
DAILY_MESSAGE_KPIS_SQL = message_kpis_sql()
DAILY_PLATFORM_USERS_SQL = platform_sql()

APP_DAILY_METRICS_SQL = f"""
WITH f AS ({feed_kpis_sql(time_between(_lo8, _hi8))}),
m AS ({message_kpis_sql(time_between(_lo8, _hi8))}),
n AS ({NEW_USERS_BY_SOURCE_SQL}),
u AS ({platform_sql(time_between(_lo8, _hi8))})
SELECT f.event_date, f.dau AS feed_dau, f.likes, f.views, f.events, f.posts, f.lpu, f.ctr,
       m.dau AS msg_dau, m.msgs, m.mpu, n.new_users, n.new_users_organic, n.new_users_ads,
       u.users, u.users_ios, u.users_android, CAST(f.events + m.msgs AS BIGINT) AS events_all
FROM f JOIN m USING (event_date) JOIN n USING (event_date) JOIN u USING (event_date)"""

APP_METRICS_BY_DAY_CTE = f"""
WITH f AS ({feed_kpis_sql(time_between(_lo8, _hi8))}),
m AS ({message_kpis_sql(time_between(_lo8, _hi8))}),
n AS ({NEW_USERS_BY_SOURCE_SQL}),
u AS ({platform_sql(time_between(_lo8, _hi8))}),
long AS (
  SELECT event_date, 'users' AS metric, CAST(users AS DOUBLE) AS value FROM u
  UNION ALL SELECT event_date, 'users_ios', CAST(users_ios AS DOUBLE) FROM u
  UNION ALL SELECT event_date, 'users_android', CAST(users_android AS DOUBLE) FROM u
  UNION ALL SELECT event_date, 'new_users', CAST(new_users AS DOUBLE) FROM n
  UNION ALL SELECT event_date, 'new_users_organic', CAST(new_users_organic AS DOUBLE) FROM n
  UNION ALL SELECT event_date, 'new_users_ads', CAST(new_users_ads AS DOUBLE) FROM n
  UNION ALL SELECT event_date, 'likes', CAST(likes AS DOUBLE) FROM f
  UNION ALL SELECT event_date, 'views', CAST(views AS DOUBLE) FROM f
  UNION ALL SELECT event_date, 'mpu', mpu FROM m
)"""

PERIOD_CHANGE_SQL = APP_METRICS_BY_DAY_CTE + """
SELECT c.event_date, c.metric, c.value, d.value AS day_ago, w.value AS week_ago,
       (c.value - d.value) / NULLIF(d.value, 0) AS change_day,
       (c.value - w.value) / NULLIF(w.value, 0) AS change_week
FROM long c
LEFT JOIN long d ON d.metric = c.metric AND d.event_date = c.event_date - INTERVAL 1 DAY
LEFT JOIN long w ON w.metric = c.metric AND w.event_date = c.event_date - INTERVAL 7 DAY
WHERE c.value IS NOT NULL"""

DAILY_KPI_HISTORY_SQL = f"""
WITH f AS ({feed_kpis_sql()}), m AS ({message_kpis_sql()}), u AS ({platform_sql()}),
starts AS (SELECT user_id, CAST(min(time) AS DATE) AS event_date FROM {_ACTIVITY} GROUP BY user_id),
n AS (SELECT event_date, CAST(count(*) AS BIGINT) AS new_users FROM starts GROUP BY event_date)
SELECT u.event_date, coalesce(f.dau, 0) AS feed_dau, coalesce(f.likes, 0) AS likes, coalesce(f.views, 0) AS views,
       coalesce(f.posts, 0) AS posts, f.ctr, f.lpu, coalesce(m.dau, 0) AS msg_dau, coalesce(m.msgs, 0) AS msgs, m.mpu,
       u.users, u.users_ios, u.users_android, coalesce(n.new_users, 0) AS new_users,
       CAST(coalesce(f.likes, 0) + coalesce(f.views, 0) + coalesce(m.msgs, 0) AS BIGINT) AS events_all
FROM u LEFT JOIN f USING (event_date) LEFT JOIN m USING (event_date) LEFT JOIN n USING (event_date)"""

LATEST_FEED_DAY_SQL = f"""
WITH d AS ({feed_kpis_sql(time_between(_lo7, _hi7))})
SELECT * FROM d WHERE event_date = (SELECT max(event_date) FROM d)"""


def _fixed_sql(expr: str, digits: int) -> str:
    return f"CAST(CAST(round(CAST(round(CAST({expr} AS DECIMAL(38,10)), 6) AS DECIMAL(38,6)), {digits}) AS DECIMAL(38,{digits})) AS VARCHAR)"


FEED_TEXT_PIECES_SQL = f"""
WITH d AS ({feed_kpis_sql()}),
j AS (SELECT d.*, p.dau AS prev_dau FROM d LEFT JOIN d p ON p.event_date = d.event_date - INTERVAL 1 DAY),
k AS (SELECT *, CAST(dau - prev_dau AS DOUBLE) / NULLIF(prev_dau, 0) AS chg,
             CAST(pow(10, greatest(length(CAST(dau AS VARCHAR)) - 3, 0)) AS BIGINT) AS sc FROM j)
SELECT event_date,
       {_fixed_sql("ctr * 100", 2)} || '%' AS ctr_pct,
       {_fixed_sql("lpu", 2)} AS lpu_2dp,
       CAST(CAST(floor((dau + sc / 2) / sc) AS BIGINT) * sc AS VARCHAR) AS dau_3sig,
       CASE WHEN chg IS NULL THEN NULL
            WHEN starts_with({_fixed_sql("chg * 100", 2)}, '-') THEN {_fixed_sql("chg * 100", 2)} || '%'
            ELSE '+' || {_fixed_sql("chg * 100", 2)} || '%' END AS dau_change
FROM k"""
