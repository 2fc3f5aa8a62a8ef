"""Jobs on users over time: sessions, retention, weekly flow, and the stored user-day table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsemetrics.functions.columns import parse_day
from pulsemetrics.jobs import common
from pulsemetrics.operators import audience, churn
from pulsemetrics.operators.kpis import new_users_from_user_days
from pulsemetrics.plans.user_days import load_user_days, read_user_days
from pulsemetrics.session import new_work_dir


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit to the app, split at pauses of more than 30 minutes."""
    return audience.user_sessions(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def weekly_audience_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained, returned and lost users of every week."""
    return audience.weekly_audience_flow(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new users that is active again on every later day."""
    return audience.retention_cohorts(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def active_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of the feed, the messenger, either and both."""
    return audience.active_audience(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def churn_risk(spark: SparkSession, tables_dir: str, as_of: str = common.CHURN_AS_OF) -> DataFrame:
    """Every recently active user's chance of leaving, for win-back messages."""
    return churn.leave_probability(common.feed(spark, tables_dir), common.messages(spark, tables_dir), as_of)


def first_seen_table(
    spark: SparkSession, tables_dir: str, as_of: str = common.REPORT_AS_OF, user_days: str | None = None
) -> DataFrame:
    """Loads yesterday into the user-day table at ``user_days``, then counts new users from it.

    Without a path, the load goes to a copy of the stored table.
    """
    if user_days is None:
        user_days = new_work_dir(spark, "user_days") + "/table"
        stored = common.table(spark, tables_dir, "user_days").hint("rebalance", "event_date")
        stored.write.partitionBy("event_date").parquet(user_days)
    yesterday = parse_day(as_of) - dt.timedelta(days=1)
    load_user_days(common.feed(spark, tables_dir), common.messages(spark, tables_dir), user_days, [yesterday])
    return new_users_from_user_days(read_user_days(spark, user_days).distinct(), as_of)


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, time, CAST(action = 'view' AS INT) AS v, CAST(action = 'like' AS INT) AS l, 0 AS m FROM feed_actions
  UNION ALL SELECT user_id, time, 0, 0, 1 FROM message_actions),
s AS (SELECT *, CASE WHEN time <= lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM e),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS k FROM s)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, CAST(sum(v) AS BIGINT) AS views,
       CAST(sum(l) AS BIGINT) AS likes, CAST(sum(m) AS BIGINT) AS messages, count(*) AS events
FROM n GROUP BY user_id, k"""

WEEKLY_AUDIENCE_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS w
  FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)),
f AS (SELECT user_id, min(w) AS f FROM a GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week_start FROM a),
x AS (
  SELECT a.w, count(*) AS n, count_if(a.w = f.f) AS new, count_if(p.w IS NOT NULL) AS kept
  FROM a JOIN f USING (user_id) LEFT JOIN a p ON p.user_id = a.user_id AND p.w = a.w - 7 GROUP BY 1)
SELECT week_start, coalesce(x.n, 0) AS active_users, coalesce(x.new, 0) AS new_users, coalesce(x.kept, 0) AS retained_users,
       coalesce(x.n - x.new - x.kept, 0) AS returned_users, coalesce(b.n, 0) - coalesce(x.kept, 0) AS lost_users
FROM c LEFT JOIN x ON x.w = week_start LEFT JOIN x b ON b.w = week_start - 7"""

RETENTION_SQL = """
WITH e AS (SELECT user_id, CAST(time AS DATE) AS d, source FROM feed_actions
           UNION ALL SELECT user_id, CAST(time AS DATE), source FROM message_actions),
f AS (SELECT user_id, min(d) AS c FROM e GROUP BY 1),
m AS (SELECT user_id, c, 'all' AS source FROM f
      UNION ALL SELECT DISTINCT user_id, c, source FROM f JOIN e USING (user_id) WHERE d = c AND source IN ('organic', 'ads')),
s AS (SELECT c, source, count(*) AS n FROM m GROUP BY 1, 2),
g AS (SELECT c, source, n, unnest(range(date_diff('day', c, (SELECT max(d) FROM e)) + 1)) AS k FROM s),
a AS (SELECT c, m.source, date_diff('day', c, d) AS k, count(DISTINCT user_id) AS n FROM m JOIN e USING (user_id) GROUP BY ALL)
SELECT g.c AS cohort_date, g.source, CAST(g.k AS INT) AS day_number, g.n AS cohort_users, coalesce(a.n, 0) AS active_users,
       coalesce(a.n, 0) / g.n AS retention
FROM g LEFT JOIN a ON a.c = g.c AND a.source = g.source AND a.k = g.k"""

NEW_USERS_FROM_TABLE_SQL = """
WITH t AS (
  SELECT DISTINCT event_date, user_id, source FROM user_days WHERE event_date <> DATE '2024-04-28'
  UNION SELECT CAST(time AS DATE), user_id, source FROM feed_actions WHERE CAST(time AS DATE) = DATE '2024-04-28'
  UNION SELECT CAST(time AS DATE), user_id, source FROM message_actions WHERE CAST(time AS DATE) = DATE '2024-04-28'),
w AS (SELECT * FROM t WHERE event_date BETWEEN DATE '2024-04-29' - 100 AND DATE '2024-04-28'),
f AS (SELECT user_id, min(event_date) AS event_date FROM w GROUP BY 1)
SELECT event_date, count(*) AS new_users, count(DISTINCT user_id) FILTER (source = 'organic') AS new_users_organic,
       count(DISTINCT user_id) FILTER (source = 'ads') AS new_users_ads
FROM w JOIN f USING (user_id, event_date) WHERE event_date >= DATE '2024-04-29' - 8 GROUP BY 1"""

ACTIVE_AUDIENCE_SQL = """
WITH e AS (
  SELECT DISTINCT 'feed' AS log, CAST(time AS DATE) AS day, user_id FROM feed_actions
  UNION ALL SELECT DISTINCT 'messenger', CAST(time AS DATE), user_id FROM message_actions),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM e),
u AS (
  SELECT event_date, n, user_id, bool_or(log = 'feed') AS f, bool_or(log = 'messenger') AS m
  FROM c CROSS JOIN (VALUES (1), (7), (30)) p(n) JOIN e ON day > event_date - n AND day <= event_date GROUP BY ALL),
k AS (
  SELECT event_date, n, count_if(f) AS feed, count_if(m) AS messenger, count(*) AS "all", count_if(f AND m) AS "both" FROM u GROUP BY ALL),
l AS (UNPIVOT k ON feed, messenger, "all", "both" INTO NAME product VALUE users)
SELECT c.event_date, p.product, coalesce(sum(users) FILTER (n = 1), 0) AS dau, coalesce(sum(users) FILTER (n = 7), 0) AS wau,
       coalesce(sum(users) FILTER (n = 30), 0) AS mau,
       coalesce(sum(users) FILTER (n = 1), 0) / nullif(coalesce(sum(users) FILTER (n = 30), 0), 0) AS stickiness
FROM c CROSS JOIN (VALUES ('feed'), ('messenger'), ('all'), ('both')) p(product) LEFT JOIN l USING (event_date, product) GROUP BY 1, 2"""
