"""Data-quality jobs: landing delays and repeats of the logs, and the slice table checked against them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemetrics.jobs import common
from pulsemetrics.jobs.slices import USER_ACTIVITY_SQL, slices_sql
from pulsemetrics.operators import quality, restatement
from pulsemetrics.operators.slices import COUNTERS
from pulsemetrics.plans.slice_load import slices_for_days
from pulsemetrics.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, read_slices, table_path


def landing_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and day: rows, exact repeats and late landings, to size the streaming lateness limit."""
    return quality.landing_profile(common.feed(spark, tables_dir), "feed").unionByName(
        quality.landing_profile(common.messages(spark, tables_dir), "message")
    )


def slice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored slice table against the same slices recomputed from the logs, on the days both cover."""
    feed, msgs = common.feed(spark, tables_dir), common.messages(spark, tables_dir)
    archive = read_slices(spark, table_path(tables_dir, "slice_archive"))
    span = (
        feed.select("time").unionByName(msgs.select("time")).agg(F.to_date(F.min("time")).alias("lo"), F.to_date(F.max("time")).alias("hi"))
    )
    stored_span = archive.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    logs_row, stored_row = span.collect()[0], stored_span.collect()[0]
    if None in (logs_row["lo"], stored_row["lo"]):
        lo, hi = None, None
    else:
        lo, hi = max(logs_row["lo"], stored_row["lo"]), min(logs_row["hi"], stored_row["hi"])
    if lo is None or lo > hi:
        return quality.slice_reconciliation(archive.limit(0), archive.limit(0))
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    stored = archive.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
    return quality.slice_reconciliation(stored, slices_for_days(feed, msgs, days))


def report_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the figures as the next morning's report knew them and as they are now."""
    return restatement.report_restatement(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def _profile_sql(table: str, name: str, columns: list[str]) -> str:
    delay = "epoch(received_at) - epoch(time)"
    every = ", ".join(columns)
    return f"""
SELECT '{name}' AS log, d.event_date, d.rows, coalesce(r.repeats, 0) AS repeats, d.late_15m, d.late_1h, d.late_49h, d.max_delay_seconds
FROM (SELECT CAST(time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count_if({delay} > 900) AS BIGINT) AS late_15m, CAST(count_if({delay} > 3600) AS BIGINT) AS late_1h,
             CAST(count_if({delay} > 176400) AS BIGINT) AS late_49h, CAST(floor(max({delay})) AS BIGINT) AS max_delay_seconds
      FROM {table} GROUP BY 1) d
LEFT JOIN (SELECT CAST(time AS DATE) AS event_date, CAST(sum(n - 1) AS BIGINT) AS repeats
           FROM (SELECT time, count(*) AS n FROM {table} GROUP BY {every}) GROUP BY 1) r USING (event_date)"""


LANDING_PROFILE_SQL = (
    _profile_sql("feed_actions", "feed", FEED_SCHEMA.fieldNames())
    + "\nUNION ALL\n"
    + _profile_sql("message_actions", "message", MESSAGE_SCHEMA.fieldNames())
)

_span = """
WITH span AS (
  SELECT greatest((SELECT min(CAST(time AS DATE)) FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)),
                  (SELECT min(event_date) FROM slice_archive)) AS lo,
         least((SELECT max(CAST(time AS DATE)) FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)),
               (SELECT max(event_date) FROM slice_archive)) AS hi)"""

_stored_cols = ", ".join(f"s.{c} AS {c}_stored" for c in COUNTERS)
_logs_cols = ", ".join(f"r.{c} AS {c}_logs" for c in COUNTERS)
_pairs = ", ".join(f"{c}_stored, {c}_logs" for c in COUNTERS)
_same = " AND ".join(f"{c}_stored IS NOT DISTINCT FROM {c}_logs" for c in COUNTERS)

SLICE_RECONCILIATION_SQL = _span + f""",
recomputed AS (SELECT * FROM ({slices_sql(USER_ACTIVITY_SQL)}) WHERE event_date BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span)),
stored AS (SELECT * FROM slice_archive WHERE event_date BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span)),
j AS (SELECT coalesce(s.event_date, r.event_date) AS event_date, coalesce(s.dimensions, r.dimensions) AS dimensions,
             coalesce(s.dimensions_value, r.dimensions_value) AS dimensions_value, {_stored_cols}, {_logs_cols}
      FROM stored s FULL OUTER JOIN recomputed r
        ON s.event_date = r.event_date AND s.dimensions = r.dimensions AND s.dimensions_value = r.dimensions_value)
SELECT event_date, dimensions, dimensions_value, {_pairs}, {_same} AS matches FROM j"""

_LANDED = "received_at < CAST(time AS DATE) + INTERVAL 1 DAY + INTERVAL 11 HOUR"


def _figures_sql(version: str, landed: str) -> str:
    values = {
        "users": "count(DISTINCT user_id)",
        "users_ios": "count(DISTINCT user_id) FILTER (os = 'iOS')",
        "users_android": "count(DISTINCT user_id) FILTER (os = 'Android')",
        "likes": "count_if(action = 'like')",
        "views": "count_if(action = 'view')",
        "mpu": "count_if(msg) / nullif(count(DISTINCT user_id) FILTER (msg), 0)",
        "events_all": "count_if(action = 'like') + count_if(action = 'view') + count_if(msg)",
    }
    wide = ", ".join(f"CAST({v} AS DOUBLE) AS {m}" for m, v in values.items())
    listed = " UNION ALL ".join(f"SELECT day, '{m}' AS metric, {m} AS {version} FROM w" for m in values)
    # Days without landed rows keep a row of null columns, which count as 0.
    return f"""
(WITH w AS (SELECT e.day, {wide} FROM (SELECT DISTINCT day FROM e) e LEFT JOIN (SELECT * FROM e WHERE {landed}) r ON r.day = e.day GROUP BY 1)
 {listed})"""


RESTATED_FIGURES_SQL = f"""
WITH e AS (
  SELECT CAST(time AS DATE) AS day, {_LANDED} AS landed, user_id, os, action, false AS msg FROM feed_actions
  UNION ALL SELECT CAST(time AS DATE), {_LANDED}, user_id, os, NULL, true FROM message_actions)
SELECT day AS event_date, metric, reported, final, (final - reported) / nullif(reported, 0) AS change
FROM {_figures_sql("reported", "landed")} JOIN {_figures_sql("final", "true")} USING (day, metric)"""
