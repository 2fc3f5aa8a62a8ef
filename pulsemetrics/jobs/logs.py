"""Jobs over the raw logs: typed loads with quarantine, row-level views and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import PARTITION_DATE, event_date, in_time_range, midnight, parse_day, within
from pulsemetrics.jobs import common
from pulsemetrics.operators import activity, filters
from pulsemetrics.session import new_work_dir
from pulsemetrics.sinks.tables import write_partitioned
from pulsemetrics.sources import logs

_TRAILING_DAYS = 7
_CLOSED_DAYS = 8


def _load_checked(
    checked: DataFrame, spark: SparkSession, name: str, typed_log: str | None, first_day: str | None, last_day: str | None
) -> DataFrame:
    """Writes valid rows as the typed log, partitioned by date, and the others to quarantine.

    Returns the loaded rows read back from both. Two filtered scans instead of a cached pass:
    the quarantine filter tests key columns for NULL, so Parquet null-count statistics skip
    every row group without one. Logs are stored as rows land, so each task meets few dates
    and no shuffle is needed to write few files.
    """
    out = typed_log or new_work_dir(spark, name)
    lo = midnight(parse_day(first_day)) if first_day else None
    hi = midnight(parse_day(last_day) + dt.timedelta(days=1)) if last_day else None
    in_days = in_time_range("time", lo, hi)
    # Rows without a time belong to no day; every load sets them aside.
    loaded = checked.where(in_days | F.col("time").isNull())
    quarantine = f"{out}/quarantine/days={first_day or 'first'}_{last_day or 'last'}"
    data_cols = [c for c in checked.columns if c != "valid"]
    write_partitioned(loaded.where("valid").select(*data_cols, event_date("time").alias(PARTITION_DATE)), f"{out}/log", PARTITION_DATE)
    loaded.where("NOT valid").select(*data_cols).write.mode("overwrite").parquet(quarantine)
    schema = checked.select(*data_cols).schema
    valid = within(spark.read.schema(schema.add(PARTITION_DATE, "date")).parquet(f"{out}/log"), lo, hi).withColumn("valid", F.lit(True))
    quarantined = spark.read.parquet(quarantine).withColumn("valid", F.lit(False))
    return valid.unionByName(quarantined).select(*checked.columns)


def load_feed_actions(
    spark: SparkSession, tables_dir: str, typed_log: str | None = None, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Reads the feed log with its declared schema, flags each row, and sets aside rows missing a key.

    ``typed_log`` is the lasting folder of the typed log and its quarantine. Only the dates from
    ``first_day`` to ``last_day`` that have rows are loaded and replaced there; without these
    bounds, all are. The same holds for messages.
    """
    checked = logs.with_feed_checks(common.feed(spark, tables_dir))
    cols = [f.name for f in logs.FEED_SCHEMA.fields] + ["valid", "known_action"]
    return _load_checked(checked.select(*cols), spark, "feed_actions", typed_log, first_day, last_day)


def load_message_actions(
    spark: SparkSession, tables_dir: str, typed_log: str | None = None, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Reads the message log with its declared schema (either recipient spelling) and flags each row."""
    checked = logs.with_message_checks(common.messages(spark, tables_dir))
    cols = [f.name for f in logs.MESSAGE_SCHEMA.fields] + ["valid"]
    return _load_checked(checked.select(*cols), spark, "message_actions", typed_log, first_day, last_day)


def union_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs stacked on their shared columns, tagged by log."""
    return activity.union_activity(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def distinct_user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user-days with OS across both logs."""
    return activity.distinct_user_days(common.feed(spark, tables_dir), common.messages(spark, tables_dir), ["os"])


def calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar keys of every feed row: date, bucket, HH:mm and earlier buckets."""
    return activity.calendar_keys(common.feed(spark, tables_dir))


def decode_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gender code of every feed row beside its label."""
    return activity.decode_gender(common.feed(spark, tables_dir))


def trailing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of the seven whole days before the report day."""
    return filters.trailing_days(common.feed(spark, tables_dir), common.REPORT_AS_OF, _TRAILING_DAYS)


def closed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of the alert scan window."""
    return filters.closed_buckets(common.feed(spark, tables_dir), common.ALERT_AS_OF, _CLOSED_DAYS)


def experiment_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of an experiment's dates and groups."""
    return filters.experiment_window(
        common.feed(spark, tables_dir), common.EXPERIMENT_START, common.EXPERIMENT_END, common.EXPERIMENT_GROUPS
    )


_lo7, _hi7 = filters.trailing_window(common.REPORT_AS_OF, _TRAILING_DAYS)
_lo8, _hi8 = filters.closed_window(common.ALERT_AS_OF, _CLOSED_DAYS)

FLAGGED_FEED_SQL = """
SELECT user_id, post_id, action, time, received_at, gender, age, os, source, exp_group,
       (user_id IS NOT NULL AND post_id IS NOT NULL AND action IS NOT NULL AND time IS NOT NULL) AS valid,
       coalesce(action IN ('view', 'like'), false) AS known_action
FROM feed_actions
"""

FLAGGED_MESSAGES_SQL = """
SELECT user_id, receiver_id, time, received_at, gender, age, os, source,
       (user_id IS NOT NULL AND receiver_id IS NOT NULL AND time IS NOT NULL) AS valid
FROM message_actions
"""

STACKED_ACTIVITY_SQL = """
SELECT 'feed' AS log, user_id, time, gender, age, os, source FROM feed_actions
UNION ALL
SELECT 'message' AS log, user_id, time, gender, age, os, source FROM message_actions
"""

USER_DAY_PLATFORMS_SQL = """
SELECT DISTINCT CAST(time AS DATE) AS event_date, user_id, os
FROM (SELECT user_id, time, os FROM feed_actions UNION ALL SELECT user_id, time, os FROM message_actions)
"""

FEED_CALENDAR_KEYS_SQL = """
SELECT user_id, time, CAST(time AS DATE) AS event_date, b AS bucket_start, strftime(b, '%H:%M') AS hm,
       b - INTERVAL 1 DAY AS day_ago_bucket, b - INTERVAL 7 DAY AS week_ago_bucket
FROM (SELECT user_id, time, time_bucket(INTERVAL 15 MINUTE, time) AS b FROM feed_actions)
"""

GENDER_LABELS_SQL = """
SELECT user_id, gender, CASE WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender_label FROM feed_actions
"""

LAST_WEEK_FEED_SQL = f"""
SELECT * FROM feed_actions WHERE time >= TIMESTAMP '{_lo7}' AND time < TIMESTAMP '{_hi7}'
"""

ALERT_SCAN_FEED_SQL = f"""
SELECT * FROM feed_actions WHERE time >= TIMESTAMP '{_lo8}' AND time < TIMESTAMP '{_hi8}'
"""

EXPERIMENT_FEED_SQL = f"""
SELECT * FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '{common.EXPERIMENT_START}' AND DATE '{common.EXPERIMENT_END}'
  AND exp_group IN ({", ".join(str(g) for g in common.EXPERIMENT_GROUPS)})
"""
