"""Streaming jobs run to completion over the stored logs, as a replay of their landing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from pulsemetrics.jobs import common
from pulsemetrics.jobs.alerts import THRESHOLD, seeded_outbox
from pulsemetrics.operators.buckets import BUCKET_COLUMNS
from pulsemetrics.plans.alerts import ALERT_COLUMNS
from pulsemetrics.session import new_work_dir
from pulsemetrics.streaming.activity import read_activity_log, start_activity_log
from pulsemetrics.streaming.alerts import start_alert_stream
from pulsemetrics.streaming.buckets import bucket_stream, read_log_stream, start_bucket_history


ALERT_SCHEMA = (
    "ts timestamp_ntz, metric string, current_value double, diff_day double, diff_week double, direction string, text string"
)


def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_log_stream(spark, tables_dir, "feed_actions", "feed"), read_log_stream(spark, tables_dir, "message_actions", "message")


def _bucket_source(spark: SparkSession, tables_dir: str, delay: str) -> DataFrame:
    return bucket_stream(*_logs(spark, tables_dir), delay)


def stream_bucket_metrics(spark: SparkSession, tables_dir: str, delay: str = common.STREAM_DELAY) -> DataFrame:
    """Streams both logs into a bucket history table until drained; returns the history."""
    out = new_work_dir(spark, "stream_buckets")
    query = start_bucket_history(_bucket_source(spark, tables_dir, delay), f"{out}/history", f"{out}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(f"{out}/history").select(*BUCKET_COLUMNS)


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str, delay: str = common.STREAM_DELAY) -> DataFrame:
    """Streams closed buckets into the alert job until drained; returns every alert it raised."""
    out = new_work_dir(spark, "stream_alerts")
    outbox = seeded_outbox(spark, tables_dir, "stream_alerts")
    query = start_alert_stream(
        _bucket_source(spark, tables_dir, delay), f"{out}/history", f"{out}/alerts", outbox, f"{out}/checkpoint", THRESHOLD
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").select(*ALERT_COLUMNS)
    except AnalysisException:
        # No micro-batch ran, so no alert folder was made.
        return spark.createDataFrame([], ALERT_SCHEMA)


def stream_activity_log(spark: SparkSession, tables_dir: str, activity_log: str | None = None) -> DataFrame:
    """Streams what is new in both logs into one clean activity table and returns the table.

    ``activity_log`` is the lasting folder of the table, its quarantine and its checkpoint; a
    later run goes on where the last one ended. Without it, the load starts anew.
    """
    out = activity_log or new_work_dir(spark, "activity_log")
    query = start_activity_log(*_logs(spark, tables_dir), f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_activity_log(spark, f"{out}/table")


CLEAN_ACTIVITY_SQL = """
SELECT DISTINCT 'feed' AS log, CAST(time AS DATE) AS event_date, user_id, CAST(NULL AS BIGINT) AS receiver_id, post_id, action,
       time, received_at, gender, age, os, source, exp_group
FROM feed_actions WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND action IS NOT NULL AND time IS NOT NULL
UNION ALL
SELECT DISTINCT 'message', CAST(time AS DATE), user_id, receiver_id, NULL, NULL, time, received_at, gender, age, os, source, NULL
FROM message_actions WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND time IS NOT NULL"""
