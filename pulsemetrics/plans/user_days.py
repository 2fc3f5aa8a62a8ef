"""Small tables kept by day so that long-lookback metrics need no rescan of the logs.

- The user-day table, one row per date, user and acquisition source seen in either log,
  lets the morning new-user counts read a hundred small partitions instead of a hundred
  days of raw events.
- The group-day table, likes and views per date and experiment group, gives the
  all-history control CTR of linearized tests from a few rows per day.

Both are loaded day by day, replacing whole date partitions, so reruns change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsemetrics.functions.columns import midnight, within
from pulsemetrics.operators.experiments import group_day_counts
from pulsemetrics.operators.kpis import user_day_sources
from pulsemetrics.sinks.tables import create_table_if_missing, replace_days

USER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)


def load_user_days(feed: DataFrame, messages: DataFrame, table_path: str, days: list[dt.date]) -> None:
    """Replace ``days`` in the user-day table at ``table_path``, reading only those days of the logs."""
    spark = feed.sparkSession
    create_table_if_missing(spark, table_path, USER_DAY_SCHEMA, "event_date")
    lo, hi = midnight(min(days)), midnight(max(days) + dt.timedelta(days=1))
    rows = user_day_sources(within(feed, lo, hi), within(messages, lo, hi)).select(*USER_DAY_SCHEMA.fieldNames())
    replace_days(rows, table_path, days)


def read_user_days(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(USER_DAY_SCHEMA).parquet(table_path).select(*USER_DAY_SCHEMA.fieldNames())


GROUP_DAY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)


def load_group_days(feed: DataFrame, table_path: str, days: list[dt.date]) -> None:
    """Replace ``days`` in the group-day table at ``table_path``, reading only those days of the feed."""
    spark = feed.sparkSession
    create_table_if_missing(spark, table_path, GROUP_DAY_SCHEMA, "event_date")
    lo, hi = midnight(min(days)), midnight(max(days) + dt.timedelta(days=1))
    rows = group_day_counts(within(feed, lo, hi)).select(*GROUP_DAY_SCHEMA.fieldNames())
    replace_days(rows, table_path, days)


def read_group_days(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(GROUP_DAY_SCHEMA).parquet(table_path).select(*GROUP_DAY_SCHEMA.fieldNames())
