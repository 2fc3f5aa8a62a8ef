"""Shared readers and the default run parameters of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemetrics.sources.logs import read_experiments, read_feed_actions, read_message_actions, table_path

# Default run moments. The morning reports run at 11:00 and cover the days before the
# run date; the alert job runs every quarter hour; the slice load runs at 23:00.
REPORT_AS_OF = "2024-04-29 11:00:00"
ALERT_AS_OF = "2024-03-21 09:40:00"
SLICE_AS_OF = "2024-01-13 23:00:00"
CHURN_AS_OF = "2024-04-15 11:00:00"
BACKFILL_START = "2024-01-10"
BACKFILL_END = "2024-01-25"
LATE_LAST_RUN = "2024-01-12 23:00:00"
LATE_AS_OF = "2024-01-19 23:00:00"
OUTBOX_START = "2024-01-02"
OUTBOX_END = "2024-05-01"
EXPERIMENT_START = "2024-02-26"
EXPERIMENT_END = "2024-03-03"
EXPERIMENT_GROUPS = (2, 3)

# Named plans of the experiments table analysed by default.
AA_PLAN = "aa_ranker_check"
AB_PLAN = "ab_ranker_v2"

# Resampling defaults: A/A sample size and replicates, bootstrap replicates, seed.
AA_SAMPLE_SIZE = 500
AA_REPLICATES = 10000
BOOTSTRAP_REPLICATES = 2000
SEED = 20240226

STREAM_DELAY = "49 hours"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed log of the table folder, with its declared schema."""
    return read_feed_actions(spark, table_path(tables_dir, "feed_actions"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log of the table folder, with its declared schema."""
    return read_message_actions(spark, table_path(tables_dir, "message_actions"))


def experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experiment plans of the table folder."""
    return read_experiments(spark, table_path(tables_dir, "experiments"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))
