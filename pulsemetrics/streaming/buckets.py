"""Streaming quarter-hour buckets of both logs, emitted once each bucket has closed.

Both logs are tagged and unioned, an event-time watermark on each bounds lateness, and exact
distinct users come from a two-level aggregate: first a set of users per slot (bucket, log and
share of the users), then their sizes per bucket. So state has a few rows for each open bucket,
not one for each of its users, and no set holds all users of a busy bucket. Append mode emits a
bucket once, after the watermark passes its end.

Watermarks need ``TIMESTAMP`` values, so the zone-free log times are mapped to the
instant with the same digits in UTC and back; the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemetrics.functions.columns import hour_minute, instant_to_ntz, is_like, is_view, ntz_to_instant, ratio
from pulsemetrics.operators.buckets import BUCKET_COLUMNS
from pulsemetrics.sources.files import is_folder, matching
from pulsemetrics.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, table_path

# Sets that the users of one bucket and log are divided into.
USER_SHARES = 8


def read_log_stream(spark: SparkSession, folder: str, table: str, kind: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of the log ``table`` in ``folder`` with the declared schema.

    The log is the folder ``<table>.parquet``, with part files in it or in partitions such as
    ``event_date=...``, or else the files ``<table>*.parquet``. New files are picked up in
    arrival order. A missing log is an error, not an empty stream.
    """
    reader = spark.readStream.schema(FEED_SCHEMA if kind == "feed" else MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, table)
    if is_folder(spark, path):
        return reader.parquet(path)
    files = f"{table}*.parquet"
    if not matching(spark, f"{folder}/{files}"):
        raise FileNotFoundError(f"no log {table} in {folder}")
    return reader.option("pathGlobFilter", files).parquet(folder)


def _slotted(log: DataFrame, is_feed: bool, like: Column, view: Column, delay: str, minutes: int) -> DataFrame:
    """What the buckets need of a log, with the ``slot`` of each row; rows without a time are left out.

    A slot is one of the last microseconds of a bucket and stands for one share of the users of
    one log. A task with many groups of sets sorts its rows by the grouping keys, and a single
    timestamp is sorted several times faster than a window with further columns.
    """
    rows = log.where(F.col("time").isNotNull())
    length = minutes * 60_000_000
    micros = F.unix_micros(ntz_to_instant("time"))
    share = F.pmod(F.xxhash64("user_id"), F.lit(USER_SHARES)) + (0 if is_feed else USER_SHARES)
    slot = F.timestamp_micros(micros - F.pmod(micros, F.lit(length)) + length - 1 - share)
    rows = rows.select(slot.alias("slot"), F.lit(is_feed).alias("is_feed"), "user_id", like.alias("like"), view.alias("view"))
    # Watermarks count in milliseconds, and slots lie in the last one of their bucket. The longer
    # delay takes the watermark back to the start of the latest bucket, less the delay asked for.
    return rows.withWatermark("slot", f"{delay} {minutes} minutes -1 milliseconds")


def bucket_stream(feed: DataFrame, messages: DataFrame, delay: str = "49 hours", minutes: int = 15) -> DataFrame:
    """The streaming bucket table: one row per closed bucket active in both logs.

    Rows landing more than ``delay`` behind the latest event time seen may be dropped.
    """
    # One watermark per log; Spark keeps the minimum, so a log that runs ahead never
    # makes the other log's rows look late.
    f = _slotted(feed, True, is_like().cast("int"), is_view().cast("int"), delay, minutes)
    m = _slotted(messages, False, F.lit(0), F.lit(0), delay, minutes)
    per_slot = f.unionByName(m).groupBy("slot").agg(
        F.max("is_feed").alias("is_feed"),
        F.collect_set("user_id").alias("users"),
        # Rows without a user count as one more user.
        F.max(F.col("user_id").isNull().cast("int")).alias("unnamed"),
        F.sum(F.coalesce("like", F.lit(0))).alias("likes"),
        F.sum(F.coalesce("view", F.lit(0))).alias("views"),
        F.count(F.lit(1)).alias("rows"),
    )
    per_slot = per_slot.withColumn("users", F.size("users") + F.col("unnamed"))
    is_feed = F.col("is_feed")
    is_msg = ~is_feed

    def total(log: Column, column: str) -> Column:
        return F.sum(F.when(log, F.col(column)).otherwise(0)).cast("long").alias(column)

    per_bucket = per_slot.groupBy(F.window("slot", f"{minutes} minutes").alias("bucket")).agg(
        total(is_feed, "users").alias("users_feed"),
        total(is_msg, "users").alias("users_messages"),
        total(is_feed, "likes"),
        total(is_feed, "views"),
        total(is_msg, "rows").alias("messages"),
    )
    both = per_bucket.where((F.col("users_feed") > 0) & (F.col("users_messages") > 0))
    ts = instant_to_ntz(F.col("bucket.start"))
    return both.select(
        F.to_date(ts).alias("date"),
        ts.alias("ts"),
        hour_minute(ts).alias("hm"),
        "users_feed",
        "users_messages",
        "likes",
        "views",
        ratio("likes", "views").alias("ctr"),
        "messages",
    ).select(*BUCKET_COLUMNS)


def start_bucket_history(
    buckets: DataFrame, history_path: str, checkpoint_path: str, trigger_once: bool = False
) -> StreamingQuery:
    """Append closed buckets to the Parquet bucket history; the checkpoint makes restarts exact."""
    writer = (
        buckets.writeStream.format("parquet")
        .outputMode("append")
        .option("path", history_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
