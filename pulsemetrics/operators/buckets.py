"""Quarter-hour series of the feed and the messenger.

The number of buckets follows the time span, not the data volume (96 a day), so the
bucket tables stay small however large the logs grow; the aggregates before them are
partial on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import bucket_start, hour_minute, is_like, is_view, ratio

BUCKET_COLUMNS = ["date", "ts", "hm", "users_feed", "users_messages", "likes", "views", "ctr", "messages"]
ALERT_METRICS = ["users_feed", "users_messages", "likes", "views", "ctr", "messages"]


def feed_bucket_metrics(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """Per bucket with feed rows: distinct ``users_feed``, ``likes``, ``views`` and ``ctr``."""
    agg = feed.groupBy(bucket_start("time", minutes).alias("ts")).agg(
        F.countDistinct("user_id").alias("users_feed"),
        F.count_if(is_like()).alias("likes"),
        F.count_if(is_view()).alias("views"),
    )
    return agg.withColumn("ctr", ratio("likes", "views"))


def message_bucket_metrics(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Per bucket with message rows: ``messages`` and distinct senders ``users_messages``."""
    return messages.groupBy(bucket_start("time", minutes).alias("ts")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("user_id").alias("users_messages"),
    )


def bucket_metrics(feed: DataFrame, messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Buckets active in both logs, with all six alert metrics.

    A bucket empty in either log is absent, so a total outage of one product removes
    the bucket instead of scoring it as zero.
    """
    joined = feed_bucket_metrics(feed, minutes).join(message_bucket_metrics(messages, minutes), "ts", "inner")
    return joined.select(
        F.to_date("ts").alias("date"),
        "ts",
        hour_minute("ts").alias("hm"),
        "users_feed",
        "users_messages",
        "likes",
        "views",
        "ctr",
        "messages",
    )
