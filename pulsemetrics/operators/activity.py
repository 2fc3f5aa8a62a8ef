"""Row-level views of the logs: the stacked activity table, calendar keys and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import bucket_start, days_before, event_date, gender_label, hour_minute

ACTIVITY_COLUMNS = ["user_id", "time", "gender", "age", "os", "source"]


def union_activity(feed: DataFrame, messages: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Both logs stacked on their shared columns, tagged ``log`` = 'feed' or 'message'.

    For messages the active user is the sender. Repeated rows are kept.
    """
    cols = cols or ACTIVITY_COLUMNS
    return feed.select(F.lit("feed").alias("log"), *cols).unionByName(
        messages.select(F.lit("message").alias("log"), *cols)
    )


def distinct_user_days(feed: DataFrame, messages: DataFrame, attrs: list[str] | None = None) -> DataFrame:
    """Distinct ``(event_date, user_id, *attrs)`` over both logs; a NULL attribute is a value."""
    attrs = attrs if attrs is not None else ["os"]
    stacked = union_activity(feed, messages, ["user_id", "time", *attrs])
    return stacked.select(event_date("time").alias("event_date"), "user_id", *attrs).distinct()


def calendar_keys(log: DataFrame, minutes: int = 15) -> DataFrame:
    """Date, bucket start, its ``HH:mm`` label and the buckets one day and one week earlier."""
    keyed = log.select("user_id", "time", event_date("time").alias("event_date"), bucket_start("time", minutes).alias("bucket_start"))
    return keyed.select(
        "user_id",
        "time",
        "event_date",
        "bucket_start",
        hour_minute("bucket_start").alias("hm"),
        days_before("bucket_start", 1).alias("day_ago_bucket"),
        days_before("bucket_start", 7).alias("week_ago_bucket"),
    )


def decode_gender(log: DataFrame) -> DataFrame:
    """The numeric gender code beside its report label."""
    return log.select("user_id", "gender", gender_label("gender").alias("gender_label"))
