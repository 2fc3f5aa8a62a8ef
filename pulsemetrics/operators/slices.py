"""The per-user daily activity table and its slices by OS, gender and age.

The plan aggregates each log to one row per user and day before joining, so the joins
see user-days, not events, and a hot account cannot skew them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import event_date, gender_label, is_like, is_view

USER_KEYS = ["event_date", "user_id", "os", "gender", "age"]
COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
DIMENSIONS = ["os", "gender", "age"]


def _user_day_keys(log: DataFrame) -> list:
    return [
        event_date("time").alias("event_date"),
        F.col("user_id"),
        F.col("os"),
        gender_label("gender").alias("gender"),
        F.col("age"),
    ]


def user_feed_stats(feed: DataFrame) -> DataFrame:
    """Per (date, user, OS, gender label, age): ``likes`` and ``views``.

    A NULL OS or age is a group value of its own; a user switching OS within a day has
    one row per OS.
    """
    return feed.groupBy(*_user_day_keys(feed)).agg(
        F.count_if(is_like()).alias("likes"),
        F.count_if(is_view()).alias("views"),
    )


def user_sent_stats(messages: DataFrame) -> DataFrame:
    """Per (date, sender, OS, gender label, age): ``messages_sent`` and ``users_received``.

    ``users_received`` is the number of distinct recipients written to (the name is the
    stored table's).
    """
    return messages.groupBy(*_user_day_keys(messages)).agg(
        F.count(F.lit(1)).alias("messages_sent"),
        F.countDistinct("receiver_id").alias("users_received"),
    )


def user_received_stats(messages: DataFrame) -> DataFrame:
    """Per (date, recipient): ``messages_received`` and ``users_sent`` = distinct senders."""
    return messages.groupBy(event_date("time").alias("event_date"), "receiver_id").agg(
        F.count(F.lit(1)).alias("messages_received"),
        F.countDistinct("user_id").alias("users_sent"),
    )


def user_messaging(messages: DataFrame) -> DataFrame:
    """Sent and received counts of users who both sent and received on a date.

    Users who only sent or only received that day are absent. The received side has no
    attribute key, so a sender seen with several (OS, gender, age) groups that day gets
    the same received counts on each of its rows.
    """
    sent = user_sent_stats(messages)
    received = user_received_stats(messages).withColumnRenamed("receiver_id", "user_id")
    joined = sent.join(received, ["event_date", "user_id"], "inner")
    return joined.select(*USER_KEYS, "messages_sent", "users_received", "messages_received", "users_sent")


def conform_metrics(
    df: DataFrame,
    counters: list[str],
    order: list[str] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Missing counters become 0 and every counter a ``bigint``; columns are renamed and ordered.

    A counter column absent from ``df`` is added as 0.
    """
    out = df
    for c in counters:
        value = F.coalesce(F.col(c), F.lit(0)) if c in out.columns else F.lit(0)
        out = out.withColumn(c, value.cast("long"))
    if rename:
        out = out.withColumnsRenamed(rename)
    return out.select(*order) if order else out


def user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed and messenger counters per (date, user, OS, gender, age); absent sides are 0.

    A full outer join whose keys match when equal or both NULL.
    """
    f = user_feed_stats(feed).alias("f")
    m = user_messaging(messages).alias("m")
    cond = reduce(lambda a, b: a & b, [F.col(f"f.{k}").eqNullSafe(F.col(f"m.{k}")) for k in USER_KEYS])
    joined = f.join(m, cond, "full")
    keys = [F.coalesce(F.col(f"f.{k}"), F.col(f"m.{k}")).alias(k) for k in USER_KEYS]
    values = [F.col(f"f.{c}").alias(c) for c in ["views", "likes"]] + [
        F.col(f"m.{c}").alias(c) for c in ["messages_sent", "messages_received", "users_sent", "users_received"]
    ]
    order = [*USER_KEYS, "views", "likes", "messages_sent", "messages_received", "users_sent", "users_received"]
    return conform_metrics(joined.select(*keys, *values), COUNTERS, order)


def dimension_slices(activity: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Per date and dimension value, the sums of the six counters, stacked long.

    One grouping-sets aggregate over ``(event_date, d)`` for each dimension ``d``; no
    total row and no crossed slices. Rows whose value is NULL are left out of that
    dimension only. ``users_*`` sum per-user counts, so they count pairs, not people.
    """
    dims = dims or DIMENSIONS
    sets = [[F.col("event_date"), F.col(d)] for d in dims]
    sums = [F.sum(c).cast("long").alias(c) for c in COUNTERS]
    grouped = activity.groupingSets(sets, "event_date", *dims).agg(
        *sums, *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for d in dims:
        active = F.col(f"_g_{d}") == 0
        name = F.when(active, F.lit(d)).otherwise(name)
        value = F.when(active, F.col(d).cast("string")).otherwise(value)
    out = grouped.select("event_date", name.alias("dimensions"), value.alias("dimensions_value"), *COUNTERS)
    order = ["event_date", "dimensions", "dimensions_value", "views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    return out.where(F.col("dimensions_value").isNotNull()).select(*order)
