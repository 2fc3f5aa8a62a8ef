"""Daily KPIs of the feed, the messenger and the whole app, and first-seen users.

Every distinct count is exact. Per-user work is reduced map-side first (partial
aggregation), so a crawler account holding a large share of the rows becomes a
handful of rows per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import event_date, is_like, is_view, ratio, within
from pulsemetrics.operators.activity import union_activity
from pulsemetrics.operators.filters import trailing_days, trailing_window


def feed_daily_kpis(feed: DataFrame) -> DataFrame:
    """Per date: ``dau``, ``likes``, ``views``, ``events``, distinct ``posts``, ``lpu`` and ``ctr``.

    ``dau`` counts users with any row; likes and views count rows whose action is exactly
    'like' or 'view', repeats included.
    """
    daily = feed.groupBy(event_date("time").alias("event_date")).agg(
        F.countDistinct("user_id").alias("dau"),
        F.count_if(is_like()).alias("likes"),
        F.count_if(is_view()).alias("views"),
        F.countDistinct("post_id").alias("posts"),
    )
    return daily.select(
        "event_date",
        "dau",
        "likes",
        "views",
        (F.col("likes") + F.col("views")).alias("events"),
        "posts",
        ratio("likes", "dau").alias("lpu"),
        ratio("likes", "views").alias("ctr"),
    )


def message_daily_kpis(messages: DataFrame) -> DataFrame:
    """Per date: sending users ``dau``, messages ``msgs`` and ``mpu = msgs / dau``."""
    daily = messages.groupBy(event_date("time").alias("event_date")).agg(
        F.countDistinct("user_id").alias("dau"),
        F.count(F.lit(1)).alias("msgs"),
    )
    return daily.select("event_date", "dau", "msgs", ratio("msgs", "dau").alias("mpu"))


def user_day_platforms(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user and date across both logs, flagged ``ios`` / ``android`` when seen there."""
    stacked = union_activity(feed, messages, ["user_id", "time", "os"])
    return stacked.groupBy(event_date("time").alias("event_date"), "user_id").agg(
        F.bool_or(F.col("os") == "iOS").alias("ios"),
        F.bool_or(F.col("os") == "Android").alias("android"),
    )


def platform_counts(per_user: DataFrame) -> DataFrame:
    return per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("ios").alias("users_ios"),
        F.count_if("android").alias("users_android"),
    )


def dau_by_platform(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date across both logs: ``users``, ``users_ios`` and ``users_android``.

    A user seen on both platforms counts on each; one seen only with a NULL OS counts
    in ``users`` only. Rows are first reduced to one flag row per user-day, so no
    multi-distinct expansion is needed.
    """
    return platform_counts(user_day_platforms(feed, messages))


def first_seen(feed: DataFrame, messages: DataFrame, as_of, lookback: int = 100) -> DataFrame:
    """Per user, ``start_date``: the earliest active date within ``[D - lookback, D)``.

    Activity before the window is ignored, so a user dormant longer than the lookback
    is new again.
    """
    lo, hi = trailing_window(as_of, lookback)
    stacked = union_activity(
        within(feed, lo, hi), within(messages, lo, hi), ["user_id", "time"]
    )
    return stacked.groupBy("user_id").agg(F.to_date(F.min("time")).alias("start_date"))


def first_day_activity(
    feed: DataFrame, messages: DataFrame, as_of, days: int = 8, lookback: int = 100
) -> DataFrame:
    """User-days of the last ``days`` days that fall on the user's first active date, with source.

    A user seen with two sources that day has two rows; a NULL source is its own row.
    """
    recent = union_activity(trailing_days(feed, as_of, days), trailing_days(messages, as_of, days), ["user_id", "time", "source"])
    user_days = recent.select(event_date("time").alias("event_date"), "user_id", "source").distinct()
    starts = first_seen(feed, messages, as_of, lookback)
    return user_days.join(
        starts,
        (user_days["user_id"] == starts["user_id"]) & (user_days["event_date"] == starts["start_date"]),
        "left_semi",
    )


def new_users_by_source(
    feed: DataFrame, messages: DataFrame, as_of, days: int = 8, lookback: int = 100
) -> DataFrame:
    """Per date: ``new_users`` (user-source rows), and new users acquired organically or by ads.

    The rows of :func:`first_day_activity` are distinct per user and source, so counting
    the 'organic' rows of a date counts distinct organic users.
    """
    first_days = first_day_activity(feed, messages, as_of, days, lookback)
    return first_days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("source") == "organic").alias("new_users_organic"),
        F.count_if(F.col("source") == "ads").alias("new_users_ads"),
    )


def user_day_sources(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct ``(event_date, user_id, source)`` of both logs, senders for messages.

    Stored partitioned by ``event_date`` and loaded day by day, this table holds about one
    row per active user and day, so new-user counts over a long lookback read it instead
    of every event of the period.
    """
    stacked = union_activity(feed, messages, ["user_id", "time", "source"])
    return stacked.select(event_date("time").alias("event_date"), "user_id", "source").distinct()


def _days_between(user_days: DataFrame, as_of, days: int) -> DataFrame:
    lo, hi = trailing_window(as_of, days)
    return user_days.where(
        (F.col("event_date") >= F.lit(lo.date().isoformat()).cast("date"))
        & (F.col("event_date") < F.lit(hi.date().isoformat()).cast("date"))
    )


def first_seen_from_user_days(user_days: DataFrame, as_of, lookback: int = 100) -> DataFrame:
    """:func:`first_seen` computed from a user-day table instead of the raw logs."""
    return _days_between(user_days, as_of, lookback).groupBy("user_id").agg(F.min("event_date").alias("start_date"))


def new_users_from_user_days(user_days: DataFrame, as_of, days: int = 8, lookback: int = 100) -> DataFrame:
    """:func:`new_users_by_source` computed from a user-day table instead of the raw logs."""
    recent = _days_between(user_days, as_of, days).select("event_date", "user_id", "source")
    starts = first_seen_from_user_days(user_days, as_of, lookback)
    first_days = recent.join(
        starts, (recent["user_id"] == starts["user_id"]) & (recent["event_date"] == starts["start_date"]), "left_semi"
    )
    return first_days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("source") == "organic").alias("new_users_organic"),
        F.count_if(F.col("source") == "ads").alias("new_users_ads"),
    )


APP_METRIC_COLUMNS = [
    "event_date", "feed_dau", "likes", "views", "events", "posts", "lpu", "ctr",
    "msg_dau", "msgs", "mpu", "new_users", "new_users_organic", "new_users_ads",
    "users", "users_ios", "users_android", "events_all",
]


def app_daily_metrics(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """One wide row per date of the last ``days`` days present in all four daily tables.

    A date missing from any of them (for example one without new users) is absent.
    The four inputs hold one row per date, so the joins are tiny.
    """
    recent_feed = trailing_days(feed, as_of, days)
    recent_msgs = trailing_days(messages, as_of, days)
    f = feed_daily_kpis(recent_feed).withColumnRenamed("dau", "feed_dau")
    m = message_daily_kpis(recent_msgs).withColumnRenamed("dau", "msg_dau")
    n = new_users_by_source(feed, messages, as_of, days)
    u = dau_by_platform(recent_feed, recent_msgs)
    joined = f.join(m, "event_date").join(n, "event_date").join(u, "event_date")
    return joined.withColumn("events_all", F.col("events") + F.col("msgs")).select(*APP_METRIC_COLUMNS)


HISTORY_COLUMNS = [
    "event_date", "feed_dau", "likes", "views", "posts", "ctr", "lpu", "msg_dau", "msgs",
    "mpu", "users", "users_ios", "users_android", "new_users", "events_all",
]


def daily_kpi_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The daily app KPI table over the whole log, one row per date with any activity.

    A log without rows on a date gives 0 counts and NULL ratios. ``new_users`` counts
    users whose earliest date in either log, over the whole input, is that date.
    """
    per_user = user_day_platforms(feed, messages)
    users = platform_counts(per_user)
    f = feed_daily_kpis(feed).withColumnRenamed("dau", "feed_dau")
    m = message_daily_kpis(messages).withColumnRenamed("dau", "msg_dau")
    # First dates come from the same user-day table, so its shuffle is reused.
    starts = per_user.groupBy("user_id").agg(F.min("event_date").alias("event_date"))
    new = starts.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_users"))
    out = users.join(f, "event_date", "left").join(m, "event_date", "left").join(new, "event_date", "left")
    zero = ["feed_dau", "likes", "views", "posts", "msg_dau", "msgs", "new_users"]
    out = out.fillna(0, subset=zero)
    return out.withColumn("events_all", F.col("likes") + F.col("views") + F.col("msgs")).select(*HISTORY_COLUMNS)


def recent_dates(as_of, days: int) -> list[dt.date]:
    """The dates ``D - days`` to ``D - 1`` of the report window."""
    lo, _ = trailing_window(as_of, days)
    return [lo.date() + dt.timedelta(days=i) for i in range(days)]
