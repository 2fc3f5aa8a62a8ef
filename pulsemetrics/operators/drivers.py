"""Which users an alert comes from: the alerting metric split by OS, gender and age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import bucket_start, days_before, gender_label, is_like, is_view, ratio
from pulsemetrics.operators.seasonal import unpivot_metrics

DIMENSIONS = {"os": F.col, "gender": gender_label, "age": F.col}
SLICE = ["ts", "dimensions", "dimensions_value"]


def _sliced(log: DataFrame, buckets: DataFrame, users: str, **counts: Column) -> DataFrame:
    """Per bucket of ``buckets``, dimension and value: distinct ``users`` and sums of ``counts``.

    Rows are reduced to one per bucket, user and attributes before they are repeated for each
    dimension, so an account with very many events stays cheap.
    """
    attributes = [value(name).cast("string").alias(name) for name, value in DIMENSIONS.items()]
    rows = log.select(bucket_start("time").alias("ts"), "user_id", *attributes, *(c.cast("int").alias(n) for n, c in counts.items()))
    per_user = rows.join(buckets, "ts", "left_semi").groupBy("ts", "user_id", *DIMENSIONS).agg(*(F.sum(n).alias(n) for n in counts))
    slices = [F.struct(F.lit(d).alias("dimensions"), F.col(d).alias("dimensions_value")) for d in DIMENSIONS]
    return (
        per_user.select("ts", "user_id", *counts, F.inline(F.array(*slices)))
        .groupBy(*SLICE)
        .agg(F.countDistinct("user_id").alias(users), *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts))
    )


def alert_drivers(alerts: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per alert, dimension and value: the metric now, a day and a week earlier, and the value's
    share in the metric's change.

    ``alerts`` has ts, metric and the undivided current_value, day_ago and week_ago. Only the
    three quarter hours of each alert are read into the slices. A count is 0 where a value has
    no rows; a CTR without views is null, and CTRs have no shares, since they don't add up.
    Shares of distinct users can sum to more than 1 if a user shows several values.
    """
    moments = {"current_value": 0, "day_ago": 1, "week_ago": 7}
    needed = alerts.select(F.explode(F.array(*(days_before("ts", n) for n in moments.values()))).alias("ts")).distinct()
    in_feed = _sliced(feed, needed, "users_feed", likes=is_like(), views=is_view()).withColumn("ctr", ratio("likes", "views"))
    in_messages = _sliced(messages, needed, "users_messages", messages=F.lit(1))
    values = unpivot_metrics(in_feed, SLICE, ["users_feed", "likes", "views", "ctr"], drop_null=False).unionByName(
        unpivot_metrics(in_messages, SLICE, ["users_messages", "messages"], drop_null=False)
    )
    # Each value counts for the alert of its own bucket and for those a day and a week later.
    uses = [F.struct((F.col("ts") + F.make_dt_interval(F.lit(n))).alias("ts"), F.lit(m).alias("moment")) for m, n in moments.items()]
    used = values.select("metric", "dimensions", "dimensions_value", "value", F.inline(F.array(*uses)))
    changes = alerts.select(
        "ts", "metric", *((F.col("current_value") - F.col(m)).alias(f"change_{m}") for m in ("day_ago", "week_ago"))
    )
    found = used.join(changes, ["ts", "metric"]).groupBy("ts", "metric", "dimensions", "dimensions_value")
    rows = found.agg(
        *(F.max(F.when(F.col("moment") == m, F.col("value"))).alias(m) for m in moments),
        *(F.first(f"change_{m}").alias(f"change_{m}") for m in ("day_ago", "week_ago")),
    )
    adds_up = F.col("metric") != "ctr"
    rows = rows.withColumns({m: F.when(adds_up, F.coalesce(m, F.lit(0.0))).otherwise(F.col(m)) for m in moments})

    def share(m: str) -> Column:
        return F.when(adds_up, ratio(F.col("current_value") - F.col(m), f"change_{m}"))

    return rows.select(
        "ts", "metric", "dimensions", "dimensions_value", *moments, share("day_ago").alias("share_day"), share("week_ago").alias("share_week")
    )
