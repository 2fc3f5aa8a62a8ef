"""How far a day's reported figures move once late rows have landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import event_date, is_like, is_view, ratio
from pulsemetrics.operators.seasonal import relative_change

RESTATED_METRICS = ["users", "users_ios", "users_android", "likes", "views", "mpu", "events_all"]


def landed_in_time(report_hour: int = 11) -> Column:
    """Whether a row had landed when the report of its day ran, at ``report_hour`` the next morning."""
    report_time = F.to_date("time").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(report_hour))
    return F.coalesce(F.col("received_at") < report_time, F.lit(False))


def report_restatement(feed: DataFrame, messages: DataFrame, report_hour: int = 11) -> DataFrame:
    """Per date and metric the value as ``reported`` the next morning, the ``final`` one, and the change.

    Both versions come from one scan of each log. A user's rows of a day are first reduced to
    one row with both versions of every count, so that exact distinct users need no second
    pass and a hot account stays one row per task. Dates without any row are absent; a date
    whose rows all landed late has reported counts of 0.
    """
    nothing = F.lit(False)
    columns = ["user_id", event_date("time").alias("event_date"), landed_in_time(report_hour).alias("in_time"), "os"]
    rows = feed.select(*columns, is_like().alias("likes"), is_view().alias("views"), nothing.alias("messages")).unionByName(
        messages.select(*columns, nothing.alias("likes"), nothing.alias("views"), F.lit(True).alias("messages"))
    )
    versions = {"reported": F.col("in_time"), "final": F.lit(True)}
    counted = {
        "rows": F.lit(True),
        "ios": F.col("os") == "iOS",
        "android": F.col("os") == "Android",
        "likes": F.col("likes"),
        "views": F.col("views"),
        "messages": F.col("messages"),
    }
    per_user = rows.groupBy("event_date", "user_id").agg(
        *(F.count_if(row & known).alias(f"{name}_{version}") for version, known in versions.items() for name, row in counted.items())
    )

    def daily(version: str) -> list[Column]:
        def users(name: str) -> Column:
            return F.count_if(F.col(f"{name}_{version}") > 0)

        def total(name: str) -> Column:
            return F.sum(f"{name}_{version}")

        values = [
            users("rows"), users("ios"), users("android"), total("likes"), total("views"),
            ratio(total("messages"), users("messages")), total("likes") + total("views") + total("messages"),
        ]
        return [v.cast("double") for v in values]

    figures = per_user.groupBy("event_date").agg(*(F.array(*daily(v)).alias(v) for v in versions))
    metrics = F.array(*map(F.lit, RESTATED_METRICS)).alias("metric")
    long = figures.select("event_date", F.inline(F.arrays_zip(metrics, "reported", "final")).alias("metric", "reported", "final"))
    return long.withColumn("change", relative_change("final", "reported"))
