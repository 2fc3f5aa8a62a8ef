"""How small a difference in CTR an A/B test of a given length can detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import date_lit, event_date, is_like, is_view, midnight, parse_day, ratio, within

#: Normal quantiles of a two-sided 5% level and of 80% power, added up.
DETECTION_WIDTH = 2.801585


def experiment_sizing(feed: DataFrame, as_of, n_groups: int = 5) -> DataFrame:
    """One row per test length in days, judged by the feed of as many days before ``as_of``.

    ``users`` viewed a post in that period and would be dealt into ``n_groups`` groups.
    ``detectable`` is the least difference of the groups' mean CTR that a test would find, and
    ``detectable_pct`` the same in percent of the mean.

    A user's CTR only changes with lengths that reach another of the user's active days. So
    each user-day adds its change of the sums once, and running sums over the lengths give
    every period, instead of a scan for each.
    """
    day = parse_day(as_of)
    past = within(feed, None, midnight(day))
    length = F.datediff(date_lit(day), event_date("time")).alias("days")
    user_days = past.groupBy("user_id", length).agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))

    longer = Window.partitionBy("user_id").orderBy("days")
    ctr = ratio(F.sum("likes").over(longer), F.sum("views").over(longer))
    rates = user_days.select("user_id", "days", ctr.alias("ctr")).where("ctr is not null")
    rates = rates.select("days", "ctr", F.lag("ctr").over(longer).alias("shorter"))
    old = F.coalesce("shorter", F.lit(0.0))
    changes = rates.groupBy("days").agg(
        F.count_if(F.col("shorter").isNull()).alias("users"),
        F.sum(F.col("ctr") - old).alias("total"),
        F.sum(F.col("ctr") * F.col("ctr") - old * old).alias("squares"),
    )

    reach = past.agg(F.datediff(date_lit(day), event_date(F.min("time"))).alias("reach")).where("reach is not null")
    lengths = reach.select(F.explode(F.sequence(F.lit(1), "reach")).alias("days"))
    # One row per length: a small table, whatever the number of users.
    until = Window.orderBy("days")
    sums = lengths.join(changes, "days", "left").select(
        "days", *(F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in ("users", "total", "squares"))
    )
    mean = ratio("total", "users")
    spread = F.greatest(F.col("squares") - F.col("total") * mean, F.lit(0.0))
    variance = F.when(F.col("users") > 1, spread / (F.col("users") - 1))
    sized = sums.select("days", "users", F.floor(F.col("users") / n_groups).alias("group_users"), mean.alias("mean_ctr"), variance.alias("variance"))
    detectable = DETECTION_WIDTH * F.sqrt(ratio(2 * F.col("variance"), "group_users"))
    return sized.withColumn("detectable", detectable).select(
        "days", "users", "group_users", "mean_ctr", "detectable", ratio(100 * F.col("detectable"), "mean_ctr").alias("detectable_pct")
    )
