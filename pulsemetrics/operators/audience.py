"""Users over time: sessions, retention of new users, and the flow of the weekly audience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import event_date, is_like, is_view, ratio
from pulsemetrics.operators.activity import union_activity


def _sessions(spans: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Merges spans (first, last and counts) of the same keys that lie at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(order))
    counts = [F.sum(c).alias(c) for c in ("views", "likes", "messages", "events")]
    return numbered.groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), *counts).drop("session")


def user_sessions(feed: DataFrame, messages: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """One row per visit: a user's events in both logs, split at pauses longer than ``gap``.

    Events of the same moment are counted together first. Sessions are then formed within
    each day and merged across midnight, so an account that is always active is spread over
    its days.
    """
    sent = messages.select("user_id", "time", *(F.lit(n).alias(c) for c, n in (("views", 0), ("likes", 0), ("messages", 1))))
    seen = feed.select("user_id", "time", is_view().cast("int").alias("views"), is_like().cast("int").alias("likes"), F.lit(0).alias("messages"))
    counts = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("views", "likes", "messages")]
    moments = seen.union(sent).groupBy("user_id", "time").agg(*counts, F.count("*").alias("events"))
    spans = moments.withColumn("day", event_date("time")).withColumn("last", F.col("time")).withColumnRenamed("time", "first")
    merged = _sessions(_sessions(spans, ["user_id", "day"], gap), ["user_id"], gap)
    return merged.select("user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "views", "likes", "messages", "events")


def weekly_audience_flow(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per week from Monday: active users by where they come from, and users lost since the
    week before. Weeks without activity are included."""
    active = union_activity(feed, messages, ["user_id", "time"])
    weeks = active.select("user_id", F.trunc(event_date("time"), "week").alias("week")).distinct()
    order = Window.partitionBy("user_id").orderBy("week")
    steps = weeks.select("week", F.lag("week").over(order).alias("before"), F.lead("week").over(order).alias("after"))
    came = steps.groupBy(F.col("week").alias("week_start")).agg(
        F.count("*").alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.datediff("week", "before") == 7).alias("retained_users"),
        F.count_if(F.datediff("week", "before") > 7).alias("returned_users"),
    )
    stays = F.coalesce(F.datediff("after", "week") == 7, F.lit(False))
    lost = steps.where(~stays).groupBy(F.date_add("week", 7).alias("week_start")).agg(F.count("*").alias("lost_users"))
    span = weeks.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).where("lo is not null")
    calendar = span.select(F.explode(F.expr("sequence(lo, hi, INTERVAL 7 DAYS)")).alias("week_start"))
    return calendar.join(came, "week_start", "left").join(lost, "week_start", "left").fillna(0)


def retention_cohorts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per first active day, acquisition source and later day: the share of users active again.

    Source ``all`` holds every user; a user seen with both sources on the first day is in both.
    """
    log = union_activity(feed, messages, ["user_id", "time", "source"])
    days = log.groupBy("user_id", event_date("time").alias("day")).agg(
        *(F.max(F.coalesce(F.col("source") == s, F.lit(False))).alias(s) for s in ("organic", "ads"))
    )
    first = days.groupBy("user_id").agg(F.min(F.struct("day", "organic", "ads")).alias("first"))
    sources = F.array_compact(
        F.array(F.lit("all"), F.when(F.col("first.organic"), F.lit("organic")), F.when(F.col("first.ads"), F.lit("ads")))
    )
    members = first.select("user_id", F.col("first.day").alias("cohort_date"), F.explode(sources).alias("source"))
    active = (
        days.select("user_id", "day")
        .join(members, "user_id")
        .groupBy("cohort_date", "source", F.datediff("day", "cohort_date").alias("day_number"))
        .agg(F.count("*").alias("active_users"))
    )
    last = days.agg(F.max("day").alias("last")).first()["last"]
    cohorts = active.where("day_number = 0").select("cohort_date", "source", F.col("active_users").alias("cohort_users"))
    until = F.datediff(F.lit(last).cast("date"), F.col("cohort_date"))
    grid = cohorts.withColumn("day_number", F.explode(F.sequence(F.lit(0), until)))
    joined = grid.join(active, ["cohort_date", "source", "day_number"], "left").fillna(0, subset=["active_users"])
    return joined.select(
        "cohort_date", "source", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


#: Lengths in days of the periods that end with each date.
ACTIVE_PERIODS = {"dau": 1, "wau": 7, "mau": 30}


def active_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date and product the users active in the 1, 7 and 30 days that end with the date.

    ``product`` is 'feed', 'messenger', 'all' (either) or 'both' (each of them in the period).
    An active date counts a user from that date until its period ends or the user's next
    active date takes over. So each user-day adds one user and takes one away, running sums
    over the dates give all counts, and no user-day is repeated for every period it lies in.
    """
    per_day = union_activity(feed, messages, ["user_id", "time"]).groupBy(event_date("time").alias("event_date"), "user_id")
    seen = per_day.agg(F.bool_or(F.col("log") == "feed").alias("feed"), F.bool_or(F.col("log") == "message").alias("messenger"))
    products = F.array_compact(F.array(F.when(F.col("feed"), "feed"), F.when(F.col("messenger"), "messenger"), F.lit("all")))
    user_days = seen.where("event_date is not null").select("event_date", "user_id", F.explode(products).alias("product"))

    following = F.lead("event_date").over(Window.partitionBy("product", "user_id").orderBy("event_date"))
    spans = user_days.select("product", "event_date", following.alias("following"))

    def step(date: Column, **changes: int) -> Column:
        return F.struct(date.alias("event_date"), *(F.lit(changes.get(p, 0)).alias(p) for p in ACTIVE_PERIODS))

    starts = step(F.col("event_date"), **dict.fromkeys(ACTIVE_PERIODS, 1))
    ends = [step(F.least(F.date_add("event_date", n), "following"), **{p: -1}) for p, n in ACTIVE_PERIODS.items()]
    changes = spans.select("product", F.inline(F.array(starts, *ends))).groupBy("event_date").pivot("product", ["feed", "messenger", "all"])
    changes = changes.agg(*(F.sum(p).alias(p) for p in ACTIVE_PERIODS))

    dates = user_days.agg(F.explode(F.sequence(F.min("event_date"), F.max("event_date"))).alias("event_date"))
    # One row per date: a small table, whatever the number of users.
    until = Window.orderBy("event_date")
    daily = dates.join(changes, "event_date", "left")
    running = {c: F.coalesce(F.sum(c).over(until), F.lit(0)) for c in changes.columns if c != "event_date"}
    daily = daily.select("event_date", *(value.alias(name) for name, value in running.items()))

    def counts(product: str) -> Column:
        def of(period: str) -> Column:
            if product == "both":
                return F.col(f"feed_{period}") + F.col(f"messenger_{period}") - F.col(f"all_{period}")
            return F.col(f"{product}_{period}")

        return F.struct(F.lit(product).alias("product"), *(of(p).alias(p) for p in ACTIVE_PERIODS))

    rows = daily.select("event_date", F.inline(F.array(*map(counts, ("feed", "messenger", "all", "both")))))
    return rows.withColumn("stickiness", ratio("dau", "mau"))
