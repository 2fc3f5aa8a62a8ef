"""Experiment plans, per-user units, group assignment and the CTR transforms.

A plan names two groups and an inclusive date range. The plan table is a small
configuration table: it is expanded to (plan, group, date) rows and joined to the log
on equality, so the log is scanned once for all plans and filtered at the scan by the
union of the plans' date ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import PARTITION_DATE, event_date, in_time_range, is_like, is_view, midnight, ratio
from pulsemetrics.functions.hashing import assign_group

UNIT_COLUMNS = ["exp_name", "exp_group", "user_id", "likes", "views", "ctr"]

# Largest plan-day table broadcast to the log scan; beyond it user-days are joined by shuffle.
PLAN_DAYS_BROADCAST_LIMIT = 100_000


def plan_days(plans: DataFrame) -> DataFrame:
    """One row per (exp_name, exp_group, event_date) that a plan covers, for both its groups."""
    groups = plans.select("exp_name", "start_date", "end_date", F.explode(F.array("group_a", "group_b")).alias("exp_group"))
    return groups.select(
        "exp_name", "exp_group", F.explode(F.sequence("start_date", "end_date")).alias("event_date")
    ).distinct()


def _plan_ranges(plans: DataFrame) -> tuple[list[tuple[dt.date, dt.date]], int]:
    """The dates that any plan covers, merged into ranges, and the plan-day count.

    Collects distinct dates, which the calendar bounds however many plans there are.
    """
    spans = plans.where("start_date <= end_date")
    days = spans.select(F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct().collect()
    n_days = spans.agg(F.sum((F.datediff("end_date", "start_date") + 1) * 2).alias("n")).collect()[0]["n"]
    merged: list[tuple[dt.date, dt.date]] = []
    for day in sorted(r["day"] for r in days):
        if merged and day == merged[-1][1] + dt.timedelta(days=1):
            merged[-1] = (merged[-1][0], day)
        else:
            merged.append((day, day))
    return merged, int(n_days or 0)


def per_plan(table: DataFrame) -> DataFrame:
    """``table``, with a row per plan, for a join to units by plan name.

    Up to the broadcast limit it goes to every task, so the units of a large plan stay
    where they are and don't meet in one partition.
    """
    return F.broadcast(table) if table.count() <= PLAN_DAYS_BROADCAST_LIMIT else table


def _within_ranges(feed: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Feed rows inside any of the date ranges; the OR of time ranges reaches the scan."""
    cond = None
    for lo, hi in ranges:
        part = in_time_range("time", midnight(lo), midnight(hi + dt.timedelta(days=1)))
        cond = part if cond is None else cond | part
    out = feed.where(cond)
    if PARTITION_DATE in feed.columns:
        out = out.where(F.col(PARTITION_DATE).between(F.lit(ranges[0][0]), F.lit(ranges[-1][1])))
    return out


def experiment_units(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Per (exp_name, exp_group, user_id): ``likes``, ``views`` and ``ctr`` within each plan.

    Rows count when their date lies in the plan's range (ends included) and their group
    is one of the plan's two. A user may appear in several plans; a user with only other
    actions has 0 likes and 0 views and a NULL ``ctr``.
    """
    ranges, n_days = _plan_ranges(plans)
    if not ranges:
        return feed.sparkSession.createDataFrame(
            [], "exp_name string, exp_group int, user_id bigint, likes bigint, views bigint, ctr double"
        )
    scoped = _within_ranges(feed, ranges)
    rows = scoped.select("user_id", "action", "exp_group", event_date("time").alias("event_date"))
    days = plan_days(plans)
    if n_days <= PLAN_DAYS_BROADCAST_LIMIT:
        # The plan days fit in memory: each task joins its raw rows map-side, then one aggregate.
        joined = rows.join(F.broadcast(days), ["exp_group", "event_date"], "inner")
        agg = joined.groupBy("exp_name", "exp_group", "user_id").agg(
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_view()).alias("views"),
        )
    else:
        # Too many plan days to broadcast: reduce raw rows to user-days first, so the
        # shuffle join on (group, date) carries one row per user-day, not every event.
        user_days = rows.groupBy("exp_group", "event_date", "user_id").agg(
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_view()).alias("views"),
        )
        joined = user_days.join(days, ["exp_group", "event_date"], "inner")
        agg = joined.groupBy("exp_name", "exp_group", "user_id").agg(
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
    return agg.withColumn("ctr", ratio("likes", "views")).select(*UNIT_COLUMNS)


def group_sizes(units: DataFrame) -> DataFrame:
    """Per plan and group, the non-NULL count of each unit column."""
    return units.groupBy("exp_name", "exp_group").agg(
        F.count("user_id").alias("n_user_id"),
        F.count("likes").alias("n_likes"),
        F.count("views").alias("n_views"),
        F.count("ctr").alias("n_ctr"),
    )


def pooled_ratio(units: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Group CTR as summed likes over summed views, not a mean of user CTRs."""
    by = by or ["exp_name", "exp_group"]
    agg = units.groupBy(*by).agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
    return agg.withColumn("ctr", ratio("likes", "views"))


def assign_groups(users: DataFrame, plan_rows: list) -> DataFrame:
    """Hash-based group of every user under every plan: ``md5('<id>-<salt>') % n_groups``.

    ``plan_rows`` are the rows of the (small) plan table; each becomes one expression, and
    the per-user array of (plan, group) pairs is exploded, so the users are read once.
    """
    if not plan_rows:
        return users.select(F.lit(None).cast("string").alias("exp_name"), "user_id", F.lit(None).cast("int").alias("exp_group")).limit(0)
    pairs = F.array(
        *[
            F.struct(F.lit(p["exp_name"]).alias("exp_name"), assign_group("user_id", p["salt"], int(p["n_groups"])).alias("exp_group"))
            for p in plan_rows
        ]
    )
    return users.select("user_id", F.explode(pairs).alias("p")).select("p.exp_name", "user_id", "p.exp_group")


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, by: list[str] | None = None) -> DataFrame:
    """Adds ``group_ctr`` (pooled CTR of the unit's own group) and
    ``smoothed_ctr = (likes + alpha * group_ctr) / (views + alpha)``.

    With ``alpha = 0`` the smoothed CTR equals the raw CTR.
    """
    by = by or ["exp_name", "exp_group"]
    g = pooled_ratio(units, by).select(*by, F.col("ctr").alias("group_ctr"))
    out = units.join(g, by, "left")
    smoothed = ratio(F.col("likes") + F.lit(float(alpha)) * F.col("group_ctr"), F.col("views") + F.lit(float(alpha)))
    return out.withColumn("smoothed_ctr", smoothed)


def group_day_counts(feed: DataFrame) -> DataFrame:
    """Per date and experiment group: feed ``likes`` and ``views``; a small table to keep by day."""
    return feed.groupBy(event_date("time").alias("event_date"), "exp_group").agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")
    )


def control_ratios_from_counts(counts: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan, ``control_ctr`` from per-group counts (any grain: all history or by day)."""
    per_group = counts.groupBy("exp_group").agg(F.sum("likes").alias("_likes"), F.sum("views").alias("_views"))
    return plans.select("exp_name", F.col("group_a").alias("exp_group")).join(per_group, "exp_group", "left").select(
        "exp_name", ratio("_likes", "_views").alias("control_ctr")
    )


def control_ratios(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan, ``control_ctr``: likes over views of all feed rows of the control group, every date.

    Reading the whole log, this is the costly part of a linearized test; a table of
    :func:`group_day_counts` loaded day by day gives the same ratios through
    :func:`control_ratios_from_counts`.
    """
    per_group = feed.groupBy("exp_group").agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
    return control_ratios_from_counts(per_group, plans)


def attach_control_ratio(units: DataFrame, controls: DataFrame) -> DataFrame:
    """Puts the plan's control CTR on every unit row of the plan."""
    return units.join(per_plan(controls), "exp_name", "left")


def linearize(units_with_control: DataFrame) -> DataFrame:
    """``linearized_likes = likes - control_ctr * views`` per unit."""
    return units_with_control.withColumn(
        "linearized_likes", F.col("likes").cast("double") - F.col("control_ctr") * F.col("views").cast("double")
    )
