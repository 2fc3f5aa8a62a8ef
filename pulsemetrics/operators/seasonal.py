"""Comparisons with the same period a day and a week earlier, and the anomaly rule.

Baselines are found by equi-joins on the exact earlier key (``ts - 1 day``,
``date - 7``), never by ``lag``: a missing period gives NULL, not the nearest older row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import col


def unpivot_metrics(df: DataFrame, ids: list[str], metrics: list[str], drop_null: bool = True) -> DataFrame:
    """Long ``(*ids, metric, value)`` rows, values as doubles."""
    wide = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(ids, metrics, "metric", "value")
    return long.where(F.col("value").isNotNull()) if drop_null else long


def attach_offsets(
    series: DataFrame,
    time_col: str,
    offsets: dict[str, int],
    key_cols: tuple[str, ...] = ("metric",),
    value_col: str = "value",
    by_date: bool = False,
) -> DataFrame:
    """Adds one column per offset: the value at exactly ``time - days`` for the same key."""
    out = series
    for name, days in offsets.items():
        shifted_time = F.date_add(F.col(time_col), days) if by_date else F.col(time_col) + F.make_dt_interval(F.lit(days))
        base = series.select(*key_cols, shifted_time.alias(time_col), F.col(value_col).alias(name))
        out = out.join(base, [*key_cols, time_col], "left")
    return out


def seasonal_baselines(series: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(ts, metric, value)`` with ``day_ago`` and ``week_ago``: the value 1 and 7 days earlier."""
    return attach_offsets(series, time_col, {"day_ago": 1, "week_ago": 7}).select(
        time_col, "metric", "value", "day_ago", "week_ago"
    )


def deviation(current: str | Column, base: str | Column) -> Column:
    """``current/base - 1`` when current <= base, else ``base/current - 1``; never positive.

    NULL when either side is NULL or both are 0. At a threshold of 0.25 a fall of 25%
    or a rise of a third reaches it.
    """
    c, b = col(current), col(base)
    return (
        F.when(c.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when((c == 0) & (b == 0), F.lit(None).cast("double"))
        .when(c <= b, F.try_divide(c, b) - 1)
        .otherwise(F.try_divide(b, c) - 1)
    )


def score_anomalies(scored: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Adds ``diff_day``, ``diff_week``, ``is_alert`` and ``direction`` to rows with baselines.

    No alert when the value lies between the two baselines, ends included; otherwise an
    alert when both deviations reach the threshold in absolute value. A missing
    baseline or an undefined deviation means no alert.
    """
    cur, day, week = F.col("value"), F.col("day_ago"), F.col("week_ago")
    dd, dw = deviation(cur, day), deviation(cur, week)
    between = (F.least(day, week) <= cur) & (cur <= F.greatest(day, week))
    alert = ~between & (F.abs(dd) >= F.lit(threshold)) & (F.abs(dw) >= F.lit(threshold))
    direction = F.when((cur > day) & (cur > week), F.lit("up")).when((cur < day) & (cur < week), F.lit("down"))
    return scored.select(
        "*",
        dd.alias("diff_day"),
        dw.alias("diff_week"),
        F.coalesce(alert, F.lit(False)).alias("is_alert"),
        direction.alias("direction"),
    )


def detect_anomalies(buckets: DataFrame, metrics: list[str], threshold: float = 0.25) -> DataFrame:
    """Every bucket and metric scored against the same bucket one day and one week earlier."""
    series = unpivot_metrics(buckets, ["ts"], metrics)
    scored = score_anomalies(seasonal_baselines(series), threshold)
    return scored.select(
        "ts",
        "metric",
        F.col("value").alias("current_value"),
        "day_ago",
        "week_ago",
        "diff_day",
        "diff_week",
        "is_alert",
        "direction",
    )


def relative_change(value: str | Column, base: str | Column) -> Column:
    """``(value - base) / base``; NULL when either is NULL or the base is 0."""
    return F.try_divide(col(value) - col(base), col(base))


def period_change(daily_long: DataFrame) -> DataFrame:
    """``(event_date, metric, value)`` with the value a day and a week earlier and both changes."""
    withbase = attach_offsets(daily_long, "event_date", {"day_ago": 1, "week_ago": 7}, by_date=True)
    return withbase.select(
        "event_date",
        "metric",
        "value",
        "day_ago",
        "week_ago",
        relative_change("value", "day_ago").alias("change_day"),
        relative_change("value", "week_ago").alias("change_week"),
    )

