"""Ordering, latest-period selection, chart series and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_series(df: DataFrame, keys: list[str], limit: int | None = None) -> DataFrame:
    """``df`` sorted by ``keys`` ascending; with ``limit``, only the first rows of that order."""
    out = df.orderBy(*keys)
    return out.limit(limit) if limit is not None else out


def latest_period(series: DataFrame, time_col: str) -> DataFrame:
    """The rows whose ``time_col`` equals the greatest value present; none for an empty series.

    A left-semi join to the one-row maximum, broadcast because it is one row.
    """
    latest = series.agg(F.max(time_col).alias(time_col))
    return series.join(F.broadcast(latest), time_col, "left_semi")


def trend_series(daily: DataFrame, panels: dict[str, list[str]], time_col: str = "event_date") -> DataFrame:
    """Chart data ``(panel, metric, time, value)`` for the given panels of metric columns.

    Values are doubles; NULL values are kept so a chart shows the gap.
    """
    parts = []
    for panel, metrics in panels.items():
        wide = daily.select(time_col, *[F.col(m).cast("double").alias(m) for m in metrics])
        parts.append(wide.unpivot([time_col], metrics, "metric", "value").withColumn("panel", F.lit(panel)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("panel", "metric", time_col, "value")


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 10,
    by: list[str] | None = None,
    constant: str = "widen",
) -> DataFrame:
    """Equal-width bin counts of ``value`` over each series' own range, empty bins kept.

    Bin ``floor((v - min) / w) + 1`` with ``w = (max - min) / bins``; the maximum goes to
    the last bin. A constant series either widens to ``[min - 0.5, max + 0.5]``
    (``constant='widen'``) or puts every value in bin 1 (``constant='first'``). Series
    without a non-NULL value have no rows. The per-series range is a small aggregate
    joined back on the series key (a constant key when there is one series); the bins
    come from a generator.
    """
    series_keys = list(by or [])
    by = series_keys or ["_series"]
    base = df if series_keys else df.withColumn("_series", F.lit(0))
    vals = base.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    ranges = vals.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    flat = F.col("_hi") == F.col("_lo")
    if constant == "widen":
        lo = F.when(flat, F.col("_lo") - 0.5).otherwise(F.col("_lo"))
        hi = F.when(flat, F.col("_hi") + 0.5).otherwise(F.col("_hi"))
    elif constant == "first":
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        raise ValueError("constant must be 'widen' or 'first'")
    ranges = ranges.select(*by, lo.alias("_lo"), hi.alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )
    raw_bin = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1
    bin_of = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    # One series gives a one-row range table: broadcast it rather than shuffle on a constant.
    binned = vals.join(ranges if series_keys else F.broadcast(ranges), by)
    counts = binned.groupBy(*by, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    out = grid.join(counts, [*by, "bin"], "left").select(
        *series_keys,
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        (lower + F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out
