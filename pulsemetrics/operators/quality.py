"""Data-quality checks of the logs and of the stored slice table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import event_date, to_micros
from pulsemetrics.operators.slices import COUNTERS

SLICE_KEY = ["event_date", "dimensions", "dimensions_value"]


def slice_reconciliation(archive: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored slice rows beside the same slices recomputed from the logs.

    A full outer join on (date, dimension, value): archive rows are kept with their
    repeats (a day loaded twice shows twice), and slices missing from either side have
    NULL on that side. ``matches`` is true when all six counters agree.
    """
    a = archive.select(*SLICE_KEY, *[F.col(c).alias(f"{c}_stored") for c in COUNTERS])
    r = recomputed.select(*SLICE_KEY, *[F.col(c).alias(f"{c}_logs") for c in COUNTERS])
    joined = a.join(r, SLICE_KEY, "full")
    same = F.lit(True)
    for c in COUNTERS:
        same = same & F.col(f"{c}_stored").eqNullSafe(F.col(f"{c}_logs"))
    cols = [x for c in COUNTERS for x in (f"{c}_stored", f"{c}_logs")]
    return joined.select(*SLICE_KEY, *cols, same.alias("matches"))


def landing_profile(log: DataFrame, name: str) -> DataFrame:
    """Per date of ``time``: rows, exact repeats, rows landing 15 minutes, an hour and 49 hours
    late, and the largest delay in whole seconds.

    Lateness is ``received_at - time``. Rows more than 15 minutes late miss the first
    judgement of their quarter hour; the 49-hour count is what a streaming job with that
    lateness limit may drop.
    """
    delay = (to_micros("received_at") - to_micros("time")) / F.lit(1_000_000)
    per_row = log.select(event_date("time").alias("event_date"), delay.alias("_delay"))
    daily = per_row.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > 15 * 60).alias("late_15m"),
        F.count_if(F.col("_delay") > 3600).alias("late_1h"),
        F.count_if(F.col("_delay") > 49 * 3600).alias("late_49h"),
        F.floor(F.max("_delay")).cast("long").alias("max_delay_seconds"),
    )
    copies = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = copies.groupBy(event_date("time").alias("event_date")).agg(F.sum(F.col("_n") - 1).cast("long").alias("repeats"))
    out = daily.join(repeats, "event_date", "left")
    return out.select(
        F.lit(name).alias("log"),
        "event_date",
        "rows",
        F.coalesce("repeats", F.lit(0)).alias("repeats"),
        "late_15m",
        "late_1h",
        "late_49h",
        "max_delay_seconds",
    )
