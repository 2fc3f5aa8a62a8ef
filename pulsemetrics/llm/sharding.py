"""Shards of nearly equal size, cut from the rows' order of keys by sampled splitters.

A sample of keys, drawn by size, gives boundaries that cut all rows into ranges of about the
same number of bytes; a key too large for one range is subdivided. The sizes of the ranges
then tell each of them where its rows stand among all bytes, and so which shard they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.llm.batches import stored

#: Sampled keys per range: ranges then differ in size by about a tenth.
SAMPLES_PER_RANGE = 100
#: Rows in a range, which one task sorts. More rows give more ranges, up to a number whose
#: sample one task can order; beyond it, ranges grow instead.
RANGE_ROWS, MAX_EXTRA_RANGES = 1_000_000, 4096
#: A key of more than this part of a shard is subdivided.
LARGE_KEY = 0.05


def _splitters(rows: DataFrame, total: int, n_ranges: int) -> tuple[list[int], list[int]]:
    """Boundaries (key, tie) between ranges: quantiles of a sample drawn by size.

    A row is drawn with a chance in proportion to its size. The sample has a bounded
    expected number of rows, and only the boundaries come to the driver.
    """
    n = n_ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("key", "tie", "row"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(chance < F.col("size") * (n / total)).select("key", "tie")
    order = Window.orderBy("key", "tie")
    cuts = (
        drawn.withColumn("at", F.row_number().over(order))
        .where(F.col("at") % SAMPLES_PER_RANGE == 0)
        .select("key", "tie")
        .distinct()
        .orderBy("key", "tie")
        .collect()
    )
    return [r["key"] for r in cuts], [r["tie"] for r in cuts]


def _range_of(cuts: tuple[list[int], list[int]]) -> Column:
    """The number of boundaries at or before a row's (key, tie), by binary search."""
    keys, ties = (F.lit(values).cast("array<bigint>") for values in cuts)
    n = len(cuts[0])

    def step(found: Column, width: int) -> Column:
        at = found + width
        key, tie = F.get(keys, at - 1), F.get(ties, at - 1)
        passed = (key < F.col("key")) | ((key == F.col("key")) & (tie <= F.col("tie")))
        return F.when((at <= n) & passed, at).otherwise(found)

    widths = [1 << k for k in reversed(range(n.bit_length()))]
    if not widths:
        return F.lit(0)
    return F.aggregate(F.lit(widths), F.lit(0), step)


def shard_by_size(rows: DataFrame, n_shards: int, key: Column, size: str = "size") -> DataFrame:
    """``rows`` with shard, from 0 to n_shards - 1, and slot, counted from 0 in each shard.

    ``key`` is a bigint that orders the rows, and ``size`` a column of positive numbers. Shards
    follow each other in the order of the keys. Each begins where an equal part of all bytes
    ends, to within half a row or half of a key's rows. Rows with equal keys share a shard
    unless their key holds over a twentieth of a shard: such a key is subdivided.

    A null key counts as the smallest, and a null size as 0. Repeated rows are placed one by
    one. An empty table stays empty. Other columns pass through; a shard or slot column is
    replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = stored(
        rows.select(
            F.struct(*(F.col(f"`{c}`") for c in kept)).alias("columns"),
            F.coalesce(key.cast("long"), F.lit(-(1 << 63))).alias("key"),
            F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard_rows",
    )
    total, n_rows = placed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    total = max(1, total)

    # Fewer than n_shards / LARGE_KEY keys can be as large as this.
    limit = total / n_shards * LARGE_KEY
    large = placed.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > limit).select("key", F.lit(True).alias("large"))
    tie = F.when(F.col("large"), F.xxhash64("row")).otherwise(0)
    placed = placed.join(F.broadcast(large), "key", "left").withColumn("tie", tie).drop("large")

    cuts = _splitters(placed, total, n_shards + min(n_rows // RANGE_ROWS, MAX_EXTRA_RANGES))
    ranged = placed.withColumn("range", _range_of(cuts))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))

    # Rows with equal (key, tie) are peers: the running sum includes all of them at once.
    unit = F.sum("size").over(Window.partitionBy("range", "key", "tie"))
    end = F.sum("size").over(Window.partitionBy("range").orderBy("key", "tie"))
    middle = F.col("start") + end - unit / 2
    shard = F.least(F.floor(middle * n_shards / total), F.lit(n_shards - 1)).cast("int")
    dealt = stored(ranged.join(F.broadcast(starts), "range").withColumn("shard", shard), "shards")

    parts = dealt.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("skipped"))
    in_part = Window.partitionBy("shard", "range").orderBy("key", "tie", "row")
    slot = F.col("skipped") + F.row_number().over(in_part) - 1
    return dealt.join(F.broadcast(parts), ["shard", "range"]).select("columns.*", "shard", slot.cast("long").alias("slot"))
