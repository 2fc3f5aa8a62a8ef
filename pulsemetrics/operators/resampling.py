"""Repeatable resampling: fixed-size samples without replacement and the Poisson bootstrap.

Every draw is a hash of its coordinates (seed, stratum, replicate, position), so a
result does not depend on partitioning or retries and a lost task recomputes the same
values. Work is spread over replicates with ``spark.range``; no group of units is ever
gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.functions.hashing import poisson1_weight
from pulsemetrics.session import materialize

# Hash-prefix buckets used to number the units of a stratum 0..N-1 without a global sort.
INDEX_BUCKETS = 1024


class SampleTooLarge(ValueError):
    """A sample was asked to be larger than the stratum it is drawn from."""


def dense_index(units: DataFrame, strata: list[str], unit_col: str = "user_id", buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Adds ``idx``: the units of each stratum numbered ``0 .. N-1`` in a fixed order.

    Units are spread over hash buckets; a small window over per-bucket counts gives each
    bucket its offset, and units are numbered inside their bucket. No task ever holds a
    whole stratum.
    """
    b = F.pmod(F.xxhash64(F.col(unit_col)), F.lit(buckets)).cast("int")
    keyed = units.withColumn("_bucket", b)
    counts = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy(*strata, "_bucket").orderBy(unit_col)
    numbered = keyed.join(offsets.select(*strata, "_bucket", "_offset"), [*strata, "_bucket"])
    return numbered.withColumn("idx", F.col("_offset") + F.row_number().over(within) - 1).drop("_bucket", "_offset")


def expected_draws(n: int, size: int) -> tuple[float, float]:
    """Mean and standard deviation of the draws with replacement needed for ``size`` distinct of ``n``."""
    mean = sum(n / (n - i) for i in range(size))
    var = sum(n * i / (n - i) ** 2 for i in range(size))
    return mean, math.sqrt(var)


def draw_budget(n: int, size: int) -> int:
    mean, sd = expected_draws(n, size)
    return int(math.ceil(mean + 8 * sd)) + 16


def sample_indices(
    strata_sizes: DataFrame,
    strata: list[str],
    size: int,
    replicates: int,
    seed: int,
    slices: int | None = None,
) -> DataFrame:
    """Per stratum and replicate, exactly ``size`` distinct indices from ``0 .. N-1``, uniformly.

    ``strata_sizes`` holds one row per stratum with its unit count ``n``. Each
    (stratum, replicate) row draws hashed indices with replacement, keeps first
    occurrences (``array_distinct`` preserves order) and takes the first ``size``: a
    uniform sample without replacement. A row that falls short draws again with a 4x
    and then 16x budget; still short raises an error, so a sample is never silently
    smaller. Of a sample of more than half its stratum, the units left out are drawn instead,
    so the draws stay below ``N`` even where the sample is nearly everything. Raises
    :class:`SampleTooLarge` when a stratum has fewer than ``size`` units.
    """
    spark = strata_sizes.sparkSession
    rows = strata_sizes.select(*strata, "n").collect()
    small = [r.asDict() for r in rows if r["n"] < size]
    if small:
        raise SampleTooLarge(f"sample of {size} is larger than its group: {small}")
    budgets = [(r.asDict(), draw_budget(int(r["n"]), min(size, int(r["n"]) - size))) for r in rows]
    stratum_rows = [
        tuple([i] + [r[k] for k in strata] + [int(r["n"]), m]) for i, (r, m) in enumerate(budgets)
    ]
    key_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in strata_sizes.select(*strata).schema.fields)
    stratum_table = spark.createDataFrame(stratum_rows, f"_s int, {key_fields}, n bigint, _m int")
    n_strata = len(stratum_rows)
    total = n_strata * replicates
    parts = slices or max(1, min(total // 256 + 1, spark.sparkContext.defaultParallelism * 4))
    grid = spark.range(0, total, 1, parts).select(
        F.expr(f"CAST(id DIV {int(replicates)} AS INT)").alias("_s"),
        (F.col("id") % F.lit(replicates)).alias("replicate"),
    )
    grid = grid.join(F.broadcast(stratum_table), "_s")
    key_cols = [F.col(k) for k in strata]

    def draws(budget):
        return F.array_distinct(
            F.transform(
                F.sequence(F.lit(0), budget - 1),
                lambda j: F.pmod(F.xxhash64(F.lit(seed), *key_cols, F.col("replicate"), j), F.col("n")),
            )
        )

    drawn = F.least(F.lit(size), F.col("n") - size).cast("int")
    first = draws(F.col("_m"))
    second = draws(F.col("_m") * 4)
    third = draws(F.col("_m") * 16)
    chosen = (
        F.when(F.size(first) >= drawn, first)
        .when(F.size(second) >= drawn, second)
        .when(F.size(third) >= drawn, third)
        .otherwise(F.raise_error(F.lit("resampling drew too few distinct units")))
    )
    part = F.slice(chosen, F.lit(1), drawn)
    rest = F.array_except(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), part)
    return grid.select(*strata, "replicate", F.explode(F.when(drawn == size, part).otherwise(rest)).alias("idx"))


def sample_groups(
    units: DataFrame,
    strata: list[str],
    size: int,
    replicates: int,
    seed: int,
    unit_col: str = "user_id",
) -> DataFrame:
    """Per stratum and replicate, exactly ``size`` distinct units, uniform without replacement.

    Returns ``(*strata, replicate, <unit columns>)``. The same seed gives the same rows on
    any partitioning. The cost follows ``replicates * size``, not ``replicates * units``.
    """
    # Numbered once: the group sizes and the draws below both read this table.
    indexed = materialize(dense_index(units, strata, unit_col))
    sizes = indexed.groupBy(*strata).agg(F.count(F.lit(1)).alias("n"))
    picks = sample_indices(sizes, strata, size, replicates, seed)
    return picks.join(indexed, [*strata, "idx"]).drop("idx")


def poisson_bootstrap(
    units: DataFrame,
    strata: list[str],
    replicates: int,
    seed: int,
    num: str = "likes",
    den: str = "views",
    unit_col: str = "user_id",
) -> DataFrame:
    """Per stratum and replicate, ``sum(w * num) / sum(w * den)`` with Poisson(1) weights.

    One weight per unit and replicate, shared by both sums and keyed by
    (seed, replicate, stratum, unit). Units are spread over tasks before the replicate
    expansion, and the sums are aggregated partially per task, so the shuffle carries
    strata x replicates rows per task, not units x replicates.
    """
    spark = units.sparkSession
    spread = units.select(*strata, unit_col, num, den).repartition(spark.sparkContext.defaultParallelism * 2, unit_col)
    expanded = spread.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    w = poisson1_weight(F.lit(seed), F.col("replicate"), *[F.col(k) for k in strata], F.col(unit_col))
    weighted = expanded.select(
        *strata,
        F.col("replicate").cast("long").alias("replicate"),
        (w * F.col(num)).alias("_num"),
        (w * F.col(den)).alias("_den"),
    )
    agg = weighted.groupBy(*strata, "replicate").agg(F.sum("_num").alias("_num"), F.sum("_den").alias("_den"))
    return agg.select(*strata, "replicate", F.try_divide(F.col("_num").cast("double"), F.col("_den").cast("double")).alias("ctr"))
