"""Experiment analysis: A/B tests on raw, smoothed and linearized CTR, the Poisson
bootstrap, and the A/A calibration of the splitting system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.operators.experiments import (
    attach_control_ratio,
    control_ratios,
    experiment_units,
    linearize,
    per_plan,
    smoothed_ctr,
)
from pulsemetrics.operators.resampling import poisson_bootstrap, sample_groups
from pulsemetrics.operators.seasonal import unpivot_metrics
from pulsemetrics.session import materialize
from pulsemetrics.operators.series import histogram
from pulsemetrics.operators.ttests import TEST_COLUMNS, student_ttest, welch_ttest

AB_METRICS = ["ctr", "smoothed_ctr", "linearized_likes"]


def plans_of_kind(plans: DataFrame, kind: str) -> DataFrame:
    return plans.where(F.col("kind") == kind)


def plan_named(plans: DataFrame, name: str) -> DataFrame:
    return plans.where(F.col("exp_name") == name)


def units_with_plan(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Experiment units with their plan's ``group_a`` (control) and ``group_b``."""
    return experiment_units(feed, plans).join(per_plan(plans.select("exp_name", "group_a", "group_b")), "exp_name")


def per_plan_welch(units: DataFrame, plans: DataFrame, value: str) -> DataFrame:
    """One Welch test of ``value`` per plan, ``group_a`` against ``group_b``; plans without units get n = 0."""
    tests = welch_ttest(units, value, "group_a", "group_b", by=["exp_name"])
    out = plans.select("exp_name").join(tests, "exp_name", "left")
    return out.fillna(0, subset=["n_a", "n_b"]).select("exp_name", *TEST_COLUMNS)


def linearized_units(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Units with the plan's all-history control CTR and their linearized likes."""
    return linearize(attach_control_ratio(units_with_plan(feed, plans), control_ratios(feed, plans)))


def ab_raw_ctr_ttest(feed: DataFrame, plans: DataFrame) -> DataFrame:
    ab = plans_of_kind(plans, "ab")
    return per_plan_welch(units_with_plan(feed, ab), ab, "ctr")


def ab_smoothed_ctr_ttest(feed: DataFrame, plans: DataFrame, alpha: float = 5.0) -> DataFrame:
    ab = plans_of_kind(plans, "ab")
    return per_plan_welch(smoothed_ctr(units_with_plan(feed, ab), alpha), ab, "smoothed_ctr")


def linearized_ab_test(feed: DataFrame, plans: DataFrame) -> DataFrame:
    ab = plans_of_kind(plans, "ab")
    return per_plan_welch(linearized_units(feed, ab), ab, "linearized_likes")


def compare_sensitivity(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Per A/B plan: whether linearized likes give a p-value at most that of raw CTR (ties count)."""
    lin = linearized_ab_test(feed, plans).select("exp_name", F.col("p_value").alias("p_linearized"))
    raw = ab_raw_ctr_ttest(feed, plans).select("exp_name", F.col("p_value").alias("p_ctr"))
    joined = lin.join(raw, "exp_name", "full")
    return joined.select("exp_name", "p_linearized", "p_ctr", (F.col("p_linearized") <= F.col("p_ctr")).alias("lowered"))


def ab_report(feed: DataFrame, plans: DataFrame, name: str, alpha: float = 5.0) -> DataFrame:
    """One Welch row per metric (raw CTR, smoothed CTR, linearized likes) for plan ``name``."""
    plan = plan_named(plans, name)
    units = smoothed_ctr(linearized_units(feed, plan), alpha)
    long = unpivot_metrics(units, ["exp_name", "exp_group", "user_id", "group_a", "group_b"], AB_METRICS)
    tests = welch_ttest(long, "value", "group_a", "group_b", by=["metric"])
    names = feed.sparkSession.createDataFrame([(i, m) for i, m in enumerate(AB_METRICS)], "position int, metric string")
    out = F.broadcast(names).join(tests, "metric", "left").fillna(0, subset=["n_a", "n_b"])
    return out.orderBy("position").select("metric", *TEST_COLUMNS)


def plan_bootstrap(feed: DataFrame, plans: DataFrame, name: str, replicates: int = 2000, seed: int = 7) -> DataFrame:
    """``(exp_group, replicate, ctr)``: Poisson-bootstrapped pooled CTR of each group of plan ``name``."""
    units = experiment_units(feed, plan_named(plans, name))
    return poisson_bootstrap(units, ["exp_group"], replicates, seed).select("exp_group", "replicate", "ctr")


def bootstrap_ab_test(feed: DataFrame, plans: DataFrame, replicates: int = 2000, seed: int = 7) -> DataFrame:
    """Per A/B plan and replicate: bootstrapped pooled CTR of control and treatment, and their difference."""
    ab = plans_of_kind(plans, "ab")
    units = units_with_plan(feed, ab)
    boot = poisson_bootstrap(units, ["exp_name", "exp_group"], replicates, seed)
    boot = boot.join(per_plan(ab.select("exp_name", "group_a", "group_b")), "exp_name")
    paired = boot.groupBy("exp_name", "replicate").agg(
        F.max(F.when(F.col("exp_group") == F.col("group_a"), F.col("ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("exp_group") == F.col("group_b"), F.col("ctr"))).alias("ctr_b"),
    )
    return paired.select("exp_name", "replicate", "ctr_a", "ctr_b", (F.col("ctr_b") - F.col("ctr_a")).alias("diff"))


def bootstrap_ctr_histogram(boot: DataFrame, bins: int = 10) -> DataFrame:
    """Per group, equal-width bins of the bootstrapped CTR over the group's own range."""
    return histogram(boot, "ctr", bins, by=["exp_group"], constant="first")


def aa_test(
    feed: DataFrame,
    plans: DataFrame,
    name: str,
    size: int = 500,
    replicates: int = 10000,
    seed: int = 7,
) -> DataFrame:
    """Per replicate, a pooled-variance t-test of CTR between ``size``-user samples of the plan's groups.

    Raises :class:`SampleTooLarge` when a group holds fewer than ``size`` units.
    """
    plan = plan_named(plans, name)
    units = units_with_plan(feed, plan)
    sample = sample_groups(units, ["exp_name", "exp_group"], size, replicates, seed)
    tests = student_ttest(sample, "ctr", "group_a", "group_b", by=["exp_name", "replicate"])
    return tests.select(F.col("replicate").cast("long").alias("replicate"), "n_a", "n_b", "t", "p_value")


def false_positive_rate(p_values: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Percent of replicates with ``p_value <= alpha``; NULL p-values are left out of both counts."""
    valid = p_values.where(F.col("p_value").isNotNull())
    agg = valid.agg(F.count(F.lit(1)).alias("replicates"), F.count_if(F.col("p_value") <= F.lit(alpha)).alias("_hits"))
    return agg.select(
        F.lit(float(alpha)).alias("alpha"),
        "replicates",
        F.try_divide(F.col("_hits") * 100.0, F.col("replicates")).alias("rate"),
    )


def p_value_histogram(p_values: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(p_values, "p_value", bins, constant="first")


def aa_calibration(
    feed: DataFrame,
    plans: DataFrame,
    size: int = 500,
    replicates: int = 10000,
    alpha: float = 0.05,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """A/A calibration of every 'aa' plan: the share of significant resampled t-tests.

    Returns ``(summary, p_values, rejected, sizes)``. A plan with a group smaller than
    ``size`` cannot be resampled: it is left out of the summary and listed in
    ``rejected`` with its group sizes; ``sizes`` holds the group sizes of the plans that
    were resampled. The usable plans are resampled in one job.
    """
    aa = plans_of_kind(plans, "aa")
    units = materialize(units_with_plan(feed, aa))
    found = units.groupBy("exp_name").agg(
        F.count_if(F.col("exp_group") == F.col("group_a")).alias("n_a_users"),
        F.count_if(F.col("exp_group") == F.col("group_b")).alias("n_b_users"),
    )
    # From the plans, so that one without any units is rejected and not forgotten.
    sizes = aa.select("exp_name").join(found, "exp_name", "left").fillna(0)
    big_enough = (F.col("n_a_users") >= size) & (F.col("n_b_users") >= size)
    fit = sizes.where(big_enough)
    rejected = sizes.where(~big_enough).withColumn(
        "error", F.lit(f"a group holds fewer units than the sample size {size}")
    )
    usable = [r["exp_name"] for r in fit.select("exp_name").collect()]
    spark = feed.sparkSession
    if not usable:
        p_values = spark.createDataFrame([], "exp_name string, replicate bigint, n_a bigint, n_b bigint, t double, p_value double")
    else:
        kept = units.where(F.col("exp_name").isin(usable))
        sample = sample_groups(kept, ["exp_name", "exp_group"], size, replicates, seed)
        tests = student_ttest(sample, "ctr", "group_a", "group_b", by=["exp_name", "replicate"])
        p_values = tests.select("exp_name", F.col("replicate").cast("long").alias("replicate"), "n_a", "n_b", "t", "p_value")
    return calibration_summary(fit, p_values, replicates, alpha), p_values, rejected, fit


def calibration_summary(fit: DataFrame, p_values: DataFrame, replicates: int, alpha: float = 0.05) -> DataFrame:
    """Per plan: group sizes, replicates and the percent of replicates with ``p_value <= alpha``."""
    rates = p_values.groupBy("exp_name").agg(
        F.count_if(F.col("p_value").isNotNull() & (F.col("p_value") <= F.lit(alpha))).alias("_hits")
    )
    return fit.join(rates, "exp_name").select(
        "exp_name",
        "n_a_users",
        "n_b_users",
        F.lit(replicates).cast("long").alias("replicates"),
        (F.col("_hits") * 100.0 / F.lit(replicates)).alias("false_positive_rate"),
    )
