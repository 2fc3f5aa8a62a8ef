"""Jobs for experiment analysis over the feed log and the experiments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemetrics.jobs import common
from pulsemetrics.operators import experiments as ex
from pulsemetrics.operators import resampling, sizing
from pulsemetrics.operators.series import histogram as bin_counts
from pulsemetrics.operators.ttests import TEST_COLUMNS, student_ttest as student, welch_ttest as welch
from pulsemetrics.plans import experiments as plans
from pulsemetrics.session import new_work_dir

SMOOTHING_ALPHA = 5.0
HISTOGRAM_BINS = 10
P_VALUE_BINS = 30
ALPHA = 0.05


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return common.feed(spark, tables_dir), common.experiments(spark, tables_dir)


def experiment_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan, group and user: likes, views and CTR within the plan's dates and groups."""
    feed, exps = _inputs(spark, tables_dir)
    return ex.experiment_units(feed, exps)


def group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan and group, the non-null count of each unit column."""
    return ex.group_sizes(experiment_units(spark, tables_dir))


def pooled_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan and group, summed likes over summed views."""
    return ex.pooled_ratio(experiment_units(spark, tables_dir))


def assign_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-based group of every feed user under every plan's salt and number of groups."""
    feed, exps = _inputs(spark, tables_dir)
    users = feed.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ex.assign_groups(users, exps.select("exp_name", "salt", "n_groups").collect())


def _plan_units(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    feed, exps = _inputs(spark, tables_dir)
    return plans.units_with_plan(feed, plans.plan_named(exps, name))


def smoothed_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of the default A/B plan with their group CTR and smoothed CTR (alpha 5)."""
    units = ex.smoothed_ctr(_plan_units(spark, tables_dir, common.AB_PLAN), SMOOTHING_ALPHA)
    return units.select("exp_group", "user_id", "likes", "views", "ctr", "group_ctr", "smoothed_ctr")


def attach_control_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of every A/B plan with the control group's all-history CTR."""
    feed, exps = _inputs(spark, tables_dir)
    ab = plans.plans_of_kind(exps, "ab")
    units = ex.attach_control_ratio(ex.experiment_units(feed, ab), ex.control_ratios(feed, ab))
    return units.select(*ex.UNIT_COLUMNS, "control_ctr")


def linearize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of every A/B plan with linearized likes against the control CTR."""
    feed, exps = _inputs(spark, tables_dir)
    units = plans.linearized_units(feed, plans.plans_of_kind(exps, "ab"))
    return units.select("exp_name", "exp_group", "user_id", "likes", "views", "control_ctr", "linearized_likes")


def student_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled-variance t-test of CTR between the two groups of the A/A plan, all units."""
    units = _plan_units(spark, tables_dir, common.AA_PLAN)
    return student(units, "ctr", "group_a", "group_b").select(*TEST_COLUMNS)


def welch_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of CTR between the two groups of the default A/B plan."""
    units = _plan_units(spark, tables_dir, common.AB_PLAN)
    return welch(units, "ctr", "group_a", "group_b").select(*TEST_COLUMNS)


def ab_raw_ctr_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of per-user CTR for every A/B plan."""
    return plans.ab_raw_ctr_ttest(*_inputs(spark, tables_dir))


def ab_smoothed_ctr_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of smoothed per-user CTR for every A/B plan."""
    return plans.ab_smoothed_ctr_ttest(*_inputs(spark, tables_dir), SMOOTHING_ALPHA)


def linearized_ab_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of linearized likes for every A/B plan."""
    return plans.linearized_ab_test(*_inputs(spark, tables_dir))


def compare_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per A/B plan, whether linearized likes give a p-value at most that of raw CTR."""
    return plans.compare_sensitivity(*_inputs(spark, tables_dir))


def ab_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CTR, smoothed CTR and linearized likes of the default A/B plan, one Welch row each."""
    return plans.ab_report(*_inputs(spark, tables_dir), common.AB_PLAN, SMOOTHING_ALPHA)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin CTR histogram of every plan and group."""
    return bin_counts(experiment_units(spark, tables_dir), "ctr", HISTOGRAM_BINS, by=["exp_name", "exp_group"])


def poisson_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson-bootstrapped pooled CTR per group and replicate of the default A/B plan."""
    return plans.plan_bootstrap(*_inputs(spark, tables_dir), common.AB_PLAN, common.BOOTSTRAP_REPLICATES, common.SEED)


def bootstrap_ab_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired bootstrapped control and treatment CTRs per replicate for every A/B plan."""
    return plans.bootstrap_ab_test(*_inputs(spark, tables_dir), common.BOOTSTRAP_REPLICATES, common.SEED)


def bootstrap_ctr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of each group's bootstrapped CTR."""
    return plans.bootstrap_ctr_histogram(poisson_bootstrap(spark, tables_dir), HISTOGRAM_BINS)


def sample_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable fixed-size samples of the A/A plan's groups; an error if a group is too small."""
    units = _plan_units(spark, tables_dir, common.AA_PLAN)
    drawn = resampling.sample_groups(units, ["exp_group"], common.AA_SAMPLE_SIZE, common.AA_REPLICATES, common.SEED)
    return drawn.select(F.col("replicate").cast("long").alias("replicate"), "exp_group", "user_id")


def aa_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled-variance t-test of CTR per resample of the A/A plan's two groups."""
    return plans.aa_test(*_inputs(spark, tables_dir), common.AA_PLAN, common.AA_SAMPLE_SIZE, common.AA_REPLICATES, common.SEED)


def false_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of A/A resamples with a p-value at most 0.05."""
    return plans.false_positive_rate(aa_test(spark, tables_dir), ALPHA)


def aa_pvalue_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bin histogram of the A/A p-values."""
    return plans.p_value_histogram(aa_test(spark, tables_dir), P_VALUE_BINS)


def aa_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/A calibration of every 'aa' plan.

    Writes the per-replicate p-values, their 30-bin histogram and the plans that could
    not be resampled (with their group sizes); the summary is computed from the stored
    p-values, so the resampling runs once.
    """
    _, p_values, rejected, sizes = plans.aa_calibration(
        *_inputs(spark, tables_dir), common.AA_SAMPLE_SIZE, common.AA_REPLICATES, ALPHA, common.SEED
    )
    out = new_work_dir(spark, "aa_calibration")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_plans")
    p_values.write.mode("overwrite").partitionBy("exp_name").parquet(f"{out}/p_values")
    stored = spark.read.schema(p_values.schema).parquet(f"{out}/p_values")
    bin_counts(stored, "p_value", P_VALUE_BINS, by=["exp_name"], constant="first").write.mode("overwrite").parquet(
        f"{out}/p_value_histogram"
    )
    return plans.calibration_summary(sizes, stored, common.AA_REPLICATES, ALPHA)


# Reference SQL over DuckDB views named like the tables.

def experiment_sizing(spark: SparkSession, tables_dir: str, as_of: str = common.REPORT_AS_OF, n_groups: int = 5) -> DataFrame:
    """The smallest CTR difference that an A/B test of each length could detect."""
    return sizing.experiment_sizing(common.feed(spark, tables_dir), as_of, n_groups)


EXPERIMENT_SIZING_SQL = """
WITH f AS (SELECT user_id, action, date_diff('day', CAST(time AS DATE), DATE '2024-04-29') AS ago FROM feed_actions
           WHERE time < DATE '2024-04-29'),
l AS (SELECT unnest(generate_series(1, max(ago))) AS days FROM f),
u AS (SELECT days, user_id, count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
      FROM l JOIN f ON ago <= days GROUP BY ALL),
g AS (SELECT days, count(ctr) AS users, count(ctr) // 5 AS group_users, avg(ctr) AS mean_ctr, var_samp(ctr) AS v FROM u GROUP BY 1),
d AS (SELECT *, 2.801585 * sqrt(2 * v / nullif(group_users, 0)) AS detectable FROM g)
SELECT CAST(days AS INT) AS days, users, group_users, mean_ctr, detectable, 100 * detectable / nullif(mean_ctr, 0) AS detectable_pct
FROM d"""

UNITS_SQL = """
SELECT exp_name, exp_group, user_id, likes, views, CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM (
  SELECT e.exp_name, f.exp_group, f.user_id,
         CAST(count_if(f.action = 'like') AS BIGINT) AS likes, CAST(count_if(f.action = 'view') AS BIGINT) AS views
  FROM feed_actions f JOIN experiments e
    ON CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date AND f.exp_group IN (e.group_a, e.group_b)
  GROUP BY 1, 2, 3)"""

UNITS_WITH_PLAN_SQL = f"""
SELECT u.*, e.group_a, e.group_b, e.kind FROM ({UNITS_SQL}) u JOIN experiments e USING (exp_name)"""

GROUP_SIZES_SQL = f"""
SELECT exp_name, exp_group, CAST(count(user_id) AS BIGINT) AS n_user_id, CAST(count(likes) AS BIGINT) AS n_likes,
       CAST(count(views) AS BIGINT) AS n_views, CAST(count(ctr) AS BIGINT) AS n_ctr
FROM ({UNITS_SQL}) GROUP BY 1, 2"""

POOLED_CTR_SQL = f"""
SELECT exp_name, exp_group, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS ctr
FROM ({UNITS_SQL}) GROUP BY 1, 2"""

SMOOTHED_CTR_SQL = f"""
WITH u AS (SELECT * FROM ({UNITS_SQL}) WHERE exp_name = '{common.AB_PLAN}'),
g AS (SELECT exp_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS group_ctr FROM u GROUP BY 1)
SELECT u.exp_group, u.user_id, u.likes, u.views, u.ctr, g.group_ctr,
       (u.likes + {SMOOTHING_ALPHA} * g.group_ctr) / (u.views + {SMOOTHING_ALPHA}) AS smoothed_ctr
FROM u LEFT JOIN g USING (exp_group)"""

CONTROL_CTR_SQL = """
SELECT e.exp_name, CAST(count_if(f.action = 'like') AS DOUBLE) / NULLIF(count_if(f.action = 'view'), 0) AS control_ctr
FROM experiments e LEFT JOIN feed_actions f ON f.exp_group = e.group_a
WHERE e.kind = 'ab' GROUP BY 1"""

UNITS_WITH_CONTROL_CTR_SQL = f"""
SELECT u.exp_name, u.exp_group, u.user_id, u.likes, u.views, u.ctr, c.control_ctr
FROM ({UNITS_SQL}) u JOIN ({CONTROL_CTR_SQL}) c USING (exp_name)"""

LINEARIZED_LIKES_SQL = f"""
SELECT exp_name, exp_group, user_id, likes, views, control_ctr, likes - control_ctr * views AS linearized_likes
FROM ({UNITS_WITH_CONTROL_CTR_SQL})"""


def p_value_sql(t: str, dof: str, steps: int = 2000) -> str:
    """Two-sided Student-t p-value by Simpson's rule, as a scalar subquery over ``range``."""
    return f"""(SELECT CASE WHEN {t} IS NULL OR {dof} IS NULL THEN NULL ELSE
  greatest(0.0, least(1.0, 1 - 2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi())
    * (atan(abs({t}) / sqrt({dof})) / {steps}) / 3
    * sum(CASE WHEN k = 0 OR k = {steps} THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
          * pow(cos(k * atan(abs({t}) / sqrt({dof})) / {steps}), {dof} - 1)))) END
  FROM range(0, {steps} + 1) g(k))"""


def ttest_sql(units_sql: str, value: str, keys: list[str], kind: str, a: str = "group_a", b: str = "group_b") -> str:
    """Per-key two-sample t-test of ``value`` between groups ``a`` and ``b`` of ``units_sql``."""
    key_list = ", ".join(keys)
    key_sel = (key_list + ", ") if keys else ""
    group = f"GROUP BY {key_list}" if keys else ""

    def side(g: str, agg: str) -> str:
        return f"{agg}(CASE WHEN exp_group = {g} THEN CAST({value} AS DOUBLE) END)"

    if kind == "welch":
        stat = """
  CASE WHEN ok THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
  CASE WHEN ok THEN pow(var_a / n_a + var_b / n_b, 2)
       / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS dof"""
        ok = "n_a >= 2 AND n_b >= 2 AND var_a / n_a + var_b / n_b > 0"
    else:
        stat = """
  CASE WHEN ok THEN (mean_a - mean_b) / sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2) * (1.0 / n_a + 1.0 / n_b)) END AS t,
  CAST(n_a + n_b - 2 AS DOUBLE) AS dof"""
        ok = "n_a >= 2 AND n_b >= 2 AND ((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2) * (1.0 / n_a + 1.0 / n_b) > 0"
    return f"""
WITH u AS ({units_sql}),
m AS (SELECT {key_sel}CAST({side(a, "count")} AS BIGINT) AS n_a, {side(a, "avg")} AS mean_a, {side(a, "var_samp")} AS var_a,
             CAST({side(b, "count")} AS BIGINT) AS n_b, {side(b, "avg")} AS mean_b, {side(b, "var_samp")} AS var_b
      FROM u WHERE {value} IS NOT NULL {group}),
s AS (SELECT *, coalesce({ok}, false) AS ok FROM m),
r AS (SELECT {key_sel}n_a, n_b, mean_a, mean_b, {stat} FROM s)
SELECT {key_sel}n_a, n_b, mean_a, mean_b, t, dof, CASE WHEN t IS NULL THEN NULL ELSE {p_value_sql("r.t", "r.dof")} END AS p_value FROM r"""


_AB_UNITS = f"SELECT * FROM ({UNITS_WITH_PLAN_SQL}) WHERE kind = 'ab'"
_AB_PLANS = "SELECT exp_name FROM experiments WHERE kind = 'ab'"


def per_plan_sql(test_sql: str) -> str:
    return f"""
SELECT p.exp_name, coalesce(t.n_a, 0) AS n_a, coalesce(t.n_b, 0) AS n_b, t.mean_a, t.mean_b, t.t, t.dof, t.p_value
FROM ({_AB_PLANS}) p LEFT JOIN ({test_sql}) t USING (exp_name)"""


AA_PLAN_CTR_STUDENT_SQL = ttest_sql(f"SELECT * FROM ({UNITS_WITH_PLAN_SQL}) WHERE exp_name = '{common.AA_PLAN}'", "ctr", [], "student")
AB_PLAN_CTR_WELCH_SQL = ttest_sql(f"SELECT * FROM ({UNITS_WITH_PLAN_SQL}) WHERE exp_name = '{common.AB_PLAN}'", "ctr", [], "welch")
AB_CTR_WELCH_SQL = per_plan_sql(ttest_sql(_AB_UNITS, "ctr", ["exp_name"], "welch"))

_SMOOTHED_AB = f"""
WITH u AS ({_AB_UNITS}),
g AS (SELECT exp_name, exp_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS group_ctr FROM u GROUP BY 1, 2)
SELECT u.*, (u.likes + {SMOOTHING_ALPHA} * g.group_ctr) / (u.views + {SMOOTHING_ALPHA}) AS smoothed_ctr
FROM u LEFT JOIN g USING (exp_name, exp_group)"""

AB_SMOOTHED_CTR_WELCH_SQL = per_plan_sql(ttest_sql(_SMOOTHED_AB, "smoothed_ctr", ["exp_name"], "welch"))

_LINEARIZED_AB = f"""
SELECT l.*, e.group_a, e.group_b FROM ({LINEARIZED_LIKES_SQL}) l JOIN experiments e USING (exp_name)"""

AB_LINEARIZED_WELCH_SQL = per_plan_sql(ttest_sql(_LINEARIZED_AB, "linearized_likes", ["exp_name"], "welch"))

SENSITIVITY_SQL = f"""
SELECT coalesce(l.exp_name, r.exp_name) AS exp_name, l.p_value AS p_linearized, r.p_value AS p_ctr,
       l.p_value <= r.p_value AS lowered
FROM ({AB_LINEARIZED_WELCH_SQL}) l FULL OUTER JOIN ({AB_CTR_WELCH_SQL}) r USING (exp_name)"""

_AB_REPORT_LONG = f"""
WITH u AS (SELECT * FROM ({UNITS_WITH_PLAN_SQL}) WHERE exp_name = '{common.AB_PLAN}'),
g AS (SELECT exp_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS group_ctr FROM u GROUP BY 1),
c AS (SELECT control_ctr FROM ({CONTROL_CTR_SQL}) WHERE exp_name = '{common.AB_PLAN}'),
w AS (SELECT u.*, (u.likes + {SMOOTHING_ALPHA} * g.group_ctr) / (u.views + {SMOOTHING_ALPHA}) AS smoothed_ctr,
             u.likes - (SELECT control_ctr FROM c) * u.views AS linearized_likes
      FROM u LEFT JOIN g USING (exp_group))
SELECT exp_group, group_a, group_b, 'ctr' AS metric, ctr AS value FROM w
UNION ALL SELECT exp_group, group_a, group_b, 'smoothed_ctr', smoothed_ctr FROM w
UNION ALL SELECT exp_group, group_a, group_b, 'linearized_likes', linearized_likes FROM w"""

AB_REPORT_SQL = f"""
WITH t AS ({ttest_sql(_AB_REPORT_LONG, "value", ["metric"], "welch")}),
names AS (SELECT * FROM (VALUES (0, 'ctr'), (1, 'smoothed_ctr'), (2, 'linearized_likes')) v(position, metric))
SELECT names.metric, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, mean_a, mean_b, t, dof, p_value
FROM names LEFT JOIN t USING (metric) ORDER BY position"""

CTR_HISTOGRAM_SQL = f"""
WITH v AS (SELECT exp_name, exp_group, ctr AS v FROM ({UNITS_SQL}) WHERE ctr IS NOT NULL),
r AS (SELECT exp_name, exp_group,
             CASE WHEN max(v) = min(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN max(v) = min(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM v GROUP BY 1, 2),
rw AS (SELECT *, (hi - lo) / {float(HISTOGRAM_BINS)} AS w FROM r),
b AS (SELECT v.exp_name, v.exp_group, least(greatest(CAST(floor((v.v - rw.lo) / rw.w) AS INTEGER) + 1, 1), {HISTOGRAM_BINS}) AS bin
      FROM v JOIN rw USING (exp_name, exp_group)),
c AS (SELECT exp_name, exp_group, bin, count(*) AS n FROM b GROUP BY 1, 2, 3),
grid AS (SELECT rw.*, CAST(g.bin AS INTEGER) AS bin FROM rw, range(1, {HISTOGRAM_BINS} + 1) g(bin))
SELECT grid.exp_name, grid.exp_group, grid.bin, grid.lo + (grid.bin - 1) * grid.w AS lower,
       grid.lo + (grid.bin - 1) * grid.w + grid.w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c USING (exp_name, exp_group, bin)"""


def _md5_mod_sql(text: str, n: str) -> str:
    acc = "CAST(0 AS HUGEINT)"
    for i in range(4):
        chunk = f"CAST(('0x' || substr(md5({text}), {8 * i + 1}, 8)) AS BIGINT)"
        acc = f"(({acc}) * 4294967296 + {chunk}) % {n}"
    return acc


GROUP_ASSIGNMENT_SQL = f"""
SELECT e.exp_name, u.user_id, CAST({_md5_mod_sql("CAST(u.user_id AS VARCHAR) || '-' || e.salt", "e.n_groups")} AS INTEGER) AS exp_group
FROM (SELECT DISTINCT user_id FROM feed_actions WHERE user_id IS NOT NULL) u, experiments e"""
