"""Values of the resampling and bootstrap jobs, on logs made up for the tests: in group 3 users
like half of what they view, in group 2 a fifth. Swapped groups would show at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsemetrics.jobs import logs
from pulsemetrics.operators import resampling
from pulsemetrics.plans import experiments
from pulsemetrics.session import new_work_dir
from pulsemetrics.sources.logs import EXPERIMENT_SCHEMA, FEED_SCHEMA, table_path

DAY = dt.date(2024, 3, 5)


@pytest.fixture(scope="module")
def feed(spark):
    """120 users per group with 10 views each and likes around 2 and 5."""
    users = spark.range(240).select(F.col("id").alias("user_id"), (F.col("id") % 2 + 2).cast("int").alias("exp_group"))
    likes = F.when(F.col("exp_group") == 2, 1 + F.col("user_id") % 3).otherwise(4 + F.col("user_id") % 3)
    events = users.select("*", F.posexplode(F.array_repeat(F.lit(1), 20)).alias("k", "one")).where((F.col("k") < 10) | (F.col("k") < 10 + likes))
    action = F.when(F.col("k") < 10, "view").otherwise("like")
    other = {"post_id": F.lit(1), "action": action, "gender": F.lit(0), "age": F.lit(30), "os": F.lit("iOS"), "source": F.lit("ads")}
    other |= {c: F.lit("2024-03-05 10:00:00") for c in ("time", "received_at")}
    return events.select(*((other[f.name] if f.name in other else F.col(f.name)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA))


def plans(spark, kind, *named):
    return spark.createDataFrame([(name, kind, "s", 5, day, day, 2, 3) for name, day in named], EXPERIMENT_SCHEMA)


def test_bootstrap_pairs_control_with_treatment(spark, feed):
    boot = experiments.bootstrap_ab_test(feed, plans(spark, "ab", ("ranker", DAY)), 200, 1).toPandas()
    assert len(boot) == 200
    assert abs(boot["ctr_a"].mean() - 0.2) < 0.01 and abs(boot["ctr_b"].mean() - 0.5) < 0.01
    assert (boot["diff"] > 0.2).all() and (boot["diff"] == boot["ctr_b"] - boot["ctr_a"]).all()


def test_resampled_tests_see_the_difference_and_its_sign(spark, feed):
    tests = experiments.aa_test(feed, plans(spark, "aa", ("ranker", DAY)), "ranker", 50, 40).toPandas()
    assert len(tests) == 40 and (tests["n_a"] == 50).all() and (tests["n_b"] == 50).all()
    assert (tests["p_value"] < 1e-6).all() and tests["t"].abs().min() > 5 and tests["t"].nunique() > 30
    assert len(set(tests["t"] > 0)) == 1


def test_plans_without_units_are_rejected_not_forgotten(spark, feed):
    named = plans(spark, "aa", ("ranker", DAY), ("later", dt.date(2025, 1, 1)))
    summary, _, rejected, _ = experiments.aa_calibration(feed, named, 50, 20)
    assert [(r["exp_name"], r["false_positive_rate"]) for r in summary.collect()] == [("ranker", 100.0)]
    assert [(r["exp_name"], r["n_a_users"]) for r in rejected.collect()] == [("later", 0)]


@pytest.mark.parametrize("size", [1, 30, 59, 60])
def test_samples_of_most_of_a_group_are_exact(spark, size):
    units = spark.range(60).select(F.lit(1).alias("exp_group"), F.col("id").alias("user_id"))
    drawn = resampling.sample_groups(units, ["exp_group"], size, 300, seed=3)
    per = drawn.groupBy("replicate").agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("rows"))
    assert per.where(f"users = {size} and rows = {size}").count() == 300
    share = [r["count"] / 300 for r in drawn.groupBy("user_id").count().collect()]
    assert len(share) == 60 and all(abs(s - size / 60) <= 5 * (size / 60 * (1 - size / 60) / 300) ** 0.5 for s in share)


def test_loads_replace_only_their_days_of_the_typed_log(spark, feed):
    folder, typed = new_work_dir(spark, "test"), new_work_dir(spark, "test")
    one = feed.limit(10)
    days = [one.withColumn("time", F.lit(f"2024-03-0{d} 10:00:00").cast("timestamp_ntz")) for d in (1, 2, 3)]
    days[0].unionByName(days[1]).unionByName(days[2]).write.parquet(table_path(folder, "feed_actions"))
    assert logs.load_feed_actions(spark, folder, typed).count() == 30
    days[1].limit(4).unionByName(days[2].limit(1)).write.mode("overwrite").parquet(table_path(folder, "feed_actions"))
    assert logs.load_feed_actions(spark, folder, typed, "2024-03-02", "2024-03-02").count() == 4
    stored = spark.read.parquet(f"{typed}/log").groupBy("event_date").count().orderBy("event_date").collect()
    assert [r["count"] for r in stored] == [10, 4, 10]
