"""Leave probabilities judged by what users did next, and alerts split by who caused them."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pulsemetrics.jobs import alerts, audience, common
from pulsemetrics.operators.churn import leave_probability
from tests.conftest import data_root
from tests.helpers import feed_rows, message_rows


def _ranks_leavers_above_stayers(score, left) -> float:
    ranks = pd.Series(score).rank().to_numpy()
    n = left.sum()
    return (ranks[left].sum() - n * (n + 1) / 2) / (n * (len(left) - n))


def test_leavers_are_found_better_than_by_their_silence(spark):
    tables = os.path.join(data_root(), "sf0.1")
    judged = audience.churn_risk(spark, tables).toPandas()
    day = F.to_date("time")
    log = common.feed(spark, tables).select("user_id", day.alias("day")).union(common.messages(spark, tables).select("user_id", day))
    split = dt.date(2024, 4, 15)
    last = log.where(F.col("day") < F.lit(split)).groupBy("user_id").agg(F.max("day").alias("last")).toPandas()
    stayed = log.where(F.col("day").between(F.lit(split), F.lit(split + dt.timedelta(days=13)))).select("user_id").distinct().toPandas()
    judged = judged.merge(last, on="user_id", how="left")
    silence = np.array([(split - d).days for d in judged["last"]])
    left = ~judged["user_id"].isin(stayed["user_id"]).to_numpy()
    assert len(judged) == (last["last"] >= split - dt.timedelta(days=14)).sum()
    assert judged["leave_probability"].between(0, 1).all()
    gain = _ranks_leavers_above_stayers(judged["leave_probability"], left) - _ranks_leavers_above_stayers(silence, left)
    assert gain > 0.02
    assert abs(judged["leave_probability"].mean() / left.mean() - 1) < 0.25


def test_later_rows_do_not_change_leave_probabilities(spark):
    start = dt.date(2024, 1, 1)
    rows = [(u, "view", f"{start + dt.timedelta(days=d)} 10:00:00") for u in range(1, 9) for d in range(0, 70 - 4 * u, u)]
    later = [(u, "like", "2024-03-11 00:00:00") for u in range(1, 30)]
    messages = message_rows(spark, [(50, 1, "2024-03-10 23:59:59"), (51, 1, "2024-03-11 00:00:00")])

    def judged(feed):
        return {r["user_id"]: round(r["leave_probability"], 9) for r in leave_probability(feed, messages, "2024-03-11 11:00:00").collect()}

    before = judged(feed_rows(spark, rows))
    assert before == judged(feed_rows(spark, rows + later))
    assert 50 in before and 51 not in before


def test_leave_probability_without_a_past(spark):
    new = leave_probability(feed_rows(spark, [(1, "view", "2024-01-02 10:00:00")]), message_rows(spark, []), "2024-01-03")
    assert [tuple(r) for r in new.collect()] == [(1, 0.5)]
    none = leave_probability(feed_rows(spark, []), message_rows(spark, []), "2024-01-03")
    assert none.count() == 0


def test_shares_of_counts_add_up_to_the_whole_change(spark, sf01):
    rows = alerts.alert_drivers(spark, sf01).where(F.col("metric").isin("likes", "views", "messages"))
    sums = rows.groupBy("ts", "metric", "dimensions").agg(F.sum("share_day").alias("day"), F.sum("share_week").alias("week"))
    found = sums.agg(F.count("*").alias("n"), F.max(F.abs(F.col("day") - 1)).alias("day"), F.max(F.abs(F.col("week") - 1)).alias("week")).first()
    assert found["n"] > 0 and found["day"] < 1e-9 and found["week"] < 1e-9
