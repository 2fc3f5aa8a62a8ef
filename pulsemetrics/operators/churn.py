"""The chance that an active user leaves, learned from users who left before."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import date_lit, event_date, midnight, parse_day, within
from pulsemetrics.operators.activity import union_activity
from pulsemetrics.session import materialize

#: A user with no activity for this many days has left; one with any in as many days is active.
PERIOD = 14
#: Days of activity that describe a user.
HISTORY = 90
#: Earlier moments to learn from, a week apart, the latest a period ago.
SNAPSHOTS = 4

PROFILE = ["since", "known", "active", "busy"]


def activity_profiles(user_days: DataFrame, day: dt.date) -> DataFrame:
    """Per user active in the period before ``day``, from the HISTORY before it: days since the
    last and the first active date, the number of active dates, and the order of magnitude of
    the events in the period. Looks at nothing from ``day`` on."""
    past = user_days.withColumn("ago", F.datediff(date_lit(day), "event_date")).where(F.col("ago").between(1, HISTORY))
    in_period = F.sum(F.when(F.col("ago") <= PERIOD, F.col("events")).otherwise(0))
    profile = past.groupBy("user_id").agg(
        F.min("ago").alias("since"),
        F.max("ago").alias("known"),
        F.count("*").alias("active"),
        F.round(F.log2(in_period + 1)).cast("int").alias("busy"),
    )
    return profile.where(F.col("since") <= PERIOD)


def _with_features(profiles: DataFrame) -> DataFrame:
    """Adds the vector that the regression reads.

    Silence counts by what is usual for the user: ``silence`` is the logarithm of the chance
    that somebody who comes on that share of days stays away for so long.
    """
    share = F.col("active") / (F.col("known") - F.col("since") + 3)
    away = F.log(1 - F.least(share, F.lit(0.98)))
    features = {
        "away": away,
        "silence": F.col("since") * away,
        "log_since": F.log(F.col("since").cast("double")),
        "log_known": F.log(F.col("known").cast("double")),
    }
    names = [*PROFILE, *features]
    return VectorAssembler(inputCols=names, outputCol="features").transform(profiles.withColumns(features))


def _outcomes(user_days: DataFrame, then: dt.date) -> DataFrame:
    """The profiles at an earlier date, with left = 1 for users not seen in the period after it."""
    after = F.datediff("event_date", date_lit(then)).between(0, PERIOD - 1)
    stayed = user_days.where(after).select("user_id", F.lit(0.0).alias("left")).distinct()
    return activity_profiles(user_days, then).join(stayed, "user_id", "left").select(*PROFILE, F.coalesce("left", F.lit(1.0)).alias("left"))


def leave_probability(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """(user_id, leave_probability) of every user active in the two weeks before ``as_of``: the
    chance of no activity in either log in the two weeks that start with its date.

    A logistic regression learns from what users did after earlier dates. Users with the same
    profile and outcome are one weighted row, so the training table doesn't grow with the
    number of users. Without earlier users to learn from, the chance is 0.5.
    """
    day = parse_day(as_of)
    first = midnight(day - dt.timedelta(days=PERIOD + 7 * (SNAPSHOTS - 1) + HISTORY))
    recent = (within(log, first, midnight(day)) for log in (feed, messages))
    per_day = union_activity(*recent, ["user_id", "time"]).groupBy("user_id", event_date("time").alias("event_date"))
    user_days = materialize(per_day.agg(F.count("*").alias("events")))

    moments = [day - dt.timedelta(days=PERIOD + 7 * week) for week in range(SNAPSHOTS)]
    examples = reduce(DataFrame.union, (_outcomes(user_days, then) for then in moments))
    examples = materialize(examples.groupBy(*PROFILE, "left").agg(F.count("*").cast("double").alias("weight")))

    users = activity_profiles(user_days, day)
    if examples.isEmpty():
        return users.select("user_id", F.lit(0.5).alias("leave_probability"))
    model = LogisticRegression(labelCol="left", weightCol="weight", regParam=1e-5).fit(_with_features(examples))
    return model.transform(_with_features(users)).select("user_id", vector_to_array("probability")[1].alias("leave_probability"))
