"""Slice loads and reported figures when rows land late. The logs are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from pulsemetrics.jobs import slices
from pulsemetrics.operators.filters import on_days
from pulsemetrics.operators.restatement import report_restatement
from pulsemetrics.plans.slice_load import late_slice_reload, touched_days
from pulsemetrics.session import new_work_dir
from pulsemetrics.sources.logs import SLICE_SCHEMA, read_slices
from tests.helpers import feed_rows, message_rows


def landed(log, times):
    """The log with other landing times, by user."""
    received = F.create_map(*(F.lit(x) for pair in times.items() for x in pair))[F.col("user_id")]
    return log.withColumn("received_at", F.coalesce(received.cast("timestamp_ntz"), F.col("received_at")))


def table(spark):
    return new_work_dir(spark, "test") + "/slices"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_registered_slice_load_reruns_on_a_lasting_table(spark, odd):
    path = table(spark)
    first = rows(slices.daily_slice_load(spark, odd, "2024-01-14 23:00:00", path))
    assert rows(slices.daily_slice_load(spark, odd, "2024-01-14 23:00:00", path)) == first
    both = rows(slices.daily_slice_load(spark, odd, "2024-01-15 23:00:00", path))
    other_days = [r for r in first if r[0] != dt.date(2024, 1, 14)]
    assert [r for r in both if r[0] != dt.date(2024, 1, 14)] == other_days != both


def test_one_late_row_rebuilds_its_day_and_no_other(spark):
    feed = feed_rows(spark, [(1, "view", "2024-03-01 10:00:00"), (2, "view", "2024-03-01 11:00:00"), (3, "like", "2024-03-05 09:00:00"), (4, "view", "2024-03-02 09:00:00")])
    feed = landed(feed, {2: "2024-03-05 08:00:00", 4: "2024-03-06 00:00:00"})
    messages = message_rows(spark, [])
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 5)]
    assert touched_days(feed, messages, "2024-03-05 23:00:00", "2024-03-06 23:00:00") == days
    # The stored rows don't follow from the logs, so a rebuilt day shows.
    stored = spark.createDataFrame([(dt.date(2024, 3, d), "os", "iOS", 99, 0, 0, 0, 0, 0) for d in (1, 2, 2)], SLICE_SCHEMA)
    one, parts = table(spark), table(spark)
    found = late_slice_reload(feed, messages, one, "2024-03-05", "2024-03-06", stored)
    views = [(r["event_date"].day, r["views"]) for r in found.where("dimensions = 'os'").orderBy("event_date").collect()]
    assert views == [(1, 2), (2, 99), (2, 99), (5, 0)]
    whole = rows(late_slice_reload(feed, messages, one, "2024-03-01", "2024-03-07"))
    for last_run, as_of in (("2024-03-01", "2024-03-04"), ("2024-03-04", "2024-03-06"), ("2024-03-06", "2024-03-07")):
        late_slice_reload(feed, messages, parts, last_run, as_of, stored)
    assert rows(read_slices(spark, parts)) == whole
    assert rows(late_slice_reload(feed, messages, one, "2024-03-01", "2024-03-07")) == whole
    assert rows(late_slice_reload(feed, messages, one, "2024-03-07", "2024-03-07")) == whole


def test_scattered_days_are_read_as_separate_ranges(spark):
    log = feed_rows(spark, [(d, "view", f"2024-03-{d:02d} 00:00:00") for d in range(1, 10)])
    days = [dt.date(2024, 3, d) for d in (2, 3, 7)]
    assert [r["user_id"] for r in on_days(log, days).orderBy("user_id").collect()] == [2, 3, 7]
    with_date = log.withColumn("event_date", F.to_date("time"))
    assert on_days(with_date, days).count() == 3 and on_days(log, []).count() == 0


def test_restated_figures_keep_their_laws(spark):
    feed = feed_rows(spark, [(1, "view", "2024-03-01 10:00:00"), (2, "like", "2024-03-01 23:00:00", "Android"), (3, "like", "2024-03-03 10:00:00")])
    feed = landed(feed, {2: "2024-03-02 11:00:00", 3: "2024-03-04 10:59:59"})
    messages = landed(message_rows(spark, [(5, 1, "2024-03-02 10:00:00"), (1, 1, "2024-03-01 10:00:00")]), {5: "2024-03-09 10:00:00"})
    found = {(r["event_date"].day, r["metric"]): (r["reported"], r["final"], r["change"]) for r in report_restatement(feed, messages).collect()}
    assert len(found) == 21
    assert found[1, "users"] == (1, 2, 1) and found[1, "users_android"] == (0, 1, None) and found[1, "events_all"] == (2, 3, 0.5)
    assert found[2, "events_all"] == (0, 1, None) and found[2, "mpu"] == (None, 1, None)
    assert all(change in (0, None) for (day, _), (_, _, change) in found.items() if day == 3)
