"""Streaming jobs over logs stored as files, as folders and by date, and the activity load."""

import json
import re

import pytest
from pyspark.sql import functions as F

from pulsemetrics.jobs import common, streams
from pulsemetrics.session import new_work_dir
from pulsemetrics.sources.logs import table_path
from pulsemetrics.streaming.activity import ActivityBatchWriter, activity_rows
from pulsemetrics.streaming.buckets import USER_SHARES, bucket_stream, start_bucket_history
from tests.conftest import assert_same_rows, duck
from tests.helpers import feed_rows, message_rows

LOGS = {"feed_actions": common.feed, "message_actions": common.messages}


def stored_logs(spark, sample, by_date):
    """Copies of both logs and of the sent messages, each in a folder of part files."""
    out = new_work_dir(spark, "test")
    for name, read in LOGS.items():
        log = read(spark, sample).withColumn("event_date", F.to_date("time"))
        if by_date:
            log.repartition("event_date").write.partitionBy("event_date").parquet(table_path(out, name))
        else:
            log.drop("event_date").repartition(3).write.parquet(table_path(out, name))
    common.table(spark, sample, "sent_messages").write.parquet(table_path(out, "sent_messages"))
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_give_the_same_rows_from_every_layout(spark, sf001):
    buckets, alerts = rows(streams.stream_bucket_metrics(spark, sf001)), rows(streams.stream_anomaly_alerts(spark, sf001))
    assert buckets and alerts
    for by_date in (False, True):
        folder = stored_logs(spark, sf001, by_date)
        assert rows(streams.stream_bucket_metrics(spark, folder)) == buckets
        assert rows(streams.stream_anomaly_alerts(spark, folder)) == alerts


def test_a_missing_log_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        streams.stream_bucket_metrics(spark, new_work_dir(spark, "test"))


def test_activity_load_matches_reference_sql(spark, odd):
    assert_same_rows(streams.stream_activity_log(spark, odd).collect(), duck(odd).execute(streams.CLEAN_ACTIVITY_SQL).fetchall())


def test_activity_load_goes_on_after_a_stop_and_skips_double_deliveries(spark):
    """The second delivery repeats rows of the first, adds a late row, and one without a user."""
    folder, lasting = new_work_dir(spark, "test"), new_work_dir(spark, "test")
    first = [(1, "view", "2024-03-01 10:00:00"), (1, "view", "2024-03-01 10:00:00"), (2, "like", "2024-03-02 10:00:00", None)]
    second = [*first, (None, "view", "2024-03-02 11:00:00"), (3, "view", "2024-01-01 00:00:00"), (1, "view", "2024-03-01 10:00:00", "Android")]
    for delivered, users in ((first, [1, 2]), (second, [1, 1, 2, 3])):
        feed_rows(spark, delivered).write.mode("append").parquet(table_path(folder, "feed_actions"))
        message_rows(spark, [(9, 9, "2024-03-01 10:00:00")]).write.mode("append").parquet(table_path(folder, "message_actions"))
        for _ in range(2):
            found = streams.stream_activity_log(spark, folder, lasting)
            assert sorted(r["user_id"] for r in found.where("log = 'feed'").collect()) == users
            assert found.where("log = 'message'").count() == 1
    quarantined = spark.read.parquet(f"{lasting}/quarantine")
    assert [r["user_id"] for r in quarantined.collect()] == [None]
    # A new checkpoint reads everything again, and still neither repeats nor replaces a row.
    again = new_work_dir(spark, "test")
    query = streams.start_activity_log(*streams._logs(spark, folder), f"{lasting}/table", f"{again}/quarantine", f"{again}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert streams.read_activity_log(spark, f"{lasting}/table").count() == 5


def test_buckets_of_many_users_keep_few_rows_of_state(spark):
    """300 users in the first bucket; the second, three days later, closes it."""
    folder, out = new_work_dir(spark, "test"), new_work_dir(spark, "test")
    feed = [(user, action, "2024-03-01 10:00:00") for user in range(300) for action in ("view", "view", "like")]
    feed_rows(spark, [*feed, (1, "view", "2024-03-04 10:00:00")]).write.parquet(table_path(folder, "feed_actions"))
    messages = [(user % 200, 1, "2024-03-01 10:05:00") for user in range(250)]
    message_rows(spark, [*messages, (1, 1, "2024-03-04 10:00:00")]).write.parquet(table_path(folder, "message_actions"))
    query = start_bucket_history(bucket_stream(*streams._logs(spark, folder)), f"{out}/history", f"{out}/checkpoint")
    query.processAllAvailable()
    progress = query.recentProgress
    query.stop()
    assert 0 < max(state["numRowsTotal"] for p in progress for state in json.loads(p.json)["stateOperators"]) <= 2 * USER_SHARES + 2
    (bucket,) = spark.read.parquet(f"{out}/history").collect()
    assert (bucket["users_feed"], bucket["users_messages"], bucket["likes"], bucket["views"], bucket["messages"]) == (300, 200, 300, 600, 250)


def test_users_of_a_bucket_are_grouped_by_a_single_timestamp(spark):
    """Times on both edges of a bucket, rows without a time or a user, and a user repeated in both logs."""
    times = ["2024-03-01 10:00:00", "2024-03-01 10:14:59.999999", "2024-03-01 10:15:00"]
    feed = feed_rows(spark, [(user, "view", time) for user in (1, 1, 2) for time in times])
    feed = feed.unionByName(feed.limit(1).withColumn("time", F.lit(None).cast("timestamp_ntz"))).unionByName(feed.withColumn("user_id", F.lit(None).cast("long")))
    found = bucket_stream(feed, message_rows(spark, [(1, 9, time) for time in times]))
    keys = re.findall(r"ObjectHashAggregate\(keys=\[([^\]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and all(re.fullmatch(r"slot#\d+(-T\w+)?", key) for key in keys)
    assert [(r["hm"], r["users_feed"], r["users_messages"], r["views"], r["messages"]) for r in found.orderBy("ts").collect()] == [
        ("10:00", 3, 1, 12, 2),
        ("10:15", 3, 1, 6, 1),
    ]


def test_buckets_close_when_the_delay_has_passed(spark):
    """The latest event is at 12:07, so with a delay of half an hour 11:15 is the last closed bucket."""
    folder, out = new_work_dir(spark, "test"), new_work_dir(spark, "test")
    times = [f"2024-03-01 {time}:00" for time in ("11:00", "11:15", "11:29", "11:30", "12:07")]
    feed_rows(spark, [(1, "view", time) for time in times]).write.parquet(table_path(folder, "feed_actions"))
    message_rows(spark, [(1, 2, time) for time in times]).write.parquet(table_path(folder, "message_actions"))
    query = start_bucket_history(bucket_stream(*streams._logs(spark, folder), "30 minutes"), f"{out}/history", f"{out}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert sorted((r["hm"], r["views"]) for r in spark.read.parquet(f"{out}/history").collect()) == [("11:00", 1), ("11:15", 2)]


def test_activity_load_shuffles_its_rows_once(spark):
    rows = activity_rows(feed_rows(spark, [(1, "view", "2024-03-01 10:00:00")] * 2), message_rows(spark, [(9, 9, "2024-03-01 10:00:00")]))
    new = ActivityBatchWriter(new_work_dir(spark, "test"), new_work_dir(spark, "test")).new_rows(rows.drop("valid"), "first")
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert new.count() == 2
