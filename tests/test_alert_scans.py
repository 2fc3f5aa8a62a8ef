"""The alert job and its overlay read only the buckets they compare. The logs are made up."""

import datetime as dt

from pyspark.sql import functions as F

from pulsemetrics.operators.filters import within_any
from pulsemetrics.plans import alerts
from pulsemetrics.session import new_work_dir
from pulsemetrics.sources.logs import read_feed_actions
from tests.helpers import feed_rows, message_rows


def test_the_judged_bucket_is_the_latest_one_with_both_logs(spark):
    hours = [f"2024-03-{day:02d} {hour:02d}:05:00" for day in range(1, 12) for hour in range(24)]
    feed = feed_rows(spark, [(1, "view", t) for t in hours])
    messages = message_rows(spark, [(1, 2, t) for t in hours])
    for as_of in ("2024-03-10 10:20:00", "2024-03-10 10:50:00"):
        assert alerts.latest_shared_bucket(feed, messages, as_of) == dt.datetime(2024, 3, 10, 10)
    assert alerts.latest_shared_bucket(feed, messages.limit(0), "2024-03-10 10:20:00") is None
    assert alerts.anomaly_alerts(feed, messages.limit(0), "2024-03-10 10:20:00").count() == 0

    path = new_work_dir(spark, "test") + "/feed"
    feed.withColumn("event_date", F.to_date("time")).repartition(1).write.partitionBy("event_date").parquet(path)
    stored = read_feed_actions(spark, path)
    spans = [(dt.datetime(2024, 3, d, 10), dt.datetime(2024, 3, d, 10, 15)) for d in (3, 9, 10)]
    found = within_any(stored.withColumn("file", F.input_file_name()), spans)
    assert found.count() == found.select("file").distinct().count() == 3
    plan = within_any(stored, spans)._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan[plan.index("PartitionFilters") :].split("]")[0]
    assert alerts.alert_overlay(stored, messages, "2024-03-10 10:20:00").groupBy("series").count().count() == 3
