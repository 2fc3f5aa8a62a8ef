"""The outbox under reruns, broken runs and overlapping runs, and its backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsemetrics.jobs import alerts, reports
from pulsemetrics.session import new_work_dir
from pulsemetrics.sinks import claims
from pulsemetrics.sinks.outbox import publish
from pulsemetrics.sources.logs import OUTBOX_SCHEMA, read_outbox
from tests.conftest import assert_same_rows, duck

DAY = dt.datetime(2024, 3, 1)


def messages(spark, *metrics, day=DAY):
    return spark.createDataFrame([("alert", day, m, f"text of {m}") for m in metrics], "kind string, period timestamp_ntz, metric string, text string")


def path(spark):
    return new_work_dir(spark, "test") + "/outbox"


def test_only_one_of_two_overlapping_runs_sends(spark):
    """The second run looks at the outbox before the first has written to it."""
    outbox = path(spark)
    assert claims.Claims(spark, f"{outbox}/_claims", "first").take(("alert", DAY, "likes"))
    assert [r["metric"] for r in publish(messages(spark, "likes", "views"), outbox, run="second").collect()] == ["views"]
    assert [r["metric"] for r in publish(messages(spark, "likes", "views"), outbox, run="first").collect()] == ["likes"]
    assert publish(messages(spark, "likes", "views"), outbox).count() == 0
    assert read_outbox(spark, outbox).count() == 2


def test_claims_of_a_broken_run_are_free_after_a_while(spark, monkeypatch):
    folder = path(spark)
    broken, other, third = (claims.Claims(spark, folder, name) for name in ("broken", "other", "third"))
    assert broken.take("x") and broken.take("x") and not other.take("x")
    monkeypatch.setattr(claims, "PATIENCE", dt.timedelta(seconds=-10))
    assert other.take("x")
    monkeypatch.setattr(claims, "PATIENCE", dt.timedelta(hours=1))
    assert not third.take("x")


def test_a_publish_reads_only_the_dates_of_its_candidates(spark):
    outbox = path(spark)
    publish(messages(spark, "a"), outbox)
    publish(messages(spark, "a", day=DAY + dt.timedelta(days=1)), outbox)
    stored = spark.read.parquet(outbox)
    assert stored.where(F.col("period_date") == dt.date(2024, 3, 1)).count() == 1 and stored.count() == 2


def test_an_outbox_without_partitions_keeps_its_layout(spark):
    outbox = path(spark)
    messages(spark, "a").withColumn("sent_at", F.lit(DAY).cast("timestamp_ntz")).select(*OUTBOX_SCHEMA.fieldNames()).write.parquet(outbox)
    assert [r["metric"] for r in publish(messages(spark, "a", "b"), outbox).collect()] == ["b"]
    assert read_outbox(spark, outbox).count() == 2


@pytest.mark.parametrize("sample", ["odd", "sf001"])
def test_backfill_matches_reference_sql(spark, request, sample):
    tables = request.getfixturevalue(sample)
    assert_same_rows(reports.outbox_backfill(spark, tables).drop("text").collect(), duck(tables).execute(reports.MISSED_MESSAGES_SQL).fetchall())


def test_backfill_sends_what_the_daily_jobs_send(spark, sf001):
    """Also word for word: the texts hold all ten figures of the app report, new users included."""
    days = ["2024-01-02", "2024-04-29"]
    daily, ranges = path(spark), path(spark)
    for day in days:
        reports.feed_report(spark, sf001, f"{day} 11:00:00", daily)
        reports.app_report(spark, sf001, f"{day} 11:00:00", daily)
        reports.outbox_backfill(spark, sf001, day, day, ranges)
    columns = ["kind", "period", "metric", "text"]
    is_report = F.col("kind") != "alert"
    want = {tuple(r) for r in read_outbox(spark, daily).select(*columns).collect()}
    assert {tuple(r) for r in read_outbox(spark, ranges).where(is_report).select(*columns).collect()} == want
    whole = reports.outbox_backfill(spark, sf001, days[0], days[-1], path(spark))
    assert want <= {tuple(r) for r in whole.select(*columns).collect()}


def test_backfill_by_parts_equals_one_run_and_reruns_send_nothing(spark, odd):
    one, parts = path(spark), path(spark)
    whole = reports.outbox_backfill(spark, odd, "2024-03-18", "2024-03-21", one).collect()
    for first, last in (("2024-03-18", "2024-03-18"), ("2024-03-19", "2024-03-21")):
        reports.outbox_backfill(spark, odd, first, last, parts)
    keys = ["kind", "period", "metric", "text"]
    sent = [{tuple(r) for r in read_outbox(spark, p).select(*keys).collect()} for p in (one, parts)]
    assert sent[0] == sent[1] and len(sent[0]) == len(whole) > 8
    assert reports.outbox_backfill(spark, odd, "2024-03-18", "2024-03-21", one).count() == 0
    scored = alerts.detect_anomalies(spark, odd).where("is_alert and ts >= '2024-03-18' and ts < '2024-03-22'")
    assert scored.count() == len(whole) - 8
