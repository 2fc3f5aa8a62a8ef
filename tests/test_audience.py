"""Jobs on users over time against DuckDB, and jobs that share a lasting outbox."""

import pytest

from pulsemetrics.jobs import alerts, audience, reports
from pulsemetrics.session import new_work_dir
from pulsemetrics.sources.logs import read_feed_actions, read_message_actions, read_outbox
from pulsemetrics.operators.filters import trailing_days
from tests.conftest import assert_same_rows, duck
from pulsemetrics.operators.audience import active_audience
from tests.helpers import feed_rows, message_rows

PAIRS = [
    (audience.user_sessions, audience.USER_SESSIONS_SQL),
    (audience.weekly_audience_flow, audience.WEEKLY_AUDIENCE_SQL),
    (audience.retention_cohorts, audience.RETENTION_SQL),
    (audience.active_audience, audience.ACTIVE_AUDIENCE_SQL),
    (audience.first_seen_table, audience.NEW_USERS_FROM_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_audience_jobs_match_reference_sql(spark, sf001, job, sql):
    con = duck(sf001)
    con.execute(f"CREATE VIEW user_days AS SELECT * FROM read_parquet('{sf001}/user_days.parquet')")
    assert_same_rows(job(spark, sf001).collect(), con.execute(sql).fetchall())


def test_reruns_publish_once_and_other_days_again(spark, sf001):
    outbox = new_work_dir(spark, "test") + "/outbox"
    for as_of in ("2024-04-29 11:00:00", "2024-04-29 11:00:00", "2024-04-28 11:00:00"):
        reports.feed_report(spark, sf001, as_of, outbox)
        reports.app_report(spark, sf001, as_of, outbox)
    sent = sorted((r["kind"], str(r["period"].date()), r["metric"]) for r in read_outbox(spark, outbox).collect())
    assert sent == [(k, d, "report") for k in ("app_report", "feed_report") for d in ("2024-04-28", "2024-04-29")]


def test_history_alerts_publish_once(spark, sf001):
    outbox = new_work_dir(spark, "test") + "/outbox"
    found = [alerts.alerts_from_bucket_history(spark, sf001, outbox=outbox).collect() for _ in range(2)]
    assert found[0] == found[1]
    assert read_outbox(spark, outbox).count() == len(found[0])


def test_message_windows_prune_date_partitions(spark):
    path = new_work_dir(spark, "test") + "/messages"
    rows = message_rows(spark, [(1, 2, "2024-04-01 10:00:00"), (1, 2, "2024-04-20 10:00:00")])
    rows.selectExpr("*", "to_date(time) as event_date").write.partitionBy("event_date").parquet(path)
    recent = trailing_days(read_message_actions(spark, path), "2024-04-21", 7)
    assert recent.columns == rows.columns and recent.count() == 1
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "event_date" in read_feed_actions(spark, path).columns


def test_active_audience_over_gaps(spark):
    """A user back after 29 and after 40 days; dates without any row are listed too."""
    feed = feed_rows(spark, [(1, "view", "2024-01-01 10:00:00"), (1, "view", "2024-01-30 10:00:00"), (1, "share", "2024-03-10 10:00:00")])
    found = active_audience(feed, message_rows(spark, [(1, 2, "2024-01-05 10:00:00"), (2, 1, "2024-01-05 10:00:00")]))
    rows = {(str(r["event_date"]), r["product"]): (r["dau"], r["wau"], r["mau"], r["stickiness"]) for r in found.collect()}
    assert len(rows) == 4 * 70
    assert rows["2024-01-05", "both"] == (0, 1, 1, 0) and rows["2024-01-05", "all"] == (2, 2, 2, 1)
    assert rows["2024-01-30", "feed"] == (1, 1, 1, 1) and rows["2024-02-03", "messenger"] == (0, 0, 2, 0)
    assert rows["2024-02-04", "all"] == (0, 1, 1, 0) and rows["2024-02-29", "all"] == (0, 0, 0, None)
    assert active_audience(feed.limit(0), message_rows(spark, [])).count() == 0
