"""Invariants of the writing jobs, the resampling operators and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsemetrics.jobs import common
from pulsemetrics.operators import buckets, experiments, resampling, seasonal
from pulsemetrics.plans import slice_load
from pulsemetrics.sinks.outbox import publish
from pulsemetrics.sources.logs import OUTBOX_SCHEMA, SLICE_SCHEMA, read_slices, table_path
from pulsemetrics.streaming.alerts import start_alert_stream
from pulsemetrics.streaming.buckets import bucket_stream, read_log_stream, start_bucket_history
from tests.helpers import feed_rows


def _rows(df):
    """Rows as sorted tuples; NULLs sort first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, v) for v in row])


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"pm-{name}-")


def test_slice_load_is_idempotent_and_backfill_equals_daily_loads(spark, odd):
    feed, msgs = common.feed(spark, odd), common.messages(spark, odd)
    archive = read_slices(spark, table_path(odd, "slice_archive"))
    daily = _fresh("daily") + "/t"
    for day in ["2024-01-11", "2024-01-12", "2024-01-13"]:
        slice_load.daily_slice_load(feed, msgs, daily, dt.date.fromisoformat(day) + dt.timedelta(days=1), archive)
    once = _rows(read_slices(spark, daily))
    slice_load.daily_slice_load(feed, msgs, daily, "2024-01-13 23:00:00", archive)
    assert _rows(read_slices(spark, daily)) == once
    back = _fresh("backfill") + "/t"
    slice_load.slice_backfill(feed, msgs, back, "2024-01-11", "2024-01-13", archive)
    assert _rows(read_slices(spark, back)) == once
    kept = archive.where(~F.col("event_date").between("2024-01-11", "2024-01-13"))
    assert _rows(read_slices(spark, back).where(~F.col("event_date").between("2024-01-11", "2024-01-13"))) == _rows(kept)


def test_slice_load_of_an_empty_day_removes_its_old_rows(spark):
    feed = feed_rows(spark, [(1, "view", "2024-01-05 10:00:00")])
    msgs = spark.createDataFrame([], "user_id long, receiver_id long, time timestamp_ntz, received_at timestamp_ntz, gender int, age int, os string, source string")
    old = spark.createDataFrame([(dt.date(2024, 1, 6), "os", "iOS", 1, 1, 1, 1, 1, 1)], SLICE_SCHEMA)
    path = _fresh("empty") + "/t"
    got = slice_load.daily_slice_load(feed, msgs, path, "2024-01-07 23:00:00", old)
    assert got.count() == 0
    again = slice_load.daily_slice_load(feed, msgs, path, "2024-01-06 23:00:00", old)
    assert {r["dimensions"] for r in again.collect()} == {"os", "gender", "age"}


def test_publish_sends_each_key_once_and_keeps_text_bytes(spark):
    # Made-up report texts with Unicode and line breaks, for the test only.
    texts = ["Report\n• dau: 1 (+2.00%)", "Отчёт\r\n🚀 up", "Report\n• dau: 1 (+2.00%)"]
    period = dt.datetime(2024, 1, 2)
    cands = spark.createDataFrame(
        [("feed_report", period, "report", texts[0]), ("alert", period, "ctr", texts[1]), ("feed_report", period, "report", texts[2])],
        "kind string, period timestamp_ntz, metric string, text string",
    )
    path = _fresh("outbox") + "/outbox"
    first = publish(cands, path).collect()
    assert sorted(r["text"] for r in first) == sorted([texts[0], texts[1]])
    assert publish(cands, path).count() == 0
    stored = spark.read.schema(OUTBOX_SCHEMA).parquet(path)
    assert stored.count() == 2 and stored.where("sent_at IS NULL").count() == 0


def _units(spark, n_a: int, n_b: int):
    rows = [(2, i, i % 3, 5 + i % 4) for i in range(n_a)] + [(3, 10_000 + i, i % 2, 4) for i in range(n_b)]
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long").withColumn(
        "ctr", F.col("likes") / F.col("views")
    )


def test_samples_are_exact_uniform_and_repeatable(spark):
    units = _units(spark, 40, 25)
    size, reps = 20, 300
    drawn = resampling.sample_groups(units, ["exp_group"], size, reps, seed=11)
    per = drawn.groupBy("exp_group", "replicate").agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("d"))
    assert per.where((F.col("n") != size) | (F.col("d") != size)).count() == 0
    assert per.count() == 2 * reps
    again = resampling.sample_groups(units.repartition(7), ["exp_group"], size, reps, seed=11)
    assert _rows(drawn.select("exp_group", "replicate", "user_id")) == _rows(again.select("exp_group", "replicate", "user_id"))
    for group, n in [(2, 40), (3, 25)]:
        p = size / n
        counts = drawn.where(F.col("exp_group") == group).groupBy("user_id").count().collect()
        assert len(counts) == n
        bound = 5 * math.sqrt(reps * p * (1 - p))
        assert all(abs(r["count"] - reps * p) <= bound for r in counts)


def test_sample_larger_than_group_is_an_error(spark):
    with pytest.raises(resampling.SampleTooLarge):
        resampling.sample_groups(_units(spark, 10, 30), ["exp_group"], 20, 5, seed=1).collect()


def test_poisson_weights_have_unit_mean_and_variance(spark):
    from pulsemetrics.functions.hashing import poisson1_weight

    w = spark.range(300_000).select(poisson1_weight(F.lit(3), F.col("id")).alias("w"))
    stats = w.agg(F.avg("w"), F.var_samp("w")).collect()[0]
    assert abs(stats[0] - 1) < 0.01 and abs(stats[1] - 1) < 0.02


def test_bootstrap_is_repeatable_and_centered(spark):
    units = _units(spark, 400, 300)
    boot = resampling.poisson_bootstrap(units, ["exp_group"], 400, seed=5)
    again = resampling.poisson_bootstrap(units.repartition(3), ["exp_group"], 400, seed=5)
    assert _rows(boot) == _rows(again)
    for g in (2, 3):
        mine = units.where(F.col("exp_group") == g).toPandas()
        pooled = mine.likes.sum() / mine.views.sum()
        delta = math.sqrt(((mine.likes - pooled * mine.views) ** 2).sum()) / mine.views.sum()
        s = boot.where(F.col("exp_group") == g).agg(F.avg("ctr"), F.stddev("ctr")).collect()[0]
        assert abs(s[0] - pooled) <= 4 * s[1] / math.sqrt(400)
        assert abs(s[1] - delta) <= 0.15 * delta


def _split_logs(src: str, parts: int = 3) -> str:
    """Copies both logs into ``parts`` files each, in stored (landing) order, to arrive one by one."""
    out = _fresh("stream-src")
    for name in ["feed_actions", "message_actions"]:
        table = pq.read_table(table_path(src, name))
        step = math.ceil(table.num_rows / parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(out, f"{name}-{i}.parquet"))
    return out


def test_stream_buckets_equal_batch_on_closed_buckets_and_survive_restart(spark, sf001):
    src = _split_logs(sf001)
    work = _fresh("stream")
    delay = "49 hours"
    for _ in range(2):
        feed = read_log_stream(spark, src, "feed_actions", "feed", max_files=1)
        msgs = read_log_stream(spark, src, "message_actions", "message", max_files=1)
        q = start_bucket_history(bucket_stream(feed, msgs, delay), f"{work}/h", f"{work}/c")
        q.processAllAvailable()
        q.stop()
    got = spark.read.parquet(f"{work}/h")
    assert got.groupBy("ts").count().where("count > 1").count() == 0
    batch = buckets.bucket_metrics(common.feed(spark, sf001), common.messages(spark, sf001))
    latest = common.feed(spark, sf001).unionByName(common.messages(spark, sf001), allowMissingColumns=True).agg(F.max("time")).collect()[0][0]
    cutoff = latest - dt.timedelta(hours=49) - dt.timedelta(minutes=15)
    closed = batch.where(F.col("ts") + F.expr("INTERVAL 15 MINUTES") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    emitted = {r["ts"] for r in got.select("ts").collect()}
    assert {r["ts"] for r in closed.select("ts").collect()} <= emitted
    assert _rows(got.select(*buckets.BUCKET_COLUMNS)) == _rows(batch.where(F.col("ts").isin(list(emitted))))


def _write(pdf, path: str) -> None:
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")


def test_rows_far_behind_the_watermark_are_dropped(spark):
    src = _fresh("late")
    early = feed_rows(spark, [(1, "view", "2024-01-05 10:00:00"), (1, "view", "2024-01-05 12:00:00")]).toPandas()
    late = feed_rows(spark, [(2, "view", "2024-01-05 10:01:00"), (2, "view", "2024-01-05 13:00:00")]).toPandas()
    msg = spark.createDataFrame(
        [(1, 2, dt.datetime(2024, 1, 5, 10, 5), dt.datetime(2024, 1, 5, 10, 5), 0, 30, "iOS", "ads"),
         (1, 2, dt.datetime(2024, 1, 5, 12, 5), dt.datetime(2024, 1, 5, 12, 5), 0, 30, "iOS", "ads")],
        "user_id long, receiver_id long, time timestamp_ntz, received_at timestamp_ntz, gender int, age int, os string, source string",
    ).toPandas()
    _write(early, os.path.join(src, "feed_actions-0.parquet"))
    _write(msg, os.path.join(src, "message_actions-0.parquet"))
    work = _fresh("late-out")
    for step in range(2):
        if step == 1:
            _write(late, os.path.join(src, "feed_actions-1.parquet"))
        feed = read_log_stream(spark, src, "feed_actions", "feed", max_files=1)
        msgs = read_log_stream(spark, src, "message_actions", "message", max_files=1)
        q = start_bucket_history(bucket_stream(feed, msgs, "30 minutes"), f"{work}/h", f"{work}/c")
        q.processAllAvailable()
        q.stop()
    got = {r["ts"]: r["users_feed"] for r in spark.read.parquet(f"{work}/h").collect()}
    assert got.get(dt.datetime(2024, 1, 5, 10, 0)) == 1


def _repeated_keys(outbox) -> int:
    return outbox.groupBy("period", "metric").count().where("count > 1").count()


def test_stream_alerts_equal_batch_scoring_of_emitted_buckets(spark, sf001):
    src = _split_logs(sf001)
    work = _fresh("stream-alerts")
    outbox = f"{work}/outbox"
    spark.read.schema(OUTBOX_SCHEMA).parquet(table_path(sf001, "sent_messages")).write.parquet(outbox)
    for _ in range(2):
        feed = read_log_stream(spark, src, "feed_actions", "feed", max_files=1)
        msgs = read_log_stream(spark, src, "message_actions", "message", max_files=1)
        q = start_alert_stream(bucket_stream(feed, msgs, "49 hours"), f"{work}/h", f"{work}/a", outbox, f"{work}/c")
        q.processAllAvailable()
        q.stop()
    history = spark.read.parquet(f"{work}/h").drop("batch_id")
    alerts = spark.read.parquet(f"{work}/a")
    want = seasonal.detect_anomalies(history, buckets.ALERT_METRICS).where("is_alert")
    assert _rows(alerts.select("ts", "metric", "current_value")) == _rows(want.select("ts", "metric", "current_value"))
    seed = spark.read.schema(OUTBOX_SCHEMA).parquet(table_path(sf001, "sent_messages")).where("kind = 'alert'")
    sent = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox).where("kind = 'alert'")
    added = sent.count() - seed.count()
    new_keys = alerts.select(F.col("ts").alias("period"), "metric").join(seed.select("period", "metric"), ["period", "metric"], "left_anti")
    assert added == new_keys.distinct().count()
    assert _repeated_keys(sent) == _repeated_keys(seed)


def test_experiment_units_respect_plan_dates_and_groups(spark):
    feed = feed_rows(
        spark,
        [
            (1, "like", "2024-03-04 00:00:00", "iOS", 0, 30, "ads", 1),
            (1, "view", "2024-03-10 23:59:59", "iOS", 0, 30, "ads", 1),
            (2, "view", "2024-03-11 00:00:00", "iOS", 0, 30, "ads", 2),
            (3, "view", "2024-03-05 10:00:00", "iOS", 0, 30, "ads", 4),
            (4, "share", "2024-03-05 10:00:00", "iOS", 0, 30, "ads", 2),
        ],
    )
    plans = spark.createDataFrame(
        [("ab", "ab", "s", 5, dt.date(2024, 3, 4), dt.date(2024, 3, 10), 1, 2)],
        "exp_name string, kind string, salt string, n_groups int, start_date date, end_date date, group_a int, group_b int",
    )
    got = {r["user_id"]: r for r in experiments.experiment_units(feed, plans).collect()}
    assert set(got) == {1, 4}
    assert (got[1]["likes"], got[1]["views"], got[1]["ctr"]) == (1, 1, 1.0)
    assert (got[4]["likes"], got[4]["views"], got[4]["ctr"]) == (0, 0, None)
    control = experiments.control_ratios(feed, plans).collect()[0]
    assert control["control_ctr"] == 1.0


def test_windows_prune_date_partitions_of_a_partitioned_log(spark):
    from pulsemetrics.operators import filters
    from pulsemetrics.sources.logs import read_feed_actions

    feed = feed_rows(
        spark,
        [(1, "view", "2024-01-20 10:00:00"), (2, "view", "2024-01-22 00:00:00"), (3, "like", "2024-01-28 23:59:59"), (4, "view", "2024-01-29 00:00:00")],
    )
    path = _fresh("partitioned") + "/feed"
    feed.withColumn("event_date", F.to_date("time")).write.partitionBy("event_date").parquet(path)
    window = filters.trailing_days(read_feed_actions(spark, path), "2024-01-29 11:00:00", 7)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted(r["user_id"] for r in window.collect()) == [2, 3]


def test_loads_flag_and_quarantine_rows_missing_keys(spark):
    from pulsemetrics.jobs import logs

    folder = _fresh("raw")
    feed = spark.createDataFrame(
        [
            (1, 10, "view", dt.datetime(2024, 1, 1, 10), 0, None, None),
            (None, 10, "like", dt.datetime(2024, 1, 1, 10), 1, 20, "iOS"),
            (2, 11, "share", dt.datetime(2024, 1, 1, 11), 1, 20, "iOS"),
            (3, 12, "view ", None, 2, 30, "Android"),
            (3, 12, None, dt.datetime(2024, 1, 1, 12), 2, 30, "Android"),
            (1, 10, "view", dt.datetime(2024, 1, 1, 10), 0, None, None),
        ],
        "user_id long, post_id long, action string, time timestamp_ntz, gender int, age int, os string",
    ).select("*", F.col("time").alias("received_at"), F.lit("ads").alias("source"), F.lit(1).alias("exp_group"))
    feed.coalesce(1).write.parquet(os.path.join(folder, "feed_actions.parquet"))
    got = logs.load_feed_actions(spark, folder)
    rows = sorted((r["user_id"] or 0, r["action"] or "", r["valid"], r["known_action"]) for r in got.collect())
    assert rows == [(0, "like", False, True), (1, "view", True, True), (1, "view", True, True), (2, "share", True, False), (3, "", False, False), (3, "view ", False, False)]
    messages = spark.createDataFrame(
        [(1, 2, dt.datetime(2024, 1, 1, 10)), (1, None, dt.datetime(2024, 1, 1, 10)), (5, 5, dt.datetime(2024, 1, 1, 11))],
        "user_id long, reciever_id long, time timestamp_ntz",
    ).select("*", F.col("time").alias("received_at"), F.lit(0).alias("gender"), F.lit(30).alias("age"), F.lit("iOS").alias("os"), F.lit("ads").alias("source"))
    messages.coalesce(1).write.parquet(os.path.join(folder, "message_actions.parquet"))
    got = sorted((r["user_id"], r["receiver_id"] or 0, r["valid"]) for r in logs.load_message_actions(spark, folder).collect())
    assert got == [(1, 0, False), (1, 2, True), (5, 5, True)]


def test_alerts_from_stored_bucket_history_equal_alerts_from_logs(spark, sf01):
    from pulsemetrics.plans.alerts import anomaly_alerts, judge_latest_bucket

    feed, msgs = common.feed(spark, sf01), common.messages(spark, sf01)
    history = _fresh("history") + "/buckets"
    buckets.bucket_metrics(feed, msgs).write.parquet(history)
    stored = spark.read.parquet(history)
    raised = 0
    for as_of in ["2024-03-21 09:40:00", "2024-02-10 00:00:00", "2024-04-20 12:50:00"]:
        from_logs = _rows(anomaly_alerts(feed, msgs, as_of))
        assert _rows(judge_latest_bucket(stored, as_of)) == from_logs
        raised += len(from_logs)
    assert raised > 0


def test_new_users_from_the_user_day_table_equal_the_log_scan(spark, odd):
    from pulsemetrics.operators import kpis
    from pulsemetrics.plans.slice_load import day_range
    from pulsemetrics.plans.user_days import load_user_days, read_user_days

    feed, msgs = common.feed(spark, odd), common.messages(spark, odd)
    path = _fresh("user-days") + "/t"
    load_user_days(feed, msgs, path, day_range("2024-01-01", "2024-02-29"))
    load_user_days(feed, msgs, path, day_range("2024-03-01", "2024-04-30"))
    load_user_days(feed, msgs, path, day_range("2024-03-10", "2024-03-12"))
    table = read_user_days(spark, path)
    assert _rows(table) == _rows(kpis.user_day_sources(feed, msgs))
    for as_of in ["2024-04-29 11:00:00", "2024-02-05 11:00:00"]:
        assert _rows(kpis.new_users_from_user_days(table, as_of)) == _rows(kpis.new_users_by_source(feed, msgs, as_of))
        assert _rows(kpis.first_seen_from_user_days(table, as_of)) == _rows(kpis.first_seen(feed, msgs, as_of))


def test_control_ratios_from_the_group_day_table_equal_the_log_scan(spark, odd):
    from pulsemetrics.operators import experiments as ex
    from pulsemetrics.plans.slice_load import day_range
    from pulsemetrics.plans.user_days import load_group_days, read_group_days

    feed, plans = common.feed(spark, odd), common.experiments(spark, odd)
    path = _fresh("group-days") + "/t"
    load_group_days(feed, path, day_range("2024-01-01", "2024-04-30"))
    load_group_days(feed, path, day_range("2024-02-01", "2024-02-03"))
    counts = read_group_days(spark, path)
    got = {r["exp_name"]: r["control_ctr"] for r in ex.control_ratios_from_counts(counts, plans).collect()}
    want = {r["exp_name"]: r["control_ctr"] for r in ex.control_ratios(feed, plans).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_buckets_ignore_the_session_time_zone(spark):
    from pulsemetrics.operators import activity

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        src = _fresh("zones")
        # 02:30 on 2024-03-10 does not exist in New York and 01:30 on 2024-11-03 happens twice there.
        times = ["2024-03-10 02:30:00", "2024-03-10 03:05:00", "2024-11-03 01:30:00", "2024-11-03 01:50:00", "2024-11-06 10:00:00"]
        feed = feed_rows(spark, [(i, "view", t) for i, t in enumerate(times)])
        msgs = spark.createDataFrame(
            [(9, 1, dt.datetime.fromisoformat(t), dt.datetime.fromisoformat(t), 0, 30, "iOS", "ads") for t in times],
            "user_id long, receiver_id long, time timestamp_ntz, received_at timestamp_ntz, gender int, age int, os string, source string",
        )
        keys = [(r["bucket_start"], r["hm"]) for r in activity.calendar_keys(feed).orderBy("time").collect()]
        assert keys[0] == (dt.datetime(2024, 3, 10, 2, 30), "02:30") and keys[2] == (dt.datetime(2024, 11, 3, 1, 30), "01:30")
        _write(feed.toPandas(), os.path.join(src, "feed_actions-0.parquet"))
        _write(msgs.toPandas(), os.path.join(src, "message_actions-0.parquet"))
        work = _fresh("zones-out")
        q = start_bucket_history(
            bucket_stream(read_log_stream(spark, src, "feed_actions", "feed"), read_log_stream(spark, src, "message_actions", "message"), "1 hour"),
            f"{work}/h",
            f"{work}/c",
        )
        q.processAllAvailable()
        q.stop()
        streamed = {r["ts"]: r["hm"] for r in spark.read.parquet(f"{work}/h").collect()}
        assert streamed == {
            dt.datetime(2024, 3, 10, 2, 30): "02:30",
            dt.datetime(2024, 3, 10, 3, 0): "03:00",
            dt.datetime(2024, 11, 3, 1, 30): "01:30",
            dt.datetime(2024, 11, 3, 1, 45): "01:45",
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
