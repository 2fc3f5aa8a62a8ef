"""Hand-written cases for the metric definitions and their edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pulsemetrics.functions import formatting, hashing
from pulsemetrics.operators import activity, buckets, experiments, filters, kpis, seasonal, series, slices
from tests.helpers import feed_rows, message_rows


def test_anomaly_truth_table(spark):
    cases = [
        (100.0, 100.0, 100.0, 0.0, 0.0, False),
        (75.0, 100.0, 100.0, -0.25, -0.25, True),
        (76.0, 100.0, 100.0, -0.24, -0.24, False),
        (125.0, 100.0, 100.0, -0.2, -0.2, False),
        (400.0, 300.0, 300.0, -0.25, -0.25, True),
        (100.0, 50.0, 200.0, -0.5, -0.5, False),
        (50.0, 100.0, 62.5, -0.5, -0.2, False),
        (0.0, 10.0, 10.0, -1.0, -1.0, True),
        (10.0, 0.0, 0.0, -1.0, -1.0, True),
        (0.0, 0.0, 10.0, None, -1.0, False),
        (10.0, None, 20.0, None, -0.5, False),
    ]
    df = spark.createDataFrame([(i, c[0], c[1], c[2]) for i, c in enumerate(cases)], "i int, value double, day_ago double, week_ago double")
    got = {r["i"]: r for r in seasonal.score_anomalies(df, 0.25).collect()}
    for i, (_, _, _, dd, dw, alert) in enumerate(cases):
        r = got[i]
        for want, have in [(dd, r["diff_day"]), (dw, r["diff_week"])]:
            assert (want is None and have is None) or math.isclose(want, have, abs_tol=1e-12), (i, r)
        assert r["is_alert"] is alert, (i, r)
    assert got[4]["direction"] == "up" and got[1]["direction"] == "down" and got[5]["direction"] is None


def test_assign_groups_known_ids(spark):
    users = spark.range(10).withColumnRenamed("id", "user_id")
    got = experiments.assign_groups(users, [{"exp_name": "x", "salt": "exp_mess_1", "n_groups": 5}])
    groups = [r["exp_group"] for r in got.orderBy("user_id").collect()]
    assert groups == [0, 2, 3, 1, 1, 3, 2, 4, 3, 1]


def test_md5_mod_equals_big_integer_modulo(spark):
    import hashlib

    ids = list(range(0, 2000, 7))
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    for n in (5, 7, 100, 2**31 - 1):
        got = [r[0] for r in df.select(hashing.assign_group("user_id", "s", n)).collect()]
        want = [int(hashlib.md5(f"{i}-s".encode()).hexdigest(), 16) % n for i in ids]
        assert got == want


def test_smoothing_and_linearization_checks(spark):
    units = spark.createDataFrame(
        [("p", 1, 1, 2, 5, 0.4), ("p", 1, 2, 0, 5, 0.0), ("p", 1, 3, 1, 0, None)],
        "exp_name string, exp_group int, user_id long, likes long, views long, ctr double",
    )
    s = {r["user_id"]: r for r in experiments.smoothed_ctr(units, 5).collect()}
    g = 3 / 10
    assert math.isclose(s[1]["smoothed_ctr"], (2 + 5 * g) / 10)
    assert math.isclose(s[3]["smoothed_ctr"], (1 + 5 * g) / 5)
    raw = {r["user_id"]: r["smoothed_ctr"] for r in experiments.smoothed_ctr(units, 0).collect()}
    assert math.isclose(raw[1], 0.4) and raw[3] is None
    lin = experiments.linearize(units.withColumn("control_ctr", F.lit(0.2))).where("user_id = 1").collect()[0]
    assert math.isclose(lin["linearized_likes"], 1.0)


def test_formatting_pieces(spark):
    df = spark.createDataFrame(
        [(0.2137, 2.3, 12345, 0.02), (0.125, 1.005, 87, -0.005), (None, None, 9995, 0.0), (1 / 3, 2.675, 0, -0.00001)],
        "ctr double, lpu double, dau long, chg double",
    )
    got = df.select(
        formatting.percent("ctr"), formatting.fixed("lpu", 2), formatting.significant("dau", 3), formatting.signed_percent("chg")
    ).collect()
    assert tuple(got[0]) == ("21.37%", "2.30", "12300", "+2.00%")
    assert tuple(got[1]) == ("12.50%", "1.01", "87", "-0.50%")
    assert tuple(got[2]) == (None, None, "10000", "+0.00%")
    assert tuple(got[3]) == ("33.33%", "2.68", "0", "+0.00%")


def test_time_windows_are_half_open(spark):
    feed = feed_rows(
        spark,
        [
            (1, "view", "2024-01-22 00:00:00"),
            (2, "view", "2024-01-28 23:59:59"),
            (3, "view", "2024-01-29 00:00:00"),
            (4, "view", "2024-01-21 23:59:59"),
        ],
    )
    got = sorted(r["user_id"] for r in filters.trailing_days(feed, "2024-01-29 11:00:00", 7).collect())
    assert got == [1, 2]
    edge = feed_rows(spark, [(1, "view", "2024-03-13 00:00:00"), (2, "view", "2024-03-21 09:29:59"), (3, "view", "2024-03-21 09:30:00")])
    assert sorted(r["user_id"] for r in filters.closed_buckets(edge, "2024-03-21 09:40:00").collect()) == [1, 2]
    at_midnight = filters.closed_window("2024-03-21 00:00:00", 8)
    assert at_midnight == (dt.datetime(2024, 3, 13), dt.datetime(2024, 3, 21))
    window = feed_rows(spark, [(1, "view", "2024-03-03 23:59:59", "iOS", 0, 30, "ads", 2), (2, "view", "2024-03-04 00:00:00", "iOS", 0, 30, "ads", 2), (3, "view", "2024-03-01 10:00:00", "iOS", 0, 30, "ads", 4)])
    assert [r["user_id"] for r in filters.experiment_window(window, "2024-02-26", "2024-03-03", [2, 3]).collect()] == [1]


def test_feed_kpis_count_exact_actions(spark):
    feed = feed_rows(
        spark,
        [
            (1, "like", "2024-01-01 10:00:00"),
            (1, "like", "2024-01-01 10:00:00"),
            (1, "view ", "2024-01-01 10:00:00"),
            (2, "Like", "2024-01-01 11:00:00"),
            (3, "share", "2024-01-02 11:00:00"),
        ],
    )
    got = {r["event_date"].isoformat(): r for r in kpis.feed_daily_kpis(feed).collect()}
    d1 = got["2024-01-01"]
    assert (d1["dau"], d1["likes"], d1["views"], d1["events"], d1["ctr"]) == (2, 2, 0, 2, None)
    assert d1["lpu"] == 1.0
    d2 = got["2024-01-02"]
    assert (d2["dau"], d2["likes"], d2["views"], d2["ctr"], d2["lpu"]) == (1, 0, 0, None, 0.0)


def test_platform_users_and_two_source_new_users(spark):
    feed = feed_rows(
        spark,
        [
            (1, "view", "2024-01-20 10:00:00", "iOS", 0, 20, "ads"),
            (1, "view", "2024-01-20 11:00:00", "Android", 0, 20, "organic"),
            (2, "view", "2024-01-20 10:00:00", None, 0, 20, "ads"),
            (3, "view", "2023-09-01 10:00:00", "iOS", 0, 20, "ads"),
            (3, "view", "2024-01-21 10:00:00", "iOS", 0, 20, "ads"),
        ],
    )
    msgs = message_rows(spark, [(9, 1, "2024-01-21 09:00:00", "Android", 1, 40, "organic")])
    users = {r["event_date"].isoformat(): tuple(r)[1:] for r in kpis.dau_by_platform(feed, msgs).collect()}
    assert users["2024-01-20"] == (2, 1, 1)
    new = {r["event_date"].isoformat(): tuple(r)[1:] for r in kpis.new_users_by_source(feed, msgs, "2024-01-25 11:00:00").collect()}
    assert new["2024-01-20"] == (3, 1, 2)
    assert new["2024-01-21"] == (2, 1, 1)


def test_user_activity_matches_null_keys_and_fans_out_received_counts(spark):
    feed = feed_rows(spark, [(1, "view", "2024-01-05 10:00:00", None, 2, None)])
    msgs = message_rows(
        spark,
        [
            (1, 2, "2024-01-05 10:00:00", None, 2, None),
            (1, 2, "2024-01-05 11:00:00", "Android", 2, None),
            (2, 1, "2024-01-05 12:00:00", "iOS", 0, 22),
        ],
    )
    act = slices.user_activity(feed, msgs).where("user_id = 1").orderBy("os").collect()
    assert len(act) == 2
    first = act[0]
    assert (first["os"], first["gender"], first["age"], first["views"], first["messages_sent"], first["messages_received"]) == (None, "female", None, 1, 1, 1)
    assert act[1]["messages_received"] == 1 and act[1]["views"] == 0
    sl = slices.dimension_slices(slices.user_activity(feed, msgs)).collect()
    per_dim = {}
    for r in sl:
        per_dim.setdefault(r["dimensions"], 0)
        per_dim[r["dimensions"]] += r["messages_sent"]
    assert per_dim["gender"] == 3
    assert per_dim["os"] == 2


def test_period_change_gives_null_for_missing_day(spark):
    long = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "m", 10.0), (dt.date(2024, 1, 3), "m", 12.0), (dt.date(2024, 1, 8), "m", 0.0), (dt.date(2024, 1, 9), "m", 5.0)],
        "event_date date, metric string, value double",
    )
    got = {r["event_date"].day: r for r in seasonal.period_change(long).collect()}
    assert got[3]["day_ago"] is None and got[3]["change_day"] is None
    assert got[8]["week_ago"] == 10.0 and math.isclose(got[8]["change_week"], -1.0)
    assert got[9]["day_ago"] == 0.0 and got[9]["change_day"] is None


def test_histogram_keeps_empty_bins_and_widens_constant_series(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 1.0), ("b", 3.0), ("b", 3.0), ("c", None)], "s string, v double")
    got = series.histogram(df, "v", 4, by=["s"]).orderBy("s", "bin").collect()
    a = [r["count"] for r in got if r["s"] == "a"]
    b = [r for r in got if r["s"] == "b"]
    assert a == [1, 0, 0, 2]
    assert [r["count"] for r in b] == [0, 0, 2, 0] and math.isclose(b[0]["lower"], 2.5)
    assert not [r for r in got if r["s"] == "c"]
    first = series.histogram(df.where("s = 'b'"), "v", 4, constant="first").orderBy("bin").collect()
    assert [r["count"] for r in first] == [2, 0, 0, 0]


def test_latest_period_may_be_older_than_yesterday(spark):
    feed = feed_rows(spark, [(1, "view", "2024-01-20 10:00:00"), (2, "like", "2024-01-22 10:00:00")])
    got = series.latest_period(kpis.feed_daily_kpis(filters.trailing_days(feed, "2024-01-25 11:00:00", 7)), "event_date").collect()
    assert [r["event_date"].isoformat() for r in got] == ["2024-01-22"]
    empty = series.latest_period(kpis.feed_daily_kpis(filters.trailing_days(feed, "2024-03-25", 7)), "event_date")
    assert empty.count() == 0


def test_buckets_need_both_logs_and_label_edges(spark):
    feed = feed_rows(spark, [(1, "view", "2024-01-05 10:15:00"), (1, "like", "2024-01-05 10:29:59"), (2, "view", "2024-01-05 10:30:00")])
    msgs = message_rows(spark, [(3, 4, "2024-01-05 10:16:00"), (3, 3, "2024-01-05 11:00:00")])
    got = buckets.bucket_metrics(feed, msgs).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["hm"], r["users_feed"], r["likes"], r["views"], r["ctr"], r["messages"], r["users_messages"]) == ("10:15", 1, 1, 1, 1.0, 1, 1)
    keys = activity.calendar_keys(feed).orderBy("time").collect()
    assert keys[2]["bucket_start"] == dt.datetime(2024, 1, 5, 10, 30) and keys[2]["week_ago_bucket"] == dt.datetime(2023, 12, 29, 10, 30)


@pytest.mark.parametrize("gender,label", [(0, "male"), (1, "female"), (2, "female"), (None, "female")])
def test_gender_labels(spark, gender, label):
    df = spark.createDataFrame([(1, gender)], "user_id long, gender int")
    assert activity.decode_gender(df).collect()[0]["gender_label"] == label


def test_load_actions_maps_columns_and_spellings(spark):
    from pulsemetrics.sources.logs import load_actions

    raw = spark.createDataFrame(
        [(1, 2, "2024-01-01 10:00:00", "2024-01-01 10:00:05", 0, 20, "iOS", "ads")],
        "uid long, reciever_id long, event_time string, received_at string, gender int, age int, os string, source string",
    )
    bound = load_actions(raw, "message", {"uid": "user_id", "event_time": "time"})
    row = bound.collect()[0]
    assert bound.columns[:3] == ["user_id", "receiver_id", "time"]
    assert row["receiver_id"] == 2 and row["time"] == dt.datetime(2024, 1, 1, 10, 0)
    with pytest.raises(ValueError):
        load_actions(raw, "clicks")


def test_conform_metrics_fills_casts_and_orders(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "k int, a int")
    got = slices.conform_metrics(df, ["a", "b"], ["k", "b", "a"]).orderBy("k").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0), (2, 0, 3)]


def test_midnight_run_sees_the_week_old_baseline_of_the_last_bucket(spark):
    from pulsemetrics.plans.alerts import anomaly_alerts

    rows, msgs = [], []
    for day, users in [(13, 4), (19, 4), (20, 1)]:
        for u in range(users):
            rows.append((u, "view", f"2024-03-{day:02d} 23:50:00"))
        msgs.append((100, 101, f"2024-03-{day:02d} 23:47:00"))
    got = anomaly_alerts(feed_rows(spark, rows), message_rows(spark, msgs), "2024-03-21 00:00:00").collect()
    by_metric = {r["metric"]: r for r in got}
    assert by_metric["users_feed"]["ts"] == dt.datetime(2024, 3, 20, 23, 45)
    assert by_metric["users_feed"]["direction"] == "down" and math.isclose(by_metric["users_feed"]["diff_week"], -0.75)


def test_experiment_units_same_with_and_without_broadcast(spark, monkeypatch):
    feed = feed_rows(
        spark,
        [
            (1, "like", "2024-03-04 10:00:00", "iOS", 0, 30, "ads", 1),
            (1, "like", "2024-03-04 10:00:00", "iOS", 0, 30, "ads", 1),
            (1, "view", "2024-03-05 10:00:00", "iOS", 0, 30, "ads", 1),
            (2, "view", "2024-03-06 10:00:00", "iOS", 0, 30, "ads", 2),
            (3, "view", "2024-03-06 10:00:00", "iOS", 0, 30, "ads", 3),
        ],
    )
    plans = spark.createDataFrame(
        [("a", "ab", "s", 5, dt.date(2024, 3, 4), dt.date(2024, 3, 10), 1, 2), ("b", "ab", "s", 5, dt.date(2024, 3, 5), dt.date(2024, 3, 6), 1, 3)],
        "exp_name string, kind string, salt string, n_groups int, start_date date, end_date date, group_a int, group_b int",
    )
    small = sorted(tuple(r) for r in experiments.experiment_units(feed, plans).collect())
    monkeypatch.setattr(experiments, "PLAN_DAYS_BROADCAST_LIMIT", 0)
    large = sorted(tuple(r) for r in experiments.experiment_units(feed, plans).collect())
    assert small == large
    assert ("a", 1, 1, 2, 1, 2.0) in small and ("b", 1, 1, 0, 1, 0.0) in small


def test_ordered_series_preview_keeps_the_first_rows_in_order(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, m), m) for m in (45, 0, 30, 15)], "ts timestamp_ntz, v int")
    assert [r["v"] for r in series.ordered_series(df, ["ts"]).collect()] == [0, 15, 30, 45]
    assert [r["v"] for r in series.ordered_series(df.repartition(3), ["ts"], 2).collect()] == [0, 15]
