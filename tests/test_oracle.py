"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pulsemetrics.jobs import alerts, experiments, kpis, logs, quality, recommendations, reports, slices
from tests.conftest import assert_same_rows, duck

PAIRS = [
    (logs.load_feed_actions, logs.FLAGGED_FEED_SQL),
    (logs.load_message_actions, logs.FLAGGED_MESSAGES_SQL),
    (logs.union_activity, logs.STACKED_ACTIVITY_SQL),
    (logs.distinct_user_days, logs.USER_DAY_PLATFORMS_SQL),
    (logs.calendar_keys, logs.FEED_CALENDAR_KEYS_SQL),
    (logs.decode_gender, logs.GENDER_LABELS_SQL),
    (logs.trailing_days, logs.LAST_WEEK_FEED_SQL),
    (logs.closed_buckets, logs.ALERT_SCAN_FEED_SQL),
    (logs.experiment_window, logs.EXPERIMENT_FEED_SQL),
    (kpis.feed_daily_kpis, kpis.DAILY_FEED_KPIS_SQL),
    (kpis.message_daily_kpis, kpis.DAILY_MESSAGE_KPIS_SQL),
    (kpis.dau_by_platform, kpis.DAILY_PLATFORM_USERS_SQL),
    (kpis.first_seen, kpis.FIRST_SEEN_SQL),
    (kpis.first_day_activity, kpis.FIRST_DAY_ACTIVITY_SQL),
    (kpis.new_users_by_source, kpis.NEW_USERS_BY_SOURCE_SQL),
    (kpis.app_daily_metrics, kpis.APP_DAILY_METRICS_SQL),
    (kpis.period_change, kpis.PERIOD_CHANGE_SQL),
    (kpis.daily_kpi_history, kpis.DAILY_KPI_HISTORY_SQL),
    (kpis.latest_period, kpis.LATEST_FEED_DAY_SQL),
    (kpis.format_metric, kpis.FEED_TEXT_PIECES_SQL),
    (slices.user_feed_stats, slices.USER_FEED_COUNTS_SQL),
    (slices.user_sent_stats, slices.USER_SENT_COUNTS_SQL),
    (slices.user_received_stats, slices.USER_RECEIVED_COUNTS_SQL),
    (slices.user_messaging, slices.USER_MESSAGING_SQL),
    (slices.user_activity, slices.USER_ACTIVITY_SQL),
    (slices.dimension_slices, slices.ACTIVITY_SLICES_SQL),
    (slices.daily_slice_load, slices.SLICE_TABLE_AFTER_DAILY_LOAD_SQL),
    (slices.slice_backfill, slices.SLICE_TABLE_AFTER_BACKFILL_SQL),
    (slices.late_slice_reload, slices.SLICE_TABLE_AFTER_LATE_RELOAD_SQL),
    (reports.app_report, reports.APP_REPORT_SQL),
    (reports.feed_trend_series, reports.FEED_TREND_SQL),
    (reports.app_trend_series, reports.APP_TREND_SQL),
    (alerts.feed_bucket_metrics, alerts.FEED_BUCKETS_SQL),
    (alerts.message_bucket_metrics, alerts.MESSAGE_BUCKETS_SQL),
    (alerts.bucket_metrics, alerts.BOTH_LOG_BUCKETS_SQL),
    (alerts.seasonal_baselines, alerts.BUCKET_BASELINES_SQL),
    (alerts.detect_anomalies, alerts.SCORED_BUCKETS_SQL),
    (alerts.alert_overlay, alerts.OVERLAY_SQL),
    (alerts.alert_drivers, alerts.ALERT_DRIVERS_SQL),
    (experiments.experiment_sizing, experiments.EXPERIMENT_SIZING_SQL),
    (experiments.experiment_units, experiments.UNITS_SQL),
    (experiments.group_sizes, experiments.GROUP_SIZES_SQL),
    (experiments.pooled_ratio, experiments.POOLED_CTR_SQL),
    (experiments.assign_groups, experiments.GROUP_ASSIGNMENT_SQL),
    (experiments.smoothed_ctr, experiments.SMOOTHED_CTR_SQL),
    (experiments.attach_control_ratio, experiments.UNITS_WITH_CONTROL_CTR_SQL),
    (experiments.linearize, experiments.LINEARIZED_LIKES_SQL),
    (experiments.student_ttest, experiments.AA_PLAN_CTR_STUDENT_SQL),
    (experiments.welch_ttest, experiments.AB_PLAN_CTR_WELCH_SQL),
    (experiments.ab_raw_ctr_ttest, experiments.AB_CTR_WELCH_SQL),
    (experiments.ab_smoothed_ctr_ttest, experiments.AB_SMOOTHED_CTR_WELCH_SQL),
    (experiments.linearized_ab_test, experiments.AB_LINEARIZED_WELCH_SQL),
    (experiments.compare_sensitivity, experiments.SENSITIVITY_SQL),
    (experiments.ab_report, experiments.AB_REPORT_SQL),
    (experiments.histogram, experiments.CTR_HISTOGRAM_SQL),
    (recommendations.post_recommendations, recommendations.POST_RECOMMENDATIONS_SQL),
    (quality.landing_delay_profile, quality.LANDING_PROFILE_SQL),
    (quality.report_restatement, quality.RESTATED_FIGURES_SQL),
    (quality.slice_reconciliation, quality.SLICE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck(odd).execute(sql).fetchall())


@pytest.mark.parametrize(
    "job,sql",
    [
        (kpis.feed_daily_kpis, kpis.DAILY_FEED_KPIS_SQL),
        (slices.dimension_slices, slices.ACTIVITY_SLICES_SQL),
        (alerts.detect_anomalies, alerts.SCORED_BUCKETS_SQL),
        (experiments.ab_report, experiments.AB_REPORT_SQL),
        (alerts.alert_drivers, alerts.ALERT_DRIVERS_SQL),
        (experiments.experiment_sizing, experiments.EXPERIMENT_SIZING_SQL),
        (recommendations.post_recommendations, recommendations.POST_RECOMMENDATIONS_SQL),
    ],
    ids=["feed_daily_kpis", "dimension_slices", "detect_anomalies", "ab_report", "alert_drivers", "experiment_sizing", "post_recommendations"],
)
def test_matches_reference_sql_on_sample(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01).execute(sql).fetchall())


def test_bucket_series_is_in_time_order(spark, odd):
    rows = alerts.ordered_series(spark, odd).collect()
    expected = duck(odd).execute(alerts.BUCKETS_IN_TIME_ORDER_SQL).fetchall()
    assert_same_rows(rows, expected, ordered=True)


def test_alert_job_matches_reference_values(spark, odd):
    found = alerts.anomaly_alerts(spark, odd).drop("text").collect()
    assert_same_rows(found, duck(odd).execute(alerts.LATEST_BUCKET_ALERTS_SQL).fetchall())


def test_feed_report_matches_reference_values(spark, sf01):
    got = reports.feed_report(spark, sf01).drop("text").collect()
    assert_same_rows(got, duck(sf01).execute(reports.FEED_REPORT_VALUES_SQL).fetchall())


@pytest.mark.parametrize(
    "job,sql",
    [
        (logs.calendar_keys, logs.FEED_CALENDAR_KEYS_SQL),
        (alerts.bucket_metrics, alerts.BOTH_LOG_BUCKETS_SQL),
        (alerts.alert_overlay, alerts.OVERLAY_SQL),
        (quality.landing_delay_profile, quality.LANDING_PROFILE_SQL),
        (kpis.feed_daily_kpis, kpis.DAILY_FEED_KPIS_SQL),
    ],
    ids=["calendar_keys", "bucket_metrics", "alert_overlay", "landing_delay_profile", "feed_daily_kpis"],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, odd, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = job(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(rows, duck(odd).execute(sql).fetchall())
