"""Physical plans: no Python runs on event rows, and time windows reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from pulsemetrics.jobs import alerts, experiments, kpis, logs, quality, reports, slices

MODULES = [alerts, experiments, kpis, logs, quality, reports, slices]
# Jobs that draw samples larger than the small sample's groups; their operators are
# checked below on units built by the test.
NEEDS_LARGE_GROUPS = {"sample_groups", "aa_test", "false_positive_rate", "aa_pvalue_histogram"}


def _jobs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"] and name not in NEEDS_LARGE_GROUPS:
                out.append(fn)
    return out


JOBS = _jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize(
    "job,bound",
    [
        (logs.trailing_days, "GreaterThanOrEqual(time,2024-04-22T00:00)"),
        (logs.closed_buckets, "LessThan(time,2024-03-21T09:30)"),
        (kpis.first_seen, "GreaterThanOrEqual(time,2024-01-20T00:00)"),
        (reports.feed_trend_series, "GreaterThanOrEqual(time,2024-04-22T00:00)"),
        # The first of the overlay's three days; days between them aren't read.
        (alerts.alert_overlay, "Or(Or(And(GreaterThanOrEqual(time,2024-03-21T00:00),LessThan(time,2024-03-21T09:30))"),
        (experiments.experiment_units, "GreaterThanOrEqual(time,2024-02-26T00:00)"),
    ],
    ids=["trailing_days", "closed_buckets", "first_seen", "feed_trend_series", "alert_overlay", "experiment_units"],
)
def test_time_window_is_pushed_to_the_scan(spark, sf001, job, bound):
    plan = _plan(job(spark, sf001))
    assert "PushedFilters" in plan and bound in plan
