"""The resampling jobs against plain-Python recomputations of the same hash-keyed draws."""

from __future__ import annotations

import math
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from pulsemetrics.functions.hashing import poisson1_thresholds
from pulsemetrics.operators import resampling, series

SEED = 42  # the seed Spark's xxhash64 starts from


def spark_xxhash64(parts) -> int:
    """Spark's ``xxhash64`` of typed values: each value's hash seeds the next."""
    h = SEED
    for kind, v in parts:
        if kind == "str":
            data = v.encode("utf-8")
        else:
            data = struct.pack("<i", v) if kind == "int" else struct.pack("<q", v)
        h = xxhash.xxh64_intdigest(data, h)
    return h - (1 << 64) if h >= (1 << 63) else h


def _units(spark):
    rows = [(2, 1000 + 7 * i, i % 4, 3 + i % 5) for i in range(30)] + [(3, 5000 + 11 * i, (i * 3) % 5, 2 + i % 6) for i in range(25)]
    return rows, spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long").withColumn(
        "ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double"))
    )


def _numbered(rows):
    by_group = {}
    for g, u, _, _ in rows:
        by_group.setdefault(g, []).append(u)
    out = {}
    for g, users in by_group.items():
        out[g] = sorted(users, key=lambda u: (spark_xxhash64([("long", u)]) % resampling.INDEX_BUCKETS, u))
    return out


def _draw(numbered, group, replicate, size, seed):
    users = numbered[group]
    picked, seen, j = [], set(), 0
    while len(picked) < size:
        idx = spark_xxhash64([("int", seed), ("int", group), ("long", replicate), ("int", j)]) % len(users)
        if idx not in seen:
            seen.add(idx)
            picked.append(users[idx])
        j += 1
    return picked


def test_samples_equal_python_draws(spark):
    rows, units = _units(spark)
    size, reps, seed = 10, 40, 9
    got = {}
    for r in resampling.sample_groups(units, ["exp_group"], size, reps, seed).collect():
        got.setdefault((r["exp_group"], r["replicate"]), set()).add(r["user_id"])
    numbered = _numbered(rows)
    for g in (2, 3):
        for rep in range(reps):
            assert got[(g, rep)] == set(_draw(numbered, g, rep, size, seed))


def test_bootstrap_equals_python_weights(spark):
    rows, units = _units(spark)
    reps, seed = 30, 4
    thresholds = poisson1_thresholds()
    got = {(r["exp_group"], r["replicate"]): r["ctr"] for r in resampling.poisson_bootstrap(units, ["exp_group"], reps, seed).collect()}
    for g in (2, 3):
        for rep in range(reps):
            num = den = 0
            for grp, user, likes, views in rows:
                if grp != g:
                    continue
                h = spark_xxhash64([("int", seed), ("int", rep), ("int", g), ("long", user)])
                u = (h % (1 << 64)) >> 32
                w = sum(u >= t for t in thresholds)
                num += w * likes
                den += w * views
            want = num / den if den else None
            assert (want is None and got[(g, rep)] is None) or math.isclose(got[(g, rep)], want, rel_tol=1e-12)


def _t_two_sided(t: float, dof: float, steps: int = 20000) -> float:
    theta = math.atan(abs(t) / math.sqrt(dof))
    h = theta / steps
    total = 0.0
    for k in range(steps + 1):
        w = 1 if k in (0, steps) else (4 if k % 2 else 2)
        total += w * math.cos(k * h) ** (dof - 1)
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)
    return 1 - 2 * c * total * h / 3


def _student(a, b):
    na, nb = len(a), len(b)
    ma, mb = sum(a) / na, sum(b) / nb
    va = sum((x - ma) ** 2 for x in a) / (na - 1)
    vb = sum((x - mb) ** 2 for x in b) / (nb - 1)
    dof = na + nb - 2
    s2 = ((na - 1) * va + (nb - 1) * vb) / dof
    t = (ma - mb) / math.sqrt(s2 * (1 / na + 1 / nb))
    return t, _t_two_sided(t, dof)


@pytest.mark.parametrize("bins", [3, 10, 30])
def test_histogram_equals_python_binning(spark, bins):
    values = [0.0, 0.05, 0.1, 0.1, 0.33, 0.5, 0.51, 0.9, 1.0, 1.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "p_value double")
    got = [r["count"] for r in series.histogram(df, "p_value", bins, constant="first").orderBy("bin").collect()]
    lo, hi = min(values), max(values)
    width = (hi - lo) / bins
    want = [0] * bins
    for v in values:
        want[min(int(math.floor((v - lo) / width)) + 1, bins) - 1] += 1
    assert got == want


def _rule(cur, day, week, threshold=0.25):
    def dev(c, b):
        if c is None or b is None or (c == 0 and b == 0):
            return None
        return c / b - 1 if c <= b else b / c - 1

    dd, dw = dev(cur, day), dev(cur, week)
    if day is None or week is None:
        return dd, dw, False
    if min(day, week) <= cur <= max(day, week):
        return dd, dw, False
    alert = dd is not None and dw is not None and abs(dd) >= threshold and abs(dw) >= threshold
    return dd, dw, alert


def test_anomaly_rule_equals_python_on_generated_cases(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from pulsemetrics.operators.seasonal import score_anomalies

    value = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 3.0, 4.0, 75.0, 100.0]), st.integers(0, 500).map(float))
    cases = []

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.integers(0, 500).map(float), value, value)
    def collect(cur, day, week):
        cases.append((cur, day, week))

    collect()
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, value double, day_ago double, week_ago double")
    got = {r["i"]: r for r in score_anomalies(df, 0.25).collect()}
    for i, (cur, day, week) in enumerate(cases):
        dd, dw, alert = _rule(cur, day, week)
        r = got[i]
        for want, have in [(dd, r["diff_day"]), (dw, r["diff_week"])]:
            assert (want is None and have is None) or math.isclose(want, have, rel_tol=1e-12, abs_tol=1e-15), (cur, day, week, r)
        assert r["is_alert"] is alert, (cur, day, week, r)


def test_histograms_equal_python_on_generated_series(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    series_list = []

    @settings(max_examples=40, deadline=None, database=None)
    @given(st.lists(st.one_of(st.floats(0, 1, allow_nan=False), st.sampled_from([0.0, 0.25, 1.0])), min_size=1, max_size=30))
    def collect(values):
        series_list.append(values)

    collect()
    rows = [(i, v) for i, values in enumerate(series_list) for v in values]
    df = spark.createDataFrame(rows, "s int, v double")
    bins = 7
    got = {}
    for r in series.histogram(df, "v", bins, by=["s"]).collect():
        got.setdefault(r["s"], {})[r["bin"]] = r["count"]
    for i, values in enumerate(series_list):
        lo, hi = min(values), max(values)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / float(bins)
        want = {b: 0 for b in range(1, bins + 1)}
        for v in values:
            want[max(1, min(int(math.floor((v - lo) / width)) + 1, bins))] += 1
        assert got[i] == want, (values, got[i], want)


def _welch(a, b):
    na, nb = len(a), len(b)
    ma, mb = sum(a) / na, sum(b) / nb
    va = sum((x - ma) ** 2 for x in a) / (na - 1) / na
    vb = sum((x - mb) ** 2 for x in b) / (nb - 1) / nb
    t = (ma - mb) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (na - 1) + vb**2 / (nb - 1))
    return t, dof, _t_two_sided(t, dof)


def test_group_assignment_equals_python_big_integers(spark):
    import hashlib

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from pulsemetrics.operators.experiments import assign_groups

    cases = []

    @settings(max_examples=20, deadline=None, database=None)
    @given(st.text(alphabet="abcxyz-_09", min_size=1, max_size=12), st.integers(2, 2**31 - 1))
    def collect(salt, n):
        cases.append({"exp_name": f"p{len(cases)}", "salt": salt, "n_groups": n})

    collect()
    users = spark.createDataFrame([(u,) for u in [0, 1, 7, 123456789, 2**40 + 3]], "user_id long")
    got = {(r["exp_name"], r["user_id"]): r["exp_group"] for r in assign_groups(users, cases).collect()}
    for c in cases:
        for u in [0, 1, 7, 123456789, 2**40 + 3]:
            want = int(hashlib.md5(f"{u}-{c['salt']}".encode()).hexdigest(), 16) % c["n_groups"]
            assert got[(c["exp_name"], u)] == want


def test_samples_with_a_named_stratum_equal_python_draws(spark):
    rows, units = _units(spark)
    named = units.withColumn("exp_name", F.lit("aa_plan"))
    size, reps, seed = 8, 15, 21
    got = {}
    for r in resampling.sample_groups(named, ["exp_name", "exp_group"], size, reps, seed).collect():
        got.setdefault((r["exp_group"], r["replicate"]), set()).add(r["user_id"])
    numbered = _numbered(rows)
    for g in (2, 3):
        users = numbered[g]
        for rep in range(reps):
            picked, seen, j = [], set(), 0
            while len(picked) < size:
                h = spark_xxhash64([("int", seed), ("str", "aa_plan"), ("int", g), ("long", rep), ("int", j)])
                idx = h % len(users)
                if idx not in seen:
                    seen.add(idx)
                    picked.append(users[idx])
                j += 1
            assert got[(g, rep)] == set(picked)
