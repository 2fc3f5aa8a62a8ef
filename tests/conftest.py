"""Shared fixtures: one local Spark session, DuckDB views over the sample tables, and a
comparison of result sets that tolerates floating-point noise."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["feed_actions", "message_actions", "experiments", "sent_messages", "slice_archive"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("pulsemetrics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pulsemetrics-tests-"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-6):
    """Same multiset (or sequence) of rows; floats equal to a relative ``rel``."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: _key(tuple(_norm(x) for x in r)))
        b = sorted(b, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ at row {i}"
        for j, (p, q) in enumerate(zip(x, y)):
            p, q = _norm(p), _norm(q)
            if isinstance(p, float) or isinstance(q, float):
                if p is None or q is None:
                    assert p is None and q is None, f"row {i} col {j}: {x} vs {y}"
                else:
                    assert math.isclose(p, q, rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {x} vs {y}"
            else:
                assert p == q, f"row {i} col {j}: {x} vs {y}"
