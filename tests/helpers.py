"""Builders of small logs for hand-written cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pulsemetrics.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA


_DEFAULT = object()


def _pick(value, default):
    return default if value is _DEFAULT else value


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed_rows(spark: SparkSession, rows):
    """Rows of (user_id, action, time[, os, gender, age, source, exp_group, post_id]); omitted fields take defaults."""
    out = []
    for r in rows:
        user, action, time, *rest = r
        os_, gender, age, source, group, post = (list(rest) + [_DEFAULT] * 6)[:6]
        out.append(
            (
                user,
                _pick(post, 1),
                action,
                ts(time),
                ts(time),
                _pick(gender, 0),
                _pick(age, 30),
                _pick(os_, "iOS"),
                _pick(source, "organic"),
                _pick(group, 0),
            )
        )
    return spark.createDataFrame(out, FEED_SCHEMA)


def message_rows(spark: SparkSession, rows):
    """Rows of (user_id, receiver_id, time[, os, gender, age, source])."""
    out = []
    for r in rows:
        user, receiver, time, *rest = r
        os_, gender, age, source = (list(rest) + [_DEFAULT] * 4)[:4]
        out.append((user, receiver, ts(time), ts(time), _pick(gender, 0), _pick(age, 30), _pick(os_, "iOS"), _pick(source, "organic")))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)
