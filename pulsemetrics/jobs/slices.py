"""Jobs for the per-user activity table and the date-partitioned slice table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsemetrics.functions.columns import parse_day
from pulsemetrics.jobs import common
from pulsemetrics.operators import slices
from pulsemetrics.plans import slice_load
from pulsemetrics.session import new_work_dir
from pulsemetrics.sources.logs import SLICE_SCHEMA, read_slices, table_path


def user_feed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes and views per user, day, OS, gender and age."""
    return slices.user_feed_stats(common.feed(spark, tables_dir))


def user_sent_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent and distinct recipients per sender, day, OS, gender and age."""
    return slices.user_sent_stats(common.messages(spark, tables_dir))


def user_received_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received and distinct senders per recipient and day."""
    return slices.user_received_stats(common.messages(spark, tables_dir))


def user_messaging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and received counts of users who both sent and received on a day."""
    return slices.user_messaging(common.messages(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user daily activity table of feed and messenger counters."""
    return slices.user_activity(common.feed(spark, tables_dir), common.messages(spark, tables_dir))


def dimension_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity sums by OS, gender and age, stacked."""
    return slices.dimension_slices(slices.user_activity(common.feed(spark, tables_dir), common.messages(spark, tables_dir)))


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_slices(spark, table_path(tables_dir, "slice_archive")).select(*SLICE_SCHEMA.fieldNames())


def _slice_table(spark: SparkSession, path: str | None) -> str:
    return path or new_work_dir(spark, "slices") + "/slices"


def daily_slice_load(
    spark: SparkSession, tables_dir: str, as_of: str = common.SLICE_AS_OF, slice_table: str | None = None
) -> DataFrame:
    """The nightly load of the day before ``as_of`` into the table at the path ``slice_table``.

    A table that doesn't exist yet starts as the stored archive. Without a path, the load goes
    to a new table. The same holds for the other loads.
    """
    return slice_load.daily_slice_load(
        common.feed(spark, tables_dir),
        common.messages(spark, tables_dir),
        _slice_table(spark, slice_table),
        as_of,
        _archive(spark, tables_dir),
    )


def slice_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: str = common.BACKFILL_START,
    end: str = common.BACKFILL_END,
    slice_table: str | None = None,
) -> DataFrame:
    """Rebuilds the days ``start`` to ``end`` of the slice table in one run."""
    return slice_load.slice_backfill(
        common.feed(spark, tables_dir),
        common.messages(spark, tables_dir),
        _slice_table(spark, slice_table),
        start,
        end,
        _archive(spark, tables_dir),
    )


def late_slice_reload(
    spark: SparkSession,
    tables_dir: str,
    last_run: str = common.LATE_LAST_RUN,
    as_of: str = common.LATE_AS_OF,
    slice_table: str | None = None,
) -> DataFrame:
    """Rebuilds only the days of the slice table that rows landed on between two nightly runs."""
    return slice_load.late_slice_reload(
        common.feed(spark, tables_dir),
        common.messages(spark, tables_dir),
        _slice_table(spark, slice_table),
        last_run,
        as_of,
        _archive(spark, tables_dir),
    )


_GENDER = "CASE WHEN gender = 0 THEN 'male' ELSE 'female' END"

USER_FEED_COUNTS_SQL = f"""
SELECT CAST(time AS DATE) AS event_date, user_id, os, {_GENDER} AS gender, age,
       CAST(count_if(action = 'like') AS BIGINT) AS likes, CAST(count_if(action = 'view') AS BIGINT) AS views
FROM feed_actions GROUP BY ALL"""

USER_SENT_COUNTS_SQL = f"""
SELECT CAST(time AS DATE) AS event_date, user_id, os, {_GENDER} AS gender, age,
       CAST(count(*) AS BIGINT) AS messages_sent, CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_received
FROM message_actions GROUP BY ALL"""

USER_RECEIVED_COUNTS_SQL = """
SELECT CAST(time AS DATE) AS event_date, receiver_id,
       CAST(count(*) AS BIGINT) AS messages_received, CAST(count(DISTINCT user_id) AS BIGINT) AS users_sent
FROM message_actions GROUP BY ALL"""

USER_MESSAGING_SQL = f"""
SELECT s.event_date, s.user_id, s.os, s.gender, s.age, s.messages_sent, s.users_received, r.messages_received, r.users_sent
FROM ({USER_SENT_COUNTS_SQL}) s JOIN ({USER_RECEIVED_COUNTS_SQL}) r
  ON s.event_date = r.event_date AND s.user_id = r.receiver_id"""

USER_ACTIVITY_SQL = f"""
SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
       coalesce(f.os, m.os) AS os, coalesce(f.gender, m.gender) AS gender, coalesce(f.age, m.age) AS age,
       coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
       coalesce(m.messages_sent, 0) AS messages_sent, coalesce(m.messages_received, 0) AS messages_received,
       coalesce(m.users_sent, 0) AS users_sent, coalesce(m.users_received, 0) AS users_received
FROM ({USER_FEED_COUNTS_SQL}) f FULL OUTER JOIN ({USER_MESSAGING_SQL}) m
  ON f.event_date IS NOT DISTINCT FROM m.event_date AND f.user_id IS NOT DISTINCT FROM m.user_id
 AND f.os IS NOT DISTINCT FROM m.os AND f.gender IS NOT DISTINCT FROM m.gender AND f.age IS NOT DISTINCT FROM m.age"""


def slices_sql(activity_sql: str) -> str:
    sums = ", ".join(
        f"CAST(sum({c}) AS BIGINT) AS {c}"
        for c in ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    )
    parts = [
        f"SELECT event_date, '{d}' AS dimensions, CAST({d} AS VARCHAR) AS dimensions_value, {sums} FROM a WHERE {d} IS NOT NULL GROUP BY 1, 2, 3"
        for d in ["os", "gender", "age"]
    ]
    return f"WITH a AS ({activity_sql})\n" + "\nUNION ALL\n".join(parts)


ACTIVITY_SLICES_SQL = slices_sql(USER_ACTIVITY_SQL)


def _load_sql(days: list[dt.date]) -> str:
    listed = ", ".join(f"DATE '{d.isoformat()}'" for d in days)
    fresh = f"SELECT * FROM ({ACTIVITY_SLICES_SQL}) WHERE event_date IN ({listed})"
    kept = f"SELECT * FROM slice_archive WHERE event_date NOT IN ({listed})"
    cols = ", ".join(SLICE_SCHEMA.fieldNames())
    return f"SELECT {cols} FROM ({kept}) UNION ALL SELECT {cols} FROM ({fresh})"


SLICE_TABLE_AFTER_DAILY_LOAD_SQL = _load_sql([parse_day(common.SLICE_AS_OF) - dt.timedelta(days=1)])
SLICE_TABLE_AFTER_BACKFILL_SQL = _load_sql(slice_load.day_range(common.BACKFILL_START, common.BACKFILL_END))

_LATE_LO, _LATE_HI = parse_day(common.LATE_LAST_RUN), parse_day(common.LATE_AS_OF)


def _landed_slices_sql() -> str:
    """The slices of all days over the rows that had landed by the run."""
    sql = ACTIVITY_SLICES_SQL
    for log in ("feed_actions", "message_actions"):
        sql = sql.replace(f"FROM {log}", f"FROM (SELECT * FROM {log} WHERE received_at < DATE '{_LATE_HI}')")
    return sql


SLICE_TABLE_AFTER_LATE_RELOAD_SQL = f"""
WITH touched AS (
  SELECT CAST(time AS DATE) AS d
  FROM (SELECT time, received_at FROM feed_actions UNION ALL SELECT time, received_at FROM message_actions)
  WHERE received_at >= DATE '{_LATE_LO}' AND received_at < DATE '{_LATE_HI}')
SELECT * FROM slice_archive WHERE event_date NOT IN (SELECT d FROM touched)
UNION ALL BY NAME SELECT * FROM ({_landed_slices_sql()}) WHERE event_date IN (SELECT d FROM touched)"""
