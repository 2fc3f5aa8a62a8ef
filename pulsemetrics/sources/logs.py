"""Declared schemas and readers for the two event logs and the helper tables.

Readers never infer a schema: the declared types are applied at the scan, so a file
with a drifting type fails loudly instead of silently changing the results. Any
DataFrame with the same columns (a streaming source, a table from another store) can
be bound with :func:`bind_feed` / :func:`bind_messages` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemetrics.functions.columns import PARTITION_DATE

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Older message logs spell the recipient column this way.
MISSPELLED_RECEIVER = "reciever_id"

EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("exp_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("salt", T.StringType()),
        T.StructField("n_groups", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("group_a", T.IntegerType()),
        T.StructField("group_b", T.IntegerType()),
    ]
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("period", T.TimestampNTZType()),
        T.StructField("metric", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
    ]
)

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimensions", T.StringType()),
        T.StructField("dimensions_value", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages_received", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("users_received", T.LongType()),
        T.StructField("users_sent", T.LongType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _select_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    kept = [PARTITION_DATE] if PARTITION_DATE in df.columns else []
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] + kept)


def bind_feed(df: DataFrame) -> DataFrame:
    """Bind any DataFrame with the feed columns as the typed feed log."""
    return _select_schema(df, FEED_SCHEMA)


def bind_messages(df: DataFrame) -> DataFrame:
    """Bind any DataFrame with the message columns as the typed message log.

    A ``reciever_id`` column is taken as the recipient when ``receiver_id`` is missing.
    """
    if "receiver_id" not in df.columns and MISSPELLED_RECEIVER in df.columns:
        df = df.withColumnRenamed(MISSPELLED_RECEIVER, "receiver_id")
    return _select_schema(df, MESSAGE_SCHEMA)


def load_actions(df: DataFrame, kind: str, column_map: dict[str, str] | None = None) -> DataFrame:
    """Binds any DataFrame as the ``'feed'`` or ``'message'`` log.

    ``column_map`` renames source columns to the log's names first, e.g.
    ``{"event_time": "time", "uid": "user_id"}``; the result has the declared types.
    """
    if column_map:
        df = df.withColumnsRenamed(column_map)
    if kind == "feed":
        return bind_feed(df)
    if kind == "message":
        return bind_messages(df)
    raise ValueError("kind must be 'feed' or 'message'")


def read_feed_actions(spark: SparkSession, path: str) -> DataFrame:
    """The feed log at ``path`` (Parquet file or folder) with the declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_message_actions(spark: SparkSession, path: str) -> DataFrame:
    """The message log at ``path`` with the declared schema.

    Both spellings of the recipient column are declared; whichever the files carry
    fills ``receiver_id``.
    """
    schema = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(MISSPELLED_RECEIVER, T.LongType())])
    raw = spark.read.schema(schema).parquet(path)
    cols = [
        F.coalesce(F.col("receiver_id"), F.col(MISSPELLED_RECEIVER)).alias("receiver_id")
        if f.name == "receiver_id"
        else F.col(f.name)
        for f in MESSAGE_SCHEMA.fields
    ]
    return raw.select(cols + ([PARTITION_DATE] if PARTITION_DATE in raw.columns else []))


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPERIMENT_SCHEMA).parquet(path)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox at ``path``, whether stored as one file or partitioned by date."""
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path).select(*OUTBOX_SCHEMA.fieldNames())


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """The slice table at ``path``, whether stored as one file or partitioned by ``event_date``."""
    return spark.read.schema(SLICE_SCHEMA).parquet(path).select(*SLICE_SCHEMA.fieldNames())


def with_feed_checks(feed: DataFrame) -> DataFrame:
    """Adds ``valid`` (every key column present) and ``known_action`` (exactly view or like).

    Missing age, OS or source do not invalidate a row, and unknown actions stay valid:
    reports still count such rows as activity.
    """
    valid = F.col("user_id").isNotNull() & F.col("post_id").isNotNull() & F.col("action").isNotNull() & F.col("time").isNotNull()
    known = F.coalesce(F.col("action").isin("view", "like"), F.lit(False))
    return feed.withColumn("valid", valid).withColumn("known_action", known)


def with_message_checks(messages: DataFrame) -> DataFrame:
    """Adds ``valid``: sender, recipient and time are present. Self-messages are valid."""
    valid = F.col("user_id").isNotNull() & F.col("receiver_id").isNotNull() & F.col("time").isNotNull()
    return messages.withColumn("valid", valid)
