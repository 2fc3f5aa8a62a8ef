"""Streaming load of both logs into one clean activity table, partitioned by date.

Double deliveries agree in every column, also in their landing time. Each micro-batch is
reduced to distinct rows, and those that the table already holds are left out: only its
partitions of the same dates and its rows of the same landing times are looked at. So nothing
is kept in streaming state, and no row is ever too late. Rows are shuffled once, by date and
share of the users, which brings equal rows together and also gives few files per date.

A batch is stored under its own partition of each date, which a repeated attempt replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsemetrics.functions.columns import event_date
from pulsemetrics.sinks.tables import write_partitioned
from pulsemetrics.sources.files import matching
from pulsemetrics.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, with_feed_checks, with_message_checks

_TYPES = {f.name: f.dataType for f in (*MESSAGE_SCHEMA, *FEED_SCHEMA)}
_ORDER = ["user_id", "receiver_id", "post_id", "action", "time", "received_at", "gender", "age", "os", "source", "exp_group"]
ACTIVITY_LOG_SCHEMA = T.StructType(
    [T.StructField("log", T.StringType()), T.StructField("event_date", T.DateType()), *(T.StructField(c, _TYPES[c]) for c in _ORDER)]
)
ACTIVITY_LOG_COLUMNS = ACTIVITY_LOG_SCHEMA.fieldNames()
# A date with more rows is divided among several tasks.
SHARE_ROWS = 500_000


def activity_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs with all their columns, tagged by log, dated, and flagged ``valid``."""
    parts = []
    for name, log in (("feed", with_feed_checks(feed)), ("message", with_message_checks(messages))):
        own = [F.col(c) if c in log.columns else F.lit(None).cast(_TYPES[c]).alias(c) for c in _ORDER]
        parts.append(log.select(F.lit(name).alias("log"), event_date("time").alias("event_date"), *own, "valid"))
    return parts[0].unionByName(parts[1])


class ActivityBatchWriter:
    """The ``foreachBatch`` handler of the activity load."""

    def __init__(self, table_path: str, quarantine_path: str):
        self.table_path = table_path
        self.quarantine_path = quarantine_path

    def _stored(self, spark: SparkSession, spans: list[Row], batch: str) -> DataFrame | None:
        """What other batches stored of the dates and landing times in ``spans``."""
        paths = [p for r in spans for p in matching(spark, f"{self.table_path}/event_date={r['event_date']}/batch=*") if not p.endswith(f"/batch={batch}")]
        if not paths:
            return None
        stored = spark.read.option("basePath", self.table_path).schema(ACTIVITY_LOG_SCHEMA).parquet(*paths)
        times = [t for r in spans for t in r["landed"] if t is not None]
        if times:
            first, last = (F.lit(t.isoformat()).cast("timestamp_ntz") for t in (min(times), max(times)))
            stored = stored.where(F.col("received_at").between(first, last) | F.col("received_at").isNull())
        return stored.select(*ACTIVITY_LOG_COLUMNS)

    def new_rows(self, valid: DataFrame, batch: str) -> DataFrame:
        """The distinct rows of ``valid`` that no other batch has stored."""
        landed = F.array(F.min("received_at"), F.max("received_at"))
        spans = valid.groupBy("event_date").agg(landed.alias("landed"), F.count("*").alias("n")).collect()
        stored = self._stored(valid.sparkSession, spans, batch)
        rows = valid.withColumn("stored", F.lit(False))
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("stored", F.lit(True)))
        shares = 1 + max((r["n"] for r in spans), default=0) // SHARE_ROWS
        rows = rows.withColumn("share", F.pmod(F.xxhash64("user_id"), F.lit(shares))).repartition("event_date", "share")
        return rows.groupBy(*ACTIVITY_LOG_COLUMNS, "share").agg(F.bool_or("stored").alias("stored")).where("not stored").select(*ACTIVITY_LOG_COLUMNS)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        # Batch ids start again with a new checkpoint, so the query's own id goes with them.
        query = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = f"{query}-{batch_id}"
        rows = rows.persist()
        try:
            invalid = rows.where("not valid").select(*ACTIVITY_LOG_COLUMNS)
            invalid.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch}")
            new = self.new_rows(rows.where("valid").select(*ACTIVITY_LOG_COLUMNS), batch).withColumn("batch", F.lit(batch))
            write_partitioned(new, self.table_path, "event_date", "batch")
        finally:
            rows.unpersist()


def start_activity_log(
    feed: DataFrame, messages: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Starts the load over streams of both logs; the checkpoint makes restarts exact."""
    writer = activity_rows(feed, messages).writeStream.option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(ActivityBatchWriter(table_path, quarantine_path)).start()


def read_activity_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The activity table; empty as long as no batch has stored a row."""
    if not matching(spark, f"{table_path}/event_date=*"):
        return spark.createDataFrame([], ACTIVITY_LOG_SCHEMA)
    return spark.read.schema(ACTIVITY_LOG_SCHEMA).parquet(table_path).select(*ACTIVITY_LOG_COLUMNS)
