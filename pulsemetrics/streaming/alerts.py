"""Streaming anomaly alerts: score each newly closed bucket against stored history.

Each micro-batch of closed buckets is handled in ``foreachBatch``:

1. the buckets are written to the history table under their date and batch id, replacing
   whatever an earlier attempt of the same batch wrote (idempotent on replay);
2. the new buckets are scored against the day- and week-old buckets of the history;
   only the folders of those dates are listed and read;
3. alert rows are written under the batch id the same way, and their texts are
   published to the outbox, which skips every (kind, period, metric) already sent.

A restart resumes from the checkpoint, so no bucket is lost or scored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsemetrics.operators.buckets import ALERT_METRICS, BUCKET_COLUMNS
from pulsemetrics.operators.seasonal import score_anomalies, unpivot_metrics
from pulsemetrics.plans.alerts import ALERT_COLUMNS, alert_messages, alert_text
from pulsemetrics.sinks.outbox import publish
from pulsemetrics.sinks.tables import write_partitioned
from pulsemetrics.sources.files import matching


def score_against_history(new: DataFrame, history: DataFrame, metrics: list[str], threshold: float) -> DataFrame:
    """Scores the ``new`` buckets with baselines looked up in ``history`` at exactly -1 and -7 days."""
    current = unpivot_metrics(new, ["ts"], metrics)
    base = unpivot_metrics(history, ["ts"], metrics)
    out = current
    for name, days in {"day_ago": 1, "week_ago": 7}.items():
        shifted = base.select("metric", (F.col("ts") + F.make_dt_interval(F.lit(days))).alias("ts"), F.col("value").alias(name))
        out = out.join(shifted, ["metric", "ts"], "left")
    return score_anomalies(out, threshold)


class AlertBatchWriter:
    """The ``foreachBatch`` handler of the streaming alert job."""

    def __init__(
        self,
        history_path: str,
        alerts_path: str,
        outbox_path: str,
        threshold: float = 0.25,
        metrics: list[str] | None = None,
        link: str | None = None,
    ):
        self.history_path = history_path
        self.alerts_path = alerts_path
        self.outbox_path = outbox_path
        self.threshold = threshold
        self.metrics = metrics or ALERT_METRICS
        self.link = link

    def _history(self, spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame | None:
        """The stored buckets in ``folders`` of the history table; None if there are no such folders."""
        paths = [p for f in folders for p in matching(spark, f"{self.history_path}/{f}")]
        if not paths:
            return None
        return spark.read.schema(schema).option("basePath", self.history_path).parquet(*paths).select(*BUCKET_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        by_date = batch.select(*BUCKET_COLUMNS).withColumn("batch_id", F.lit(batch_id)).repartition("date")
        write_partitioned(by_date, self.history_path, "date", "batch_id")
        new = self._history(spark, batch.schema, [f"date=*/batch_id={batch_id}"])
        if new is None:
            return
        dates = {r["date"] - dt.timedelta(days=k) for r in new.select("date").distinct().collect() for k in (0, 1, 7)}
        history = self._history(spark, batch.schema, [f"date={d}" for d in sorted(dates)])
        scored = score_against_history(new, history, self.metrics, self.threshold)
        alerts = scored.where("is_alert").select(
            "ts",
            "metric",
            F.col("value").alias("current_value"),
            "diff_day",
            "diff_week",
            F.when(F.col("direction") == "up", F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        )
        alerts = alerts.withColumn("text", alert_text(self.link)).select(*ALERT_COLUMNS)
        alerts_dir = f"{self.alerts_path}/batch_id={batch_id}"
        alerts.write.mode("overwrite").parquet(alerts_dir)
        written = spark.read.parquet(alerts_dir)
        if not written.isEmpty():
            publish(alert_messages(written), self.outbox_path, run=alerts_dir)


def start_alert_stream(
    buckets: DataFrame,
    history_path: str,
    alerts_path: str,
    outbox_path: str,
    checkpoint_path: str,
    threshold: float = 0.25,
    link: str | None = None,
) -> StreamingQuery:
    """Starts the alert job over a stream of closed buckets."""
    handler = AlertBatchWriter(history_path, alerts_path, outbox_path, threshold, link=link)
    return (
        buckets.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handler)
        .start()
    )
