"""The outbox: report and alert texts, published at most once per (kind, period, metric).

Delivery to a chat service reads from this table. A publish leaves out what was already sent,
claims each of the remaining messages, and appends those it got. Runs that overlap can't both
claim a message, and a replayed or repeated run adds nothing. The table is partitioned by the
date of ``period``, and a publish reads only the dates of its candidates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pulsemetrics.session import materialize
from pulsemetrics.sinks.claims import Claims
from pulsemetrics.sources.logs import OUTBOX_SCHEMA

OUTBOX_KEY = ["kind", "period", "metric"]
#: Partition column: the date of ``period``.
PERIOD_DATE = "period_date"


def sent_keys(outbox: DataFrame) -> DataFrame:
    return outbox.select(*OUTBOX_KEY).distinct()


def unsent(candidates: DataFrame, outbox: DataFrame) -> DataFrame:
    """One candidate per key that the outbox has not yet sent; texts pass through unchanged.

    When several candidates share a key, the one with the smallest text is sent. Further
    columns of the candidates are kept.
    """
    others = [c for c in candidates.columns if c not in (*OUTBOX_KEY, "text")]
    fresh = candidates.join(sent_keys(outbox), OUTBOX_KEY, "left_anti")
    first = fresh.groupBy(*OUTBOX_KEY).agg(F.min(F.struct("text", *others)).alias("first"))
    return first.select(*OUTBOX_KEY, "first.*")


def write_outbox(messages: DataFrame, outbox_path: str, by_date: bool = True) -> None:
    """Appends messages with their ``sent_at``; few files, as there are few messages a day."""
    rows = messages.select(*OUTBOX_SCHEMA.fieldNames(), F.to_date("period").alias(PERIOD_DATE)).coalesce(1)
    if by_date:
        rows.write.mode("append").partitionBy(PERIOD_DATE).parquet(outbox_path)
    else:
        rows.drop(PERIOD_DATE).write.mode("append").parquet(outbox_path)


def publish(candidates: DataFrame, outbox_path: str, sent_at: Column | None = None, run: str | None = None) -> DataFrame:
    """Append the unsent candidates to the outbox at ``outbox_path`` and return them.

    ``run`` names the work behind the candidates. A run that broke off between its claims and
    its append finishes when it is repeated under the same name; without a name, its messages
    are free again after ``claims.PATIENCE``. The new rows are checkpointed before the append,
    so the returned frame is exactly what was written. An outbox that was stored without
    partitions stays so.
    """
    spark = candidates.sparkSession
    by_date = True
    try:
        outbox = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)
        by_date = PERIOD_DATE in outbox.columns or outbox.isEmpty()
    except AnalysisException:
        outbox = spark.createDataFrame([], OUTBOX_SCHEMA)
    if PERIOD_DATE in outbox.columns:
        dates = [r[0] for r in candidates.select(F.to_date("period")).distinct().collect()]
        outbox = outbox.where(F.col(PERIOD_DATE).isin(dates))

    fresh = materialize(unsent(candidates, outbox))
    keys = [tuple(r) for r in fresh.select(*OUTBOX_KEY).collect()]
    if keys:
        claims = Claims(spark, f"{outbox_path}/_claims", run or uuid.uuid4().hex)
        claimed = claims.take_all(keys)
        if len(claimed) < len(keys):
            schema = fresh.select(*OUTBOX_KEY).schema
            fresh = materialize(fresh.join(F.broadcast(spark.createDataFrame(claimed, schema)), OUTBOX_KEY, "left_semi"))
        stamp = sent_at if sent_at is not None else F.localtimestamp()
        write_outbox(fresh.withColumn("sent_at", stamp.cast("timestamp_ntz")), outbox_path, by_date)
    return fresh
