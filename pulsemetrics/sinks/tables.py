"""Date-partitioned Parquet tables whose days are replaced, never appended to.

Replacing a day is idempotent: a rerun with the same inputs leaves the table as it was,
and a backfill of a range equals loading its days one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pulsemetrics.session import materialize


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def create_table_if_missing(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_col: str,
    seed: DataFrame | None = None,
) -> None:
    """Create the partitioned table at ``path`` unless it exists, optionally from ``seed`` rows."""
    if table_exists(spark, path, schema):
        return
    rows = seed if seed is not None else spark.createDataFrame([], schema)
    rows.select(*schema.fieldNames()).write.mode("errorifexists").partitionBy(partition_col).parquet(path)


def replace_days(
    days_frame: DataFrame,
    path: str,
    days: list[dt.date],
    partition_col: str = "event_date",
) -> None:
    """Make the partitions of ``days`` in the table at ``path`` hold exactly ``days_frame``'s rows.

    ``days_frame`` must only hold rows dated in ``days``. The rows are checkpointed once,
    written with dynamic partition overwrite (other days are untouched), and each day
    of ``days`` without rows is overwritten by an empty partition.
    """
    spark = days_frame.sparkSession
    wanted = {d.isoformat() for d in days}
    staged = materialize(days_frame)
    present = {r[0].isoformat() for r in staged.select(partition_col).distinct().collect()}
    extra = present - wanted
    if extra:
        raise ValueError(f"rows dated outside the days being replaced: {sorted(extra)}")
    if present:
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    value_schema = T.StructType([f for f in staged.schema.fields if f.name != partition_col])
    for day in sorted(wanted - present):
        spark.createDataFrame([], value_schema).write.mode("overwrite").parquet(f"{path}/{partition_col}={day}")


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` as a table partitioned by ``partition_cols``, replacing the partitions it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)
