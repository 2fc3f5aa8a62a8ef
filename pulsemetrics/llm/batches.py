"""Helpers that the operators share: columns computed batch by batch, and written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pulsemetrics.session import new_work_dir


def with_batch_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    fields: list[T.StructField],
    drop: Sequence[str] = (),
    max_bytes: int | None = None,
) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each Arrow batch.

    A column of ``df`` that has the name of a new one is replaced. Columns named in ``drop``
    are there for ``compute`` only, and aren't sent back from Python. With ``max_bytes``,
    larger batches are worked on in parts of about that size, or of one row if that is larger.
    """
    new = {name.lower() for name in (*(f.name for f in fields), *drop)}
    kept = [c for c in df.columns if c.lower() not in new]
    schema = T.StructType([*df.select(*[df[f"`{c}`"] for c in kept]).schema.fields, *fields])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows if max_bytes is None else batch.num_rows * max_bytes // max(1, batch.nbytes)
            if rows >= batch.num_rows:
                yield batch
            else:
                yield from (batch.slice(i, max(1, rows)) for i in range(0, batch.num_rows, max(1, rows)))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch)], names=schema.names)

    return df.mapInArrow(extend, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the cluster's shared folder and reads it back.

    Cuts the lineage: what follows reads files that outlive any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
