"""Nearest neighbours by inner product from randomly rotated one-bit codes.

Each vector is rotated into a space of more dimensions and stored as the signs there, packed
into bits, with two correction scalars. They give an estimate of an inner product and a bound of
its error. The vectors with the best estimates are ranked by their exact products first; then
only those whose upper bound reaches the k-th best of these follow.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemetrics.llm.batches import with_batch_columns
from pulsemetrics.session import materialize

#: Width of the error bound in standard deviations of the estimate.
ERROR_WIDTH = 3.0
#: Bits of a code for each component of a vector. More bits narrow the error bound.
BITS_PER_COMPONENT = 8
#: Vectors ranked exactly before the bounds decide, for each neighbour that is wanted.
FIRST_RANKED = 4
#: Vectors in a block of the index, and queries that go through it together.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part in a search.

    Left out are rows without an id, null, empty and zero vectors, those with a null or
    non-finite component, and those that differ in length from most others. Of rows that
    share a vec_id the smallest vector stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.where(F.size("embedding") == (usual["n"] if usual else 0))
    return good.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@functools.lru_cache(maxsize=1)
def _rotation(size: int) -> np.ndarray:
    """The rows of a random rotation that vectors of ``size``, filled up with zeros, meet."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size * BITS_PER_COMPONENT, size)))[0].T


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_codes(vectors: DataFrame) -> DataFrame:
    """``vectors`` with code, the packed signs, norm, and agreement, the inner product of the
    rotated unit vector with the unit vector of its signs."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not batch.num_rows:
            return [pa.array([], pa.binary()), pa.array([], pa.float64()), pa.array([], pa.float64())]
        x = _matrix(batch.column("embedding"))
        norm = np.linalg.norm(x, axis=1)
        rotated = (x / norm[:, None]) @ _rotation(x.shape[1])
        codes = [bits.tobytes() for bits in np.packbits(rotated > 0, axis=1)]
        return [pa.array(codes, pa.binary()), pa.array(norm), pa.array(np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]))]

    fields = [("code", T.BinaryType()), ("norm", T.DoubleType()), ("agreement", T.DoubleType())]
    return with_batch_columns(vectors, compute, [T.StructField(n, t) for n, t in fields])


def ranked_exactly(query: np.ndarray, x: np.ndarray, estimate: np.ndarray, spread: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` that can be among the k best for ``query``, and their inner products.

    Estimates of -inf mark vectors that take no part.
    """
    n_first = FIRST_RANKED * k
    cut = np.partition(estimate, -n_first)[-n_first] if len(estimate) > n_first else -np.inf
    first = np.flatnonzero((estimate >= cut) & (estimate > -np.inf))
    score = (x[first] * query).sum(axis=1)
    least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
    more = np.flatnonzero((estimate + spread >= least) & (estimate < cut))
    return np.concatenate([first, more]), np.concatenate([score, (x[more] * query).sum(axis=1)])


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The k best of a block for each query, ranked by exact inner products."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and block.num_rows:
        q, x = _matrix(queries["embedding"]), _matrix(block["embedding"])
        ids, own = block["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        rotation = _rotation(x.shape[1])
        bits = rotation.shape[1]
        packed = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(len(x), -1)
        signs = np.unpackbits(packed, axis=1, count=bits).astype(np.float32) * 2 - 1
        norm, agreement = block["norm"].to_numpy(), block["agreement"].to_numpy()
        scale = norm / (agreement * np.sqrt(bits))
        error = ERROR_WIDTH * norm * np.sqrt(np.maximum(0, 1 - agreement**2) / (bits - 1)) / agreement
        rotated = (q @ rotation).astype(np.float32)
        for i in range(0, len(q), 256):
            estimates = (rotated[i : i + 256] @ signs.T) * scale
            for j, estimate in enumerate(estimates, i):
                estimate[ids == own[j]] = -np.inf
                near, score = ranked_exactly(q[j], x, estimate, error * np.linalg.norm(q[j]) + 1e-6, k)
                best = np.lexsort((ids[near], -score))[:k]
                out["query_id"].append(np.full(len(best), own[j]))
                out["vec_id"].append(ids[near][best])
                out["score"].append(score[best])
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({n: np.concatenate([*v, np.empty(0, kinds[n])]).astype(kinds[n]) for n, v in out.items()})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors of each query but itself.

    ``is_query`` selects the queries among ``vectors`` (vec_id, embedding). All vectors are
    candidates. Ties go to the smaller vec_id. A query has fewer rows only if there are fewer
    candidates. Vectors are dealt into blocks of even size by a hash of their id, so a vector
    that many rows repeat fills no block; each query block meets each of them once.
    """
    usable = materialize(add_codes(usable_vectors(vectors)))
    queries = usable.where(is_query).select("vec_id", "embedding")
    n_blocks = usable.count() // BLOCK_ROWS + 1
    n_groups = queries.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        other_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own), other_blocks)

    left = dealt(queries, "group", n_groups, "block", n_blocks).groupBy("block", "group")
    right = dealt(usable, "block", n_blocks, "group", n_groups).groupBy("block", "group")
    found = left.cogroup(right).applyInArrow(
        lambda q, x: _search_block(q, x, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
