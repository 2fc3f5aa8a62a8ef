"""Whitening of embeddings with an exact covariance, counted in bits.

Components become integers on a grid. The bits of one place value in one dimension, taken over
many vectors, are packed into words; the population counts of two such planes' common bits,
weighted by their place values, add up to the exact sum of products. Sums are merged and
centred as integers, so the covariance is rounded once, before its eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers beyond this aren't sure to be exact as doubles; such vectors take no part.
LARGEST = 2.0**52
#: Share of the largest eigenvalue below which a direction counts as having no variance.
NO_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What a fit gives: sums over n vectors on the grid, and the components by falling variance.

    ``axes`` holds one unit eigenvector per column, and ``explained`` each one's share of the
    whole variance.
    """

    scale: int
    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be put on the grid.

    Left out are null and empty vectors, those with a null or non-finite component or one too
    large for the grid, and those that differ in length from most others.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        fits & (F.size("embedding") > 0)
    )
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual["n"] if usual else 0))


def _on_grid(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return np.floor(values.reshape(batch.num_rows, -1) * scale).astype(np.int64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of x[:, i] * x[:, j] for whole numbers x, as Python integers.

    Each dimension is shifted to start at 0, its bit planes are packed over the rows, and the
    shift is taken out of the weighted counts again.
    """
    rows, size = x.shape
    shift = x.min(axis=0)
    x = x - shift
    places, planes = [], []
    for place in range(int(x.max()).bit_length()):
        bits = np.packbits((x >> place & 1).astype(np.uint8), axis=0)
        padded = np.zeros((-(-len(bits) // 8) * 8, size), np.uint8)
        padded[: len(bits)] = bits
        used = np.flatnonzero(bits.any(axis=0))
        planes.append(np.ascontiguousarray(padded.T[used]).view(np.uint64))
        places += [(int(d), place) for d in used]
    products = np.zeros((size, size), object)
    words = np.concatenate(planes) if planes else np.zeros((0, 1), np.uint64)
    dims, weights = (np.array([p[k] for p in places], np.int64) for k in (0, 1))
    for i, (dim, place) in enumerate(places):
        common = np.bitwise_count(words[i:] & words[i]).sum(axis=1, dtype=np.int64)
        sums = common.astype(object) << (weights[i:] + place).astype(object)
        np.add.at(products[dim], dims[i:], sums)
        np.add.at(products[:, dim], dims[i + 1 :], sums[1:])
    sums, shift = x.sum(axis=0).astype(object), shift.astype(object)
    return products + np.outer(sums, shift) + np.outer(shift, sums) + rows * np.outer(shift, shift)


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array([*map(str, values)]).cast(pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, scale: int = 64) -> Whitening | None:
    """The whitening of ``vectors``, as left by :func:`usable_vectors`; None if there are none.

    Every vector counts. Each task sends one row per pair of dimensions, and Spark adds them up.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                x = _on_grid(batch, scale)
                n, sums, products = n + len(x), sums + x.sum(axis=0).astype(object), products + cross_products(x)
        if n:
            # Row -1 holds the sums, and its column -1 the number of vectors.
            i, j = np.triu_indices(len(sums))
            d = np.arange(-1, len(sums))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.full(len(d), -1), i]), pa.int32()),
                    pa.array(np.concatenate([d, j]), pa.int32()),
                    _decimals(np.concatenate([[n], sums, products[i, j]])),
                ],
                names=["i", "j", "total"],
            )

    totals = vectors.mapInArrow(scatter, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    total = {(r["i"], r["j"]): int(r["total"]) for r in totals.collect()}
    if not total:
        return None
    n = total[-1, -1]
    size = max(j for _, j in total) + 1
    sums = [total[-1, d] for d in range(size)]
    covariance = np.array(
        [[(n * total[min(i, j), max(i, j)] - sums[i] * sums[j]) / (n * n) for j in range(size)] for i in range(size)]
    )
    variances, axes = np.linalg.eigh(covariance)
    kept = np.flatnonzero(variances > max(0.0, variances[-1]) * NO_VARIANCE)[::-1]
    return Whitening(scale, n, tuple(sums), axes[:, kept], variances[kept], variances[kept] / max(np.trace(covariance), 1e-300))


def _whitened(x: np.ndarray, fit: Whitening, components: int) -> tuple[np.ndarray, list[int | None]]:
    """Whitened components of grid vectors, and each one's sum of (n * x - sums) ** 2."""
    reach = fit.n * int(np.abs(x).max()) + max(map(abs, fit.sums))
    kind = np.int64 if reach**2 * x.shape[1] < 2**63 else object
    centred = x.astype(kind) * fit.n - np.array(fit.sums, kind)
    deviation = [int(v) if v < 2**63 else None for v in (centred * centred).sum(axis=1)]
    axes = fit.axes[:, :components] / np.sqrt(fit.variances[:components])
    return (centred / fit.n).astype(float) @ axes, deviation


def identity_error(vectors: DataFrame, fit: Whitening, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                white = _whitened(_on_grid(batch, fit.scale), fit, components)[0]
                total = total + white.T @ white
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "total"])

    sums = vectors.mapInArrow(scatter, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    error = F.abs(F.col("total") / fit.n - (F.col("i") == F.col("j")).cast("double"))
    return sums.agg(F.coalesce(F.max(error), F.lit(0.0))).first()[0]


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained
    and identity_error.

    A vector is put on a grid of ``1 / scale``, centred, and projected on the eigenvectors of
    the covariance of all vectors, by falling variance and scaled to variance 1. n is the
    number of vectors; deviation the exact sum over dimensions of (n * x - sum of x) ** 2,
    null where that exceeds a long; explained the component's share of the variance.

    Vectors that :func:`usable_vectors` leaves out have no rows. Repeated rows count and are
    returned one by one, and a null vec_id stays null. Components without variance are left
    out: equal vectors, a single vector or an empty table give no rows. Other columns of
    ``vectors`` are ignored.
    """
    usable = usable_vectors(vectors, scale)
    fit = fit_whitening(usable, scale)
    schema = "vec_id long, deviation long, white array<double>"
    if fit is None or not len(fit.variances):
        found, error, shares = vectors.sparkSession.createDataFrame([], schema), 0.0, [0.0]
    else:
        error = identity_error(usable, fit, components)
        shares = fit.explained[:components].tolist()

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    white, deviation = _whitened(_on_grid(batch, scale), fit, components)
                    starts = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id").cast(pa.int64()), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(starts, white.ravel())],
                        names=["vec_id", "deviation", "white"],
                    )

        found = usable.mapInArrow(project, schema)
    return found.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
