"""Whiten vectors: uncorrelated components of equal variance, from exact sums over all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries below LARGEST_ENTRY in size give whole numbers below 2^20. Products of SLICE_ROWS rows
# then sum exactly in double precision, and those of FLUSH_ROWS rows in 64-bit integers.
STEPS = 64
LARGEST_ENTRY = 1 << 14
SLICE_ROWS = 1 << 13
FLUSH_ROWS = 1 << 22


def whole_steps(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, with each entry in whole steps, rounded down."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * entries).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower half of the sum of products of all entries, a 1 being added to each vector."""
    total, n_rows = None, 0
    for batch in batches:
        steps = whole_steps(batch.column(0))
        for lo in range(0, len(steps), SLICE_ROWS):
            part = np.column_stack([steps[lo : lo + SLICE_ROWS], np.ones(len(steps[lo : lo + SLICE_ROWS]))])
            products = (part.T @ part).astype(np.int64)
            total = products if total is None else total + products
            n_rows += len(part)
            if n_rows >= FLUSH_ROWS:
                yield _lower_half(total)
                total, n_rows = None, 0
    if total is not None:
        yield _lower_half(total)


def _lower_half(total: np.ndarray) -> pa.RecordBatch:
    rows = [total[k, : k + 1] for k in range(len(total))]
    return pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.list_(pa.int64()))], names=["row", "sums"])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T == matrix``, of as many columns as the matrix has rank.

    The largest remaining diagonal entry comes next, so rows in the order of their
    pivots form a triangle.
    """
    rest, columns = matrix.copy(), []
    least = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    Each round rotates every column with another one at once, and a sweep of rounds
    brings together all pairs.
    """
    width = factor.shape[1]
    columns = np.pad(factor, ((0, 0), (0, width % 2)))
    order = np.arange(columns.shape[1])
    for _ in range(60):
        largest = 0.0
        for _ in range(len(order) - 1):
            left, right = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            turn = np.abs(ab) > np.finfo(float).eps * scale
            largest = max(largest, (np.abs(ab[turn]) / scale[turn]).max(initial=0))
            half = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(half, 1)), 0)
            cosine = 1 / np.hypot(tangent, 1)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest < 1e-15 * len(factor):
            break
    return columns[:, :width]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues in falling order, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, columns[:, order] / norms[order]


def whitened_vectors(rows: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector on the first principal components of all vectors, scaled to variance 1.

    Entries are first rounded down to steps of 1/64, which makes all sums exact. Returns one row per vector and
    component, numbered from 1 by falling variance: ``id_col``, ``component``, ``n`` (vectors), ``deviation`` (the sum of squares
    of n times the vector's steps less their totals, null if beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (the largest entry by which the covariance of the
    whitened vectors, as follows from the exact one, differs from the identity).

    Vectors are left out if they are null or empty, hold a null, a NaN, an infinity or an entry of 2^14 or more in size, or
    have another length than most (than the longest, if lengths tie). There are fewer components where the
    vectors have less rank, so equal vectors, or a single one, give no rows. Repeated rows count each time.

    Each task sums products of its own rows; only the sums, as many as a matrix of the
    vectors' length has entries, come to the driver.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST_ENTRY)) & (F.size("vector") > 0)
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable)
    id_type = vectors.schema["id"].dataType.simpleString()
    fields = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    most = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return rows.sparkSession.createDataFrame([], fields)
    vectors = vectors.where(F.size("vector") == most["length"])

    sums = vectors.select("vector").mapInArrow(_sums, "row int, sums array<long>").select("row", F.posexplode("sums"))
    table = sums.groupBy("row", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).cast("string").alias("total")).toArrow()
    products = np.zeros((most["length"] + 1,) * 2, object)
    row, pos = table["row"].to_numpy(), table["pos"].to_numpy()
    products[row, pos] = products[pos, row] = [int(x) for x in table["total"].to_pylist()]
    n, totals = products[-1, -1], products[-1, :-1]
    covariance = ((n * products[:-1, :-1] - np.outer(totals, totals)) / n**2).astype(float)
    variances, directions = principal_components(covariance)
    to_white = (directions / np.sqrt(variances))[:, :components]
    explained = variances[:components] / covariance.trace()
    identity_error = float(np.abs(to_white.T @ covariance @ to_white - np.eye(to_white.shape[1])).max(initial=0))
    n, totals, width = int(n), totals.astype(np.int64), to_white.shape[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(lo, SLICE_ROWS)
                off = n * whole_steps(part.column(1)).astype(np.int64) - totals
                fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((off**2).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(len(part)), width)
                columns = [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array((off / n @ to_white).ravel()),
                    pa.array(np.tile(explained, len(part))),
                    pa.array(np.full(len(each), identity_error)),
                ]
                names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(read, fields)
