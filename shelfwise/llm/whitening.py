"""Whitening of embedding vectors: rotate them onto their principal components and scale each to unit variance.

The covariance is summed over the cluster. Its eigenvectors are first found in
single precision, which is quick and almost right, and then corrected by a few
matrix products in double precision; each correction about doubles the number
of right digits. Eigenvalues too close for that correction to tell apart form
clusters, whose vectors are found by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import added_lines

#: Vectors are rounded down to multiples of 1/SCALE and moved by SHIFT, so that sums over them are exact integers.
SCALE, SHIFT = 1024, 100_000
#: Rounded entries are held between plus and minus this bound, so that their sums fit 64 bits.
LARGEST = 2**40


def corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalue estimates of a symmetric ``matrix``, and its near-eigenvectors ``vectors`` after one correction."""
    gram = np.eye(len(matrix)) - vectors.T @ vectors
    image = vectors.T @ (matrix @ vectors)
    values = np.diag(image) / (1 - np.diag(gram))
    error = 2 * (np.linalg.norm(image - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(gram))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > error
    step = np.where(apart, (image + gram * values[None, :]) / np.where(apart, gaps, 1.0), gram / 2)
    return values, vectors + vectors @ step


def clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Places of ``values`` in runs whose neighbours lie within ``width``; runs of one are left out."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > width) + 1
    return [run for run in np.split(order, cuts) if len(run) > 1]


def eigen(matrix: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric ``matrix``, falling, and their unit vectors as columns, both to double precision.

    Single-precision vectors are corrected until they are orthogonal and
    diagonalise the matrix. Within a cluster the correction only keeps
    vectors orthogonal; there the matrix, less the cluster's mean eigenvalue,
    is projected on the cluster's span, and that small problem is solved in
    double precision before corrections go on. Equal eigenvalues have no
    vectors of their own: orthogonal ones of their span are returned. The
    largest entry of each vector is positive.
    """
    n = len(matrix)
    size = max(float(np.abs(matrix).max()), np.finfo(float).tiny)
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    for _ in range(most_steps):
        values, vectors = corrected(scaled, vectors)
        for run in clusters(values, 4 * n * float(np.finfo(np.float32).eps)):
            span = np.linalg.qr(vectors[:, run])[0]
            inner = span.T @ (scaled @ span - values[run].mean() * span)
            vectors[:, run] = span @ np.linalg.eigh((inner + inner.T) / 2)[1]
        image = vectors.T @ scaled @ vectors
        rest = max(np.abs(image - np.diag(np.diag(image))).max(), np.abs(vectors.T @ vectors - np.eye(n)).max())
        if rest <= 4 * n * np.finfo(float).eps:
            break
    order = np.argsort(-np.diag(image), kind="stable")
    vectors = vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(n)])
    return np.maximum(np.diag(image)[order], 0.0) * size, vectors * signs


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, bad))


def _whole(column: pa.Array) -> np.ndarray:
    """Equally long vectors of a list column as whole numbers, one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64) + SHIFT
    return whole.reshape(len(column), -1)


def _sums(column: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors in the only column of a table, and their exact sum in each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, 0
        for batch in batches:
            if len(batch):
                rows, total = rows + len(batch), total + _whole(batch.column(0)).sum(axis=0)
        if rows:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "total": total,
                                              "rows": np.full(len(total), rows)})

    parts = column.mapInArrow(run, "place int, total long, rows long")
    found = parts.groupBy("place").agg(F.sum("total"), F.sum("rows")).orderBy("place").collect()
    return found[0][2], np.array([row[1] for row in found], np.int64)


def _products(column: DataFrame, centred: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of the only column of ``z z'``, with ``z`` their centred form of ``size`` entries.

    A task hands on one matrix for all its rows, a row of it at a time; each
    row is then added up over the tasks as a stream.
    """
    wire = pa.schema([("line", pa.int32()), ("total", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                z = centred(batch.column(0))
                total += z.T @ z
        yield pa.RecordBatch.from_pydict({"line": list(range(size)), "total": list(total)}, schema=wire)

    return np.array(added_lines(column.mapInArrow(run, "line int, total array<double>")))


def _deviations(whole: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum over dimensions of ``(n x - sums)^2`` for each vector; null where it exceeds 64 bits."""
    scaled = np.abs(n * whole.astype(np.float64) - sums)
    fits = (scaled.max(axis=1) < 2**31.5) & ((scaled**2).sum(axis=1) < 2**63 * (1 - 1e-9))
    exact = n * whole[fits] - sums
    values = np.zeros(len(whole), np.int64)
    values[fits] = (exact * exact).sum(axis=1)
    return pa.array(values, mask=~fits)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """``vectors`` without its vector column, a row for each of the first ``components`` principal components.

    Adds ``component`` (from 1, by falling variance), ``n`` (vectors that took
    part), ``deviation`` (how far the vector lies from the mean: the exact sum
    over dimensions of ``(n x - sum)^2``, null where it exceeds 64 bits),
    ``whitened`` (the centred vector along the component, over the
    component's standard deviation), ``explained`` (the component's share of
    all variance) and ``identity_error`` (the largest difference between the
    measured covariance of the whitened columns and the identity).

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, as are those of another length than most (the longer of equally
    frequent ones). Repeated rows take part and are returned each. Entries
    are rounded down to 1/1024. A component without variance gives 0 for
    every row and shows as an identity error of 1. An empty table stays
    empty, and columns named like the new ones are replaced. Only sums and
    matrices of the vectors' length come to the driver.
    """
    added = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
             "identity_error": "double"}
    rows = usable(vectors, vector_col)
    others = [c for c in vectors.columns if c not in (vector_col, *added)]
    schema = vectors.select(*others, *[F.lit(None).cast(t).alias(name) for name, t in added.items()]).schema
    lengths = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size(vector_col) == lengths["length"]).select(vector_col, *others)

    n, sums = _sums(rows.select(vector_col))
    mean = sums / n
    covariance = _products(rows.select(vector_col), lambda column: _whole(column) - mean, len(sums)) / n
    values, directions = eigen(covariance)
    kept = min(components, len(sums))
    deviations = np.sqrt(values[:kept])
    spread = deviations > 1e-7 * max(deviations[0], 1e-9)
    scale = np.where(spread, 1 / np.where(spread, deviations, 1.0), 0.0)
    project = directions[:, :kept] * scale
    explained = values[:kept] / max(covariance.trace(), np.finfo(float).tiny)
    measured = _products(rows.select(vector_col), lambda column: (_whole(column) - mean) @ project, kept) / n
    identity_error = float(np.abs(measured - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = _whole(batch.column(0))
            row = np.repeat(np.arange(len(batch)), kept)
            new = [pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(batch))), pa.array(np.full(len(row), n)),
                   _deviations(whole, n, sums).take(pa.array(row)), pa.array(((whole - mean) @ project).ravel()),
                   pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(row), identity_error))]
            kept_columns = [column.take(pa.array(row)) for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(kept_columns + new, others + list(added))

    return rows.mapInArrow(run, schema)
