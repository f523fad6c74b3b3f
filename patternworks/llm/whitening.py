"""Whitens vectors: turns them onto their principal components and scales each to variance one.

Spark sums the covariance matrix over all rows. Its eigenvectors are first found in single precision.
Matrix multiplications in double precision then correct them, after Ogita and Aishima: each step
squares the error. Where eigenvalues lie too close together for that, the step can't tell their
vectors apart, so a small eigenproblem within their common space is solved instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Steps of refinement at most; three lead from single to double precision.
STEPS = 12
#: Eigenvalues closer than this share of the largest one are solved for together.
CLOSE = 1e-7


def matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def complete(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and has only finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col(vector).isNotNull() & finite)


def summed(parts: DataFrame, kind: str) -> np.ndarray:
    """The sum of matrices that ``parts`` (i, row) holds row by row; only one whole matrix reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), matrix(batch.column(1)) if len(batch) else ()):
                sums[i] = sums[i] + row if i in sums else row.copy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array(list(map(list, sums.values())), pa.list_(pa.type_for_alias(kind)))], ["i", "row"])

    rows = parts.repartition("i").mapInArrow(add, parts.schema).collect()
    return np.array([r.row for r in sorted(rows)])


def covariance(rows: DataFrame, vector: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix (divisor ``n``) of the vectors; ``mean`` is taken off before anything is multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = matrix(batch.column(0)) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), pa.array(list(total))], ["i", "row"])

    return summed(rows.select(vector).mapInArrow(multiply, "i long, row array<double>"), "double") / n


def refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric matrix ``a``, falling, from the rough eigenvectors ``x``."""
    size, before, step = np.linalg.norm(a, 2), np.inf, 0
    while True:
        r = np.eye(len(a)) - x.T @ x  # how far from orthonormal
        s = x.T @ a @ x  # how far from diagonal
        s = (s + s.T) / 2  # or its rounding errors, over small gaps, would turn the vectors out of square
        e = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-e, kind="stable")
        x, e, r, s = x[:, order], e[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        error = 2 * (np.linalg.norm(s - np.diag(e), 2) + size * np.linalg.norm(r, 2))
        if step == STEPS or error >= before / 2:  # rounding is all that is left
            return e, x + x @ r / 2
        before, step = error, step + 1
        close = max(100 * error, CLOSE * size)  # over wider gaps each step gains two digits or more
        gap = e[None, :] - e[:, None]
        apart = np.abs(gap) > close
        x = x + x @ np.where(apart, (s + e * r) / np.where(apart, gap, 1), r / 2)
        ends = np.flatnonzero(np.append(-np.diff(e) > close, True)) + 1
        for low, high in zip([0, *ends[:-1]], ends):
            if high - low > 1:
                # Less their common value, the members' small differences fill the whole precision.
                basis = np.linalg.qr(x[:, low:high])[0]
                inner = basis.T @ (a @ basis - e[low:high].mean() * basis)
                x[:, low:high] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (as columns) of a covariance matrix, by falling eigenvalue."""
    scale = max(float(np.abs(a).max(initial=0)), np.finfo(float).tiny)  # keeps single precision in range
    e, x = refined(a / scale, np.linalg.eigh((a / scale).astype(np.float32))[1].astype(float))
    return e * scale, x


class Whitening:
    """What ``fit`` learns: ``n`` rows with the entries' ``sums`` and ``mean``, all ``eigenvalues``, and the ``axes`` to project on."""

    def __init__(self, n: int, sums: np.ndarray, cov: np.ndarray, components: int):
        self.n, self.sums, self.mean = n, sums, sums / max(n, 1)
        self.eigenvalues, vectors = principal_components(cov) if len(cov) else (np.zeros(0), cov)
        # An axis along which the vectors don't differ, but for rounding, can't be scaled to variance one.
        varies = self.eigenvalues > self.eigenvalues.max(initial=0) * len(cov) * np.finfo(float).eps
        self.kept = int(min(components, varies.sum()))
        self.axes = vectors[:, : self.kept] / np.sqrt(self.eigenvalues[: self.kept]) if self.kept else np.zeros((len(cov), 0))
        self.explained = self.eigenvalues[: self.kept] / (np.trace(cov) if self.kept else 1)


def fit(rows: DataFrame, vector: str = "vector", components: int = 32) -> Whitening:
    """Learns the whitening of all vectors, which must be complete and equally long.

    Integer vectors are summed exactly. The driver and each task hold one matrix as wide as a vector.
    Without rows, or when all are equal, there are no components.
    """
    kind = "long" if rows.schema[vector].dataType.elementType.typeName() in ("long", "integer") else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if len(batch):
                n, part = n + len(batch), matrix(batch.column(0)).sum(axis=0)
                total = part if total is None else total + part
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([[n, *total.tolist()]])], ["i", "row"])

    sums = summed(rows.select(vector).mapInArrow(add, f"i long, row array<{kind}>"), "int64" if kind == "long" else "double")
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), components)
    n, sums = int(sums[0][0]), sums[0][1:]
    return Whitening(n, sums, covariance(rows, vector, sums / n, n), components)


def whiten(rows: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """The rows, each whole in the column ``row``, with ``whitened``: the vector in the model's components."""
    mean, axes = model.mean, model.axes

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = (matrix(batch.column(0).field(vector)) - mean) @ axes
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["row", "whitened"])

    whole = rows.select(F.struct("*").alias("row"))
    return whole.mapInArrow(project, StructType([*whole.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the ``whitened`` vectors is from the identity matrix at most."""
    if not model.kept:
        return 0.0
    return float(np.abs(covariance(whitened, "whitened", np.zeros(model.kept), model.n) - np.eye(model.kept)).max())
