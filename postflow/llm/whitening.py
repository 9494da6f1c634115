"""Whitening of embeddings: components without correlation, each with variance 1.

The components are eigenvectors of the covariance. They are found by spectral
divide and conquer: the polar factor of the covariance minus a shift tells the
eigenvalues above the shift from those below, as a projector on each side's
subspace. Both subspaces are split again until each holds a single eigenvalue.
Polar factors come from a dynamically weighted Halley iteration (QDWH), which
takes six or seven QR factorisations whatever the matrix.

Vectors hold whole numbers, so that their sums are exact however tasks are dealt.
Only sums and the components, whose size is that of a vector squared, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import store

EPS = float(np.finfo(float).eps)


def fixed_point(vector: Column, steps: int, offset: int = 0) -> Column:
    """A vector's entries in whole ``steps`` of 1, rounded down, plus ``offset``.

    NULL for a vector that is NULL, or holds NULL, non-finite entries or ones too large for 64 bits.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    whole = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < 2.0**62, F.lit(False)))
    return F.when(whole, F.transform(scaled, lambda c: F.floor(c) + offset))


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(20):
        before = x
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        root = sqrt(1 + d)
        weight = root + sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([sqrt(c) * x, np.eye(n)]))[0]
        x = b / c * x + (weight - b / c) / sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < 1e-5:
            break
    return x


def subspace(projector: np.ndarray, size: int) -> np.ndarray:
    """An orthonormal basis of what a projector leaves as it is."""
    basis = np.random.default_rng(size).normal(size=(len(projector), size))
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis)[0]
    return basis


def eigen(a: np.ndarray, small: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix; ``small`` is what counts as rounding."""
    n = len(a)
    small = np.linalg.norm(a) * EPS if small is None else small
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / sqrt(n)
    if n == 1 or spread <= small:
        return np.diag(a).copy(), np.eye(n)
    for step in range(40):
        # The mean lies between eigenvalues that differ. Only where it meets one, the shift moves aside.
        shift = middle + spread * 0.01 * step * (-1) ** step
        sides = polar(a - shift * np.eye(n))
        above = round((np.trace(sides) + n) / 2)
        if 0 < above < n and np.abs(sides @ sides - np.eye(n)).max() < 1e-12:
            break
    else:
        raise ArithmeticError("no shift splits the spectrum")
    values, vectors = [], []
    for sign, size in ((1, above), (-1, n - above)):
        basis = subspace((np.eye(n) + sign * sides) / 2, size)
        part = basis.T @ a @ basis
        e, v = eigen((part + part.T) / 2, small)
        values.append(e)
        vectors.append(basis @ v)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A batch's vectors as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def covariance(rows: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """The covariance (divisor n) of a column of vectors, taken around ``centre``, a point near their mean."""
    width = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            apart = (matrix(batch.column(0), width) - centre).astype(float)
            apart = np.hstack([apart, np.ones((len(apart), 1))])
            total += apart.T @ apart
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = rows.select(vector).mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((width + 1) ** 2)
    for at, value in sums.collect():
        total[at] = value
    total = total.reshape(width + 1, width + 1)
    n, off = total[-1, -1], total[-1, :-1]
    return (total[:-1, :-1] - np.outer(off, off) / n) / n


def whiten(rows: DataFrame, key: str, vector: str, most: int) -> DataFrame:
    """``key, n, deviation, whitened, explained, identity_error`` for every row with a vector of whole numbers.

    ``whitened`` holds up to ``most`` components, those with most variance first,
    and ``explained`` the share that each has of all variance. Directions without
    variance have no component. ``deviation`` is the exact sum of the squares of
    n times the vector minus the sum of all, NULL where it exceeds 64 bits.
    ``identity_error`` is how far the covariance of all whitened vectors is from
    the identity, at most.

    Rows whose vector is NULL, or isn't as long as most are, are left out; repeated
    rows and keys all count. Other columns are not looked at.
    """
    vectors = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<long>").alias("x")).filter("x IS NOT NULL")
    vectors = store(vectors, "vectors")[0]
    kind = vectors.schema["key"].dataType.simpleString()
    result = f"key {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None or not lengths.width:
        return rows.sparkSession.createDataFrame([], result)
    width, n = lengths
    vectors = vectors.filter(F.size("x") == width)
    entries = vectors.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum(F.col("c").cast("decimal(19,0)")).alias("s"))
    sums = [int(row.s) for row in entries.orderBy("at").collect()]
    centre = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])
    cov = covariance(vectors, "x", centre)
    values, components = eigen(cov)
    values = values[:most]
    values = values[values > width * 10 * EPS * max(values[0], 0)]
    weights = components[:, : len(values)] / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch.column("x"), width) - centre
            white = (apart - rest / n) @ weights
            largest = int(np.abs(apart).max(initial=0)) * n + n
            exact = apart * n - rest if largest**2 * width < 2**63 else apart.astype(object) * n - rest
            deviations = [d if d < 2**63 else None for d in (exact**2).sum(1).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(deviations, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))], ["key", "deviation", "whitened"])

    white = store(vectors.mapInArrow(project, f"key {kind}, deviation long, whitened array<double>"), "whitened")[0]
    error = float(np.abs(covariance(white, "whitened", np.zeros(len(values))) - np.eye(len(values))).max(initial=0))
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(cov)]).cast("array<double>")
    return white.select("key", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
