"""Whitening of vectors along the leading eigenvectors of their covariance.

The covariance is never built. Spark multiplies it with a few columns at a time, in one
pass over the centred vectors, and a Jacobi-Davidson iteration on the driver asks for
such products until every residual is at rounding level."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.session import materialize

#: Vectors stored and multiplied together.
BLOCK = 4096
#: Steps of the inner solver for each correction, and corrections tried before giving up.
INNER_STEPS, OUTER_STEPS = 6, 200


@dataclass(frozen=True)
class Centre:
    """Count and exact sums of the vectors that the covariance is taken over."""

    n: int
    sums: tuple[int, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean, in doubles: the whole part of the mean is taken off exactly."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> pa.Array:
        """For each row the exact sum of ``(n*x - sums)**2``."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        apart = x - whole
        if apart.size and (int(np.abs(apart).max()) + 1) ** 2 * self.n**2 * x.shape[1] < 1 << 63:
            rest = np.array([s % self.n for s in self.sums], np.int64)
            total = ((apart * self.n - rest) ** 2).sum(axis=1)
        else:
            rest = np.array([s % self.n for s in self.sums], object)
            total = ((apart.astype(object) * self.n - rest) ** 2).sum(axis=1)
        return pa.array([int(v) for v in total], pa.decimal128(38, 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.column(0).slice(start, BLOCK)
            values = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], names=["x"])


def _each(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for data in batch.column(0):
            yield np.frombuffer(data.as_py(), np.int64).reshape(-1, width)


def _centre(blocks: DataFrame, width: int) -> Centre:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for x in _each(batches, width):
            total += np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], names=["at", "total"])

    rows = blocks.mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(20,0)"))).collect()
    *sums, n = [int(total) for _, total in sorted(rows)] or [0]
    return Centre(n, tuple(sums))


def _multiply(blocks: DataFrame, centre: Centre, columns: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times ``columns``, and its trace, in one pass over the vectors."""
    width, n = len(columns), centre.n

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, trace = np.zeros(columns.shape), 0.0
        for x in _each(batches, width):
            c = centre.centred(x)
            product += c.T @ (c @ columns)
            trace += float((c * c).sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(product.size + 1)), pa.array(np.append(product, trace))], names=["at", "part"])

    rows = sorted(blocks.mapInArrow(add, "at long, part double").groupBy("at").agg(F.sum("part")).collect())
    *product, trace = (total / n for _, total in rows)
    return np.reshape(product, columns.shape), trace


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions of ``new`` that ``basis`` lacks; twice, as once leaves rounding errors."""
    for _ in range(2):
        new, r = np.linalg.qr(new - basis @ (basis.T @ new))
        size = np.abs(np.diag(r))
        new = new[:, size > 1e-10 * max(size.max(initial=0), 1e-300)]
    return new


def minres(operator: Callable, right: np.ndarray, steps: int, accuracy: float = 1e-4) -> np.ndarray:
    """Solve ``operator(x) = right`` for each column by minimal residuals, all columns in step."""
    def norm(m):
        return np.linalg.norm(m, axis=0)

    def over(a, b):
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    first = error = norm(right)
    v, before = over(right, first), np.zeros_like(right)
    x, d1, d2 = (np.zeros_like(right) for _ in range(3))
    cos1 = cos2 = np.ones(right.shape[1])
    sin1 = sin2 = link = np.zeros(right.shape[1])
    for _ in range(steps):
        if not (np.abs(error) > accuracy * first).any():
            break
        w = operator(v)
        own = (w * v).sum(axis=0)
        w = w - own * v - link * before
        after = norm(w)
        after = np.where(after > 1e-14 * np.abs(own), after, 0)
        # The new column of the tridiagonal matrix under the last two rotations, then its own.
        far, mid = sin2 * link, cos2 * link
        near, pivot = cos1 * mid + sin1 * own, cos1 * own - sin1 * mid
        size = np.hypot(pivot, after)
        cos, sin = over(pivot, size), over(after, size)
        d = over(v - far * d2 - near * d1, size)
        x = x + cos * error * d
        error = -sin * error
        d1, d2, cos1, cos2, sin1, sin2 = d, d1, cos, cos1, sin, sin1
        before, v, link = v, over(w, after), after
    return x


def leading_eigenpairs(multiply: Callable, width: int, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix without negative ones, known by
    its products alone, and their unit eigenvectors as columns.

    Pairs whose residual is at rounding level are locked: they stay in the subspace and ask
    for no more corrections. The others are corrected together."""
    k = min(k, width)
    rng = np.random.default_rng(seed)
    basis = np.linalg.qr(rng.normal(size=(width, min(width, 2 * k))))[0]
    image = multiply(basis)
    for _ in range(OUTER_STEPS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        top, vectors = values[:k], basis @ turn[:, :k]
        residual = image @ turn[:, :k] - vectors * top
        open_ = np.linalg.norm(residual, axis=0) > 4 * np.sqrt(width) * np.finfo(float).eps * max(top[0], 0)
        if not open_.any() or basis.shape[1] == width:
            return top, vectors
        if basis.shape[1] + open_.sum() > 4 * k:
            keep = min(2 * k, basis.shape[1])
            basis, image = basis @ turn[:, :keep], image @ turn[:, :keep]

        def project(m, vectors=vectors):
            return m - vectors @ (vectors.T @ m)

        def corrected(m, shift=top[open_], project=project):
            m = project(m)
            return project(multiply(m) - shift * m)

        new = _orthonormal(minres(corrected, -project(residual[:, open_]), INNER_STEPS), basis)
        if not new.shape[1]:
            new = _orthonormal(rng.normal(size=(width, 1)), basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, multiply(new)])
    raise RuntimeError(f"{int(open_.sum())} eigenvectors did not reach double precision")


def whiten(vectors: DataFrame, k: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each row
    and each of the ``k`` leading components, numbered from 1.

    ``vectors`` holds arrays of whole numbers, such as embeddings on a grid, so that counts
    and sums are exact. The covariance is taken over the ``n`` distinct vectors. ``whitened``
    is the centred vector along the component in units of its standard deviation,
    ``explained`` the component's share of all variance, ``deviation`` the exact sum of
    ``(n*x - sums)**2`` over the dimensions, and ``identity_error`` the largest entry by which
    the covariance of all whitened values differs from the identity.

    Null vectors, those with a null and those of another than the commonest length (of
    equally common ones the longest) give no rows. Components without variance are left
    out, so a table whose vectors are all equal gives none. Rows that repeat an id are all
    returned; other columns are ignored."""
    x = F.col("x")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = rows.where(x.isNotNull() & F.forall(x, lambda v: v.isNotNull()))
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    rows = rows.where(F.size("x") == width)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = materialize(rows.select("x").distinct().mapInArrow(_blocks, "x binary"))
    centre = _centre(blocks, width)
    values, axes = leading_eigenpairs(lambda columns: _multiply(blocks, centre, columns)[0], width, k)
    varied = values > 1e-12 * max(values[0], 0)
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    image, trace = _multiply(blocks, centre, scaled) if len(values) else (scaled, 0.0)
    error = float(np.abs(scaled.T @ image - np.eye(len(values))).max(initial=0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = len(values)
        for batch in batches:
            for start in range(0, batch.num_rows if m else 0, BLOCK):
                part = batch.slice(start, BLOCK)
                own = _matrix(part.column(1), width)
                each = pa.array(np.repeat(np.arange(len(own)), m))
                columns = {
                    "vec_id": part.column(0).take(each),
                    "component": np.tile(np.arange(1, m + 1, dtype=np.int32), len(own)),
                    "n": np.full(len(each), centre.n),
                    "deviation": centre.deviations(own).take(each),
                    "whitened": (centre.centred(own) @ scaled).ravel(),
                    "explained": np.tile(values / trace, len(own)),
                    "identity_error": np.full(len(each), error),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(place, schema)
