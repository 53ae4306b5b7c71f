"""Whitening of embeddings: projection on the leading principal components, each scaled to unit variance.

The components come from a block Jacobi-Davidson method that never forms the covariance matrix. Spark multiplies
the covariance with a few columns at a time, as a sum over the centred vectors, so a pass returns only as many
numbers as those columns hold, whatever the number of vectors. Between passes, the driver works on matrices with as many
rows as a vector has components: Rayleigh-Ritz in the search space, locking of finished components, and MINRES on the projected
correction equation of each open one, all in step so that they share their passes.

Vectors hold whole numbers (see :func:`quantised`), which makes their sums, and thus the centre, exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from crashlake.llm.arrow_text import bound_batches

EPS = float(np.finfo(np.float64).eps)


def usable(vector: Column | str) -> Column:
    """Whether a vector has components, none of them null or non-finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def quantised(vector: Column | str, scale: int, shift: int = 0) -> Column:
    """Each component c as the whole number floor(scale * c) + shift."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))


def _matrix(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    vectors = batch.column(column)
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class Moments:
    """Number, sums and covariance of a table of vectors, in passes that Spark spreads over it."""

    def __init__(self, vectors: DataFrame, column: str = "x"):
        self.vectors, self.column = vectors.select(column), column
        name = column

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(0, dtype=np.int64), 0
            for batch in batches:
                if batch.num_rows:
                    total, count = total + _matrix(batch, name).sum(axis=0) if count else _matrix(batch, name).sum(axis=0), count + batch.num_rows
            place = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total), pa.array(np.full(len(total), count, dtype=np.int64))], ["place", "total", "count"])

        found = self.vectors.mapInArrow(sums, "place int, total long, count long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
        rows = sorted(found.collect())
        if len({row["count"] for row in rows}) > 1:
            raise ValueError("the vectors differ in length")
        self.count = rows[0]["count"] if rows else 0
        self.sums = np.array([row["total"] for row in rows], dtype=np.int64)

    @property
    def size(self) -> int:
        return len(self.sums)

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean, as whole numbers and the rest below one, so that subtracting it loses no digits."""
        return self.sums // self.count, (self.sums % self.count) / self.count

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times the columns of ``block``, by one pass over the vectors."""
        (whole, rest), name, width = self.centre(), self.column, block.shape[1]
        names = [f"c{k}" for k in range(width)]

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = (_matrix(batch, name) - whole) - rest if batch.num_rows else np.zeros((0, len(whole)))
                total += centred.T @ (centred @ block)
            columns = [pa.array(np.arange(len(total), dtype=np.int32)), *(pa.array(total[:, k]) for k in range(width))]
            yield pa.RecordBatch.from_arrays(columns, ["place", *names])

        partial = self.vectors.mapInArrow(products, ", ".join(["place int", *(f"{c} double" for c in names)]))
        rows = partial.groupBy("place").agg(*(F.sum(c).alias(c) for c in names)).collect()
        return np.array([row[1:] for row in sorted(rows)]) / self.count

    def total_variance(self) -> float:
        (whole, rest), name = self.centre(), self.column

        def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(float((((_matrix(batch, name) - whole) - rest) ** 2).sum()) for batch in batches if batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array([float(total)])], ["total"])

        return self.vectors.mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / self.count


def _divided(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    """Quotients that are 0 where a column has nothing left to solve."""
    return np.divide(top, bottom, out=np.zeros(np.broadcast_shapes(top.shape, bottom.shape)), where=bottom > 1e-290)


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` steps of MINRES for every column of ``right``, each with a symmetric system of its own."""
    beta = np.linalg.norm(right, axis=0)
    vector, left = _divided(right, beta), beta.copy()
    earlier = solution = way = way_before = np.zeros_like(right)
    cosine = cosine_before = np.ones_like(beta)
    sine = sine_before = np.zeros_like(beta)
    for _ in range(steps):
        image = apply(vector)
        alpha = (vector * image).sum(axis=0)
        image = image - alpha * vector - beta * earlier
        following = np.linalg.norm(image, axis=0)
        delta = cosine * alpha - cosine_before * sine * beta
        length = np.hypot(delta, following)
        second, third = sine * alpha + cosine_before * cosine * beta, sine_before * beta
        way, way_before = _divided(vector - third * way_before - second * way, length), way
        cosine_before, cosine = cosine, _divided(delta, length)
        sine_before, sine = sine, _divided(following, length)
        solution = solution + cosine * left * way
        left = -sine * left
        earlier, vector, beta = vector, _divided(image, following), following
    return solution


def _new_directions(found: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to orthonormal bases."""
    known = np.hstack(bases)
    found = _divided(found, np.linalg.norm(found, axis=0))
    for _ in range(3):
        found = found - known @ (known.T @ found)
        vectors, sizes, _ = np.linalg.svd(found, full_matrices=False)
        found = vectors[:, sizes > 1e-8]
        found = found[:, : known.shape[0] - known.shape[1]]
    return found


def leading_components(
    times: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner_steps: int = 4, widest: int = 8, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``times`` multiplies the matrix with the columns of a block. Components are locked from the largest on, once their
    residual is within the rounding of such a product. The search space holds ``widest`` times ``count`` columns at most.
    """
    count = min(count, size)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, count + 4))))[0]
    images = times(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    while True:
        inner = space.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        open_ones = count - len(values)
        residuals = images[:, :open_ones] - space[:, :open_ones] * ritz[:open_ones]
        residuals -= locked @ (locked.T @ residuals)
        limit = size * EPS * max([ritz[0], *values, 1e-290])
        whole = locked.shape[1] + space.shape[1] == size
        fine = np.linalg.norm(residuals, axis=0) <= limit
        ready = open_ones if whole or fine.all() else int(np.argmin(fine))
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, images, targets = space[:, ready:], images[:, ready:], ritz[ready:open_ones]
        held = np.hstack([locked, space[:, : len(targets)]])

        def corrected(block: np.ndarray) -> np.ndarray:
            block = block - held @ (held.T @ block)
            image = times(block) - targets * block
            return image - held @ (held.T @ image)

        steps = minres(corrected, -residuals[:, ready:], inner_steps)
        if space.shape[1] + len(targets) > widest * count:
            space, images = space[:, : 2 * count], images[:, : 2 * count]
        added = _new_directions(steps, locked, space)
        if not added.shape[1]:
            added = _new_directions(np.random.default_rng(len(values)).standard_normal((size, 1)), locked, space)
        space, images = np.hstack([space, added]), np.hstack([images, times(added)])


def whiten(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "x") -> DataFrame:
    """Every row's leading principal components with unit variance, fitted on the distinct vectors.

    ``vector`` holds whole numbers (``array<bigint>``), equally many in each row. Returns per row the key, ``count`` (distinct vectors n),
    ``deviation`` (the exact sum over components of (n*x - S)^2, S being their sums over the distinct vectors), ``whitened``
    and ``explained`` (each component's projection over its standard deviation, and its share of the variance, largest
    first) and ``identity_error`` (the largest entry of the projections' covariance minus the identity).

    Rows with a null or empty vector are left out; null keys, repeated keys and repeated rows are kept as they are. Components
    without variance are left out, so the lists are shorter where the distinct vectors span fewer dimensions, and empty for a
    single one. Vectors of different lengths, and deviations beyond 64 bits, are errors.
    """
    bound_batches(vectors.sparkSession)
    rows = vectors.where(F.size(vector) > 0).select(F.col(key).alias("key"), F.col(vector).alias("x"))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, count long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    distinct = rows.select("x").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = Moments(distinct)
        if not moments.count:
            return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
        values, directions = leading_components(moments.covariance_times, moments.size, components)
        varied = values > moments.size * EPS * max(values[0], 1e-290)
        scaled = directions[:, varied] / np.sqrt(values[varied])
        error, shares = 0.0, []
        if varied.any():
            error = float(np.abs(scaled.T @ moments.covariance_times(scaled) - np.eye(scaled.shape[1])).max())
            shares = (values[varied] / moments.total_variance()).tolist()
    finally:
        distinct.unpersist()
    (whole, rest), count, sums = moments.centre(), moments.count, moments.sums

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, "x")
            away = count * x - sums
            if (away.astype(np.float64) ** 2).sum(axis=1).max() > 9.2e18:
                raise OverflowError("a deviation does not fit into 64 bits")
            white = ((x - whole) - rest) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(np.full(len(x), count)),
                    pa.array((away * away).sum(axis=1)),
                    pa.array(list(white), type=pa.list_(pa.float64())),
                    pa.array([shares] * len(x), type=pa.list_(pa.float64())),
                    pa.array(np.full(len(x), error)),
                ],
                ["key", "count", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(projected, schema).withColumnRenamed("key", key)
