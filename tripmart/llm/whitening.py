"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors as rows, each step multiplies X by a direction and the result by
X transposed, both in one pass over the rows. Every new vector is made orthogonal to all
earlier ones. The steps leave a small bidiagonal matrix, whose singular vectors turn the
directions into principal components. A vector on the long side, with one entry per row, is
never stored: it is X times a short vector, which each pass multiplies again. So the driver
holds only short vectors, and any lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.scratch import written
from tripmart.llm.vectors import as_matrix

#: A direction is done with, or has no spread, below this share of the largest one.
NOTHING = 1e-13

WHITENED_SCHEMA = "vec_id long, deviation decimal(38,0), whitened array<double>"


class _Centre:
    """Vectors of whole numbers less their mean, times their count: exact until divided."""

    def __init__(self, rows: int, sums: list[int]):
        self.rows, self.sums = rows, np.array(sums, dtype=np.int64)

    def exact(self, batch: pa.RecordBatch) -> np.ndarray:
        return as_matrix(batch["vector"]).astype(np.int64) * self.rows - self.sums

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.exact(batch) / self.rows


def _summed(table: DataFrame, values) -> np.ndarray:
    """The sum over all batches of ``values(batch)``, a short vector."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(values(batch) for batch in batches if len(batch))
        if not isinstance(total, int):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = table.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(parts.collect())])


def _new_direction(wanted: np.ndarray, earlier: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """``wanted`` less its share in the orthonormal ``earlier``: its length and unit vector."""
    for _ in range(2):
        for direction in earlier:
            wanted = wanted - (direction @ wanted) * direction
    length = float(np.linalg.norm(wanted))
    return length, wanted / length if length else wanted


def _restart(earlier: list[np.ndarray], width: int) -> np.ndarray:
    """Some unit vector orthogonal to ``earlier``: the axis that they cover least."""
    covered = sum((direction**2 for direction in earlier), np.zeros(width))
    return _new_direction(np.eye(width)[int(np.argmin(covered))], earlier)[1]


def principal_components(table: DataFrame, centre: _Centre, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` strongest components, one per column, and the singular values of X.

    Components without any spread are left out.
    """
    width = len(centre.sums)
    right: list[np.ndarray] = []  # orthonormal directions v
    left: list[np.ndarray] = []  # u = X @ left, orthonormal too
    images: list[np.ndarray] = []  # X.T @ u
    direction = _new_direction(np.random.default_rng(0).standard_normal(width), [])[1]
    matrix = np.zeros((0, 0))
    over, largest = 0.0, 0.0
    while True:
        # X @ direction less its known share in the last u leaves the next u.
        short = direction - over * left[-1] if left and over else direction
        basis = np.column_stack([*left, short])

        def products(batch: pa.RecordBatch) -> np.ndarray:
            rows = centre(batch)
            long = rows @ basis
            return np.concatenate([rows.T @ long[:, -1], long[:, -1] @ long])

        sums = _summed(table, products)
        image, shares, square = sums[:width], sums[width:-1], sums[-1]
        diagonal = float(np.sqrt(max(0.0, square - shares @ shares)))
        column = np.zeros(len(left) + 1)
        column[: len(left)] = shares
        if left and over:
            column[len(left) - 1] += over
        right.append(direction)
        largest = max(largest, diagonal, over)
        if diagonal > NOTHING * largest:
            for share, before, seen in zip(shares, left, images):
                short = short - share * before
                image = image - share * seen
            left.append(short / diagonal)
            images.append(image / diagonal)
            column[-1] = diagonal
            over, direction = _new_direction(images[-1], right)
        else:  # no spread beyond the directions seen so far
            column, over = column[:-1], 0.0
        grown = np.zeros((len(left), len(right)))
        grown[: matrix.shape[0], : matrix.shape[1]] = matrix
        grown[: len(column), -1] = column
        matrix = grown
        if len(right) == width:
            break
        if over <= NOTHING * largest:
            if not largest:
                break
            over, direction = 0.0, _restart(right, width)
        elif len(right) >= 2 * count:
            # The part of X.T @ u outside the directions so far bounds each component's error.
            outside = over * np.abs(np.linalg.svd(matrix)[0][-1, :count])
            if outside.max() <= NOTHING * largest:
                break
    if not largest:
        return np.zeros((width, 0)), np.zeros(0)
    _, values, turned = np.linalg.svd(matrix, full_matrices=False)
    kept = values[:count] > 1e-10 * values[0]
    return np.column_stack(right) @ turned[:count][kept].T, values[:count][kept]


def whiten(vectors: DataFrame, count: int = 32) -> DataFrame:
    """Each vector on the ``count`` strongest components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; its largest entry
    times the number of rows must stay below 2^63. Rows with a null vector are left out, and
    so are those whose length isn't the most common one (of equally common ones, the
    longest). Returns per row ``vec_id``, ``deviation`` (the squared distance from the mean,
    times the squared number of rows, exact), ``whitened`` (strongest component first), and
    the same for all rows: ``n``, ``explained`` (each component's share of the variance) and
    ``identity_error``, the largest entry of the results' covariance less the identity.
    Directions in which all vectors agree have no component, so ``whitened`` can be shorter
    than ``count``, and empty for a single vector.
    """
    usable = vectors.filter("vector IS NOT NULL AND size(vector) > 0").select(F.col("vec_id").cast("long"), "vector")
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    common = widths.first()
    if common is None:
        return vectors.sparkSession.createDataFrame(
            [], WHITENED_SCHEMA + ", n long, explained array<double>, identity_error double"
        )
    table = written(usable.filter(F.size("vector") == common["width"]))
    entries = table.select(F.posexplode("vector").alias("place", "entry"))
    sums = entries.groupBy("place").agg(F.sum("entry"), F.count("*")).orderBy("place").collect()
    rows = sums[0][2]
    centre = _Centre(rows, [entry for _, entry, _ in sums])
    held = table.persist()
    spread = _summed(held, lambda batch: np.array([(centre(batch) ** 2).sum()]))[0]
    directions, values = principal_components(held, centre, count)
    scaled = directions * (np.sqrt(rows) / values)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        found = centre(batch) @ scaled
        return (found.T @ found).ravel()

    identity = np.eye(len(values))
    error = float(np.abs(_summed(held, products) / rows - identity.ravel()).max()) if len(values) else 0.0
    held.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            exact = centre.exact(batch)
            if float(np.abs(exact).max()) ** 2 * exact.shape[1] >= 2**62:
                exact = exact.astype(object)
            found = (exact / rows).astype(np.float64) @ scaled
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
            yield pa.record_batch(
                [
                    batch["vec_id"],
                    pa.array([Decimal(int(d)) for d in (exact * exact).sum(axis=1)], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel())),
                ],
                names=["vec_id", "deviation", "whitened"],
            )

    shares = F.array(*[F.lit(float(share)) for share in values**2 / spread]) if len(values) else F.array().cast("array<double>")
    return table.mapInArrow(project, WHITENED_SCHEMA).withColumns(
        {"n": F.lit(rows).cast("long"), "explained": shares, "identity_error": F.lit(error)}
    )
