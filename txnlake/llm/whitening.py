"""Whiten vectors: turn and scale them so that their main directions have variance 1 and don't correlate.

The main directions are the eigenvectors with the largest eigenvalues of the
vectors' covariance. They are found by the Jacobi-Davidson method, which needs only
products of the covariance with a few directions at a time. Spark works these out over
all vectors, so the covariance itself is never built and one product costs one pass.

Each round takes the best approximations within the subspace searched so far
(Rayleigh-Ritz). Those that are exact to double precision are locked. For each of the others, a
correction orthogonal to all of them is solved for by a few steps of MINRES, all in
the same passes, and joins the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import stored
from txnlake.llm.vectors import read_embeddings
from txnlake.llm.whole_vectors import as_integers, whole_vectors

COMPONENTS = 4
# Directions that are improved at a time, more than are wanted: close eigenvalues part sooner.
WIDTH, MOST_DIRECTIONS = 12, 48
INNER_STEPS = 4
# Residuals, relative to the largest eigenvalue, that count as exact, and as exact if they no longer fall.
EXACT, SETTLED = 1e-14, 1e-11
BLOCK_ROWS = 4096

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Spread:
    """What the covariance needs besides the vectors: their number, sums, mean, and total variance."""

    count: int
    sums: np.ndarray
    variance: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def summed(rows: DataFrame, make: Callable[[Iterator[np.ndarray]], np.ndarray], shape: tuple[int, int], kind: str = "double") -> np.ndarray:
    """The sum of a small matrix that ``make`` builds from each task's vectors. Spark adds them up row by row."""
    columns = [f"c{i}" for i in range(shape[1])]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (as_integers(b["whole"].slice(i, BLOCK_ROWS)) for b in batches for i in range(0, len(b), BLOCK_ROWS))
        matrix = make(blocks)
        numbered = [pa.array(np.arange(shape[0], dtype=np.int32)), *[pa.array(column) for column in matrix.T.copy()]]
        yield pa.RecordBatch.from_arrays(numbered, ["row", *columns])

    schema = ", ".join(["row int", *[f"{c} {kind}" for c in columns]])
    totals = rows.select("whole").mapInArrow(partial, schema).groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).collect()
    result = np.zeros(shape, np.float64 if kind == "double" else np.int64)
    for row in totals:
        result[row[0]] = row[1:]
    return result


def spread_of(fit: DataFrame, length: int) -> Spread:
    def sums(blocks: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((length + 1, 1), np.int64)
        for block in blocks:
            total[:length, 0] += block.sum(axis=0)
            total[length] += len(block)
        return total

    totals = summed(fit, sums, (length + 1, 1), "bigint")[:, 0]
    spread = Spread(int(totals[length]), totals[:length])
    mean = spread.mean

    def squares(blocks: Iterator[np.ndarray]) -> np.ndarray:
        return np.array([[sum((((block - mean) ** 2).sum() for block in blocks), 0.0)]])

    return Spread(spread.count, spread.sums, float(summed(fit, squares, (1, 1))[0, 0]) / max(spread.count, 1))


def covariance_product(fit: DataFrame, spread: Spread) -> Product:
    """Multiplies up to ``WIDTH`` directions by the covariance of ``fit`` in one pass over it."""
    mean, length = spread.mean, len(spread.sums)

    def product(directions: np.ndarray) -> np.ndarray:
        # A fixed number of columns lets Spark reuse its compiled code.
        padded = np.zeros((length, WIDTH))
        padded[:, : directions.shape[1]] = directions

        def products(blocks: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros((length, WIDTH))
            for block in blocks:
                centred = block - mean
                total += centred.T @ (centred @ padded)
            return total

        return summed(fit, products, (length, WIDTH))[:, : directions.shape[1]] / spread.count

    return product


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` of MINRES for each column of ``right`` on its own; ``product`` takes all columns at once."""
    tiny = np.finfo(float).tiny
    norm = np.linalg.norm(right, axis=0)
    before, basis = np.zeros_like(right), right / np.maximum(norm, tiny)
    older, newer, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine, sine = -np.ones_like(norm), np.zeros_like(norm)
    below, carried, next_carried, rest = np.zeros_like(norm), np.zeros_like(norm), np.zeros_like(norm), norm
    for _ in range(steps):
        step = product(basis) - before * below
        diagonal = (basis * step).sum(axis=0)
        step -= basis * diagonal
        below = np.linalg.norm(step, axis=0)
        # The newest column of the tridiagonal matrix, under the earlier rotation and then its own.
        above, on, off = next_carried, cosine * carried + sine * diagonal, sine * carried - cosine * diagonal
        next_carried, carried = sine * below, -cosine * below
        length = np.maximum(np.hypot(off, below), tiny)
        cosine, sine = off / length, below / length
        older, newer = newer, (basis - above * older - on * newer) / length
        solution += cosine * rest * newer
        rest = sine * rest
        before, basis = basis, step / np.maximum(below, tiny)
    return solution


def orthonormal(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """A basis of what ``new`` adds to the orthonormal columns ``old``."""
    for _ in range(2):
        new = new - old @ (old.T @ new)
        new = np.linalg.qr(new)[0]
    return new


def largest_eigenpairs(product: Product, length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    width = min(WIDTH, length)
    basis = orthonormal(np.random.default_rng(1).standard_normal((length, width)), np.zeros((length, 0)))
    images, last = product(basis), np.inf
    while True:
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        best = basis[:, :width]
        residuals = images[:, :width] - best * values[:width]
        sizes = np.linalg.norm(residuals, axis=0) / max(values[0], np.finfo(float).tiny)
        worst = sizes[:wanted].max()
        if worst <= EXACT or (worst <= SETTLED and worst > last / 2) or basis.shape[1] == length:
            return values[:wanted], best[:, :wanted]
        last = worst
        open_ones = sizes > EXACT
        if basis.shape[1] + open_ones.sum() > max(MOST_DIRECTIONS, 2 * width):
            basis, images = basis[:, : 2 * width], images[:, : 2 * width]
        outside = lambda y: y - best @ (best.T @ y)
        shifted = lambda y: outside(product(y) - y * values[:width][open_ones])
        corrections = minres(shifted, -outside(residuals[:, open_ones]), INNER_STEPS)
        added = orthonormal(corrections, basis)[:, : length - basis.shape[1]]
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector on its main directions, scaled to variance 1: a row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Null and
    empty vectors and those with null, NaN or infinity are left out. The directions are fitted on the
    distinct vectors, so copies don't weigh more, but every stored row is returned. Directions without
    any variance are left out: one distinct vector, or an empty table, gives no rows.

    ``deviation`` is the exact squared distance from the mean, times the square of
    ``n``, the number of distinct vectors. ``explained`` is a component's share of the
    variance; ``identity_error`` says how far the covariance of all components is from
    the identity.
    """
    whole = whole_vectors(vectors)
    fit = stored(whole.select("whole").distinct(), "distinct-vectors")
    first = fit.first()
    length = len(first[0]) // 8 if first else 0
    spread = spread_of(fit, length) if length else Spread(0, np.zeros(0, np.int64))
    values, directions, error = np.zeros(0), np.zeros((length, 0)), 0.0
    if spread.variance > 0:
        product = covariance_product(fit, spread)
        values, directions = largest_eigenpairs(product, length, min(components, length))
        real = values > EXACT * length * values[0]
        values, directions = values[real], directions[:, real]
        scaled = directions / np.sqrt(values)
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return projected(whole, spread, values, directions, error)


def projected(whole: DataFrame, spread: Spread, values: np.ndarray, directions: np.ndarray, error: float) -> DataFrame:
    mean, sums, count = spread.mean, spread.sums, len(values)
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if count else 0, BLOCK_ROWS):
                piece = batch.slice(start, BLOCK_ROWS)
                block = as_integers(piece["whole"])
                rows = np.repeat(np.arange(len(piece)), count)
                columns = [
                    piece["vec_id"].take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(piece))),
                    pa.array((block**2).sum(axis=1)[rows]),
                    pa.array((block @ sums)[rows]),
                    pa.array(((block - mean) @ scaled).ravel()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "squares", "with_sums", "whitened"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    rows = whole.mapInArrow(project, f"vec_id {id_type}, component int, squares bigint, with_sums bigint, whitened double")
    # The sum of (n x - S)^2 over all dimensions, in decimals because n^2 may need more than 64 bits.
    number = lambda n: F.lit(str(n)).cast("decimal(38,0)")
    deviation = F.expr("squares").cast("decimal(19,0)") * number(spread.count**2)
    deviation = deviation - F.col("with_sums").cast("decimal(19,0)") * number(2 * spread.count) + number(sum(int(s) ** 2 for s in sums))
    share = F.element_at(F.array(*[F.lit(float(v / spread.variance)) for v in values], F.lit(0.0)), F.col("component"))
    return rows.select(
        "vec_id",
        "component",
        F.lit(spread.count).cast("bigint").alias("n"),
        deviation.cast("decimal(38,0)").alias("deviation"),
        "whitened",
        share.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored vectors on their four main directions. A deviation beyond 64 bits is null."""
    return whitened(read_embeddings(spark, tables_dir)).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
