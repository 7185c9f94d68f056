"""Whiten embeddings: project them on the main components of their covariance, each scaled to variance 1.

Components come from contour integration. An eigenvalue interval is circled in the complex plane,
and solving with the covariance shifted by points of the circle, weighted by a quadrature rule,
turns random vectors towards the interval's eigenvectors. A Rayleigh-Ritz step on the space that
they span gives eigenvalues and vectors, and both steps repeat until these are exact to double
precision. How many eigenvalues an interval holds is known from the inertia of the shifted
covariance, so that none can be missed.

Spark sums up the vectors and their products; only matrices of the vectors' length meet on the
driver. Entries are first turned into whole numbers, so all vectors are compared on one exact grid.

Vectors that are null or empty, or hold null or non-finite entries, are left out, and so are those
of another length than most. Repeated vectors count as often as they occur, and rows without a
vec_id like any other. Directions without variance aren't components: equal vectors, a single one
or an empty table give no rows. Extra columns don't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.llm.vectors import matrix_of

STEPS_PER_UNIT, ORIGIN = 1024, 100_000
FARTHEST = 2.0**53  # entries beyond it, on the grid, are taken as lying there
LEAST_SHARE = 1e-11  # of all variance; less can't be told from rounding errors


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive ones among the pivots of the shifted matrix.

    A pivot is the largest diagonal entry, or two rows with the largest entry of all, which have
    one positive and one negative eigenvalue.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        own, (row, column) = np.diag(sizes).argmax(), np.unravel_index(sizes.argmax(), sizes.shape)
        pivot = [own] if sizes[own, own] >= 0.64 * sizes[row, column] else [row, column]
        block = rest[np.ix_(pivot, pivot)]
        above += int(block[0, 0] > 0) if len(pivot) == 1 else 1
        if not sizes[row, column]:
            break
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return above


def clear_of(matrix: np.ndarray, bound: float, step: float) -> float:
    """``bound``, moved by the factor ``step`` until no eigenvalue is too close to it to be told apart."""
    while eigenvalues_above(matrix, bound * (1 - 1e-9)) != eigenvalues_above(matrix, bound * (1 + 1e-9)):
        bound *= step
    return bound


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, points: int = 8, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in an interval, in falling order, and their unit vectors as columns."""
    expected = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, shares = np.polynomial.legendre.leggauss(points)
    circle = radius * np.exp(0.5j * np.pi * (nodes + 1))  # the upper half; the lower one mirrors it
    space = np.random.default_rng(12).normal(size=(len(matrix), min(len(matrix), 2 * expected + 8)))
    exact = 1e-14 * len(matrix) * np.abs(matrix).max()
    for _ in range(rounds if expected else 0):
        turned = sum(share * (z * np.linalg.solve((centre + z) * np.eye(len(matrix)) - matrix, space)).real for share, z in zip(shares, circle))
        basis = np.linalg.qr(turned)[0]
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ vectors
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        left = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0)
        if len(inside) == expected and left <= exact:
            return values[inside], space[:, inside]
    if expected:
        raise ArithmeticError(f"found {len(inside)} of {expected} eigenvalues between {low} and {high}, exact to {left}")
    return np.zeros(0), np.zeros((len(matrix), 0))


def main_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, in falling order, and their unit vectors as columns."""
    total = float(np.trace(matrix))
    if total <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = LEAST_SHARE * total, total * (1 + 1e-6)
    most = min(most, eigenvalues_above(matrix, low))
    bottom, top = low, high
    while top > bottom * (1 + 1e-9):  # search for a bound that parts the wanted eigenvalues from the others
        middle = (bottom * top) ** 0.5
        above = eigenvalues_above(matrix, middle)
        bottom, top = (middle, top) if above >= most else (bottom, middle)
        if above == most:
            break
    bound, found = clear_of(matrix, bottom, 1 - 1e-7), []
    while eigenvalues_above(matrix, bound):
        upper = clear_of(matrix, 2 * bound, 1 + 1e-7)
        found.append(eigenpairs_between(matrix, bound, upper))
        bound = upper
    values, vectors = np.concatenate([v for v, _ in found[::-1]]), np.concatenate([x for _, x in found[::-1]], axis=1)
    return values[:most], vectors[:, :most]


def summed(rows: DataFrame, column: str, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``values`` over all matrices of rows: added up in each task, then entry by entry across tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + values(matrix_of(batch[column]))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"])

    sums = rows.select(column).mapInArrow(add, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return sums.orderBy("entry").toArrow()["value"].to_numpy()


def grid_vectors(df: DataFrame) -> DataFrame:
    """Return vec_id and ``x``, the entries as whole steps on the grid, of the vectors that can be compared."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    step = lambda c: F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), STEPS_PER_UNIT * c))) + ORIGIN
    vectors = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where("size(vector) > 0").where(F.forall("vector", number))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size("vector") == (lengths.length if lengths else 0)).select("vec_id", F.transform("vector", step).alias("x"))


def whitened_vectors(df: DataFrame, components: int = 8) -> tuple[DataFrame, np.ndarray, float, int]:
    """Return the whitened vectors, each component's share of all variance, identity_error and the number of vectors.

    The vectors have vec_id, ``deviation`` (the squared distance from the mean, times the squared
    number of vectors; null where that exceeds a long) and ``whitened``. identity_error is the
    largest entry by which their covariance differs from the identity.
    """
    rows = stored(grid_vectors(df), "grid-vectors")
    n = rows.count()
    sums = summed(rows, "x", lambda x: x.sum(0), "long") if n else np.zeros(0, np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        apart = (x * n - sums) / n
        return apart.T @ apart

    covariance = summed(rows, "x", products, "double").reshape(len(sums), -1) / n if n else np.zeros((0, 0))
    values, vectors = main_components(covariance, components)
    scaled = vectors / np.sqrt(values)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = matrix_of(batch["x"]) * n - sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                white = apart / n @ scaled
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array((apart**2).sum(1), mask=~fits), lists], ["vec_id", "deviation", "whitened"])

    kinds = "vec_id long, deviation long, whitened array<double>"
    if not len(values):
        return df.sparkSession.createDataFrame([], kinds), values, 0.0, n
    white = stored(rows.mapInArrow(whiten, kinds), "whitened-vectors")
    means = summed(white, "whitened", lambda x: x.sum(0), "double") / n
    spread = summed(white, "whitened", lambda x: (x - means).T @ (x - means), "double").reshape(len(values), -1) / n
    return white, values / np.trace(covariance), float(np.abs(spread - np.eye(len(values))).max()), n


def whitening_report(spark, data_dir: str) -> DataFrame:
    """A row for every embedding and each of its up to eight main components."""
    white, shares, error, n = whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.lit([float(x) for x in shares]) if len(shares) else F.array().cast("array<double>"), F.col("place"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
