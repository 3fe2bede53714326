"""Whitens embeddings: the strongest components of their covariance, each scaled to variance one.

The covariance of the different vectors is summed up on the executors. Its
largest eigenvalues are then found by the FEAST method: a contour in the
complex plane encloses an interval of eigenvalues, and solves with the
covariance shifted to points of that contour project trial vectors onto just
their eigenvectors, from which a Rayleigh-Ritz step takes the components. The
interval is chosen, and its result checked, by inertia counts: the number of
eigenvalues above a shift is the number of positive pivots of the shifted
matrix, so none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_stats.llm.storage import written

#: Vector entries are counted in steps of 1 / SCALE.
SCALE = 256
COMPONENTS = 4
#: Points of the contour's upper half.
POINTS = 8
#: Least eigenvalue, as a share of the largest one, that counts as more than rounding.
LEAST_SHARE = 1e-12
#: Rows handled at a time.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What :func:`whiten` needs: ``n`` fitted vectors, their sums, the components and how well they fit."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def _eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, from the signs of its pivots."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(1e-300, np.abs(rest).max())
    positive = 0
    while len(rest):
        # The largest pivot first keeps rounding small. If all are tiny beside the rest, two rows are taken at once.
        at = int(np.argmax(np.abs(np.diag(rest))))
        row, column = divmod(int(np.argmax(np.abs(rest))), len(rest))
        if abs(rest[at, at]) >= 0.6 * abs(rest[row, column]) or row == column:
            pick, pivot = [at], rest[at, at]
            positive += pivot > 0
            block = np.array([[pivot if abs(pivot) > tiny else math.copysign(tiny, pivot)]])
        else:
            pick, block = [row, column], rest[np.ix_([row, column], [row, column])]
            # Such a block has one eigenvalue of each sign.
            positive += 1
        others = np.setdiff1d(np.arange(len(rest)), pick)
        side = rest[np.ix_(others, pick)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def _lower_bound(matrix: np.ndarray, count: int, top: float) -> float:
    """A shift with at least ``count`` eigenvalues above it, in a gap between eigenvalues if there is one near."""
    low, high = -1e-3 * top, top
    while high - low > 1e-13 * top and _eigenvalues_above(matrix, (low + high) / 2) != count:
        middle = (low + high) / 2
        low, high = (middle, high) if _eigenvalues_above(matrix, middle) > count else (low, middle)
    if high - low <= 1e-13 * top:  # equal eigenvalues: all of them are taken
        return low - 1e-6 * top
    return (low + high) / 2


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their unit vectors as rows.

    Eigenvalues that are zero but for rounding are left out.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if top == 0:
        return np.zeros(0), np.zeros((0, size))
    count = min(count, size)
    bound = _lower_bound(matrix, count, top)
    inside = _eigenvalues_above(matrix, bound)
    centre, radius = (bound + 1.001 * top) / 2, (1.001 * top - bound) / 2
    # Gauss points of the half circle; the other half adds the conjugates.
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(1j * math.pi / 2 * (nodes + 1))
    shifted = (centre + radius * turn)[:, None, None] * np.eye(size) - matrix
    trial = np.random.default_rng(7).standard_normal((size, min(size, 2 * inside + 8)))
    for _ in range(200):
        solved = np.linalg.solve(shifted, trial.astype(complex)[None])
        projected = np.einsum("p,pij->ij", weights * turn * radius / 2, solved).real
        basis, _ = np.linalg.qr(projected)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        trial = basis @ mixed
        chosen = np.flatnonzero(values > bound)[::-1]
        residual = np.abs(matrix @ trial[:, chosen] - trial[:, chosen] * values[chosen]).max(initial=0)
        if len(chosen) == inside and residual <= 4e-15 * top * math.sqrt(size):
            break
    else:
        if len(chosen) != inside or residual > 1e-12 * top * size:
            raise ArithmeticError(f"{len(chosen)} of {inside} eigenvalues found, residual {residual}")
    chosen = chosen[:count]
    chosen = chosen[values[chosen] > LEAST_SHARE * values[chosen[0]]]
    return values[chosen], trial[:, chosen].T / np.linalg.norm(trial[:, chosen], axis=0)[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _totals(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sums over all vectors of what ``compute`` returns for a block of them, added up on the executors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = compute(_matrix(batch.column("x").slice(start, ROWS))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(add_up, f"cell bigint, value {kind}")
    return np.array([value for _, value in sorted(cells.groupBy("cell").agg(F.sum("value")).collect())])


def counted(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, the entries in whole steps; rows with a null or non-finite entry go.

    Entries become the largest whole number of steps of 1 / 256 that they
    reach. A column named ``x`` is replaced.
    """
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < math.inf))
    return vectors.where(F.col(vector).isNotNull() & usable).withColumn("x", whole)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns the components of the different vectors ``x`` of :func:`counted`; None if there are no entries.

    Every different vector counts once. All must have the same number of
    entries. What the driver holds is a matrix of entries by entries,
    whatever the number of rows.
    """
    fitted = written(rows.select("x").distinct())
    sizes = fitted.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not sizes[2]:
        return None
    n, size = sizes[0], sizes[1]
    if size != sizes[2]:
        raise ValueError(f"vectors have between {size} and {sizes[2]} entries")
    sums = _totals(fitted, lambda x: x.sum(axis=0), "bigint")
    mean = sums / n
    covariance = _totals(fitted, lambda x: (x - mean).T @ (x - mean), "double").reshape(size, size) / n
    values, vectors = largest_eigenpairs(covariance, components)
    error = 0.0
    if len(values):
        scaled = (vectors / np.sqrt(values)[:, None]).T
        whitened = _totals(fitted, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), "double")
        error = float(np.abs(whitened / n - np.eye(len(values)).ravel()).max())
    return Whitening(n, sums, values, vectors, values / max(np.trace(covariance), 1e-300), error)


def whiten(rows: DataFrame, fit: Whitening | None, keep: list[str]) -> DataFrame:
    """For each row of :func:`counted` and each component its ``whitened`` value.

    ``keep`` names the columns to return besides: ``component`` from 1 on,
    ``n`` fitted vectors, ``deviation`` (the squared distance of ``n * x`` from
    the sums, exact; null if it is beyond a BIGINT), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened fitted vectors is from the identity). Without
    variance there are no components and no rows.
    """
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    schema += ", component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema)
    scaled = fit.vectors / np.sqrt(fit.values)[:, None]
    count, mean = len(scaled), fit.sums / fit.n

    def deviations(x: np.ndarray) -> pa.Array:
        # Whole numbers of any size where 64 bits might not do.
        rough = ((fit.n * x.astype(float) - fit.sums) ** 2).sum(axis=1).max(initial=0)
        if rough < 2**62:
            return pa.array(((fit.n * x - fit.sums) ** 2).sum(axis=1))
        exact = ((fit.n * x.astype(object) - fit.sums.astype(object)) ** 2).sum(axis=1)
        return pa.array([v if v < 2**63 else None for v in exact], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if count else 0, ROWS):
                block = batch.slice(start, ROWS)
                x = _matrix(block.column("x"))
                repeat = pa.array(np.repeat(np.arange(len(x)), count))
                columns = [block.column(c).take(repeat) for c in keep]
                columns += [pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(repeat), fit.n))]
                columns += [deviations(x).take(repeat), pa.array(((x - mean) @ scaled.T).ravel())]
                columns += [pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(repeat), fit.identity_error))]
                names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, [*keep, *names])

    return rows.select(*keep, "x").mapInArrow(run, schema)
