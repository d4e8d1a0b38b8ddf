"""Whitening of embeddings by an incremental eigendecomposition of their covariance.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors seen so
far.  A further vector adds a centred rank-one term: the new eigenvalues are the roots
of a secular equation, after deflating directions that the term does not change.  The
spectra of two tasks are combined in the same way, one eigenpair after the other.

The eigenvectors then serve as a basis: a pass over all vectors measures their exact
covariance in it (Rayleigh-Ritz), and a small decomposition turns the basis into
eigenvectors to double precision.  A task and the driver each hold a few matrices of
width x width numbers, however many vectors there are; a vector costs about as much as
one product of two such matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.storage import stored

EPS = np.finfo(float).eps
#: Partial results that one task combines.
FAN_IN = 64


def secular_roots(poles: np.ndarray, squares: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(poles) + weight * z z', and a matrix of poles[j] - eigenvalue[i].

    poles ascend strictly, squares are those of z and positive.  Each root is found as a
    distance from its nearest pole, so that small distances keep their precision.
    """
    n = len(poles)
    last = np.arange(n) == n - 1
    upper = np.append(poles[1:], poles[-1] + weight * squares.sum())
    gap = upper - poles
    value = 1 + weight * (squares / (poles - poles[:, None] - gap[:, None] / 2)).sum(1)
    from_right = (value < 0) & ~last
    origin = np.where(from_right, upper, poles)
    apart = poles - origin[:, None]
    low = np.where(from_right, -gap / 2, np.where(value < 0, gap / 2, 0))
    high = np.where(from_right, 0, np.where(value < 0, gap, gap / 2))
    left, right = poles - origin, upper - origin
    left_squares = np.tri(n) * squares
    at = np.where(from_right, -gap / 2, gap / 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(100):
            inverse = 1 / (apart - at[:, None])
            value = 1 + weight * (inverse @ squares)
            inverse *= inverse
            below = weight * np.einsum("ij,ij->i", inverse, left_squares)
            above = weight * (inverse @ squares) - below
            low, high = np.where(value <= 0, at, low), np.where(value >= 0, at, high)
            # The next guess solves the equation with all poles on a side merged into the nearest.
            a, b = left - at, right - at
            rest = value - a * below - np.where(last, 0, b * above)
            p, q = (a + b) * value - a * b * (below + above), a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * rest, 0))
            step = np.where(p <= 0, (p - root) / (2 * rest), 2 * q / (p + root))
            step[-1] = a[-1] + a[-1] ** 2 * below[-1] / rest[-1]
            guess = at + step
            guess = np.where((guess >= low) & (guess <= high), guess, (low + high) / 2)
            moved, at = np.abs(guess - at), guess
            if (moved <= 1e-8 * np.abs(at)).all():
                break
    return origin + at, apart - at[:, None]


class Spectrum:
    """Number, sum and eigendecomposed scatter of vectors; eigenvalues ascend."""

    def __init__(self, width: int):
        self.n, self.total = 0.0, np.zeros(width)
        self.values, self.vectors = np.zeros(0), np.zeros((width, 0))

    def add(self, vector: np.ndarray) -> None:
        if self.n:
            self._update(vector - self.total / self.n, self.n / (self.n + 1))
        self.n += 1
        self.total = self.total + vector

    def merge(self, other: Spectrum) -> Spectrum:
        if not self.n or not other.n:
            return self if self.n else other
        for value, vector in zip(other.values, other.vectors.T):
            self._update(vector, value)
        self._update(other.total / other.n - self.total / self.n, self.n * other.n / (self.n + other.n))
        self.n, self.total = self.n + other.n, self.total + other.total
        return self

    def _update(self, direction: np.ndarray, weight: float) -> None:
        """Adds weight * direction direction' to the scatter."""
        length = np.linalg.norm(direction)
        if not weight * length * length:
            return
        z = self.vectors.T @ direction
        if len(z) < len(direction):
            outside = direction - self.vectors @ z
            outside -= self.vectors @ (self.vectors.T @ outside)
            size = np.linalg.norm(outside)
            if size > 1e-12 * length:
                self.values = np.append(0, self.values)
                self.vectors = np.column_stack([outside / size, self.vectors])
                z = np.append(size, z)
        values, vectors = self.values, self.vectors
        least = 8 * EPS * max(values[-1], weight * length * length)
        active = np.flatnonzero(weight * length * np.abs(z) > least)
        for i, j in [(active[k], active[k + 1]) for k in np.flatnonzero(np.diff(values[active]) <= least)]:
            # Of two equal eigenvalues, a rotation takes the first out of the change.
            size = np.hypot(z[i], z[j])
            c, s = z[j] / size, z[i] / size
            vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
            z[i], z[j] = 0, size
        active = active[z[active] != 0]
        if not len(active):
            return
        poles = values[active]
        roots, apart = secular_roots(poles, z[active] ** 2, weight)
        # The z that has exactly these roots keeps the new eigenvectors orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, -1)
        exact = np.sqrt(np.abs(np.prod(apart / between, axis=0))) * np.sign(z[active])
        turned = exact / apart
        turned /= np.linalg.norm(turned, axis=1)[:, None]
        if len(active) == len(values):
            self.values, self.vectors = roots, vectors @ turned.T
        else:
            values[active], vectors[:, active] = roots, vectors[:, active] @ turned.T
            order = np.argsort(values, kind="stable")
            self.values, self.vectors = values[order], vectors[:, order]

    def state(self) -> np.ndarray:
        return np.concatenate([[self.n], self.total, self.values, self.vectors.ravel()])

    @classmethod
    def of(cls, state: np.ndarray, width: int) -> Spectrum:
        found = cls(width)
        found.n, found.total, rest = state[0], state[1:width + 1], state[width + 1:]
        rank = len(rest) // (width + 1)
        found.values, found.vectors = rest[:rank].copy(), rest[rank:].reshape(width, rank).copy()
        return found


@dataclass
class Whitening:
    """A fitted whitening: rows of components are unit eigenvectors, by falling variance."""

    n: int
    total: np.ndarray  # sums of the fitted vectors; exact for whole numbers up to 2**53
    components: np.ndarray
    variances: np.ndarray
    trace: float  # total variance over all directions

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.trace

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.total / max(self.n, 1)) @ self.components.T / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def fit_whitening(table: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Learns a whitening from all usable vectors of a column of numeric arrays.

    NULL vectors, empty ones and those with NULL or non-finite entries are passed over, and
    so are vectors of another width than most (the wider, if two widths are as frequent).
    Directions in which the vectors do not vary have no component; fewer than two different
    vectors give none at all.  Equal vectors count as often as they occur.
    """
    rows = table.select(F.col(column).cast("array<double>").alias("v")).where(usable(F.col("v")))
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    width = next((r.width for r in widths.take(1)), 0)
    rows = rows.where(F.size("v") == width)

    def spectrum(blocks: Iterator[np.ndarray]) -> np.ndarray:
        found = Spectrum(width)
        for block in blocks:
            for vector in block:
                found.add(vector)
        return found.state()

    def merged(states: list[np.ndarray]) -> np.ndarray:
        return reduce(Spectrum.merge, (Spectrum.of(s, width) for s in states)).state()

    state = _folded(rows, width, spectrum, merged)
    if state is None:
        return Whitening(0, np.zeros(width), np.zeros((0, width)), np.zeros(0), 0.0)
    first = Spectrum.of(state, width)
    basis = np.linalg.qr(first.vectors)[0]
    exact = covariance(rows, width, lambda block: (block - first.total / first.n) @ basis) / first.n
    variances, turned = np.linalg.eigh(exact)
    varied = variances > len(variances) * EPS * variances.max(initial=0)
    variances, vectors = variances[varied][::-1], (basis @ turned[:, varied]).T[::-1]
    return Whitening(int(first.n), first.total, vectors[:components], variances[:components], float(variances.sum()))


def covariance(rows: DataFrame, width: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of p p', where p is the projection of a vector."""

    def scatter(blocks: Iterator[np.ndarray]) -> np.ndarray:
        return sum(p.T @ p for p in map(project, blocks)).ravel()

    found = _folded(rows, width, scatter, sum)
    return np.zeros((0, 0)) if found is None else found.reshape(2 * [int(np.sqrt(len(found)))])


def identity_error(table: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    width = len(model.total)
    rows = table.select(F.col(column).cast("array<double>").alias("v")).where(usable(F.col("v")) & (F.size("v") == width))
    found = covariance(rows, width, model.project) / max(model.n, 1)
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened vector, an array with one number per component; NULL for vectors that fitting passes over."""
    width = len(model.total)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        rows = model.project(_matrix(column.drop_null(), width))
        sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), rows.shape[1], 0)
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(rows.ravel()), mask=column.is_null())

    numbers = vector.cast("array<double>")
    return project(F.when(usable(numbers) & (F.size(numbers) == width), numbers))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _folded(rows: DataFrame, width: int, start: Callable[[Iterator[np.ndarray]], np.ndarray],
            combine: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """One array for all vectors: made in each partition, then combined FAN_IN at a time."""

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head in batches:  # partitions without rows give nothing
            def blocks() -> Iterator[np.ndarray]:
                yield _matrix(head.column(0), width)
                yield from (_matrix(batch.column(0), width) for batch in batches)
            yield _state(TaskContext.get().partitionId(), start(blocks()))

    def go_on(groups: int) -> Callable[[pa.Table], pa.Table]:
        def combined(table: pa.Table) -> pa.Table:
            states = [np.frombuffer(s.as_buffer()) for s in table.column("state")]
            return pa.Table.from_batches([_state(table.column("part")[0].as_py() % groups, combine(states))])
        return combined

    schema = "part bigint, state binary"
    states = stored(rows.mapInArrow(begin, schema))
    while (left := states.count()) > 1:
        groups = -(-left // FAN_IN)
        states = stored(states.groupBy(F.col("part") % groups).applyInArrow(go_on(groups), schema))
    found = states.first()
    return None if found is None else np.frombuffer(found.state)


def _state(part: int, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int64()), pa.array([state.astype(float).tobytes()], pa.binary())], ["part", "state"])
