"""Principal components of vectors, and vectors whitened by them.

The covariance's eigenvectors are kept up to date row by row. A new vector changes the scatter matrix
by a multiple of one outer product, so the new eigenvalues solve a secular equation between the old
ones, and the new eigenvectors follow from them. Partitions do this on their own; two spectra are
combined by as many such updates as one of them has components. At the end one distributed pass
measures the covariance within the components found and corrects them (Rayleigh-Ritz), which brings
them to double precision.

A spectrum is a few numbers for each pair of dimensions. Nothing that grows with the rows is held in a
task or sent to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.tables import written

#: Entries become whole numbers of this fraction, so that equal vectors are known and sums are exact.
STEPS = 256
#: Spectra that a task keeps up to date side by side, and spectra that one task combines.
CHAINS, FAN_IN = 16, 32
EPS = np.finfo(float).eps


@dataclass
class Spectra:
    """Count, sums and scatter matrix (as eigenvalues and eigenvectors) of one group of rows each."""

    n: np.ndarray  # (groups,)
    sums: np.ndarray  # (groups, d), whole numbers
    values: np.ndarray  # (groups, d), ascending
    vectors: np.ndarray  # (groups, d, d), one in each column

    @classmethod
    def empty(cls, groups: int, d: int) -> Spectra:
        return cls(np.zeros(groups, np.int64), np.zeros((groups, d), np.int64), np.zeros((groups, d)), np.tile(np.eye(d), (groups, 1, 1)))

    def part(self, rows: slice) -> Spectra:
        return Spectra(self.n[rows], self.sums[rows], self.values[rows], self.vectors[rows])

    def means(self) -> np.ndarray:
        return self.sums / np.maximum(self.n, 1)[:, None]

    def add_outer(self, x: np.ndarray) -> None:
        """Add the outer product of one vector to each group's scatter matrix."""
        d, q = self.values, self.vectors
        z = np.einsum("gi,gij->gj", x, q)
        _deflate(d, z, q)
        new, turn = _secular(d, z)
        order = np.argsort(new, axis=1, kind="stable")
        self.values = np.take_along_axis(new, order, 1)
        self.vectors = np.take_along_axis(q @ turn, order[:, None, :], 2)

    def add_rows(self, x: np.ndarray) -> None:
        """Add one row of whole numbers to each group."""
        weight = np.sqrt(self.n / (self.n + 1))
        self.add_outer((x - self.means()) * weight[:, None])
        self.n = self.n + 1
        self.sums = self.sums + x

    def merged(self, other: Spectra) -> Spectra:
        """Each group together with its counterpart in ``other``."""
        out = Spectra(self.n + other.n, self.sums + other.sums, self.values, self.vectors)
        weight = np.sqrt(self.n * (other.n / np.maximum(out.n, 1)))
        out.add_outer((self.means() - other.means()) * weight[:, None])
        for k in range(self.values.shape[1]):
            out.add_outer(other.vectors[:, :, k] * np.sqrt(np.maximum(other.values[:, k], 0))[:, None])
        return out

    def combined(self) -> Spectra:
        """All groups as one."""
        left = self
        while len(left.n) > 1:
            half = len(left.n) // 2
            both = left.part(slice(half)).merged(left.part(slice(half, 2 * half)))
            rest = left.part(slice(2 * half, None))
            left = Spectra(*(np.concatenate([getattr(both, k), getattr(rest, k)]) for k in ("n", "sums", "values", "vectors")))
        return left


def _deflate(d: np.ndarray, z: np.ndarray, q: np.ndarray) -> None:
    """Set to zero, in place, the parts of ``z`` that change nothing: tiny ones, and all but one where
    eigenvalues are equal, once the eigenvectors are turned so that one of them has the whole part."""
    size = np.maximum(np.abs(d).max(axis=1), (z * z).sum(axis=1))
    tiny = 8 * EPS * size
    z[np.abs(z) * np.sqrt(size)[:, None] <= tiny[:, None]] = 0
    for j in np.flatnonzero((np.diff(d, axis=1) <= tiny[:, None]).any(axis=0)):
        g = np.flatnonzero((d[:, j + 1] - d[:, j] <= tiny) & (z[:, j] != 0))
        length = np.hypot(z[g, j], z[g, j + 1])
        c, s = (z[g, j + 1] / length)[:, None], (z[g, j] / length)[:, None]
        a, b = q[g, :, j], q[g, :, j + 1]
        q[g, :, j], q[g, :, j + 1] = c * a - s * b, s * a + c * b
        z[g, j], z[g, j + 1] = 0, length


def _secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + z z' for each row, where ``d`` ascends.

    Each eigenvalue is found as a distance from the nearer of the two old ones around it: a rational
    function with these two poles is fitted and solved again and again, within a shrinking bracket.
    """
    groups, n = d.shape
    active = z != 0
    square = z * z
    index = np.arange(n)
    # The next eigenvalue above that takes part; the last one has the whole of z above it.
    later = np.where(active, index, n)
    upper = np.minimum.accumulate(np.concatenate([later[:, 1:], np.full((groups, 1), n)], 1)[:, ::-1], axis=1)[:, ::-1]
    last = upper == n
    right = np.where(last, index, upper)
    gap = np.where(last, square.sum(axis=1)[:, None], np.take_along_axis(d, right, 1) - d)
    gap = np.where(active, gap, 1.0)
    poles = np.where(active[:, :, None], d[:, :, None] - d[:, None, :], 1.0)  # pole i as seen from eigenvalue j
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        above = 1 + (square[:, None] @ (1 / (poles - gap[:, None, :] / 2)))[:, 0] > 0
        from_right = ~above & ~last
        poles = np.where(active[:, :, None], poles - np.where(from_right, gap, 0)[:, None, :], 1.0)
        low, high = np.where(from_right, -gap / 2, 0), np.where(from_right, 0, np.where(last, gap, gap / 2))
        at = np.where(last, gap / 2, (low + high) / 2)
        after = (index[:, None] > index).astype(float)
        nearest, done = np.where(from_right, -gap, 0.0), ~active
        for _ in range(80):
            apart = poles - at[:, None, :]
            inverse = np.divide(1, apart, out=apart)
            total = 1 + (square[:, None] @ inverse)[:, 0]
            inverse *= inverse
            slope_right = (square[:, None] @ (inverse * after))[:, 0]
            slope_left = (square[:, None] @ inverse)[:, 0] - slope_right
            left, other = nearest - at, nearest + gap - at
            c = total - left * slope_left - np.where(last, 0, other * slope_right)
            a = (left + other) * total - left * other * (slope_left + slope_right)
            b = left * other * total
            root = np.sqrt(np.abs(a * a - 4 * b * c))
            step = np.where(last, left + left * left * slope_left / c, np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root)))
            low, high = np.where(total < 0, at, low), np.where(total > 0, at, high)
            new = at + step
            new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
            # Steps shrink at least with their square, so what is left after such a short one is no longer seen.
            short = (np.abs(new - at) <= 1e-9 * np.abs(new)) | (total == 0) | (high - low <= 2 * EPS * np.abs(at))
            at = np.where(done | (total == 0), at, new)
            done |= short
            if done.all():
                break
        moved = np.where(active, d + np.where(from_right, gap, 0) + at, d)
        # The z for which these eigenvalues are exact keeps the eigenvectors at right angles.
        both = active[:, :, None] & active[:, None, :]
        apart = np.where(both, poles - at[:, None, :], 1.0)
        same = np.eye(n, dtype=bool)
        ratio = np.where(both & ~same, apart / np.where(both & ~same, d[:, :, None] - d[:, None, :], 1.0), apart)
        exact = np.where(active, np.copysign(np.sqrt(np.abs(ratio.prod(axis=2))), z), 0.0)
        turn = exact[:, :, None] / apart
        turn = turn / np.sqrt((turn * turn).sum(axis=1))[:, None, :]
    return moved, np.where(both, turn, np.where(same, 1.0, 0.0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


_STATE = "task long, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


def _state(task: int, s: Spectra) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"task": [task], "n": [int(s.n[0])], "sums": [s.sums[0]], "eigenvalues": [s.values[0]],
                                       "eigenvectors": [s.vectors[0].ravel()]})


def _spectrum(fit: DataFrame) -> Spectra | None:
    """The spectrum of all vectors ``x``; None where there are none."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectra = None
        for batch in batches:
            x = _matrix(batch.column(0))
            if spectra is None and len(x):
                spectra = Spectra.empty(CHAINS, x.shape[1])
            for at in range(0, len(x), CHAINS):
                rows = x[at : at + CHAINS]
                if len(rows) == CHAINS:
                    spectra.add_rows(rows)
                else:
                    some = spectra.part(slice(len(rows)))
                    some.add_rows(rows)
                    for k in ("n", "sums", "values", "vectors"):
                        getattr(spectra, k)[: len(rows)] = getattr(some, k)
        if spectra is not None:
            yield _state(TaskContext.get().partitionId(), spectra.combined())

    def combine(states: pa.Table) -> pa.Table:
        states = states.combine_chunks()
        n, sums, values = (states[k].to_numpy() for k in ("n", "sums", "eigenvalues"))
        d = len(sums[0])
        vectors = np.stack(states["eigenvectors"].to_numpy()).reshape(len(n), d, d)
        return pa.Table.from_batches([_state(int(states["task"][0].as_py()) // FAN_IN, Spectra(n, np.stack(sums), np.stack(values), vectors).combined())])

    states = written(fit.select("x").mapInArrow(update, _STATE), "spectra")
    tasks = states.agg(F.max("task")).first()[0]
    if tasks is None:
        return None
    while True:
        states = states.groupBy((F.col("task") / FAN_IN).cast("long")).applyInArrow(combine, _STATE)
        tasks //= FAN_IN
        if tasks == 0:
            break
    row = states.first()
    d = len(row.sums)
    return Spectra(np.array([row.n]), np.array([row.sums]), np.array([row.eigenvalues]), np.array(row.eigenvectors).reshape(1, d, d))


def _covariance(fit: DataFrame, mean: np.ndarray, n: int, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors ``x`` within ``basis``, measured in one pass over them."""
    k = basis.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            y = (_matrix(batch.column(0)) - mean) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"cell": np.arange(k * k), "value": total.ravel()})

    cells = fit.select("x").mapInArrow(measure, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(k * k)
    out[[c.cell for c in cells]] = [c.value for c in cells]
    return out.reshape(k, k) / n


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's place along the main directions of all vectors, in standard deviations.

    Entries become whole numbers ``x`` of 1/256, rounded down. Every distinct ``x`` counts once for the
    mean and the covariance. Rows whose vector is null, empty, or holds a null or non-finite entry are left
    out, as are vectors of another length than most (the longer of two equally frequent lengths counts).
    Rows that share an id or a vector each have their own result.

    Returns for each row and component ``id, component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (the sum over dimensions of ``(n * x - sums) ** 2``, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity, measured over all distinct vectors). A component without variance has a
    null ``whitened`` and ``explained``. Components are as many as there are dimensions at most.
    """
    entry = F.col("v").cast("array<double>")
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter((F.size("v") > 0) & F.coalesce(finite, F.lit(False)))
    rows = usable.select("id", F.transform(entry, lambda c: F.floor(c * STEPS)).alias("x"))
    out = "id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double".format(
        vectors.schema[id_col].dataType.simpleString())
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], out)
    rows = rows.filter(F.size("x") == common.d)
    fit = written(rows.select("x").distinct(), "distinct-vectors")

    spectrum = _spectrum(fit)
    n, sums = int(spectrum.n[0]), spectrum.sums[0]
    mean = sums / n
    basis = spectrum.vectors[0]
    values, turn = np.linalg.eigh(_covariance(fit, mean, n, basis))
    order = np.argsort(-values)[:components]
    variance, kept = values[order], basis @ turn[:, order]
    trace = values.sum()
    real = variance > 64 * EPS * max(trace, 0)
    scaled = np.where(real, kept / np.sqrt(np.where(real, variance, 1)), np.nan)
    error = float(np.abs(_covariance(fit, mean, n, scaled[:, real]) - np.eye(real.sum())).max()) if real.any() else None
    explained = np.where(real, variance / (trace or 1), np.nan)
    squares = sum(int(s) ** 2 for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            y = (x - mean) @ scaled
            k = y.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                batch.column(2).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(y.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x)), from_pandas=True)], names=["id", "component", "deviation", "whitened", "explained"])

    # (n x - s)^2 summed up is n^2 xx - 2 n xs + ss; decimals keep it exact at any size.
    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda p, q: p.cast("decimal(19,0)") * q), F.lit(0).cast("decimal(38,0)"), lambda t, p: (t + p).cast("decimal(38,0)"))

    whole = [F.lit(int(s)).cast("decimal(19,0)") for s in sums]
    xx, xs = dot(F.col("x"), F.transform("x", lambda c: c.cast("decimal(18,0)"))), dot(F.col("x"), F.array(*whole))
    count = F.lit(n).cast("decimal(19,0)")
    deviation = (count * (count * xx - 2 * xs)).cast("decimal(38,0)") + F.lit(squares).cast("decimal(38,0)")
    projected = rows.select("id", "x", deviation.cast("decimal(38,0)").alias("deviation")).mapInArrow(
        project, f"id {vectors.schema[id_col].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double, explained double")
    return projected.select("id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                            F.lit(error).cast("double").alias("identity_error"))
