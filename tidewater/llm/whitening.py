"""Whiten embeddings: project them on their main components, each scaled to unit variance.

The covariance's eigenvectors are found incrementally. Every partition keeps the spectrum
(eigenvalues and eigenvectors) of the rows it has read, centred on their mean, and changes it
by rank-one updates. Spectra are then combined, several at a time, by updates with the
eigenvectors of one another. A last pass over the data measures the exact covariance in the
basis found and turns it into place (Rayleigh-Ritz), so rounding in the updates doesn't matter.

Vectors hold whole numbers (fixed-point values), so that sums are exact however rows are dealt.
Memory is bounded by a batch of rows and a square matrix of the vector's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.frames import add_columns
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

MERGED_AT_ONCE = 16  # spectra combined by one task
BLOCK_ENTRIES = 1 << 20  # numbers reduced to directions before a spectrum is updated
_EPS = np.finfo(float).eps


@dataclass
class Spectrum:
    """Rows seen, their mean, and eigenvalues and eigenvectors of their centred sum of squares."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Add n rows with this mean, whose centred sum of squares is ``directions.T @ directions``."""
        if n:
            apart = np.sqrt(self.n / (self.n + n) * n) * (mean - self.mean)
            for direction in (*directions, apart):
                self.values, self.vectors = rank_one_update(self.values, self.vectors, direction)
            self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
            self.n += n


def rank_one_update(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding ``outer(direction, direction)``."""
    z = direction @ vectors
    size = max(abs(values[-1]), z @ z)
    if z @ z <= _EPS * _EPS * size or not size:
        return values, vectors
    close = 8 * _EPS * size
    # deflation: equal eigenvalues are turned until all but one of them stay as they are
    begins = np.flatnonzero(np.diff(values, prepend=-np.inf) > close)
    if len(begins) < len(values):
        vectors = vectors.copy()
        for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(values)]):
            length = np.linalg.norm(z[a:b])
            if b - a > 1 and length:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
                last = -np.copysign(length, z[b - 1])
                z[a:b] = 0
                z[b - 1] = last
    # and so do those that the direction hardly touches
    moved = np.flatnonzero(z * z > _EPS * _EPS * size)
    poles, weights = values[moved], z[moved]
    origin, shift = _secular_roots(poles, weights * weights)
    roots = poles[origin] + shift
    apart = (poles[origin][None, :] - poles[:, None]) + shift[None, :]  # root minus pole, exact near the pole
    # the direction for which these roots are exact makes the new eigenvectors orthogonal
    gaps = np.abs(poles[:, None] - poles[None, :]) + np.eye(len(poles))
    with np.errstate(divide="ignore"):
        exact = np.exp((np.log(np.abs(apart)).sum(axis=1) - np.log(gaps).sum(axis=1)) / 2)
    turn = np.copysign(exact, weights)[:, None] / np.where(apart == 0, _EPS * _EPS * size, apart)
    turn /= np.linalg.norm(turn, axis=0)
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[moved] = roots
    new_vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))``, one after each pole.

    Each is given as the number of its nearest pole and its distance from that, by bisection.
    """
    n = len(poles)
    gap = np.append(np.diff(poles), weights.sum())

    def value(origin: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return 1 + (weights / ((poles[None, :] - poles[origin][:, None]) - shift[:, None])).sum(axis=1)

    here = np.arange(n)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (value(here, gap / 2) < 0) & (here < n - 1)
        origin = here + beyond
        low = np.where(beyond, -gap / 2, 0.0)
        high = np.where(beyond, 0.0, np.where(here < n - 1, gap / 2, gap))
        for _ in range(56):
            middle = (low + high) / 2
            below = value(origin, middle) < 0
            low, high = np.where(below, middle, low), np.where(below, high, middle)
    return origin, (low + high) / 2


@dataclass
class Whitening:
    """Components (rows of unit length) by falling variance, for ``n`` vectors with these sums."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each vector from the mean, in whole numbers."""
        return self.n * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.components.T / np.sqrt(self.variances)


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` entries and none of them is null."""
    return F.coalesce((F.size(vector) == size) & F.forall(vector, lambda v: v.isNotNull()), F.lit(False))


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """The first column in blocks of at least BLOCK_ENTRIES numbers, but for the last."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch.column(0))
        entries += len(held[-1].values)
        if entries >= BLOCK_ENTRIES:
            yield pa.concat_arrays(held)
            held, entries = [], 0
    if entries:
        yield pa.concat_arrays(held)


def _summed(vectors: DataFrame, entries: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Entry-wise sum over all rows of what ``entries`` makes of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = entries(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    kind = "long" if entries(np.zeros((1, 1), np.int64)).dtype == np.int64 else "double"
    rows = vectors.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([row.value for row in sorted(rows, key=lambda row: row.at)])


def _fitted_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows: one per partition, then combined until few are left."""
    names = ["n", "mean", "values", "vectors"]
    ddl = "n long, mean binary, values binary, vectors binary"

    def one_row(s: Spectrum) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([s.n]), *(pa.array([a.tobytes()]) for a in (s.mean, s.values, s.vectors))], names)

    def read(row: dict) -> Spectrum:
        mean, values, basis = (np.frombuffer(row[name]) for name in names[1:])
        return Spectrum(row["n"], mean, values, basis.reshape(size, size))

    def merged(spectra: Iterator[Spectrum]) -> Spectrum:
        total = Spectrum.empty(size)
        for s in spectra:
            total.add(s.n, s.mean, np.sqrt(np.maximum(s.values, 0))[:, None] * s.vectors.T)
        return total

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Spectrum.empty(size)
        for block in _blocks(batches):
            x = _matrix(block).astype(float)
            mean = x.mean(axis=0)
            # at most ``size`` directions with the block's sum of squares
            total.add(len(x), mean, np.linalg.qr(x - mean, mode="r"))
        if total.n:
            yield one_row(total)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = merged(read(row) for batch in batches for row in batch.to_pylist())
        if total.n:
            yield one_row(total)

    spark = vectors.sparkSession
    folder = work_dir(spark, "spectra")
    spectra = materialize(spark, vectors.mapInArrow(fit, ddl), f"{folder}/0")
    step, left = 0, spectra.count()
    while left > MERGED_AT_ONCE:
        step += 1
        spectra = materialize(spark, spectra.repartition(-(-left // MERGED_AT_ONCE)).mapInArrow(combine, ddl), f"{folder}/{step}")
        left = spectra.count()
    return merged(read(row.asDict()) for row in spectra.collect())


def fit_whitening(rows: DataFrame, vector: str, components: int = 8) -> Whitening | None:
    """Fit to all vectors of whole numbers in ``rows``; null if there is none.

    Vectors must be usable (see :func:`usable`) and of one length. Components that explain
    nothing, as where vectors are few or repeat, are left out.
    """
    vectors = rows.select(vector)
    sized = vectors.agg(F.max(F.size(vector)).alias("size"), F.count("*").alias("n")).first()
    if not sized.n or not sized.size:
        return None
    sums = _summed(vectors, lambda x: x.sum(axis=0))
    basis = _fitted_spectrum(vectors, sized.size).vectors
    model = Whitening(sized.n, sums, basis.T, np.ones(sized.size), 0.0)
    # Rayleigh-Ritz: the covariance itself, measured in the basis found
    measured = _summed(vectors, lambda x: _squares(model, x)).reshape(sized.size, -1) / sized.n
    variances, turn = np.linalg.eigh((measured + measured.T) / 2)
    model.total_variance = float(np.trace(measured))
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * model.total_variance]
    model.components, model.variances = (basis @ turn[:, kept]).T, variances[kept]
    return model


def _squares(model: Whitening, x: np.ndarray) -> np.ndarray:
    if x.shape[1] != len(model.sums):
        return np.zeros(1)
    y = model.project(x)
    return y.T @ y


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(model.variances)
    if not size:
        return 0.0
    covariance = _summed(rows.select(vector), lambda x: _squares(model, x)).reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Replace each row's vector by ``whitened``, its coordinates by component, and ``deviation``.

    ``deviation`` is the squared length of ``n * vector - sums``, exact; null beyond 64 bits.
    """

    def project(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x = _matrix(batch.column(vector)) if batch.num_rows else np.empty((0, len(model.sums)), np.int64)
        apart = model.deviations(x)
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
        whitened = model.project(x)
        bounds = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
        return {
            "deviation": pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits),
            "whitened": pa.ListArray.from_arrays(pa.array(bounds), pa.array(whitened.ravel())),
        }

    return add_columns(rows, "deviation long, whitened array<double>", project, drop=[vector])
