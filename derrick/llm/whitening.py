"""Whitens vectors along their leading principal components.

The components are found without ever forming the covariance matrix: Spark adds up the
products of the centred rows with a thin block of directions, and a Chebyshev recurrence
over such products damps every direction but the leading ones.  QR and a small eigenvalue
problem (Rayleigh-Ritz) then read the components off the block.  This goes on until the
components are eigenvectors to double precision.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from derrick.llm.common import add_columns, stored, usable_vectors

#: Entries become whole numbers: so many steps to one, and this much is added.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Products in each Chebyshev filter, and those that first look for the low end of the spectrum.
DEGREE, LOW_END_STEPS = 6, 8
#: Directions for each component that is wanted: the more, the fewer products.
SPARE = 3
#: What V q - e q may be, as a share of the largest eigenvalue; once it is under LOOSE, no further gain is enough too.
STRICT, LOOSE = 2e-15, 1e-12
#: Filters after which the block is doubled, where many eigenvalues are all but equal.
PATIENCE = 12


def _rows(column: pa.Array) -> np.ndarray:
    """List values of equal length as a matrix of whole numbers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Mean:
    """The number of distinct vectors and the sums of each dimension over them."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean: the whole part is taken off first, so that no digit is lost."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - self.n * whole) / self.n


@dataclass
class FitList:
    """Distinct whole-number vectors in a column ``x``, and their mean."""

    rows: DataFrame
    mean: Mean

    def mean_of(self, compute: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The mean over all rows of what ``compute`` adds up for a batch of centred rows."""
        mean = self.mean
        return _added_up(self.rows, lambda x: compute(mean.centred(x)), shape, "double") / mean.n

    def times_covariance(self, q: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``q``, in one pass over the rows."""
        return self.mean_of(lambda c: c.T @ (c @ q), q.shape)


def _added_up(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """Sums over all rows; every task hands on one array of this shape, and Spark adds these up cell by cell."""
    dtype = np.int64 if kind == "long" else float

    def part(batches):
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += compute(_rows(batch.column("x")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    found = rows.select("x").mapInArrow(part, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(int(np.prod(shape)), dtype)
    out[found["cell"]] = found["value"]
    return out.reshape(shape)


def fit_list(whole: DataFrame) -> FitList | None:
    """The distinct vectors of the column ``x``; None if there are none."""
    rows = stored(whole.select("x").distinct(), "fit-list")
    first = rows.select(F.size("x")).first()
    if first is None:
        return None
    return FitList(rows, Mean(rows.count(), _added_up(rows, lambda x: x.sum(0), (first[0],), "long")))


def low_end(fit: FitList, steps: int = LOW_END_STEPS) -> float:
    """About the smallest eigenvalue, by a few Lanczos steps."""
    d = len(fit.mean.sums)
    basis, diagonal, beside = [np.random.default_rng(1).normal(size=d)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(steps, d)):
        product = fit.times_covariance(basis[-1][:, None])[:, 0]
        diagonal.append(product @ basis[-1])
        for _ in range(2):
            product = product - np.stack(basis, 1) @ (np.stack(basis) @ product)
        beside.append(np.linalg.norm(product))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(product / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_components(fit: FitList, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the covariance, falling, and their unit eigenvectors as columns."""
    d, rng = len(fit.mean.sums), np.random.default_rng(0)
    k = min(k, d)
    q = np.linalg.qr(rng.normal(size=(d, min(d, SPARE * k))))[0]
    low = low_end(fit) if q.shape[1] < d else 0.0
    rest, rounds = np.inf, 0
    while True:
        product = fit.times_covariance(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        before, rest = rest, np.linalg.norm(product - q * values, axis=0)[:k].max() / max(values[0], 1e-300)
        if rest <= STRICT or before / 4 < rest <= LOOSE or q.shape[1] == d:
            return values[:k], q[:, :k]
        rounds += 1
        if rounds % PATIENCE == 0:
            q = np.linalg.qr(np.hstack([q, rng.normal(size=(d, min(d, 2 * q.shape[1]) - q.shape[1]))]))[0]
            rest = np.inf
            continue
        # Between these ends the recurrence stays small; above them it grows fast.
        top = values[-1]
        half, middle = (top - min(low, 0.99 * top)) / 2, (top + min(low, 0.99 * top)) / 2
        if half <= 0:
            return values[:k], q[:, :k]
        older, newer = q, (product - middle * q) / half
        for _ in range(DEGREE - 1):
            older, newer = newer, 2 * (fit.times_covariance(newer) - middle * newer) / half - older
        q = np.linalg.qr(newer / np.linalg.norm(newer, axis=0))[0]


def _squares(deviations: np.ndarray) -> pa.Array:
    """Sums of squares, exactly; null where one doesn't fit a long."""
    if (np.abs(deviations).max(initial=0).astype(float) ** 2) * max(deviations.shape[1], 1) < 2 ** 62:
        return pa.array((deviations ** 2).sum(1))
    exact = (deviations.astype(object) ** 2).sum(1)
    return pa.array([int(v) if v < 2 ** 63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """The coordinates of every vector along the ``k`` leading components, scaled to variance 1.

    ``vectors`` has vec_id and embedding.  Entries c count as floor(STEPS * c) + OFFSET, and components and means come
    from the distinct vectors, each once.  Returns a row for each usable vector (see
    :func:`derrick.llm.common.usable_vectors`) and component: vec_id, component (from 1), n (distinct vectors), deviation
    (the sum of (n * x - sum of x) ** 2 over all dimensions), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity at most).  Repeated rows and rows
    without an id are kept.  Components without any variance have no coordinates and are left out, so equal vectors, or a
    single one, give no row.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(1e9)), F.lit(-1e9)) * STEPS).cast("long") + OFFSET
    whole = usable_vectors(vectors.select("vec_id", "embedding")).select("vec_id", F.transform("embedding", step).alias("x"))
    fit = fit_list(whole)
    if fit is None:
        return spark.createDataFrame([], schema)
    values, components = leading_components(fit, k)
    d = len(fit.mean.sums)
    variance = fit.mean_of(lambda c: (c ** 2).sum(0), (d,)).sum()
    there = values > 1e-12 * variance
    values, components = values[there], components[:, there]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled, m = components / np.sqrt(values), len(values)
    error = float(np.abs(fit.mean_of(lambda c: (c @ scaled).T @ (c @ scaled), (m, m)) - np.eye(m)).max())
    mean = fit.mean

    def compute(batches):
        for batch in batches:
            x = _rows(batch.column("x")).reshape(-1, d)
            each = np.repeat(np.arange(len(x)), m)
            numbers = [np.tile(np.arange(1, m + 1, dtype=np.int32), len(x)), np.full(len(each), mean.n)]
            columns = [batch.column("vec_id").take(pa.array(each)), *map(pa.array, numbers), _squares(mean.deviations(x)).take(pa.array(each)),
                       pa.array((mean.centred(x) @ scaled).ravel()), pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(each), error))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(compute, schema)
