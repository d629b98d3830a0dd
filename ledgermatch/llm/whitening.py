"""Whitens embeddings along their strongest directions.

The directions are eigenvectors of the covariance, found by Chebyshev-filtered
subspace iteration.  A block of directions is multiplied with the covariance in
passes over the table: each task sends back one small matrix, so neither the
vectors nor the covariance itself ever meet in one place.  A polynomial of those
products damps everything outside the leading directions; QR and a Rayleigh-Ritz
step then sort the block, until the residuals certify the result.

Components are first rounded down to steps.  Whole numbers make means and
squared distances exact, whatever the order in which tasks add them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import materialize

#: Directions carried along besides those asked for; more of them need fewer passes.
SPARE = 28
#: Degree of the polynomial, which is the number of passes between two Rayleigh-Ritz steps.
DEGREE = 10
#: Residuals certify a direction below SURE of the largest eigenvalue; iteration goes on to EXACT if rounding allows it.
SURE, EXACT = 1e-10, 1e-13
MAX_ROUNDS = 200


def _matrix(column: pa.Array, n_dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, n_dims)


def _sums(fit: DataFrame, n_dims: int) -> tuple[int, np.ndarray, int]:
    """The number of vectors, their sum, and the trace of their covariance times the squared number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares = 0, np.zeros(n_dims, np.int64), np.zeros(n_dims, np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), n_dims)
            n, sums, squares = n + len(x), sums + x.sum(axis=0), squares + (x * x).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(n_dims), pa.int32()), pa.array([n] * n_dims, pa.int64()),
                                          pa.array(sums), pa.array(squares)], names=["at", "n", "total", "squares"])

    found = (fit.select("steps").mapInArrow(add, "at int, n long, total long, squares long").groupBy("at")
             .agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))).orderBy("at").collect())
    n = found[0]["n"]
    return n, np.array([r["total"] for r in found]), sum(n * r["squares"] - r["total"] ** 2 for r in found)


def covariance_product(fit: DataFrame, mean: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of ``steps`` with a block of directions in one pass."""
    def times(block: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = _matrix(batch.column(0), len(mean)) - mean
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                             names=["at", "value"])

        found = (fit.select("steps").mapInArrow(add, "at int, value double")
                 .groupBy("at").agg(F.sum("value").alias("value")).toPandas())
        product = np.empty(block.size)
        product[found["at"]] = found["value"]
        return product.reshape(block.shape) / n
    return times


def leading_directions(times: Callable[[np.ndarray], np.ndarray], n_dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors, of the symmetric matrix that ``times`` multiplies with.

    Eigenvalues of zero, up to rounding, are left out.
    """
    start = np.random.default_rng(11).normal(size=(n_dims, min(n_dims, wanted + SPARE)))
    block, before = np.linalg.qr(times(start))[0], np.inf
    for _ in range(MAX_ROUNDS):
        product = times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = values[0]
        residual = np.linalg.norm(product[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        if residual <= EXACT * top or (residual <= SURE * top and residual > before / 2):
            found = values[:wanted] > SURE * top
            signs = np.sign(block[np.abs(block).argmax(axis=0), range(block.shape[1])])
            return values[:wanted][found], (block * signs)[:, :wanted][:, found]
        before = residual
        # Eigenvalues from zero up to the smallest one in the block are damped.
        half = values[-1] / 2
        ratio = first = half / (top - half)
        last, block = block, (product - half * block) * (ratio / half)
        for _ in range(DEGREE - 1):
            ratio, older = 1 / (2 / first - ratio), ratio
            last, block = block, (times(block) - half * block) * (2 * ratio / half) - older * ratio * last
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"the directions are only certain to {residual / top:.1e} after {MAX_ROUNDS} rounds")


def whiten(vectors: DataFrame, n_components: int = 4, steps_per_unit: int = 256) -> DataFrame:
    """Coordinates of ``vectors`` (vec_id, embedding) along the leading directions, with variance one and no correlation.

    Embeddings that are null or empty, hold a null, infinite or NaN component,
    or are shorter than the longest one are left out.  The others are measured in steps of
    1 / ``steps_per_unit``, rounded down, and each distinct one counts once for mean
    and covariance.  One row per input row and component from 1: vec_id,
    component, n (distinct vectors), deviation (the squared distance from the mean, times n
    squared, exact), whitened, explained (the component's share of all variance) and
    identity_error (how far the measured covariance of the whitened vectors is from the identity at
    most).  Directions without variance have no rows, so equal vectors alone
    give none.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps_per_unit).cast("long"))
    rows = vectors.filter(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("steps"))
    fit = materialize(rows.select("steps").distinct(), "distinct-steps")
    spark, n_dims = vectors.sparkSession, fit.agg(F.max(F.size("steps"))).first()[0]
    returns = ("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if n_dims is None:
        return spark.createDataFrame([], returns).select(
            F.lit(None).cast(vectors.schema["vec_id"].dataType).alias("vec_id"), "*")
    rows, fit = (table.filter(F.size("steps") == n_dims) for table in (rows, fit))
    n, total, spread = _sums(fit, n_dims)
    mean = total / n
    if spread == 0:
        values, directions, error = np.zeros(0), np.zeros((n_dims, 0)), 0.0
    else:
        times = covariance_product(fit, mean, n)
        values, directions = leading_directions(times, n_dims, min(n_components, n_dims))
        directions = directions / np.sqrt(values)
        error = float(np.abs(directions.T @ times(directions) - np.eye(len(values))).max())
    explained = [float(v) * n * n / spread for v in values]
    squared_total = sum(int(t) ** 2 for t in total)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), n_dims)
            deviation = [Decimal(n * n * a - 2 * n * b + squared_total)
                         for a, b in zip((x * x).sum(axis=1).tolist(), (x @ total).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list((x - mean) @ directions), pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "values"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = rows.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), values array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
