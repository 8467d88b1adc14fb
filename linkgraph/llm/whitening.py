"""Whitening of embeddings with components found from exact integer sums.

Vectors are rounded down to fixed point.  Their products are summed without rounding, and
the characteristic polynomial of the resulting scatter matrix gives the components.  The
sums are one small matrix for each task, added in a tree, so only matrices of the
dimensions' size reach the driver.
"""

from __future__ import annotations

import pickle
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.spectrum import principal_components
from linkgraph.llm.vectors import finite_vectors, fixed_point

ship_by_value(__name__)

#: Components of this size in fixed point, or larger ones, are refused.
LARGEST = 2**52
OUTPUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _sum_over_tasks(vectors: DataFrame, of_batch, add):
    """`of_batch` of all batches of vectors, added up in the tasks and then in a tree; None without vectors."""

    def of_task(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(batch)
                total = part if total is None else add(total, part)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)])], ["part"])

    parts = vectors.mapInArrow(of_task, "part binary").rdd.map(lambda row: pickle.loads(row.part))
    return parts.treeReduce(add) if not parts.isEmpty() else None


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, with a column of ones first."""
    x = np.column_stack([np.ones(len(x), np.int64), x])
    largest = int(abs(x).max())
    # doubles add whole numbers exactly up to 2**53
    exact = x.astype(float) if largest * largest * len(x) < 2**53 else x.astype(object)
    return np.vectorize(int, otypes=[object])(exact.T @ exact)


def _add_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape != b.shape:
        raise ValueError("all vectors must have the same number of components")
    return a + b


def _add_moments(a: tuple, b: tuple) -> tuple:
    """(n, mean, scatter) of two groups of rows together, each scatter about its own mean."""
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _deviations(away: np.ndarray) -> pa.Array:
    """Sums of squares by row, exact at any size."""
    largest = int(abs(away).max())
    if largest * largest * away.shape[1] < 2**63:
        return pa.array((away * away).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in away], pa.decimal128(38, 0))


def whiten_vectors(vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """Every vector on the principal components of all, each scaled to variance 1.

    `vectors` has vec_id and embedding, all of one length; other columns are ignored.
    Rows whose vector is null, or holds nulls or non-finite numbers, are left out.
    Components count as floor(scale * x).  Repeated rows count each time.  Directions
    in which the vectors don't vary can't be scaled and are no components, so equal
    vectors, a single one or an empty table give an empty result.

    Returns a row for each vector and component: vec_id, component (from 1, by falling
    variance), n (vectors), deviation (exact sum of (n * x - sum of x) ** 2), whitened,
    explained (share of all variance) and identity_error (the largest difference
    between the covariance of the whitened vectors and the identity).
    """
    spark = vectors.sparkSession
    kept = finite_vectors(vectors)
    sums = _sum_over_tasks(kept, lambda batch: _products(fixed_point(batch["embedding"], scale, LARGEST)), _add_products)
    if sums is None or len(sums) == 1:
        return spark.createDataFrame([], OUTPUT)
    n, total = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)  # n * n times the covariance
    values, axes = principal_components(spark, scatter, components)
    if not values:
        return spark.createDataFrame([], OUTPUT)
    axes = axes / np.sqrt(values)
    explained = [value / int(np.trace(scatter)) for value in values]
    largest_sum = max(map(abs, total))

    def from_mean(batch) -> np.ndarray:
        x = fixed_point(batch["embedding"], scale, LARGEST)
        if int(abs(x).max()) * n + largest_sum < 2**63:
            return n * x - total.astype(np.int64)
        return n * x.astype(object) - total

    def moments(batch):
        z = from_mean(batch).astype(float) @ axes
        centred = z - z.mean(0)
        return len(z), z.mean(0), centred.T @ centred

    count, _, about_mean = _sum_over_tasks(kept, moments, _add_moments)
    error = float(abs(about_mean / count - np.eye(len(values))).max())

    def whitened(batches):
        for batch in batches:
            if batch.num_rows:
                away = from_mean(batch)
                z = away.astype(float) @ axes
                lists = pa.ListArray.from_arrays(np.arange(0, z.size + 1, z.shape[1], dtype=np.int32), pa.array(z.ravel()))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], _deviations(away), lists], ["vec_id", "deviation", "whitened"])

    rows = kept.mapInArrow(whitened, "vec_id long, deviation decimal(38,0), whitened array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
