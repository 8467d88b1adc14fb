"""Embedding vectors as integer matrices, shared by the operators on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value

ship_by_value(__name__)


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows whose vector isn't null and holds no null, NaN or infinity."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def fixed_point(column, scale: int, limit: int) -> np.ndarray:
    """floor(scale * x) for an Arrow column of equally long vectors, one row each.

    Values of `limit` or more raise an error, since later sums couldn't be exact.
    """
    flat = np.floor(np.asarray(column.flatten(), float) * scale)
    if flat.size and abs(flat).max() >= limit:
        raise ValueError(f"vector components must stay below {limit / scale:g}")
    return flat.astype(np.int64).reshape(len(column), -1)
