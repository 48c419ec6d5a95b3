"""Vectors of whole numbers, on which sums, products and distances are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, x): every component as floor(``scale`` * component).

    Rows without an ID or a vector, and rows with a null or non-finite component, are left out. Rows that share an ID count as
    one, the least by label and vector.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("x")).alias("row")
    )
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.x")


def whole_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of whole numbers as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.int64).reshape(len(column), -1)


def exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices as doubles where no squared distance or product of their rows can leave the whole numbers that doubles
    hold; otherwise as they are."""
    largest = sum(float(np.abs(m).max(initial=0)) for m in matrices)
    return [m.astype(np.float64) for m in matrices] if largest**2 * max(1, matrices[0].shape[1]) < 2**53 else list(matrices)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    a, b = exact(a, b)
    return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)
