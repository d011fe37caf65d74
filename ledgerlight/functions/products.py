"""Sums over all pairs of columns from one pass of matrix products.

For an Arrow batch, let X hold the values (0 where missing) and M a 1 for every
value present.  The products of X, its squares and M with each other's transpose then hold, for
every two columns, the sums over the rows where both are present.  Tasks
add up their batches' products, and the tasks' results are added row of the matrix by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass
class PairSums:
    """Matrices over columns i and j, summed over rows where both are present."""

    rows: np.ndarray  # how many there are
    values: np.ndarray  # of column i
    squares: np.ndarray  # of column i
    products: np.ndarray  # of columns i and j


def pair_sums(df: DataFrame, pivots: list[float]) -> PairSums:
    """Sums over pairs of the double columns of ``df``, each less its pivot; null is missing."""
    width = len(df.columns)

    def rows(total: np.ndarray) -> pa.RecordBatch:
        sums = pa.FixedSizeListArray.from_arrays(pa.array(total.transpose(1, 0, 2).ravel()), 4 * width).cast(pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), sums], ["i", "sums"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, width, width))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - pivots
            present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            x[present == 0] = 0.0
            with np.errstate(all="ignore"):
                total += np.stack([present.T @ present, x.T @ present, (x**2).T @ present, x.T @ x])
        yield rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            parts = batch["sums"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for i, part in zip(batch["i"].to_pylist(), parts):
                total[i] = total.get(i, 0.0) + part
        if total:
            sums = pa.array([part.tolist() for part in total.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), sums], ["i", "sums"])

    schema = "i int, sums array<double>"
    found = df.mapInArrow(multiply, schema).repartition("i").mapInArrow(add, schema).toPandas().sort_values("i")
    matrices = np.stack(found["sums"]).reshape(width, 4, width) if len(found) else np.zeros((width, 4, width))
    return PairSums(*(matrices[:, m] for m in range(4)))
