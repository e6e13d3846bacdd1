"""Correlations of all column pairs in one pass over the table.

Each Arrow batch becomes a few matrix products: for every pair of columns the
count, means, squares and products over the rows where both have a value.
Such moments of parts merge exactly into those of the whole, so only one small
row per pair leaves each task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Of a pair (a, b): rows, means, sums of squares and products about the means, and ranges.
MOMENTS = ("n", "mean_a", "mean_b", "aa", "bb", "ab", "low_a", "high_a", "low_b", "high_b")


def moments(values: np.ndarray) -> np.ndarray:
    """``MOMENTS`` of every pair of columns ``a <= b``; NaN marks a missing value."""
    known = ~np.isnan(values)
    centre = np.where(known, values, 0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    near, both = np.where(known, values - centre, 0), known.astype(float)
    n, total = both.T @ both, near.T @ both
    rows = np.maximum(n, 1)
    # of the first column over the rows where the second has a value as well
    mean, squares = centre[:, None] + total / rows, (near**2).T @ both - total**2 / rows
    products = near.T @ near - total * total.T / rows
    low, high = (np.stack([pick(np.where(known & k[:, None], values, far), axis=0) for k in known.T], axis=1) for pick, far in ((np.min, np.inf), (np.max, -np.inf)))
    a, b = np.triu_indices(values.shape[1])
    return np.column_stack([n[a, b], mean[a, b], mean[b, a], squares[a, b], squares[b, a], products[a, b], low[a, b], high[a, b], low[b, a], high[b, a]])


def merged(parts: np.ndarray) -> np.ndarray:
    """Moments of the whole from those of its parts, stacked along the first axis."""
    n, mean_a, mean_b, aa, bb, ab, low_a, high_a, low_b, high_b = np.moveaxis(parts, -1, 0)
    rows = n.sum(axis=0)
    whole_a, whole_b = ((n * m).sum(axis=0) / np.maximum(rows, 1) for m in (mean_a, mean_b))
    off_a, off_b = mean_a - whole_a, mean_b - whole_b
    sums = [(s + n * x * y).sum(axis=0) for s, x, y in ((aa, off_a, off_a), (bb, off_b, off_b), (ab, off_a, off_b))]
    return np.stack([rows, whole_a, whole_b, *sums, low_a.min(axis=0), high_a.max(axis=0), low_b.min(axis=0), high_b.max(axis=0)], axis=-1)


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``a, b, r`` for every pair of ``columns`` in their order, over the rows where both have a value.

    Null for fewer than two such rows or where a column is constant on them.
    NaN counts as missing.
    """
    names = np.array(columns)
    first, second = (names[i].tolist() for i in np.triu_indices(len(columns)))
    shape = "a string, b string, " + ", ".join(f"{m} double" for m in MOMENTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [moments(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])) for batch in batches if len(batch)]
        if parts:
            yield pa.record_batch({"a": first, "b": second, **dict(zip(MOMENTS, merged(np.stack(parts)).T))})

    def correlate(keys: tuple, rows: pa.Table) -> pa.Table:
        n, _, _, aa, bb, ab, low_a, high_a, low_b, high_b = merged(np.column_stack([rows[m] for m in MOMENTS]))
        defined = n >= 2 and low_a < high_a and low_b < high_b
        return pa.table({"a": [keys[0].as_py()], "b": [keys[1].as_py()], "r": pa.array([np.clip(ab / np.sqrt(aa * bb), -1, 1) if defined else None], pa.float64())})

    return df.select(*(F.col(c).cast("double").alias(c) for c in columns)).mapInArrow(measure, shape).groupBy("a", "b").applyInArrow(correlate, "a string, b string, r double")
