"""One-pass correlations against the textbook formula on each pair's own rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mapduel.operators.profile import correlation_matrix


def test_pairwise_rows_constants_and_large_values(spark):
    rng, rows = random.Random(8), []
    for i in range(3000):
        x = rng.gauss(0, 1)
        part = None if i % 3 else 5.5  # constant wherever it is known
        rows.append((i + 10**12, x, None if rng.random() < 0.3 else x * 0.5 + rng.gauss(0, 1), part, None if i else 1.0, 0.1))
    names = ["big", "x", "y", "part", "once", "same"]
    frame = spark.createDataFrame(rows, "big long, x double, y double, part double, once double, same double").repartition(7)
    found = {(r.a, r.b): r.r for r in correlation_matrix(frame).collect()}
    values = np.array([[np.nan if v is None else v for v in r] for r in rows], float)
    assert len(found) == len(names) ** 2
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            both = values[~np.isnan(values[:, [i, j]]).any(axis=1)][:, [i, j]]
            if len(both) < 2 or np.ptp(both, axis=0).min() == 0:
                assert found[a, b] is None
            else:
                assert found[a, b] == pytest.approx(np.corrcoef((both - both[0]).T)[0, 1], abs=1e-9)
    assert correlation_matrix(frame.limit(0)).where("r IS NOT NULL").count() == 0
