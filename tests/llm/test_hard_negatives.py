"""Hard negatives against a direct search with Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from mapduel.llm.hard_negatives import exact_products, mine_hard_negatives, moduli, residues

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string"


def direct(rows, is_anchor, positives=5, negatives=10):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows}
    found = set()
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            found.update((a, i, k, n, -p, -s) for k, (s, n, _) in enumerate(window, 1))
    return found


def test_equals_direct_search(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(400):
        # label 0 holds a third of all rows, and rounding makes many ties
        label = rng.choice([0, 0, 1, 2, 3])
        rows.append((i, label, [round(c / 2 + rng.gauss(0, 0.4), 1) for c in centres[rng.randrange(4)]]))
    odd = [(1000, None, [1.0] * 12), (1010, 1, None), (1020, 1, [float("nan")] * 12), (1030, 1, [None] * 12), (None, 1, [1.0] * 12)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + rows[:20] + odd], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in found.collect()]
    want = direct(rows, lambda i: i % 10 == 0)
    assert len(found) == len(want) > 500
    assert set(found) == want


def test_vectors_of_several_lengths_and_no_vectors(spark):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.5, 0.0, 3.0]), (3, 2, [])]
    found = mine_hard_negatives(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_products_are_exact_beyond_float32():
    rng = np.random.default_rng(3)
    for width, largest in ((1, 2**24), (64, 2**20), (5000, 40_000)):
        left, right = (rng.integers(-largest, largest, (7, width)).astype(float) for _ in range(2))
        primes = moduli(width, largest * largest * width)
        found = exact_products([residues(left, p) for p in primes], [residues(right, p) for p in primes], primes)
        assert np.array_equal(found, left.astype(np.int64) @ right.astype(np.int64).T)
