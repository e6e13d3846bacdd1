"""Isotonic calibration against pooling in plain Python, and its laws."""

from __future__ import annotations

import math
import random

from mapduel.operators.isotonic import apply_isotonic, fit_isotonic
from mapduel.plans import evaluation
from mapduel.sources.tables import table


def direct(pairs):
    """Value at each distinct score: the largest, over starts up to it, of the least mean from there on."""
    scores = sorted({s for s, _ in pairs})
    sums = [(sum(y for t, y in pairs if t == s), sum(1 for t, _ in pairs if t == s)) for s in scores]

    def mean(a, b):
        return sum(w for w, _ in sums[a : b + 1]) / sum(n for _, n in sums[a : b + 1])

    n = len(scores)
    return {s: max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_equals_direct_solution(spark):
    rng = random.Random(4)
    groups = {"many": [(round(rng.random(), 2), rng.random()) for _ in range(150)], "odd": [(-3.0, 1), (0.2, 0), (7.5, 1), (7.5, 0)], "one": [(0.5, 1)]}
    groups["many"] = [(s, int(u < s**2)) for s, u in groups["many"]]
    rows = [(g, s, y) for g, pairs in groups.items() for s, y in pairs]
    frame = spark.createDataFrame(rows, "m string, s double, y int")
    curves = fit_isotonic(frame, "m")
    asked = [("many", 0.005 * k) for k in range(-10, 220)] + [(g, s) for g, s, _ in rows] + [("many", None), ("many", math.nan), ("many", math.inf), ("none", 0.5)]
    found = apply_isotonic(spark.createDataFrame(asked, "m string, s double"), curves, "m").collect()
    assert len(found) == len(asked)
    for g, pairs in groups.items():
        want, last = direct(pairs), -1.0
        for r in sorted((r for r in found if r.m == g and r.s is not None and math.isfinite(r.s)), key=lambda r: r.s):
            assert r.calibrated >= last
            last = r.calibrated
            below, above = max((s for s in want if s <= r.s), default=min(want)), min((s for s in want if s >= r.s), default=max(want))
            part = (r.s - below) / (above - below) if below < r.s < above else 0.0
            assert math.isclose(r.calibrated, want[below] + part * (want[above] - want[below]), abs_tol=1e-12)
    assert all(r.calibrated is None for r in found if r.m == "none" or r.s is None or not math.isfinite(r.s))


def test_job_keeps_every_prediction_and_the_mean(spark, sf_small):
    found = evaluation.isotonic_calibration(spark, sf_small)
    known = table(spark, sf_small, "predictions").select("match_id", "map_number", "model", "winner_is_A", "pred_prob_A")
    rows = found.join(known, ["match_id", "map_number", "model"]).collect()
    assert len(rows) == known.count()
    fitted = {}
    for r in rows:
        if r.split_row == "val" and r.winner_is_A is not None and r.calibrated is not None:
            fitted.setdefault(r.model, []).append((r.calibrated, r.winner_is_A))
    assert len(fitted) == 7
    for pairs in fitted.values():
        assert math.isclose(sum(p for p, _ in pairs), sum(y for _, y in pairs), rel_tol=1e-9)
