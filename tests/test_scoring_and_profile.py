"""Registry scoring on invented models, and profiling passes."""

from __future__ import annotations

import math
import random

import numpy as np

from mapduel.operators import profile
from mapduel.operators import scoring as ops
from mapduel.plans.scoring import routed_rows
from tests.helpers import close

MODEL_DDL = (
    "model_id string, scope string, map string, variant string, intercept double, "
    "weights array<struct<feature: string, weight: double>>, platt_a double, platt_b double, threshold double"
)


def _models(spark):
    # Invented registry: one global scorer, a threshold row and one specialist.
    rows = [
        ("g", "global", None, "raw", 0.1, [("x", 2.0), ("map=Harbor", 0.5)], None, None, None),
        ("g@harbor", "global", "Harbor", "threshold", None, None, None, None, 0.6),
        ("g@quarry", "global", "Quarry", "threshold", None, None, None, None, None),
        ("s_harbor", "per_map", "Harbor", "calibrated", -0.2, [("x", 1.0)], -1.5, 0.1, 0.4),
    ]
    return spark.createDataFrame(rows, MODEL_DDL)


def test_resolution_and_routed_scores(spark):
    models = _models(spark)
    routes = {r.map: (r.model_id, r.threshold) for r in ops.resolve_models(models).collect()}
    assert routes == {"Harbor": ("s_harbor", 0.4), "Quarry": ("g", 0.5)}
    rows = spark.createDataFrame(
        [(1, "harbor ", 1.0), (2, "Quarry", 0.5), (3, "Tundra", 0.2), (4, "Harbor", None)], "row_id long, map string, x double"
    )
    keys = {r.map: r.resolved for r in ops.resolve_segment_keys(rows, models).collect()}
    assert keys == {"harbor ": "Harbor", "Quarry": "Quarry", "Tundra": None, "Harbor": "Harbor"}
    out = {r.row_id: r for r in routed_rows(rows, models, ["x"]).collect()}
    m = -0.2 + 1.0
    assert out[1].model_id == "s_harbor" and close(out[1].pred_probability, 1 / (1 + math.exp(-1.5 * m + 0.1)))
    assert out[2].model_id == "g" and close(out[2].pred_probability, 1 / (1 + math.exp(-(0.1 + 1.0))))
    assert out[3].model_id == "g" and out[3].threshold == 0.5
    assert close(out[3].pred_probability, 1 / (1 + math.exp(-(0.1 + 0.4))))
    assert out[4].pred_probability is None and out[4].pred_label is None


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(9)
    vals = [rnd.choice([None, rnd.gauss(0, 3), rnd.randint(-5, 5), 0.0]) for _ in range(500)]
    df = spark.createDataFrame([(v if v is None else float(v),) for v in vals], "x double")
    got = profile.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).first()
    arr = np.array([v for v in vals if v is not None], dtype=float)
    for i, q in enumerate((0.25, 0.5, 0.75)):
        assert close(got[f"q{i}"], float(np.quantile(arr, q)), 1e-9)


def test_histogram_and_correlation_edges(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, c double")
    bins = {(r.column, r.bin): r for r in profile.histogram(df).collect()}
    assert bins[("c", 1)]["count"] == 4 and bins[("c", 1)].lo == bins[("c", 1)].hi == 5.0
    assert ("c", 2) not in bins
    assert sum(r["count"] for k, r in bins.items() if k[0] == "a") == 3 and bins[("a", 20)]["count"] == 1
    corr = {(r.a, r.b): r.r for r in profile.correlation_matrix(df).collect()}
    assert corr[("a", "c")] is None and corr[("c", "a")] is None and close(corr[("a", "a")], 1.0)


def test_approx_distinct_exact_for_small_counts(spark, sf_small):
    from mapduel.sources.tables import table

    picks = table(spark, sf_small, "map_picks")
    approx = {r.column: r.approx_distinct for r in profile.approx_distinct_profile(picks).collect()}
    for c in picks.columns:
        exact = picks.select(c).where(f"`{c}` IS NOT NULL").distinct().count()
        if exact < 100:
            assert approx[c] == exact
        else:
            assert abs(approx[c] - exact) <= 0.05 * exact
