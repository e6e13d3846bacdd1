"""Evaluation metrics on hand-sized predictions and against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from mapduel.operators import metrics
from tests.helpers import close

Y = [1, 1, 0, 1, 0, 0]
P = [0.9, 0.7, 0.7, 0.5, 0.3, 0.1]


def _preds(spark, ys, ps, group="g"):
    return spark.createDataFrame([(group, float(y), float(p)) for y, p in zip(ys, ps)], "g string, y double, p double")


def test_six_row_example(spark):
    df = _preds(spark, Y, P)
    c = metrics.confusion_counts(df, ["g"]).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (3, 1, 0, 2)
    assert close(metrics.roc_auc(df, ["g"]).first().roc_auc, 0.833333, 1e-6)
    pm = metrics.probability_metrics(df, ["g"]).first()
    assert close(pm.brier, 0.156667, 1e-5)
    assert close(pm.log_loss, 0.470198, 1e-5)
    assert close(metrics.youden_thresholds(df, ["g"]).first().threshold, 0.5)


def test_label_metrics_golden(spark):
    counts = spark.createDataFrame([("g", 17, 14, 8, 16)], "g string, tn long, fp long, fn long, tp long")
    m = metrics.label_metrics_from_counts(counts).first()
    assert close(m.accuracy, 0.6) and close(m.precision, 0.533333, 1e-5)
    assert close(m.recall, 0.666667, 1e-5) and close(m.f1, 0.592593, 1e-5)


def test_single_class_and_ties(spark):
    ones = _preds(spark, [1, 1, 1], [0.9, 0.8, 0.7])
    assert metrics.roc_auc(ones, ["g"]).first().roc_auc is None
    c = metrics.confusion_counts(ones, ["g"]).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (3, 0, 0, 0)
    flat = _preds(spark, [1, 0, 1, 0], [0.4] * 4)
    assert close(metrics.roc_auc(flat, ["g"]).first().roc_auc, 0.5)
    assert close(metrics.youden_thresholds(flat, ["g"]).first().threshold, 0.5)


def _auc_brute(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_auc_and_roc_against_brute_force(spark):
    rnd = random.Random(1)
    ys = [rnd.randint(0, 1) for _ in range(300)]
    ps = [round(rnd.random(), 2) for _ in range(300)]
    df = _preds(spark, ys, ps)
    assert close(metrics.roc_auc(df, ["g"]).first().roc_auc, _auc_brute(ys, ps), 1e-9)
    curve = {r.score: r for r in metrics.roc_curve(df, ["g"]).collect()}
    P, N = sum(ys), len(ys) - sum(ys)
    for s in set(ps):
        tp = sum(1 for y, p in zip(ys, ps) if y == 1 and p >= s)
        fp = sum(1 for y, p in zip(ys, ps) if y == 0 and p >= s)
        assert close(curve[s].tpr, tp / P) and close(curve[s].fpr, fp / N)
    assert sorted(r.pos for r in curve.values()) == list(range(1, len(set(ps)) + 1))
    best = max(sorted(set(ps)), key=lambda t: (sum(1 for y, p in zip(ys, ps) if y == 1 and p >= t) * N - sum(1 for y, p in zip(ys, ps) if y == 0 and p >= t) * P, t))
    assert close(metrics.youden_thresholds(df, ["g"]).first().threshold, best)


def test_auc_unchanged_by_monotone_transform(spark):
    rnd = random.Random(2)
    ys = [rnd.randint(0, 1) for _ in range(100)]
    ps = [rnd.random() for _ in range(100)]
    a = metrics.roc_auc(_preds(spark, ys, ps), ["g"]).first().roc_auc
    b = metrics.roc_auc(_preds(spark, ys, [p ** 3 for p in ps]), ["g"]).first().roc_auc
    assert close(a, b, 1e-12)


def test_reliability_bins_right_closed(spark):
    df = _preds(spark, [0, 1, 1, 0], [0.0, 0.1, 0.15, 1.0])
    bins = {r.bin: r.n for r in metrics.reliability_curve(df, ["g"]).collect()}
    assert bins == {0: 2, 1: 1, 9: 1}


def test_finite_or_null(spark):
    from mapduel.functions.probability import clip_probability, finite_or_null

    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,), (0.0,), (1.0,)], "p double")
    out = [r.c for r in df.select(clip_probability(finite_or_null(F.col("p"))).alias("c")).collect()]
    assert out[:3] == [None, None, None]
    assert out[3] == 1e-12 and out[4] == 1 - 1e-12


def test_coercion_of_stored_numbers(spark):
    from mapduel.functions.probability import coerce_count, coerce_numeric

    rows = [("0.25",), ("abc",), ("inf",), ("-Infinity",), ("NaN",), (None,), ("7",), (" 3 ",)]
    df = spark.createDataFrame(rows, "v string")
    got = [(r.x, r.n) for r in df.select(coerce_numeric(F.col("v")).alias("x"), coerce_count(F.col("v")).alias("n")).collect()]
    assert got == [(0.25, 0), (None, 0), (None, 0), (None, 0), (None, 0), (None, 0), (7.0, 7), (3.0, 3)]
    nums = spark.createDataFrame([(float("inf"),), (float("nan"),), (0.5,)], "v double")
    assert [r.x for r in nums.select(coerce_numeric(F.col("v")).alias("x")).collect()] == [None, None, 0.5]


def test_score_to_probability_falls_back_in_order(spark):
    from mapduel.functions.probability import EPS, score_to_probability

    rows = [(0.7, 0.0, 1), (None, 0.0, 1), (float("nan"), None, 0), (None, None, 1), (1.0, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "p double, m double, y int")
    p = score_to_probability(F.col("p"), F.col("m"), F.col("y"))
    got = [r.q for r in df.select(p.alias("q")).collect()]
    assert got[0] == 0.7 and got[1] == 0.5
    assert got[2] == EPS and got[3] == 1.0 - EPS and got[4] == 1.0 - EPS
    assert got[5] is None
