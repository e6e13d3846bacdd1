"""Training units: saved pipelines score the same and refuse other feature lists."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from mapduel.operators import splits
from mapduel.operators import training as ops
from mapduel.plans import training as plans
from mapduel.plans.features import feature_table
from mapduel.session import checkpoint_root


def test_weights(spark, sf_small):
    bw = {(r.match_id, r.map_number): r.weight for r in plans.balanced_weights(spark, sf_small).collect()}
    pw = plans.positive_weight(spark, sf_small).collect()
    ft = feature_table(spark, sf_small).where("split_row = 'train' AND winner_is_A IS NOT NULL")
    labels = {(r.match_id, r.map_number): r.winner_is_A for r in ft.collect()}
    pos = sum(w for k, w in bw.items() if labels[k] == 1)
    neg = sum(w for k, w in bw.items() if labels[k] == 0)
    assert abs(pos - neg) < 1e-6
    assert len(pw) == len(labels)


def test_saved_unit_round_trip_and_check(spark, sf_small):
    ft = feature_table(spark, sf_small)
    train = ft.where(F.col("split_row") == "train")
    pre = ops.Preprocessor.fit(train)
    model = ops.fit_pipeline(train, pre, ops.LogisticRegression(maxIter=50))
    path = f"{checkpoint_root(spark)}/test-unit-{uuid.uuid4().hex[:8]}"
    ops.save_unit(spark, model, pre, path)
    test = ft.where(F.col("split_row") == "test")
    a = {(r.match_id, r.map_number): r.p for r in ops.positive_probability(model, test).collect()}
    b = {(r.match_id, r.map_number): r.p for r in ops.score_unit(spark, path, test).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    assert all(0.0 <= v <= 1.0 for v in a.values())
    with pytest.raises(ValueError):
        ops.score_unit(spark, path, test.drop("recent_form_A"))


def test_row_scores_do_not_depend_on_batch(spark, sf_small):
    ft = feature_table(spark, sf_small)
    train = ft.where(F.col("split_row") == "train")
    pre = ops.Preprocessor.fit(train)
    model = ops.fit_pipeline(train, pre, ops.LogisticRegression(maxIter=50))
    test = ft.where(F.col("split_row") == "test")
    whole = {(r.match_id, r.map_number): r.p for r in ops.positive_probability(model, test).collect()}
    part = {(r.match_id, r.map_number): r.p for r in ops.positive_probability(model, test.limit(7)).collect()}
    assert all(abs(whole[k] - v) < 1e-12 for k, v in part.items())


@pytest.mark.parametrize("kind", ["stratified", "group"])
def test_folds_are_dealt_once(spark, kind):
    rows = [(i // 2, i % 2, "train", "ab"[i % 2], i % 3 % 2, float(i), "unused") for i in range(60)]
    train = spark.createDataFrame(rows, "match_id long, map_number int, split_row string, map string, winner_is_A int, rank_diff double, other string")
    folded = plans._with_folds(train, ops.Preprocessor({"rank_diff": (0.0, 1.0)}, ["a", "b"]), kind)
    deal = splits.group_folds if kind == "group" else splits.stratified_folds
    key = ["match_id", "map_number", "fold", "rank_diff"]
    assert sorted(folded.select(key).collect()) == sorted(deal(train).select(key).collect())
    assert "Exchange" not in folded._jdf.queryExecution().executedPlan().toString()


def test_tree_models_predict_better_than_chance(spark, sf_mid):
    forest = {r.split: r for r in plans.train_forest(spark, sf_mid).collect()}
    assert forest["test"].roc_auc >= 0.55
    tests = {r.preset: r for r in plans.train_boosted_trees(spark, sf_mid).where("split = 'test'").collect()}
    assert set(tests) == {"depthwise", "leafwise"}
    assert all(r.roc_auc >= 0.55 and r.brier < 0.25 for r in tests.values())


def test_tree_models_on_odd_rows(spark, odd_dir):
    assert {r.split for r in plans.train_forest(spark, odd_dir, trees=5).collect()} >= {"train"}
    assert plans.train_boosted_trees(spark, odd_dir).count() >= 2
