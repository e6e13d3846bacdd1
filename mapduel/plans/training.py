"""Training jobs over the full feature table.

Train, validation and test rows come from ``split_row``.  Fitted state
(statistics, categories, calibrators, chosen parameters) is small and
lives in the Spark driver process or in small tables; the data never leaves Spark.
"""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators import metrics, splits
from mapduel.operators import training as ops
from mapduel.operators.calibration import fit_platt
from mapduel.plans.contests import contest_table
from mapduel.plans.features import feature_table
from mapduel.session import materialize, scratch_path

KEY = ["match_id", "map_number"]
SEED = ops.SEED


def _splits(spark: SparkSession, data_dir: str):
    ft = feature_table(spark, data_dir)
    train = ft.where(F.col("split_row") == "train")
    return ft, train


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard scores of the base features with train mean and population sd."""
    ft, train = _splits(spark, data_dir)
    stats = ops.scaling_stats(train)
    z = ops.standardize(ft, stats)
    long = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"z_{f}").alias("z")) for f in stats])
    return z.select(*KEY, F.inline(long))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map indicators for the train maps except the alphabetically first."""
    ft, train = _splits(spark, data_dir)
    cats = ops.train_categories(train)
    seen = F.col("map").isin(*cats) if cats else F.lit(False)
    long = F.array(*[F.struct(F.lit(c).alias("category"), (F.col("map") == c).cast("int").alias("value")) for c in cats[1:]])
    return ft.select(*KEY, F.coalesce(seen, F.lit(False)).alias("seen"), F.inline(long)).select(
        *KEY, "category", F.coalesce(F.col("value"), F.lit(0)).alias("value"), "seen"
    )


def train_logistic(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression (``0.5 |w|^2 + C * sum log-loss``, intercept
    unpenalised) on standard scores and map indicators; one row per input
    plus the intercept.  The fitted pipeline is saved as one unit."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    labelled = train.where(F.col(ops.LABEL).isNotNull())
    n = labelled.count()
    lr = ops.LogisticRegression(
        maxIter=1000, tol=1e-12, regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False
    )
    model = ops.fit_pipeline(labelled, pre, lr)
    ops.save_unit(spark, model, pre, scratch_path(spark, "logistic-pipeline"))
    lrm = model.stages[-1]
    names = [n[2:] if n.startswith("z_") else n for n in pre.inputs]
    rows = [(nm, float(w)) for nm, w in zip(names, lrm.coefficients.toArray())] + [("intercept", float(lrm.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input vector fitted on train rows, in order: standard
    scores of the numeric features, then map indicators."""
    _, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    numeric = set(ops.input_names(pre.stats, []))
    rows = [(i, name, "numeric" if name in numeric else "indicator") for i, name in enumerate(pre.inputs)]
    return spark.createDataFrame(rows, "position int, feature string, kind string")


def persist_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """A logistic pipeline fitted on train rows, saved as one unit with its
    feature list, loaded back and used to score validation and test rows.
    Loading checks the rows carry every fitted feature."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    model = ops.fit_pipeline(train, pre, ops.family_estimators(SEED)["logistic"])
    path = scratch_path(spark, "saved-unit")
    ops.save_unit(spark, model, pre, path)
    rows = ft.where(F.col("split_row").isin("val", "test"))
    return ops.score_unit(spark, path, rows).select(*KEY, "split_row", "map", "p")


def _split_metrics(scored: DataFrame, groups=("split_row",)) -> DataFrame:
    rows = scored.withColumn("y", F.col(ops.LABEL).cast("double")).where(F.col("y").isNotNull() & F.col("p").isNotNull())
    return metrics.full_metrics(rows, list(groups))


def _scores(model, rows: DataFrame, *carried: str | Column, **named) -> DataFrame:
    """Label ``y`` and probability ``p`` of labelled rows, with ``carried``
    columns and constant ones that name the model."""
    scored = ops.positive_probability(model, rows.where(F.col(ops.LABEL).isNotNull()))
    names = [F.lit(value).alias(name) for name, value in named.items()]
    return scored.select(*names, *carried, F.col(ops.LABEL).cast("double").alias("y"), "p")


def _stored_scores(scores: list[DataFrame]) -> DataFrame:
    """The scores of all models in one table, written once because every metric reads them again."""
    return materialize(reduce(DataFrame.unionByName, scores), "scores")


FOREST_SHAPES = [
    dict(maxDepth=3, minInstancesPerNode=50),
    dict(maxDepth=4, minInstancesPerNode=100),
    dict(maxDepth=5, minInstancesPerNode=50),
]


def train_forest(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Random forest on train rows; labelled rows and AUC per split.

    Depth and leaf size are those with the lowest Brier score on validation rows.
    """
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)

    inputs = ops.model_inputs(train, pre).select("label", "features").persist()

    def scored(shape: dict) -> tuple[float, DataFrame]:
        model = ops.fit_assembled(inputs, pre, ops.RandomForestClassifier(numTrees=trees, seed=SEED, **shape))
        scores = _stored_scores([_scores(model, ft, F.col("split_row").alias("split"))])
        rows = metrics.full_metrics(scores, ["split"]).select("split", "n", "roc_auc", "brier").toArrow()
        brier = dict(zip(rows.column("split").to_pylist(), rows.column("brier").to_pylist()))
        return brier.get("val", 1.0), spark.createDataFrame(rows.drop_columns("brier"))

    best = min(map(scored, FOREST_SHAPES), key=lambda found: found[0])[1]
    inputs.unpersist()
    return best


BOOSTED_PRESETS = {
    "depthwise": dict(maxIter=100, maxDepth=2, stepSize=0.1, subsamplingRate=0.8, minInstancesPerNode=50),
    "leafwise": dict(maxIter=100, maxDepth=5, stepSize=0.05, subsamplingRate=0.8, minInstancesPerNode=100),
}


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees in two presets; n, AUC and Brier per split.

    Trees are fitted on train rows and added until the error on validation
    rows rises.
    """
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    seen = ft.where(F.col("split_row").isin("train", "val")).withColumn("held_out", F.col("split_row") == "val")
    inputs = ops.model_inputs(seen, pre).select("label", "features", "held_out").persist()

    def scores(preset: str) -> DataFrame:
        trees = ops.GBTClassifier(seed=SEED, validationIndicatorCol="held_out", validationTol=0.0, **BOOSTED_PRESETS[preset])
        return _scores(ops.fit_assembled(inputs, pre, trees), ft, F.col("split_row").alias("split"), preset=preset)

    scored = _stored_scores(ops.side_by_side(spark, [partial(scores, preset) for preset in BOOSTED_PRESETS]))
    inputs.unpersist()
    return metrics.full_metrics(scored, ["preset", "split"]).select("preset", "split", "n", "roc_auc", "brier")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptrons with one and two hidden layers: loss per iteration and test AUC."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    d = len(pre.inputs)
    rows = []
    for name, layers in (("one_hidden", [d, 16, 2]), ("two_hidden", [d, 16, 8, 2])):
        est = ops.MultilayerPerceptronClassifier(maxIter=100, layers=layers, seed=SEED)
        model = ops.fit_pipeline(train, pre, est)
        summary = model.stages[-1].summary
        hist = (summary() if callable(summary) else summary).objectiveHistory
        auc = (
            _split_metrics(ops.positive_probability(model, ft.where(F.col("split_row") == "test")))
            .select("roc_auc")
            .first()
        )
        for i, loss in enumerate(hist):
            rows.append((name, i + 1, float(loss), float(auc["roc_auc"]) if auc and auc["roc_auc"] is not None else None))
    return spark.createDataFrame(rows, "config string, iteration int, loss double, test_auc double")


def _with_folds(train: DataFrame, pre, kind: str = "stratified") -> DataFrame:
    """Key, label, model inputs and fold of the train rows.

    They are written once, because every fit and every scoring of a fold reads
    them again and would otherwise repeat the shuffles that deal the folds.
    """
    rows = train.select(*KEY, "split_row", "map", ops.LABEL, *pre.stats)
    folds = splits.group_folds(rows) if kind == "group" else splits.stratified_folds(rows)
    return materialize(folds.withColumn("fold", F.col("fold").cast("int")), "folded-rows")


def _folded_inputs(train: DataFrame, pre, folds: str = "stratified") -> DataFrame:
    """Label, assembled features and fold of the train rows, kept for all fits of a search."""
    return ops.model_inputs(_with_folds(train, pre, folds), pre).select("label", "features", "fold").persist()


def _cross_validate(inputs: DataFrame, candidates: list[tuple], folds: int = 3) -> list[float]:
    """Mean AUC over the folds of each ``(estimator, parameters)``; all their fits run side by side."""
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)

    def auc(est, params, k: int) -> float:
        return evaluator.evaluate(est.fit(inputs.where(F.col("fold") != k), params).transform(inputs.where(F.col("fold") == k)))

    fits = [partial(auc, est, params, k) for est, params in candidates for k in range(folds)]
    found = ops.side_by_side(inputs.sparkSession, fits)
    return [sum(found[i : i + folds]) / folds for i in range(0, len(found), folds)]


def _search(inputs: DataFrame, pre, families: dict[str, tuple], finish: Callable) -> list:
    """Cross-validate every family's parameter sets and refit its best one on all rows.

    ``families`` gives each family's estimator and a function from it to its
    parameter sets.  ``finish(family, model, sets, scores)`` takes the refitted
    pipeline; the results are returned in the order of ``families``.
    """
    grids = {family: (est, grid(est)) for family, (est, grid) in families.items()}
    scores = iter(_cross_validate(inputs, [(est, params) for est, sets in grids.values() for params in sets]))
    scored = [(family, est, sets, [next(scores) for _ in sets]) for family, (est, sets) in grids.items()]

    def refit(family: str, est, sets: list, aucs: list[float]):
        best = sets[max(range(len(sets)), key=aucs.__getitem__)]
        return finish(family, ops.fit_assembled(inputs, pre, est.copy(best)), sets, aucs)

    return ops.side_by_side(inputs.sparkSession, [partial(refit, *family) for family in scored])


def _grid_rows(family: str, sets: list, aucs: list[float], spark: SparkSession) -> DataFrame:
    best = max(range(len(aucs)), key=aucs.__getitem__)
    rows = []
    for i, (pm, auc) in enumerate(zip(sets, aucs)):
        params = json.dumps({p.name: v for p, v in pm.items()}, sort_keys=True)
        rows.append((family, i + 1, params, float(auc), i == best))
    return spark.createDataFrame(rows, "family string, candidate int, params string, cv_auc double, chosen boolean")


def random_search(spark: SparkSession, data_dir: str, candidates: int = 4) -> DataFrame:
    """Seeded sample of parameter sets per family, scored by 3-fold AUC; the
    best set is refitted on all train rows."""
    _, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    rng = random.Random(SEED)
    space = {
        "logistic": (
            ops.LogisticRegression(maxIter=200, standardization=False),
            {"regParam": [0.0001, 0.001, 0.01, 0.1, 1.0], "elasticNetParam": [0.0, 1.0]},
        ),
        "forest": (
            ops.RandomForestClassifier(seed=SEED),
            {"numTrees": [20, 50], "maxDepth": [4, 6, 8], "minInstancesPerNode": [1, 5]},
        ),
    }
    families = {}
    for family, (est, values) in space.items():
        combos = list(itertools.product(*values.values()))
        picked = rng.sample(combos, min(candidates, len(combos)))

        def grid(e, picked=picked, names=list(values)):
            return [{e.getParam(n): v for n, v in zip(names, combo)} for combo in picked]

        families[family] = est, grid
    inputs = _folded_inputs(train, pre)
    parts = _search(inputs, pre, families, lambda family, _, sets, aucs: _grid_rows(family, sets, aucs, spark))
    inputs.unpersist()
    return reduce(DataFrame.unionByName, parts)


def _calibrated_test_metrics(model, pre_rows_val: DataFrame, rows_test: DataFrame, name: str) -> DataFrame:
    val = ops.positive_probability(model, pre_rows_val).withColumn("y", F.col(ops.LABEL).cast("double"))
    val = val.where(F.col("y").isNotNull())
    score = "s" if "s" in val.columns else "p"
    cal = fit_platt(val.withColumn("model", F.lit(name)).withColumn("sc", F.col(score)), ["model"], score="sc")
    test = ops.positive_probability(model, rows_test).withColumn("model", F.lit(name))
    test = test.withColumn("sc", F.col(score)).join(F.broadcast(cal.select("model", "a", "b")), "model", "left")
    test = test.withColumn(
        "p", F.coalesce(1.0 / (1.0 + F.exp(F.col("a") * F.col("sc") + F.col("b"))), F.col("p"))
    )
    test = test.withColumn("y", F.col(ops.LABEL).cast("double")).where(F.col("y").isNotNull())
    return metrics.full_metrics(test, ["model"]), cal


def grouped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees tuned on match-grouped folds, then calibrated on
    validation rows and scored on test rows."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    est = ops.GBTClassifier(seed=SEED, maxIter=15)

    def grid(e):
        return ParamGridBuilder().addGrid(e.maxDepth, [3, 5]).addGrid(e.stepSize, [0.05, 0.1]).build()

    inputs = _folded_inputs(train, pre, "group")
    [(model, rows)] = _search(inputs, pre, {"boosted": (est, grid)}, lambda family, model, sets, aucs: (model, _grid_rows(family, sets, aucs, spark)))
    inputs.unpersist()
    m, _ = _calibrated_test_metrics(
        model, ft.where(F.col("split_row") == "val"), ft.where(F.col("split_row") == "test"), "boosted"
    )
    m = m.select(F.lit(True).alias("chosen"), F.col("roc_auc").alias("test_auc"), F.col("brier").alias("test_brier"), F.col("log_loss").alias("test_logloss"))
    return rows.join(m, "chosen", "left")


def cross_fitted_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three (model, calibrator) pairs, each fitted on two train folds and
    calibrated on the third; test probabilities are their average."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    folded = _with_folds(train.where(F.col(ops.LABEL).isNotNull()), pre)
    test = ft.where(F.col("split_row") == "test")
    probs = None
    for k in range(3):
        model = ops.fit_pipeline(folded.where(F.col("fold") != k), pre, ops.GBTClassifier(seed=SEED, maxIter=15, maxDepth=4))
        held = ops.positive_probability(model, folded.where(F.col("fold") == k)).withColumn("y", F.col(ops.LABEL).cast("double"))
        cal = fit_platt(held.withColumn("model", F.lit("boosted")), ["model"], score="s")
        a, b = cal.select("a", "b").first()
        t = ops.positive_probability(model, test).select(*KEY, ops.LABEL, (1.0 / (1.0 + F.exp(a * F.col("s") + b))).alias(f"p{k}"))
        probs = t if probs is None else probs.join(t.drop(ops.LABEL), KEY)
    avg = probs.withColumn("p", (F.col("p0") + F.col("p1") + F.col("p2")) / 3.0).withColumn("y", F.col(ops.LABEL).cast("double"))
    avg = avg.where(F.col("y").isNotNull()).withColumn("model", F.lit("boosted_cross_fitted"))
    return metrics.full_metrics(avg, ["model"]).select("model", "n", "accuracy", "roc_auc", "brier", "log_loss")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weights of labelled train contests."""
    train = contest_table(spark, data_dir).where(F.col("split_row") == "train")
    return ops.balanced_weights(train).select(*KEY, "weight")


def positive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives weighted by negatives over positives, on labelled train contests."""
    train = contest_table(spark, data_dir).where(F.col("split_row") == "train")
    return ops.positive_weights(train).select(*KEY, "weight")


def weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees under five weightings; test errors and metrics per set-up."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    test = ft.where(F.col("split_row") == "test")
    est = ops.GBTClassifier(seed=SEED, maxIter=20, maxDepth=4)
    inputs = ops.model_inputs(train, pre).select("map", ops.LABEL, "label", "features").persist()
    base = ops.fit_assembled(inputs, pre, est)
    # Sample weights balance each (map, class) cell of the train rows.
    cell = inputs.groupBy("map", ops.LABEL).agg(F.count(F.lit(1)).alias("__c"))
    per_map = inputs.groupBy("map").agg(F.count(F.lit(1)).alias("__m"))
    weighted = ops.focal_weights(ops.positive_probability(base.stages[-1], inputs), out="focal")
    weighted = ops.positive_weights(ops.balanced_weights(weighted, out="balanced"), out="positive")
    weighted = weighted.join(F.broadcast(cell), ["map", ops.LABEL], "left").join(F.broadcast(per_map), "map", "left")
    weighted = weighted.withColumn("sample", F.col("__m") / (2.0 * F.col("__c")))
    setups = ["balanced", "positive", "sample", "focal"]
    weighted = weighted.select("label", "features", *setups).persist()

    def scores(setup: str) -> DataFrame:
        rows = weighted.where(F.col(setup).isNotNull())  # rows without a map have no sample weight
        return _scores(ops.fit_assembled(rows, pre, est, weight_col=setup), test, setup=setup)

    fitted = ops.side_by_side(spark, [partial(scores, setup) for setup in setups])
    scored = _stored_scores([_scores(base, test, setup="none"), *fitted])
    weighted.unpersist()
    inputs.unpersist()
    out = metrics.confusion_counts(scored, ["setup"]).join(metrics.full_metrics(scored, ["setup"]), "setup")
    return out.select("setup", "n", "tn", "fp", "fn", "tp", "accuracy", "roc_auc", "brier", "log_loss")


def focal_grid(spark: SparkSession, data_dir: str, gammas=(0.5, 1.0, 1.5, 2.0, 3.0), alphas=(0.1, 0.25, 0.5)) -> DataFrame:
    """Boosted trees trained under every focal (gamma, alpha) cell; test errors and metrics."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    test = ft.where(F.col("split_row") == "test")
    est = ops.GBTClassifier(seed=SEED, maxIter=15, maxDepth=4)
    inputs = ops.model_inputs(train, pre).select(ops.LABEL, "label", "features").persist()
    in_sample = ops.positive_probability(ops.fit_assembled(inputs, pre, est).stages[-1], inputs).persist()

    def scores(gamma: float, alpha: float) -> DataFrame:
        weighted = ops.focal_weights(in_sample, gamma=gamma, alpha=alpha)
        return _scores(ops.fit_assembled(weighted, pre, est, weight_col="weight"), test, gamma=gamma, alpha=alpha)

    cells = ["gamma", "alpha"]
    scored = _stored_scores(ops.side_by_side(spark, [partial(scores, g, a) for g in gammas for a in alphas]))
    in_sample.unpersist()
    inputs.unpersist()
    out = metrics.confusion_counts(scored, cells).join(metrics.full_metrics(scored, cells), cells)
    return out.select(*cells, "n", "fp", "fn", "accuracy", "roc_auc", "brier")


def train_global_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five families fitted on train rows, tuned by 3-fold cross-validation,
    calibrated on validation rows; test metrics of the calibrated models.
    Each fitted pipeline, its calibrator and chosen parameters are saved."""
    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train, ops.GLOBAL_FEATURES)
    val = ft.where(F.col("split_row") == "val")
    test = ft.where(F.col("split_row") == "test")
    counts = ft.where(F.col(ops.LABEL).isNotNull()).agg(
        F.count_if(F.col("split_row") == "train").alias("n_train"),
        F.count_if(F.col("split_row") == "val").alias("n_val"),
        F.count_if(F.col("split_row") == "test").alias("n_test"),
    )
    grids = {
        "logistic": (ops.LogisticRegression(maxIter=100, standardization=False), lambda e: ParamGridBuilder().addGrid(e.regParam, [0.001, 0.1]).build()),
        "forest": (ops.RandomForestClassifier(seed=SEED, numTrees=30), lambda e: ParamGridBuilder().addGrid(e.maxDepth, [4, 6]).build()),
        "boosted_depthwise": (ops.GBTClassifier(seed=SEED, maxIter=20), lambda e: ParamGridBuilder().addGrid(e.maxDepth, [3, 4]).build()),
        "boosted_leafwise": (
            ops.GBTClassifier(
                seed=SEED, maxIter=30, stepSize=0.05, minInstancesPerNode=40, subsamplingRate=0.7, featureSubsetStrategy="sqrt"
            ),
            lambda e: ParamGridBuilder().addGrid(e.maxDepth, [3, 4]).build(),
        ),
        "perceptron": (
            ops.MultilayerPerceptronClassifier(seed=SEED, maxIter=60),
            lambda e: ParamGridBuilder().addGrid(e.layers, [[len(pre.inputs), 8, 2], [len(pre.inputs), 16, 2]]).build(),
        ),
    }
    root = scratch_path(spark, "global-models")

    def finish(family: str, model, sets: list, aucs: list[float]) -> DataFrame:
        ops.save_unit(spark, model, pre, f"{root}/{family}")
        m, cal = _calibrated_test_metrics(model, val, test, family)
        cal.write.mode("overwrite").parquet(f"{root}/{family}/calibrator")
        chosen = sets[max(range(len(sets)), key=aucs.__getitem__)]
        spark.createDataFrame(
            [(family, json.dumps({p.name: v for p, v in chosen.items()}))], "family string, params string"
        ).write.mode("overwrite").json(f"{root}/{family}/params")
        return m.select(F.col("model"), "accuracy", "roc_auc", "brier", "log_loss")

    inputs = _folded_inputs(train, pre)
    out = reduce(DataFrame.unionByName, _search(inputs, pre, grids, finish))
    inputs.unpersist()
    out = metrics.attach_scalar(out, counts)
    return out.select("model", "n_train", "n_val", "n_test", "accuracy", "roc_auc", "brier", "log_loss")


def train_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted model per eligible map, compared with the global boosted
    model on that map's test rows; specialists are saved in a registry."""
    from mapduel.operators.features import eligible_segments

    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train, ops.GLOBAL_FEATURES)
    est = ops.GBTClassifier(seed=SEED, maxIter=20, maxDepth=4)
    inputs = ops.model_inputs(train, pre).select("map", "label", "features").persist()
    glob = ops.fit_assembled(inputs, pre, est)
    elig = [r["map"] for r in eligible_segments(ft).where("specialist").select("map").orderBy("map").collect()]
    counts = ft.where(F.col(ops.LABEL).isNotNull()).groupBy("map").agg(
        F.count_if(F.col("split_row") == "train").alias("n_train"),
        F.count_if(F.col("split_row") == "val").alias("n_val"),
        F.count_if(F.col("split_row") == "test").alias("n_test"),
    )
    root = scratch_path(spark, "specialists")
    registry = [(mp, f"{root}/{mp}") for mp in elig]
    test = ft.where(F.col("split_row") == "test")

    def scores(mp: str, path: str) -> DataFrame:
        spec = ops.fit_assembled(inputs.where(F.col("map") == mp), pre, est)
        spec.write().overwrite().save(path)
        return _scores(spec, test.where(F.col("map") == mp), "map", scope="spec")

    fitted = ops.side_by_side(spark, [partial(scores, *entry) for entry in registry])
    inputs.unpersist()
    spark.createDataFrame(registry, "map string, path string").write.mode("overwrite").parquet(f"{root}/_registry")
    scored = _stored_scores([_scores(glob, test.where(F.col("map").isin(elig)), "map", scope="global"), *fitted])
    m = metrics.full_metrics(scored, ["map", "scope"]).groupBy("map").pivot("scope", ["spec", "global"]).agg(
        F.first("roc_auc").alias("auc"), F.first("brier").alias("brier")
    )
    return counts.where(F.col("map").isin(elig)).join(m, "map", "left").select(
        "map", "n_train", "n_val", "n_test", "spec_auc", "spec_brier", "global_auc", "global_brier"
    )


FOCAL_GAMMAS = (0.5, 1.0, 1.5, 2.0)
FOCAL_ALPHAS = (0.1, 0.25, 0.5)


def focal_search(spark: SparkSession, data_dir: str, gammas=FOCAL_GAMMAS, alphas=FOCAL_ALPHAS) -> DataFrame:
    """Per eligible map: logistic specialists trained under every focal
    (gamma, alpha) cell, Platt-calibrated on validation rows; the cell with
    the fewest validation false positives, then the highest validation AUC,
    then grid order is kept and scored on test rows.

    All (map, cell) specialists are fitted together by grouped Newton steps;
    the grid is a literal array on each train row, so no join expands it.
    """
    from mapduel.operators.features import eligible_segments
    from mapduel.operators.grouped_logistic import fit_grouped_logistic, grouped_margin

    ft, train = _splits(spark, data_dir)
    pre = ops.Preprocessor.fit(train)
    z = [f"z_{f}" for f in pre.stats]
    maps = eligible_segments(ft).where("specialist").select("map")
    rows = ops.standardize(ft.join(maps, "map", "left_semi"), pre.stats).withColumn("y", F.col(ops.LABEL).cast("double"))
    rows = rows.where(F.col("y").isNotNull())
    tr = rows.where(F.col("split_row") == "train")
    base = fit_grouped_logistic(tr, ["map"], z, label="y")
    in_sample = grouped_margin(tr, base, ["map"], z).withColumn("__p", 1.0 / (1.0 + F.exp(-F.col("s"))))
    grid = F.array(*[F.struct(F.lit(float(g)).alias("gamma"), F.lit(float(a)).alias("alpha")) for g in gammas for a in alphas])
    cells = in_sample.select("*", F.inline(grid))
    raw = F.when(
        F.col("y") == 1, F.col("alpha") * F.pow(1 - F.col("__p"), F.col("gamma"))
    ).otherwise((1 - F.col("alpha")) * F.pow(F.col("__p"), F.col("gamma")))
    cells = cells.withColumn("__raw", raw)
    means = cells.groupBy("map", "gamma", "alpha").agg(F.avg("__raw").alias("__mean"))
    cells = cells.join(F.broadcast(means), ["map", "gamma", "alpha"]).withColumn("weight", F.col("__raw") / F.col("__mean"))
    keys = ["map", "gamma", "alpha"]
    models = fit_grouped_logistic(cells, keys, z, label="y", weight="weight")
    held = rows.where(F.col("split_row").isin("val", "test")).select("*", F.inline(grid))
    scored = grouped_margin(held, models, keys, z)
    cal = fit_platt(scored.where(F.col("split_row") == "val"), keys, score="s")
    scored = scored.join(F.broadcast(cal.select(*keys, "a", "b")), keys).withColumn(
        "p", 1.0 / (1.0 + F.exp(F.col("a") * F.col("s") + F.col("b")))
    )
    val = scored.where(F.col("split_row") == "val")
    vm = metrics.confusion_counts(val, keys).join(metrics.roc_auc(val, keys), keys, "left")
    best = vm.groupBy("map").agg(
        F.min_by(F.struct("gamma", "alpha", "fp", "roc_auc"), F.struct("fp", (-F.coalesce("roc_auc", F.lit(0.0))), "gamma", "alpha")).alias("c")
    ).select("map", F.col("c.gamma").alias("gamma"), F.col("c.alpha").alias("alpha"), F.col("c.fp").alias("val_fp"), F.col("c.roc_auc").alias("val_auc"))
    test = scored.where(F.col("split_row") == "test").join(best.select("map", "gamma", "alpha"), keys, "left_semi")
    tm = metrics.confusion_counts(test, ["map"]).join(metrics.full_metrics(test, ["map"]), "map")
    return best.join(tm, "map", "left").select(
        "map", "gamma", "alpha", "val_fp", "val_auc",
        F.col("fp").alias("test_fp"), F.col("fn").alias("test_fn"), "accuracy", F.col("roc_auc").alias("test_auc"), "brier",
    )
