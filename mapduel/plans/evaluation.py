"""Jobs over a stored prediction table (one row per contest and model)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.functions.probability import clip_probability, coerce_numeric, log_loss_term
from mapduel.operators import metrics, routing
from mapduel.operators.calibration import fit_platt
from mapduel.operators.isotonic import apply_isotonic, fit_isotonic
from mapduel.operators.lookup import top_k
from mapduel.session import materialize
from mapduel.sources.tables import table

KEY = ["match_id", "map_number"]


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable_predictions(table(spark, data_dir, "predictions"))


def clean_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with NaN and infinities as null, and clipped for log-loss."""
    pred = table(spark, data_dir, "predictions")
    p = coerce_numeric(F.col("pred_prob_A"))
    return pred.select(*KEY, "model", p.alias("p"), clip_probability(p).alias("p_clipped"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per (model, split, map) at 0.5."""
    return metrics.confusion_counts(_usable(spark, data_dir), ["model", "split_row", "map"])


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and macro F1 per (model, split)."""
    counts = metrics.confusion_counts(_usable(spark, data_dir), ["model", "split_row"])
    return metrics.label_metrics_from_counts(counts).select(
        "model", "split_row", "accuracy", "precision", "recall", "f1", "macro_f1"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per (model, split), ties counted half."""
    return metrics.roc_auc(_usable(spark, data_dir), ["model", "split_row"])


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the scores per (model, split)."""
    return metrics.probability_metrics(_usable(spark, data_dir), ["model", "split_row"]).select(
        "model", "split_row", "n", "brier"
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped log-loss per (model, split)."""
    return metrics.probability_metrics(_usable(spark, data_dir), ["model", "split_row"]).select(
        "model", "split_row", "n", "log_loss"
    )


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten right-closed probability bins of test rows per model."""
    rows = _usable(spark, data_dir).where(F.col("split_row") == "test")
    return metrics.reliability_curve(rows, ["model"]).select("model", "bin", "n", "mean_pred", "pos_rate")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of test rows per model, highest score first."""
    rows = _usable(spark, data_dir).where(F.col("split_row") == "test")
    return metrics.roc_curve(rows, ["model"]).select("model", "pos", "score", "fpr", "tpr")


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, AUC, Brier and log-loss per (task, model), all splits."""
    return metrics.full_metrics(_usable(spark, data_dir), ["task", "model"]).select(
        "task", "model", "n", "accuracy", "roc_auc", "brier", "log_loss"
    )


def diagnostics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification and probability metrics stacked in one table."""
    rows = _usable(spark, data_dir)
    full = metrics.full_metrics(rows, ["task", "model"])
    macro = metrics.label_metrics_from_counts(metrics.confusion_counts(rows, ["task", "model"])).select(
        "task", "model", "macro_f1"
    )
    full = full.join(macro, ["task", "model"], "left")
    cls = full.where(F.col("task") == "classification").select(
        "task", "model", "accuracy", "macro_f1", "roc_auc", "brier"
    )
    prob = full.where(F.col("task") == "probability").select("task", "model", "roc_auc", "brier", "log_loss")
    return cls.unionByName(prob, allowMissingColumns=True).select(
        "task", "model", "accuracy", "macro_f1", "roc_auc", "brier", "log_loss"
    )


def threshold_table(rows: DataFrame) -> DataFrame:
    """Youden thresholds per (map, model) from validation rows."""
    return metrics.youden_thresholds(rows.where(F.col("split_row") == "val"), ["map", "model"])


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (map, model): the Youden threshold on validation rows and the test
    confusion counts at it."""
    rows = _usable(spark, data_dir)
    th = threshold_table(rows)
    test = rows.where(F.col("split_row") == "test").join(F.broadcast(th), ["map", "model"])
    counts = metrics.confusion_counts(test, ["map", "model"], F.col("threshold"))
    return th.join(counts, ["map", "model"], "left").select(
        "map",
        "model",
        "threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
    )


def thresholded_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global against specialist per map at their tuned thresholds, with totals."""
    rows = _usable(spark, data_dir)
    th = threshold_table(rows)
    test = rows.where(F.col("split_row") == "test").join(F.broadcast(th), ["map", "model"], "left")
    test = test.withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(0.5)))
    glob = test.where(F.col("model") == routing.GLOBAL_MODEL)
    spec = test.where(F.col("model") == routing.SPECIALIST_MODEL)
    spec_maps = spec.select("map").distinct()
    # A map without specialist rows is served by the global model in both scopes.
    fallback = glob.join(spec_maps, "map", "left_anti")
    scoped = glob.withColumn("scope", F.lit("global")).unionByName(
        spec.unionByName(fallback).withColumn("scope", F.lit("per_map"))
    )
    pred = F.col("p") >= F.col("threshold")
    pos = F.col("y") == 1
    counts = scoped.groupBy("scope", "map").agg(
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(pred & pos).alias("tp"),
    )
    totals = counts.groupBy("scope").agg(*[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")])
    both = counts.unionByName(totals.withColumn("map", F.lit(None).cast("string")))
    out = metrics.label_metrics_from_counts(both)
    return out.select(
        "scope",
        "map",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("test_count"),
        F.col("fp").cast("bigint").alias("fp"),
        F.col("fn").cast("bigint").alias("fn"),
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC, Brier and log-loss of each family before and after calibration."""
    families = {"logreg": ("logreg", "logreg_calibrated"), "lightgbm": ("lightgbm", "lightgbm_calibrated")}
    names = {m: (fam, stage) for fam, (raw, cal) in families.items() for m, stage in ((raw, "raw"), (cal, "cal"))}
    mapping = F.create_map(*[x for m, (fam, st) in names.items() for x in (F.lit(m), F.struct(F.lit(fam), F.lit(st)))])
    rows = _usable(spark, data_dir).where((F.col("split_row") == "test") & F.col("model").isin(*names))
    rows = rows.withColumn("__fs", mapping[F.col("model")]).withColumn("family", F.col("__fs")["col1"]).withColumn(
        "stage", F.col("__fs")["col2"]
    )
    m = metrics.full_metrics(rows, ["family", "stage"])
    piv = m.groupBy("family").pivot("stage", ["raw", "cal"]).agg(
        F.first("roc_auc").alias("auc"), F.first("brier").alias("brier"), F.first("log_loss").alias("logloss")
    )
    return piv.select(
        "family", "raw_auc", "cal_auc", "raw_brier", "cal_brier", "raw_logloss", "cal_logloss"
    )


def error_slices(spark: SparkSession, data_dir: str, worst: int = 10) -> DataFrame:
    """Per model, the worst maps and first-listed teams by validation error."""
    rows = _usable(spark, data_dir).where(F.col("split_row") == "val")
    rows = rows.withColumn("__ok", ((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double"))
    slices = rows.select(
        "model",
        "__ok",
        F.inline(
            F.array(
                F.struct(F.lit("map").alias("slice"), F.col("map").alias("key")),
                F.struct(F.lit("team_A").alias("slice"), F.col("team_A").alias("key")),
            )
        ),
    )
    agg = slices.groupBy("model", "slice", "key").agg(F.count(F.lit(1)).alias("n"), F.avg("__ok").alias("accuracy"))
    agg = agg.withColumn("error_rate", 1.0 - F.col("accuracy"))
    order = [F.col("error_rate").desc(), F.col("n").desc(), F.col("key").asc()]
    return top_k(agg, ["model", "slice"], order, worst).select(
        "model", "slice", "pos", "key", "n", "accuracy", "error_rate"
    )


def specialist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map: validation and test sizes, and test metrics of both models on
    the rows both scored."""
    rows = _usable(spark, data_dir)
    g = rows.where(F.col("model") == routing.GLOBAL_MODEL).select(*KEY, "map", "split_row", "y", F.col("p").alias("pg"))
    s = rows.where(F.col("model") == routing.SPECIALIST_MODEL).select(*KEY, F.col("p").alias("ps"))
    both = g.join(s, KEY)
    sizes = both.groupBy("map").agg(
        F.count_if(F.col("split_row") == "val").alias("n_val"), F.count_if(F.col("split_row") == "test").alias("n_test")
    )
    test = both.where(F.col("split_row") == "test")
    stacked = test.select(
        "map",
        "y",
        F.inline(
            F.array(
                F.struct(F.lit("global").alias("scope"), F.col("pg").alias("p")),
                F.struct(F.lit("per_map").alias("scope"), F.col("ps").alias("p")),
            )
        ),
    )
    m = metrics.full_metrics(stacked, ["map", "scope"])
    piv = m.groupBy("map").pivot("scope", ["global", "per_map"]).agg(
        F.first("accuracy").alias("accuracy"),
        F.first("roc_auc").alias("auc"),
        F.first("brier").alias("brier"),
        F.first("log_loss").alias("logloss"),
    )
    return sizes.join(piv, "map", "left").select(
        "map",
        "n_val",
        "n_test",
        "global_accuracy",
        "global_auc",
        "global_brier",
        "global_logloss",
        "per_map_accuracy",
        "per_map_auc",
        "per_map_brier",
        "per_map_logloss",
    )


def routing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map: global against specialist test log-loss, and the recommendation."""
    pairs = routing.paired_losses(table(spark, data_dir, "predictions"))
    return routing.recommendations(pairs).select(
        "map", "test_count", "global_logloss", "per_map_logloss", "delta", "pct_improvement", "recommendation"
    )


def bootstrap_comparison(spark: SparkSession, data_dir: str, replicates: int = 2000) -> DataFrame:
    """Per map: paired bootstrap interval of the specialist's log-loss gain, with a verdict."""
    pairs = routing.paired_losses(table(spark, data_dir, "predictions"))
    boot = routing.paired_bootstrap(pairs, replicates)
    return boot.withColumn("verdict", routing.verdict(F.col("ci_low"), F.col("ci_high")))


def significance_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map's bootstrap interval as better, worse, inconclusive or unknown."""
    return bootstrap_comparison(spark, data_dir).select("map", "verdict")


def policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted log-loss of global-only against recommended routing."""
    pairs = routing.paired_losses(table(spark, data_dir, "predictions"))
    return routing.policy_value(routing.recommendations(pairs))


def policy_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy value under each margin and minimum test count."""
    pairs = routing.paired_losses(table(spark, data_dir, "predictions"))
    return routing.policy_sensitivity(pairs).select(
        "margin", "min_count", "global_loss", "routed_loss", "rel_gain", "maps_routed"
    )


def final_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map, specialist only with a margin, enough rows and an interval above zero."""
    pairs = routing.paired_losses(table(spark, data_dir, "predictions")).persist()
    recs = routing.recommendations(pairs)
    boot = routing.paired_bootstrap(pairs)
    return routing.final_routing(recs, boot)


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best model by validation AUC and the top three by test AUC."""
    auc = metrics.roc_auc(_usable(spark, data_dir), ["model", "split_row"]).where(F.col("roc_auc").isNotNull())
    order = [F.col("roc_auc").desc(), F.col("model").asc()]
    best = top_k(auc.where(F.col("split_row") == "val"), [], order, 1).withColumn("kind", F.lit("best_val"))
    top = top_k(auc.where(F.col("split_row") == "test"), [], order, 3).withColumn("kind", F.lit("top_test"))
    return best.unionByName(top).select("kind", "pos", "model", "roc_auc")


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: Platt calibrator fitted on validation scores, and the
    calibrated test log-loss."""
    rows = _usable(spark, data_dir)
    cal = fit_platt(rows.where(F.col("split_row") == "val").withColumnRenamed("p", "s"), ["model"])
    test = rows.where(F.col("split_row") == "test").join(F.broadcast(cal.select("model", "a", "b")), "model")
    q = clip_probability(1.0 / (1.0 + F.exp(F.col("a") * F.col("p") + F.col("b"))))
    loss = test.groupBy("model").agg(F.avg(log_loss_term(F.col("y"), q)).alias("test_logloss"))
    return cal.join(loss, "model", "left").select(
        "model", F.col("n").alias("n_val"), "a", "b", "test_logloss"
    )


def focal_weights(spark: SparkSession, data_dir: str, gamma: float = 2.0, alpha: float = 0.25, model: str = "logreg") -> DataFrame:
    """Focal-style weights from a baseline's scores, scaled to mean one."""
    rows = _usable(spark, data_dir).where(F.col("model") == model)
    return focal_from_scores(rows, gamma, alpha).select(*KEY, "weight")


def focal_from_scores(rows: DataFrame, gamma: float = 2.0, alpha: float = 0.25) -> DataFrame:
    """``alpha (1-p)^gamma`` for positives and ``(1-alpha) p^gamma`` for
    negatives, divided by their mean over all rows."""
    raw = F.when(F.col("y") == 1, alpha * F.pow(1 - F.col("p"), gamma)).otherwise((1 - alpha) * F.pow(F.col("p"), gamma))
    rows = rows.withColumn("__raw", raw)
    mean = rows.agg(F.avg("__raw").alias("__mean"))
    return metrics.attach_scalar(rows, mean).withColumn("weight", F.col("__raw") / F.col("__mean")).drop("__raw", "__mean")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prediction on its model's monotone curve, which validation rows fit; the curves are stored."""
    pred = table(spark, data_dir, "predictions").select(*KEY, "model", "split_row", "pred_prob_A", "winner_is_A")
    known = pred.select("model", "split_row", coerce_numeric(F.col("pred_prob_A")).alias("s"), F.col("winner_is_A").alias("y"))
    curves = materialize(fit_isotonic(known.where("split_row = 'val' AND s IS NOT NULL AND y IS NOT NULL"), "model"), "isotonic-curves")
    return apply_isotonic(pred.drop("winner_is_A"), curves, "model", "pred_prob_A").select(*KEY, "model", "split_row", "calibrated")


def example_predictions(spark: SparkSession, data_dir: str, models=("logreg", "logreg_calibrated"), limit: int = 6) -> DataFrame:
    """The first predictions of each model in match order, beside the actual winners."""
    pred = table(spark, data_dir, "predictions").where(F.col("model").isin(*models) & F.col("split_row").isin("val", "test"))
    first = top_k(pred, ["model"], [F.col("match_id"), F.col("map_number")], limit)
    return first.select("model", "pos", *KEY, "team_A", "team_B", "winner", "pred_prob_A")
