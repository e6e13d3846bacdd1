"""Evaluation of prediction tables ``(group..., y, p)``.

Every metric takes grouping columns, so one job covers every model, split
and map.  Rank-based metrics (AUC, ROC points, Youden thresholds) count
positives and negatives per distinct score and accumulate them with
:func:`mapduel.operators.history.prior_totals`, bucketed by score, so no
task holds all scores of a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapduel.functions.probability import clip_probability, finite_or_null, log_loss_term
from mapduel.operators.history import prior_totals

# Scores in [0, 1] are bucketed by their first 12 binary digits.
SCORE_BUCKETS = 4096


def usable_predictions(pred: DataFrame, label: str = "winner_is_A", prob: str = "pred_prob_A") -> DataFrame:
    """Rows with a label and a finite score, as ``y`` (double) and ``p``."""
    return (
        pred.withColumn("p", finite_or_null(F.col(prob)))
        .withColumn("y", F.col(label).cast("double"))
        .where(F.col("y").isNotNull() & F.col("p").isNotNull())
    )


def confusion_counts(df: DataFrame, groups: Sequence[str], threshold: Column | float = 0.5) -> DataFrame:
    """``tn, fp, fn, tp`` per group for the rule ``p >= threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = F.col("p") >= t
    pos = F.col("y") == 1
    return df.groupBy(*groups).agg(
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(pred & pos).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def label_metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and macro F1 from confusion counts;
    a zero denominator gives 0."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    f1_pos = _ratio(2 * tp, 2 * tp + fp + fn)
    f1_neg = _ratio(2 * tn, 2 * tn + fn + fp)
    return counts.withColumns(
        {
            "accuracy": _ratio(tp + tn, tp + tn + fp + fn),
            "precision": _ratio(tp, tp + fp),
            "recall": _ratio(tp, tp + fn),
            "f1": f1_pos,
            "macro_f1": (f1_pos + f1_neg) / 2.0,
        }
    )


def score_counts(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Positives and negatives per (group, distinct score), with the counts
    of strictly lower scores (``pos_below``, ``neg_below``, ``d_below``)."""
    groups = list(groups)
    per_score = df.groupBy(*groups, "p").agg(
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("y") != 1).alias("neg"),
    )
    bucket = F.least(F.greatest(F.floor(F.col("p") * SCORE_BUCKETS), F.lit(0)), F.lit(SCORE_BUCKETS)).cast("int")
    per_score = per_score.withColumn("__sb", bucket)
    out = prior_totals(
        per_score,
        groups,
        {"pos": F.col("pos"), "neg": F.col("neg"), "d": F.lit(1).cast("long")},
        bucket="__sb",
        order=["p"],
    )
    return out.withColumnsRenamed({"pos_before": "pos_below", "neg_before": "neg_below", "d_before": "d_below"}).drop(
        "__sb"
    )


def roc_auc(df: DataFrame, groups: Sequence[str], out: str = "roc_auc") -> DataFrame:
    """Exact AUC per group, ties counted half; null when a class is absent."""
    sc = score_counts(df, groups)
    agg = sc.groupBy(*groups).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("__num"),
        F.sum("pos").alias("__P"),
        F.sum("neg").alias("__N"),
    )
    return agg.select(
        *groups,
        F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__num") / (F.col("__P").cast("double") * F.col("__N")))
        .cast("double")
        .alias(out),
    )


def probability_metrics(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``n``, accuracy at 0.5, Brier score and clipped log-loss per group."""
    pc = clip_probability(F.col("p"))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"),
        F.avg(log_loss_term(F.col("y"), pc)).alias("log_loss"),
    )


def full_metrics(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``n, accuracy, roc_auc, brier, log_loss`` per group."""
    return probability_metrics(df, groups).join(roc_auc(df, groups), list(groups), "left")


def reliability_curve(df: DataFrame, groups: Sequence[str], bins: int = 10) -> DataFrame:
    """Right-closed equal-width bins (``p = 0`` in bin 0): count, mean
    prediction and positive rate; empty bins absent."""
    b = F.greatest(F.ceil(F.col("p") * bins) - 1, F.lit(0)).cast("int")
    return (
        df.withColumn("bin", b)
        .groupBy(*groups, "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_pred"), F.avg("y").alias("pos_rate"))
    )


def roc_curve(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``pos, score, fpr, tpr`` at every distinct score of groups with both
    classes; ``pos`` ranks scores from the highest."""
    sc = score_counts(df, groups)
    totals = sc.groupBy(*groups).agg(
        F.sum("pos").alias("__P"), F.sum("neg").alias("__N"), F.count(F.lit(1)).alias("__D")
    )
    sc = sc.join(totals, list(groups)).where((F.col("__P") > 0) & (F.col("__N") > 0))
    return sc.select(
        *groups,
        (F.col("__D") - F.col("d_below")).cast("int").alias("pos"),
        F.col("p").alias("score"),
        ((F.col("__N") - F.col("neg_below")) / F.col("__N")).alias("fpr"),
        ((F.col("__P") - F.col("pos_below")) / F.col("__P")).alias("tpr"),
    )


def youden_thresholds(val: DataFrame, groups: Sequence[str], default: float = 0.5) -> DataFrame:
    """Per group, the validation score ``t`` maximising ``tpr - fpr`` of
    ``p >= t``; ties to the highest score; ``default`` with fewer than two
    distinct scores or a missing class.

    ``J = (tp N - fp P) / (P N)`` has a common denominator, so the integer
    numerator ranks candidates with exact ties.
    """
    sc = score_counts(val, groups)
    totals = sc.groupBy(*groups).agg(
        F.sum("pos").alias("__P"), F.sum("neg").alias("__N"), F.count(F.lit(1)).alias("__D")
    )
    sc = sc.join(totals, list(groups))
    tp = F.col("__P") - F.col("pos_below")
    fp = F.col("__N") - F.col("neg_below")
    # Decimals: the products of two counts may exceed 64 bits.
    exact = "decimal(18,0)"
    sc = sc.withColumn("__j", tp.cast(exact) * F.col("__N").cast(exact) - fp.cast(exact) * F.col("__P").cast(exact))
    best = sc.groupBy(*groups).agg(
        F.max_by("p", F.struct("__j", "p")).alias("__t"),
        F.first("__P").alias("__P"),
        F.first("__N").alias("__N"),
        F.first("__D").alias("__D"),
    )
    ok = (F.col("__D") >= 2) & (F.col("__P") > 0) & (F.col("__N") > 0)
    return best.select(*groups, F.when(ok, F.col("__t")).otherwise(F.lit(default)).alias("threshold"))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate on every row (a broadcast
    equi-join on a constant key; the right side has exactly one row)."""
    return (
        df.withColumn("__one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one")
        .drop("__one")
    )
