"""Scoring with a model registry of linear scorers.

Each registry row holds an intercept and ``(feature, weight)`` pairs over
contest columns and ``map=<Name>`` indicators, optionally Platt
coefficients and a threshold.  Scoring is a join of rows to their model
(the registry is a small dimension) and one ``aggregate`` over the weights,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapduel.functions.text import strip_ws

CALIBRATED = ("calibrated", "focal_calibrated")
MAP_PREFIX = "map="


def resolve_segment_keys(values: DataFrame, known: DataFrame, value_col: str = "map", known_col: str = "map") -> DataFrame:
    """Match each text to a known segment name: exact, then trimmed and
    case-insensitive, then substring either way; the smallest name wins in
    a tier; null when nothing matches.  ``known`` is a bounded dimension
    (the caller may broadcast it)."""
    v = values.select(F.col(value_col).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    k = known.select(F.col(known_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    vl, kl = F.lower(strip_ws(F.col("__v"))), F.lower(strip_ws(F.col("__k")))
    tier = (
        F.when(F.col("__v") == F.col("__k"), F.lit(0))
        .when(vl == kl, F.lit(1))
        .when(vl.contains(kl) | kl.contains(vl), F.lit(2))
    )
    cond = (F.col("__v") == F.col("__k")) | (vl == kl) | vl.contains(kl) | kl.contains(vl)
    pairs = v.join(k, cond, "inner").withColumn("__tier", tier)
    best = pairs.groupBy("__v").agg(F.min_by("__k", F.struct("__tier", "__k")).alias("resolved"))
    return v.join(best, "__v", "left").select(F.col("__v").alias(value_col), "resolved")


def resolve_models(models: DataFrame) -> DataFrame:
    """Per map of the registry: the serving model (focal-calibrated, else
    calibrated specialist, else the global raw model) and its threshold
    (the specialist's, else the map's global threshold row, else 0.5)."""
    maps = models.where(F.col("map").isNotNull()).select("map").distinct()
    priority = F.when(F.col("variant") == "focal_calibrated", F.lit(0)).when(F.col("variant") == "calibrated", F.lit(1))
    spec = (
        models.where((F.col("scope") == "per_map") & priority.isNotNull())
        .groupBy("map")
        .agg(F.min_by(F.struct("model_id", "threshold"), F.struct(priority, F.col("model_id"))).alias("__s"))
    )
    glob = models.where((F.col("scope") == "global") & (F.col("variant") == "raw")).agg(
        F.min("model_id").alias("__global")
    )
    th = (
        models.where((F.col("scope") == "global") & (F.col("variant") == "threshold") & F.col("map").isNotNull())
        .groupBy("map")
        .agg(F.first("threshold", ignorenulls=True).alias("__gth"))
    )
    out = maps.join(spec, "map", "left").join(th, "map", "left")
    out = out.withColumn("__one", F.lit(1)).join(F.broadcast(glob.withColumn("__one", F.lit(1))), "__one")
    return out.select(
        "map",
        F.coalesce(F.col("__s")["model_id"], F.col("__global")).alias("model_id"),
        F.coalesce(F.col("__s")["threshold"], F.col("__gth"), F.lit(0.5)).alias("threshold"),
    )


def margin(weights: Column, intercept: Column, features: Sequence[str], segment: Column) -> Column:
    """``intercept + sum(weight * value)``; a ``map=<Name>`` feature is 1 when
    ``segment`` equals Name, else 0; a null value makes the margin null."""
    values = F.create_map(*[x for f in features for x in (F.lit(f), F.col(f).cast("double"))])

    def value_of(name: Column) -> Column:
        return F.when(
            name.startswith(MAP_PREFIX),
            F.coalesce(F.substring(name, len(MAP_PREFIX) + 1, 1 << 20) == segment, F.lit(False)).cast("double"),
        ).otherwise(F.try_element_at(values, name))

    return F.aggregate(
        weights,
        intercept.cast("double"),
        lambda acc, w: acc + w["weight"] * value_of(w["feature"]),
    )


def probability(m: Column, variant: Column, a: Column, b: Column) -> Column:
    """Logistic probability of a margin; Platt-scaled for calibrated variants."""
    return F.when(variant.isin(*CALIBRATED), 1.0 / (1.0 + F.exp(a * m + b))).otherwise(1.0 / (1.0 + F.exp(-m)))


def score_rows(rows: DataFrame, models: DataFrame, features: Sequence[str], segment_col: str, model_col: str = "model_id") -> DataFrame:
    """Add ``pred_probability`` to rows that carry a model id, using the
    row's own feature values and segment."""
    reg = models.select(
        F.col("model_id").alias(model_col),
        F.col("variant").alias("__variant"),
        F.col("intercept").alias("__intercept"),
        F.col("weights").alias("__weights"),
        F.col("platt_a").alias("__a"),
        F.col("platt_b").alias("__b"),
    )
    out = rows.join(reg, model_col, "left")
    m = margin(F.col("__weights"), F.col("__intercept"), features, F.col(segment_col))
    return out.withColumn(
        "pred_probability", probability(m, F.col("__variant"), F.col("__a"), F.col("__b"))
    ).drop("__variant", "__intercept", "__weights", "__a", "__b")
