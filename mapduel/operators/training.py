"""Model training with MLlib: preprocessing, five model families, weights,
search, calibration and per-map specialists.

Preprocessing is fitted on train rows only: standard scores with the train
mean and population standard deviation (0 replaced by 1) and map indicators
for the train maps except the alphabetically first.  Both are written into a
``SQLTransformer`` so that a fitted ``PipelineModel`` carries preprocessing,
assembly and model as one saved unit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators.metrics import attach_scalar

BASE_FEATURES = (
    "rank_diff",
    "abs_rank_diff",
    "picked_by_is_A",
    "is_decider",
    "map_winrate_A",
    "map_winrate_B",
    "recent_form_A",
    "recent_form_B",
)
# Pre-map features of the global and per-map models: the base features plus
# rating and rate differences and the new-map flag.  Team encodings are left
# out because train rows see their own label in them.
GLOBAL_FEATURES = (
    "rank_diff",
    "picked_by_is_A",
    "is_decider",
    "map_winrate_A",
    "map_winrate_B",
    "recent_form_A",
    "recent_form_B",
    "elo_diff",
    "map_elo_diff",
    "last5_map_diff",
    "h2h_diff",
    "new_map_flag",
)
LABEL = "winner_is_A"
SEED = 42


def scaling_stats(train: DataFrame, features: Sequence[str] = BASE_FEATURES) -> dict[str, tuple[float, float]]:
    """Train mean and population sd per feature (sd 0 or undefined -> 1)."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    out = {}
    for f in features:
        m = row[f"m_{f}"] or 0.0
        s = row[f"s_{f}"]
        out[f] = (float(m), float(s) if s else 1.0)
    return out


def train_categories(train: DataFrame, col: str = "map") -> list[str]:
    """Sorted distinct train values of ``col``; the first is the dropped
    baseline level."""
    return [r[0] for r in train.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``z_<f> = (f - mean) / sd`` with fitted statistics; null stays null."""
    return df.withColumns({f"z_{f}": (F.col(f).cast("double") - m) / s for f, (m, s) in stats.items()})


def one_hot_columns(categories: Sequence[str]) -> list[str]:
    return [f"map={c}" for c in categories[1:]]


def preprocessing_sql(stats: dict[str, tuple[float, float]], categories: Sequence[str], col: str = "map") -> str:
    """A ``SQLTransformer`` statement: standard scores (null as 0) and
    indicators for every category but the first."""
    parts = ["*"]
    for f, (m, s) in stats.items():
        parts.append(f"coalesce((CAST(`{f}` AS DOUBLE) - {m!r}) / {s!r}, 0.0) AS `z_{f}`")
    for c in categories[1:]:
        lit = c.replace("'", "''")
        parts.append(f"CASE WHEN `{col}` = '{lit}' THEN 1.0 ELSE 0.0 END AS `map={c}`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def input_names(stats: dict[str, tuple[float, float]], categories: Sequence[str]) -> list[str]:
    return [f"z_{f}" for f in stats] + one_hot_columns(categories)


class Preprocessor:
    """Fitted preprocessing: statistics and categories from train rows."""

    def __init__(self, stats: dict[str, tuple[float, float]], categories: list[str]):
        self.stats = stats
        self.categories = categories

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str] = BASE_FEATURES) -> "Preprocessor":
        return cls(scaling_stats(train, features), train_categories(train))

    @property
    def inputs(self) -> list[str]:
        return input_names(self.stats, self.categories)

    def stages(self) -> list:
        return [
            SQLTransformer(statement=preprocessing_sql(self.stats, self.categories)),
            VectorAssembler(inputCols=self.inputs, outputCol="features", handleInvalid="keep"),
        ]

    def to_json(self) -> str:
        return json.dumps({"stats": self.stats, "categories": self.categories, "inputs": self.inputs})


def family_estimators(seed: int = SEED, trees: int = 20) -> dict[str, object]:
    """The five families with registered-query sizes."""
    return {
        "logistic": LogisticRegression(maxIter=200, regParam=0.01, elasticNetParam=0.0, standardization=False),
        "forest": RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed),
        "boosted_depthwise": GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.1, subsamplingRate=0.8, seed=seed),
        "boosted_leafwise": GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.1, subsamplingRate=0.8, seed=seed + 1),
        "perceptron": MultilayerPerceptronClassifier(maxIter=100, seed=seed),
    }


def model_inputs(rows: DataFrame, pre: Preprocessor) -> DataFrame:
    """Labelled rows with ``label`` and the assembled ``features``.

    Every fit reads its rows several times: where several models are fitted,
    keep this table instead of assembling the features again for each pass.
    """
    rows = rows.where(F.col(LABEL).isNotNull()).withColumn("label", F.col(LABEL).cast("double"))
    return PipelineModel(pre.stages()).transform(rows)


def fit_assembled(inputs: DataFrame, pre: Preprocessor, estimator, weight_col: str | None = None) -> PipelineModel:
    """Fit the estimator on :func:`model_inputs`; the model takes raw rows."""
    est = estimator.copy()
    est.setLabelCol("label").setFeaturesCol("features")
    if weight_col and est.hasParam("weightCol"):
        est.set(est.getParam("weightCol"), weight_col)
    if isinstance(est, MultilayerPerceptronClassifier) and not est.isSet("layers"):
        est.setLayers([len(pre.inputs), 16, 2])
    return PipelineModel([*pre.stages(), est.fit(inputs)])


def fit_pipeline(train: DataFrame, pre: Preprocessor, estimator, weight_col: str | None = None) -> PipelineModel:
    """Fit preprocessing + assembler + estimator on labelled train rows."""
    return fit_assembled(model_inputs(train, pre), pre, estimator, weight_col)


def side_by_side(spark: SparkSession, fits: Sequence[Callable], at_once: int = 6) -> list:
    """The results of independent fits, in order.

    A fit is a chain of short jobs that leaves most of a cluster idle, so up to
    ``at_once`` of them run at the same time.
    """
    if not fits:
        return []
    with ThreadPool(min(at_once, len(fits))) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda fit: fit()), fits, chunksize=1)


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "p") -> DataFrame:
    """Score rows: ``out`` = P(label 1), margin ``s`` when the model has one."""
    scored = model.transform(df)
    extra = [vector_to_array("probability")[1].alias(out)]
    if "rawPrediction" in scored.columns:
        raw = vector_to_array("rawPrediction")
        extra.append((raw[1] - raw[0]).alias("s"))
    return scored.select(*[scored[c] for c in df.columns if c not in (out, "s")], *extra)


def save_unit(spark: SparkSession, model: PipelineModel, pre: Preprocessor, path: str) -> None:
    """Save a fitted pipeline (preprocessing, assembly, model) with its
    feature list, so that it is loaded and checked as one unit."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame([(pre.to_json(),)], "preprocessing string").coalesce(1).write.mode("overwrite").json(
        f"{path}/features"
    )


def load_unit(spark, path: str) -> tuple[PipelineModel, dict]:
    """Load a saved unit: the pipeline and its fitted feature description."""
    model = PipelineModel.load(f"{path}/pipeline")
    meta = json.loads(spark.read.json(f"{path}/features").first()["preprocessing"])
    return model, meta


def check_feature_list(df: DataFrame, meta: dict) -> None:
    """Refuse rows whose feature list differs from the fitted one: every
    fitted feature must be present (the map column too when indicators were
    fitted)."""
    needed = list(meta["stats"])
    if meta.get("categories"):
        needed.append("map")
    missing = [f for f in needed if f not in df.columns]
    if missing:
        raise ValueError(f"rows lack fitted features {missing}; refit the model for this feature list")


def score_unit(spark, path: str, df: DataFrame) -> DataFrame:
    """Score rows with a saved unit after checking their feature list."""
    model, meta = load_unit(spark, path)
    check_feature_list(df, meta)
    return positive_probability(model, df)


def balanced_weights(train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """``n / (2 n_class)`` for labelled rows, so both classes weigh the same."""
    rows = train.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    total = rows.agg(F.count(F.lit(1)).alias("__n"))
    rows = rows.join(F.broadcast(counts), label)
    return attach_scalar(rows, total).withColumn(out, F.col("__n") / (2.0 * F.col("__nc"))).drop("__nc", "__n")


def positive_weights(train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Positives weigh ``neg / pos`` and negatives 1 (all 1 without positives)."""
    rows = train.where(F.col(label).isNotNull())
    totals = rows.agg(F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg"))
    w = F.when((F.col(label) == 1) & (F.col("__pos") > 0), F.col("__neg") / F.col("__pos")).otherwise(F.lit(1.0))
    return attach_scalar(rows, totals).withColumn(out, w.cast("double")).drop("__pos", "__neg")


def focal_weights(rows: DataFrame, p: str = "p", gamma: float = 2.0, alpha: float = 0.25, label: str = LABEL, out: str = "weight") -> DataFrame:
    """``alpha (1-p)^gamma`` for positives and ``(1-alpha) p^gamma`` for
    negatives, scaled to mean one."""
    y = F.col(label)
    raw = F.when(y == 1, alpha * F.pow(1 - F.col(p), gamma)).otherwise((1 - alpha) * F.pow(F.col(p), gamma))
    rows = rows.withColumn("__raw", raw)
    mean = rows.agg(F.avg("__raw").alias("__mean"))
    return attach_scalar(rows, mean).withColumn(out, F.col("__raw") / F.col("__mean")).drop("__raw", "__mean")
