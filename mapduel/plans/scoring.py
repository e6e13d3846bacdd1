"""Jobs that score contests with the model registry (``models``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.functions.dates import as_of_literal
from mapduel.functions.text import veto_map_name
from mapduel.operators import scoring as ops
from mapduel.operators.feed import attach_ranks, latest_delivery
from mapduel.operators.forecast import forecast_features
from mapduel.operators.metrics import attach_scalar
from mapduel.operators.names import normalize_names
from mapduel.operators.profile import numeric_columns
from mapduel.plans.features import feature_table
from mapduel.plans.feed import DEFAULT_AS_OF, ingest_match_feed
from mapduel.session import materialize
from mapduel.sources.tables import bounded_broadcast, table


def resolve_segment_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring row's map text matched to a known model map."""
    models = bounded_broadcast(table(spark, data_dir, "models"))
    return ops.resolve_segment_keys(table(spark, data_dir, "inference_rows"), models)


def resolve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving model and threshold of each map in the registry."""
    return ops.resolve_models(table(spark, data_dir, "models"))


def routed_rows(rows: DataFrame, models: DataFrame, features) -> DataFrame:
    """Input rows plus ``model_id``, ``threshold``, ``pred_probability`` and
    ``pred_label`` (null when a weighted feature is null)."""
    models = bounded_broadcast(models)
    resolved = ops.resolve_segment_keys(rows, models)
    routes = ops.resolve_models(models).withColumnRenamed("map", "resolved")
    global_raw = models.where((F.col("scope") == "global") & (F.col("variant") == "raw")).agg(
        F.min("model_id").alias("__global")
    )
    out = rows.join(F.broadcast(resolved), "map", "left").join(F.broadcast(routes), "resolved", "left")
    out = out.withColumn("__one", F.lit(1)).join(F.broadcast(global_raw.withColumn("__one", F.lit(1))), "__one")
    out = out.withColumns(
        {
            "model_id": F.coalesce(F.col("model_id"), F.col("__global")),
            "threshold": F.coalesce(F.col("threshold"), F.lit(0.5)),
        }
    ).drop("__one", "__global")
    out = ops.score_rows(out, models, features, "resolved")
    return out.withColumn(
        "pred_label", (F.col("pred_probability") >= F.col("threshold")).cast("int")
    ).drop("resolved")


def routed_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inference row scored by its map's model and thresholded."""
    rows = table(spark, data_dir, "inference_rows")
    features = [c for c in numeric_columns(rows) if c != "row_id"]
    out = routed_rows(rows, table(spark, data_dir, "models"), features)
    return out.select("row_id", "map", "model_id", "threshold", "pred_probability", "pred_label")


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test contests scored by every stored model."""
    rows = feature_table(spark, data_dir).where(F.col("split_row").isin("val", "test"))
    features = numeric_columns(rows)
    models = bounded_broadcast(table(spark, data_dir, "models").where(F.col("variant") != "threshold"))
    keys = models.select(
        "model_id", F.when(F.col("scope") == "global", F.lit("*")).otherwise(F.col("map")).alias("__mk")
    )
    cand = rows.withColumn("__mk", F.explode(F.array(F.lit("*"), F.col("map"))))
    pairs = cand.join(keys, "__mk").drop("__mk")
    scored = ops.score_rows(pairs, models, features, "map")
    p = F.col("pred_probability")
    return scored.select(
        "match_id",
        "map_number",
        "map",
        "team_A",
        "team_B",
        "winner",
        "winner_is_A",
        "split_row",
        F.col("model_id").alias("model"),
        p.alias("pred_prob_A"),
        (p >= 0.5).cast("int").alias("pred_winner_is_A"),
    )


def forecast_upcoming(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every upcoming match on every known map, scored from both teams' state
    after all played maps; the forecasts are stored as a table."""
    feed, models = table(spark, data_dir, "match_feed"), table(spark, data_dir, "models")
    history = materialize(ingest_match_feed(spark, data_dir, as_of).withColumn("map", veto_map_name(F.col("map"))), "history")
    upcoming = latest_delivery(feed, ["status", "discipline_id", "team1", "team2"]).where("status = 'upcoming' AND discipline_id = 1").select(
        F.col("id").alias("match_id"), F.col("team1.id").alias("team_A_id"), F.col("team2.id").alias("team_B_id"), F.col("team1.name").alias("__a"), F.col("team2.name").alias("__b"),
    )
    named = normalize_names(upcoming, bounded_broadcast(table(spark, data_dir, "team_aliases")), {"team_A": "__a", "team_B": "__b"}).drop("__a", "__b")
    ranked = attach_ranks(named, bounded_broadcast(table(spark, data_dir, "rankings")))
    # the registry's maps are one list on every match
    maps = models.agg(F.collect_set("map").alias("__maps"))
    open_veto = {"date": F.to_date(as_of_literal(as_of)), "picked_by_is_A": F.lit(0), "is_decider": F.lit(0)}
    contests = attach_scalar(ranked, maps).withColumns({"map": F.explode("__maps"), **open_veto}).drop("__maps")
    rows = forecast_features(contests, history)
    features = [c for c in numeric_columns(rows) if c not in ("match_id", "team_A_id", "team_B_id")]
    scored = routed_rows(rows, models, features)
    return materialize(scored.select("match_id", "map", "team_A", "team_B", "model_id", "threshold", "pred_probability", "pred_label"), "forecasts")
