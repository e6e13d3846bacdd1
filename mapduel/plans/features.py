"""Jobs over the full feature table (contest table plus later features)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators import features as ops
from mapduel.operators.lookup import top_k
from mapduel.plans.contests import contest_table, shared_view

KEY = ["match_id", "map_number"]


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table of ``data_dir``, shared as a cached view so that
    training jobs read it without recomputing ratings and windows."""
    return shared_view(spark, "features", data_dir, lambda: ops.feature_table(contest_table(spark, data_dir)))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contest table plus Elo, map Elo, head-to-head, last-five map rate,
    differences, map maturity and team encodings."""
    return feature_table(spark, data_dir)


def segment_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train count, age and new-map flag of each contest's map."""
    return ops.segment_maturity(contest_table(spark, data_dir))


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed train win rate of both teams."""
    return ops.target_encoding(contest_table(spark, data_dir))


def out_of_fold_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed train win rate of both teams, for train contests without their own match's fold."""
    return ops.out_of_fold_encoding(contest_table(spark, data_dir))


def difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and rate differences between the sides."""
    return feature_table(spark, data_dir).select(*KEY, "elo_diff", "map_elo_diff", "last5_map_diff", "h2h_diff", "h2h_raw")


def eligible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map: support and eligibility for a specialist and a bootstrap."""
    return ops.eligible_segments(contest_table(spark, data_dir)).select(
        "map", "n", "n_train", "n_val", "n_test", "specialist", "bootstrap"
    )


def example_rows(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """The first test contests in time order."""
    test = contest_table(spark, data_dir).where(F.col("split_row") == "test")
    order = [F.col("date"), F.col("match_id"), F.col("map_number")]
    return top_k(test, [], order, limit).select(
        "pos", "match_id", "date", "map", "map_number", "team_A", "team_B", "winner_is_A"
    )
