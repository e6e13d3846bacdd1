"""Jobs that pick rows and columns: played veto rows, map order in a match,
rank gaps, split selections, feature selections for scoring, defaults for
features an input lacks, and per-team history attached to contests.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators import columns as ops
from mapduel.operators import history
from mapduel.plans.contests import contest_table
from mapduel.plans.features import feature_table
from mapduel.sources.tables import table

KEY = ["match_id", "map_number"]
INDICATOR_PREFIX = "map="


def filter_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Veto rows of maps that were played."""
    return ops.played_rows(table(spark, data_dir, "map_picks"))


def sequence_in_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each played map's 1-based position in its match, in veto-log order
    (repeated rows counted once)."""
    return contest_table(spark, data_dir).select("match_id", "date", "map", "map_number")


def rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tracked ranks of each contest, their difference and its size."""
    c = contest_table(spark, data_dir).select(*KEY, "team_A", "team_B", "team_A_rank", "team_B_rank")
    return ops.rank_gap(c)


def select_split(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = ("val", "test"), segment: str | None = None
) -> DataFrame:
    """Feature-table rows of the given time splits (by default validation
    and test, the rows models are scored on), optionally of one map."""
    return ops.select_split(feature_table(spark, data_dir), splits, segment=segment)


def model_features(models: DataFrame) -> list[str]:
    """Input columns the stored scorers weight, without map indicators,
    sorted by name.  The list is bounded by the width of the scoring input,
    not by the data."""
    names = (
        models.select(F.explode("weights").alias("w"))
        .select(F.col("w.feature").alias("feature"))
        .where(~F.col("feature").startswith(INDICATOR_PREFIX))
        .distinct()
        .orderBy("feature")
        .collect()
    )
    return [r["feature"] for r in names]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to score with only the columns the stored scorers use: the row
    id, the map, then each weighted feature the rows carry."""
    rows = table(spark, data_dir, "inference_rows")
    wanted = model_features(table(spark, data_dir, "models"))
    return ops.select_features(rows, wanted, kind="numeric", keep=["row_id", "map"])


def fill_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Veto-log contests made ready for the stored scorers: every weighted
    feature the contest table lacks is added with its default (rank 50,
    else 0.5), and a missing map gets the most common map of the rows to
    score."""
    contests = contest_table(spark, data_dir)
    wanted = model_features(table(spark, data_dir, "models"))
    filled = ops.fill_absent_columns(
        contests, numeric=wanted, categorical=["map"], base=table(spark, data_dir, "inference_rows")
    )
    return filled.select(*KEY, "map", *[F.col(c).cast("double").alias(c) for c in wanted])


def attach_side_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's earlier decided maps and wins, computed once per team
    appearance and put back on the contest as ``_A`` and ``_B`` columns."""
    contests = contest_table(spark, data_dir)
    rows = history.decided_history(history.appearances(contests), ["team"])
    rows = rows.select(*KEY, "side", F.col("n_before").alias("maps_before"), F.col("w_before").alias("wins_before"))
    sides = history.to_contests(rows, ["maps_before", "wins_before"])
    return contests.select(*KEY, "team_A", "team_B").join(sides, KEY, "left")
