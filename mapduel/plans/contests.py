"""Jobs over the veto log: the ML-ready contest table and its history features.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet folder
per table (``map_picks``, ``rankings``, ``team_aliases``, ...).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators import history, ratings, splits
from mapduel.operators.contests import ml_dataset, side_label
from mapduel.session import materialize
from mapduel.sources.tables import bounded_broadcast, table, table_in_order

KEY = ["match_id", "map_number"]


def contest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ML-ready contest table of the veto log in ``data_dir``.

    Many jobs read it, so it is written once per session and folder and
    shared (see :func:`shared_view`).
    """
    return shared_view(spark, "contests", data_dir, lambda: _build_contests(spark, data_dir))


def _build_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    picks = table_in_order(spark, data_dir, "map_picks")
    aliases = bounded_broadcast(table(spark, data_dir, "team_aliases"))
    rankings = bounded_broadcast(table(spark, data_dir, "rankings"))
    return ml_dataset(picks, aliases, rankings, stage=lambda df: materialize(df, "played-contests"))


def shared_view(spark: SparkSession, kind: str, data_dir: str, build) -> DataFrame:
    """A table named after ``kind`` and the data folder, built by ``build()``
    on first use and written as Parquet below the checkpoint folder.

    Later jobs of the session read the written files: the long lineage of
    windows and joins is cut, a lost executor recomputes nothing upstream,
    and downstream plans start from a plain scan.
    """
    name = f"mapduel_{kind}_{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(name):
        materialize(build(), name).createOrReplaceTempView(name)
    return spark.table(name)


def build_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played maps of the veto log with names, ranks, pick flags, pre-map win
    rates, form, label, and time splits by row and by match."""
    return contest_table(spark, data_dir)


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct veto row's map winner as a 0/1 label for team1."""
    picks = table(spark, data_dir, "map_picks").distinct()
    return picks.select(
        "match_id",
        "map",
        "map_was_played",
        side_label(F.col("map_winner")).alias("winner_is_A"),
        side_label(F.col("winner")).alias("match_winner_is_A"),
    )


def appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per contest, one per side, with team, opponent and won."""
    c = contest_table(spark, data_dir)
    return history.appearances(c).select("match_id", "map_number", "side", "date", "map", "team", "opponent", "won")


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team that appears on either side of a contest."""
    c = contest_table(spark, data_dir)
    return c.select(F.col("team_A").alias("team")).union(c.select(F.col("team_B").alias("team"))).distinct()


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate over each side's previous ten decided maps."""
    return history.recent_form(contest_table(spark, data_dir))


def segment_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate over all earlier decided plays of the map."""
    return history.segment_win_rate(contest_table(spark, data_dir))


def capped_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier wins over min(earlier maps, 10); null below three maps."""
    return history.capped_form(contest_table(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team A's win rate against team B in earlier decided meetings."""
    return history.head_to_head(contest_table(spark, data_dir))


def last5_segment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate over the previous five decided plays of the map."""
    return history.last5_segment_rate(contest_table(spark, data_dir))


def elo_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-map Elo ratings of both teams."""
    return ratings.elo_ratings(contest_table(spark, data_dir))


def segment_elo_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-map Elo ratings kept per map."""
    return ratings.segment_elo_ratings(contest_table(spark, data_dir))


def split_rows_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split of contests by time."""
    c = contest_table(spark, data_dir).drop("split_row", "split_match")
    return splits.split_rows_by_time(c).select(*KEY, "split_row")


def split_groups_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split of matches by time."""
    c = contest_table(spark, data_dir).drop("split_row", "split_match")
    return splits.split_groups_by_time(c).select(*KEY, "split_match")


def split_rows_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 shuffle of contests."""
    return splits.split_rows_random(contest_table(spark, data_dir)).select(*KEY, "split")


def split_groups_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 shuffle of matches."""
    return splits.split_groups_random(contest_table(spark, data_dir)).select(*KEY, "split")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label 20% test, then 20% of the rest validation."""
    return splits.split_stratified(contest_table(spark, data_dir)).select(*KEY, "split")


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three folds over train rows that never divide a match."""
    return splits.group_folds(contest_table(spark, data_dir)).select(*KEY, "fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three folds over labelled train rows with equal label shares."""
    return splits.stratified_folds(contest_table(spark, data_dir)).select(*KEY, "fold")
