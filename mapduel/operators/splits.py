"""Reproducible splits and cross-validation folds.

Cuts are exact (``floor(0.7 n)``, ``floor(0.85 n)`` in double arithmetic)
and membership is stable: positions come from
:mod:`mapduel.operators.ordering`, and random orders from a seeded MD5 hash
of the row key instead of ``rand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapduel.functions.hashing import seeded_hash
from mapduel.operators.ordering import global_positions, hash_bucket, three_way_split, time_split

KEY = ("match_id", "map_number")


def split_rows_by_time(contests: DataFrame, out: str = "split_row", stored: DataFrame | None = None) -> DataFrame:
    """Oldest 70% train, next 15% val, rest test, by ``(date, match_id, map_number)``.

    ``stored`` may hold the same contests where they are cheaper to read a second time.
    """
    return time_split(contests, ["date", "match_id", "map_number"], out, keys=stored)


def split_groups_by_time(
    contests: DataFrame, out: str = "split_match", first_date: str | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """The time split over matches ordered by (earliest date, match_id).

    ``first_date`` names a column with the earliest date of each row's match,
    where there is one; ``stored`` is as in :func:`split_rows_by_time`.
    """
    if first_date is None:
        contests = contests.withColumn("__first", F.min("date").over(Window.partitionBy("match_id")))
        return split_groups_by_time(contests, out, "__first").drop("__first")
    matches = (contests if stored is None else stored).select(first_date, "match_id").distinct()
    return time_split(contests, [first_date, "match_id"], out, keys=matches)


def split_rows_random(contests: DataFrame, seed: int = 42, out: str = "split") -> DataFrame:
    """Seeded shuffle of contests into exact 70/15/15 parts."""
    h = seeded_hash(seed, "match_id", "map_number")
    df = contests.withColumn("__h", h)
    ranked = global_positions(df, ["__h", "match_id", "map_number"], hash_bucket(F.col("__h")))
    return ranked.withColumn(out, three_way_split(F.col("_k"), F.col("_n"))).drop("_k", "_n", "__h")


def split_groups_random(contests: DataFrame, seed: int = 42, out: str = "split") -> DataFrame:
    """Seeded shuffle of match ids into exact 70/15/15 parts; a match is never divided."""
    matches = contests.select("match_id").distinct().withColumn("__h", seeded_hash(seed, "match_id"))
    ranked = global_positions(matches, ["__h", "match_id"], hash_bucket(F.col("__h")))
    labels = ranked.select("match_id", three_way_split(F.col("_k"), F.col("_n")).alias(out))
    return contests.join(labels, "match_id", "left")


def _stratified_positions(rows: DataFrame, seed: int, label: str) -> DataFrame:
    df = rows.withColumn("__h", seeded_hash(seed, "match_id", "map_number"))
    return global_positions(
        df, ["__h", "match_id", "map_number"], hash_bucket(F.col("__h")), groups=[label]
    ).drop("__h")


def split_stratified(
    contests: DataFrame, seed: int = 42, test: float = 0.2, val: float = 0.2, label: str = "winner_is_A", out: str = "split"
) -> DataFrame:
    """Per label value: the first ``floor(test n_c)`` rows of a seeded order
    are test, the next ``floor(val (n_c - t))`` val, the rest train.
    Rows without a label are dropped."""
    ranked = _stratified_positions(contests.where(F.col(label).isNotNull()), seed, label)
    n = F.col("_n").cast("double")
    t = F.floor(F.lit(test) * n)
    v = F.floor(F.lit(val) * (n - t))
    return ranked.withColumn(
        out,
        F.when(F.col("_k") < t, F.lit("test")).when(F.col("_k") < t + v, F.lit("val")).otherwise(F.lit("train")),
    ).drop("_k", "_n")


def stratified_folds(
    contests: DataFrame, folds: int = 3, seed: int = 42, label: str = "winner_is_A", split_col: str = "split_row", out: str = "fold"
) -> DataFrame:
    """Train rows with a label; within each label the seeded order deals
    rows round-robin into ``folds`` folds."""
    rows = contests.where((F.col(split_col) == "train") & F.col(label).isNotNull())
    ranked = _stratified_positions(rows, seed, label)
    return ranked.withColumn(out, F.pmod(F.col("_k"), F.lit(folds)).cast("int")).drop("_k", "_n")


def group_folds(contests: DataFrame, folds: int = 3, split_col: str = "split_row", out: str = "fold") -> DataFrame:
    """Train rows; matches ordered by train row count (descending), then
    match id, are dealt round-robin, so a match is never divided and fold
    sizes stay balanced."""
    rows = contests.where(F.col(split_col) == "train")
    matches = rows.groupBy("match_id").agg(F.count(F.lit(1)).alias("__cnt"))
    bucket = F.struct((-F.col("__cnt")).alias("c"), F.floor(F.col("match_id") / F.lit(1 << 16)).alias("m"))
    ranked = global_positions(matches, [F.col("__cnt").desc(), F.col("match_id").asc()], bucket)
    labels = ranked.select("match_id", F.pmod(F.col("_k"), F.lit(folds)).cast("int").alias(out))
    return rows.join(labels, "match_id")
