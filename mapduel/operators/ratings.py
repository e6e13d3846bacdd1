"""Elo ratings: a sequential fold over contests in time order.

Each update depends on both teams' current ratings, so Elo is not a window
function and cannot be split by team.  It is split by *pool*: a set of
contests whose ratings never interact (one pool per map for map ratings).
Spark shuffles by pool and sorts each partition in time order; a
``mapInPandas`` fold then streams the sorted Arrow batches and keeps only
one number per (pool, team) in memory, never a whole pool.  Only the key,
the two teams and the label travel through Python; the ratings are joined
back to the contests afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 1500.0
K_FACTOR = 20.0
SCALE = 400.0


def _fold(base: float, k: float, scale: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[tuple, float] = {}
        for pdf in batches:
            n = len(pdf)
            out_a = np.empty(n, dtype="float64")
            out_b = np.empty(n, dtype="float64")
            pools = pdf["__pool"].tolist()
            teams_a = pdf["team_A"].tolist()
            teams_b = pdf["team_B"].tolist()
            labels = pdf["__y"].to_numpy(dtype="float64", na_value=np.nan)
            for i in range(n):
                ka = (pools[i], teams_a[i])
                kb = (pools[i], teams_b[i])
                ra = ratings.get(ka, base)
                rb = ratings.get(kb, base)
                out_a[i] = ra
                out_b[i] = rb
                y = labels[i]
                if y == y:  # a known label updates both ratings
                    p = 1.0 / (1.0 + 10.0 ** ((rb - ra) / scale))
                    delta = k * (y - p)
                    ratings[ka] = ra + delta
                    ratings[kb] = rb - delta
            yield pd.DataFrame(
                {
                    "match_id": pdf["match_id"].to_numpy(),
                    "map_number": pdf["map_number"].to_numpy(),
                    "elo_A": out_a,
                    "elo_B": out_b,
                }
            )

    return run


def elo_ratings(
    contests: DataFrame,
    pool: Sequence[str] = (),
    label: str = "winner_is_A",
    order: Sequence[str] = ("date", "match_id", "map_number"),
    base: float = BASE,
    k: float = K_FACTOR,
    scale: float = SCALE,
    out_a: str = "elo_A",
    out_b: str = "elo_B",
    partitions: int | None = None,
) -> DataFrame:
    """Pre-contest ratings of both sides: ``match_id, map_number, out_a, out_b``.

    Every team starts at ``base``.  After a contest with label ``y``,
    ``p = 1 / (1 + 10^((R_B - R_A) / scale))``, A gains and B loses
    ``k (y - p)``.  Null labels change nothing.  ``pool`` lists the columns
    that separate independent rating pools (``["map"]`` for map ratings).
    """
    pool_expr = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in pool]) if pool else F.lit("")
    slim = contests.select(
        pool_expr.alias("__pool"),
        *order,
        "team_A",
        "team_B",
        F.col(label).cast("double").alias("__y"),
    )
    spark = contests.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = slim.repartition(n, "__pool").sortWithinPartitions("__pool", *order)
    schema = "match_id bigint, map_number int, elo_A double, elo_B double"
    rated = sorted_rows.mapInPandas(_fold(base, k, scale), schema=schema)
    return rated.withColumnRenamed("elo_A", out_a).withColumnRenamed("elo_B", out_b)


def segment_elo_ratings(contests: DataFrame, segment: str = "map", **kwargs) -> DataFrame:
    """Elo kept separately per segment: ``map_elo_A, map_elo_B``."""
    return elo_ratings(contests, pool=[segment], out_a="map_elo_A", out_b="map_elo_B", **kwargs)
