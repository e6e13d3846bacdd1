"""Global-versus-specialist comparison, bootstrap intervals and routing policy.

The global model and the per-map specialist are compared on the same test
contests.  A map is routed to its specialist only when it is clearly
better; the policy's value is the count-weighted log-loss it achieves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.functions.probability import clip_probability, log_loss_term
from mapduel.operators.metrics import usable_predictions

GLOBAL_MODEL = "logreg_calibrated"
SPECIALIST_MODEL = "lightgbm_calibrated"
KEY = ("match_id", "map_number")
# Rows whose bootstrap weights are in memory together.
DRAWN_TOGETHER = 256


def paired_losses(
    pred: DataFrame,
    split: str = "test",
    global_model: str = GLOBAL_MODEL,
    specialist_model: str = SPECIALIST_MODEL,
) -> DataFrame:
    """Per contest of ``split`` scored by both models: ``map``, the two
    clipped log-losses and the gap ``g = global - specialist``."""
    rows = usable_predictions(pred.where(F.col("split_row") == split))
    loss = log_loss_term(F.col("y"), clip_probability(F.col("p")))
    g = rows.where(F.col("model") == global_model).select(*KEY, "map", loss.alias("global_loss"))
    s = rows.where(F.col("model") == specialist_model).select(*KEY, loss.alias("per_map_loss"))
    return g.join(s, list(KEY)).withColumn("g", F.col("global_loss") - F.col("per_map_loss"))


def recommendations(pairs: DataFrame, margin: float = 0.0, min_count: int = 0) -> DataFrame:
    """Per map: mean losses, ``delta``, ``pct_improvement`` and the
    recommendation (``per_map`` when the specialist beats the global model by
    more than ``margin`` on at least ``min_count`` rows)."""
    agg = pairs.groupBy("map").agg(
        F.count(F.lit(1)).alias("test_count"),
        F.avg("global_loss").alias("global_logloss"),
        F.avg("per_map_loss").alias("per_map_logloss"),
    )
    return agg.withColumns(
        {
            "delta": F.col("global_logloss") - F.col("per_map_logloss"),
            "pct_improvement": F.when(
                F.col("global_logloss") != 0,
                (F.col("global_logloss") - F.col("per_map_logloss")) / F.col("global_logloss"),
            ),
            "recommendation": routing_choice(margin, min_count),
        }
    )


def routing_choice(margin, min_count) -> F.Column:
    """``per_map`` if ``per_map_logloss + margin < global_logloss`` and
    ``test_count >= min_count``, else ``global``."""
    m = margin if isinstance(margin, F.Column) else F.lit(float(margin))
    c = min_count if isinstance(min_count, F.Column) else F.lit(int(min_count))
    use = (F.col("per_map_logloss") + m < F.col("global_logloss")) & (F.col("test_count") >= c)
    return F.when(F.coalesce(use, F.lit(False)), F.lit("per_map")).otherwise(F.lit("global"))


def policy_value(recs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count-weighted log-loss of serving every map globally and of following
    the recommendations; relative gain; maps routed."""
    routed = F.when(F.col("recommendation") == "per_map", F.col("per_map_logloss")).otherwise(F.col("global_logloss"))
    agg = recs.groupBy(*groups).agg(
        (F.sum(F.col("global_logloss") * F.col("test_count")) / F.sum("test_count")).alias("global_loss"),
        (F.sum(routed * F.col("test_count")) / F.sum("test_count")).alias("routed_loss"),
        F.count_if(F.col("recommendation") == "per_map").alias("maps_routed"),
    )
    return agg.withColumn(
        "rel_gain", (F.col("global_loss") - F.col("routed_loss")) / F.col("global_loss")
    ).select(*groups, "global_loss", "routed_loss", "rel_gain", "maps_routed")


def policy_sensitivity(pairs: DataFrame, margins=(0.0, 0.01, 0.02), min_counts=(0, 20, 30)) -> DataFrame:
    """Policy value for every (margin, min_count) of the grid.  The grid is a
    literal array on each per-map row, so no join is needed."""
    base = recommendations(pairs)
    grid = F.array(
        *[F.struct(F.lit(float(m)).alias("margin"), F.lit(int(c)).alias("min_count")) for m in margins for c in min_counts]
    )
    cells = base.drop("recommendation").select("*", F.inline(grid))
    cells = cells.withColumn("recommendation", routing_choice(F.col("margin"), F.col("min_count")))
    return policy_value(cells, ["margin", "min_count"])


def _resampled_sums(replicates: int):
    """For ``mapInArrow`` over ``map, g, row``: per map and replicate, the drawn
    gaps and how many rows were drawn, summed over the rows of a task.

    A row is drawn Poisson(1) times.  The draw is a hash of the row and the
    replicate, so a task that runs again draws the same.
    """
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    steps = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def draws(rows: np.ndarray) -> np.ndarray:
        h = rows[:, None] + steps
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return np.searchsorted(below, (h >> np.uint64(11)) / 2.0**53, side="right").astype(np.float64)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            maps, gaps = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("map", "g"))
            rows = batch.column("row").to_numpy().view(np.uint64)
            for name in set(maps):
                own = np.flatnonzero(maps == name)
                total = totals.setdefault(name, np.zeros((2, replicates)))
                for at in range(0, len(own), DRAWN_TOGETHER):
                    part = own[at : at + DRAWN_TOGETHER]
                    total += np.stack([gaps[part], np.ones(len(part))]) @ draws(rows[part])
        for name, (gap, drawn) in totals.items():
            yield pa.record_batch({"map": pa.array([name] * replicates, pa.string()), "b": np.arange(replicates), "gap": gap, "drawn": drawn})

    return summed


def paired_bootstrap(
    pairs: DataFrame,
    replicates: int = 2000,
    seed: int = 42,
    min_rows: int = 20,
    level: float = 0.95,
) -> DataFrame:
    """Per map with at least ``min_rows`` pairs: ``mean_diff`` (exact), the
    bootstrap interval of the mean gap and ``p_value`` = share of resample
    means at or below 0.

    Every row gets its own Poisson(1) weight in each replicate.  A task adds
    up its rows, so the shuffle carries one pair of sums per task, map and
    replicate, however many rows there are.  Rows of the same contest are
    drawn together.
    """
    counted = pairs.groupBy("map").agg(
        F.count(F.lit(1)).alias("test_count"),
        F.avg("g").alias("mean_diff"),
        F.avg("global_loss").alias("global_logloss"),
        F.avg("per_map_loss").alias("per_map_logloss"),
    )
    eligible = counted.where(F.col("test_count") >= min_rows)
    rows = pairs.join(eligible.select("map"), "map", "left_semi")
    keyed = rows.select("map", "g", F.xxhash64(F.lit(seed), F.col("map"), F.col("match_id"), F.col("map_number")).alias("row"))
    sums = keyed.mapInArrow(_resampled_sums(replicates), "map string, b long, gap double, drawn double")
    means = sums.groupBy("map", "b").agg((F.sum("gap") / F.nullif(F.sum("drawn"), F.lit(0.0))).alias("m"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    stats = means.where(F.col("m").isNotNull()).groupBy("map").agg(
        F.percentile("m", lo).alias("ci_low"),
        F.percentile("m", hi).alias("ci_high"),
        F.avg((F.col("m") <= 0).cast("double")).alias("p_value"),
    )
    return eligible.join(stats, "map", "left").select(
        "map", "test_count", "mean_diff", "ci_low", "ci_high", "p_value", "global_logloss", "per_map_logloss"
    )


def verdict(ci_low: F.Column, ci_high: F.Column) -> F.Column:
    """``better`` if the interval is above 0, ``worse`` if below, else
    ``inconclusive``; ``unknown`` when an end is missing."""
    return (
        F.when(ci_low.isNull() | ci_high.isNull(), F.lit("unknown"))
        .when(ci_low > 0, F.lit("better"))
        .when(ci_high < 0, F.lit("worse"))
        .otherwise(F.lit("inconclusive"))
    )


def final_routing(recs: DataFrame, boot: DataFrame, margin: float = 0.01, min_count: int = 30) -> DataFrame:
    """Specialist only if it wins by ``margin`` on ``min_count`` rows and its
    bootstrap interval lies above zero; otherwise global."""
    joined = recs.join(boot.select("map", "ci_low"), "map", "left")
    use = (
        (F.col("per_map_logloss") + margin < F.col("global_logloss"))
        & (F.col("test_count") >= min_count)
        & (F.col("ci_low") > 0)
    )
    return joined.select(
        "map",
        "test_count",
        "global_logloss",
        "per_map_logloss",
        "ci_low",
        F.when(F.coalesce(use, F.lit(False)), F.lit("per_map")).otherwise(F.lit("global")).alias("choice"),
    )
