"""Isotonic calibration: the closest non-decreasing curve from scores to outcomes.

Neighbouring scores whose outcome rates fall are pooled until no rate falls.
Pooling may start anywhere, so it first runs within ranges of scores, all at
once, and then across their borders over the few blocks that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Ranges of scores from 0 to 1 that are pooled on their own first.
RANGES = 1024


def pool(rows: pa.Table) -> pa.Table:
    """Blocks of rising rates from the blocks ``group, low, high, n, wins`` of one group."""
    rows = rows.select(["group", "low", "high", "n", "wins"]).sort_by("low")
    done: list[list] = []
    for block in zip(*(column.to_pylist() for column in rows.columns)):
        done.append(list(block))
        # compared as whole numbers, so that equal rates are found equal
        while len(done) > 1 and done[-2][4] * done[-1][3] >= done[-1][4] * done[-2][3]:
            _, _, high, n, wins = done.pop()
            done[-1][2:] = [high, done[-1][3] + n, done[-1][4] + wins]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*done), rows.schema)], schema=rows.schema)


def fit_isotonic(rows: DataFrame, group: str, score: str = "s", label: str = "y") -> DataFrame:
    """The curve of each group in blocks of equal value: ``group, low, high, n, wins, value``.

    ``rows`` hold finite scores and labels of 0 or 1.  The blocks of a group meet
    in one task.  Their rates are different fractions with ``n`` as denominators,
    so there are fewer than the rows to the power of two thirds, times three.
    """
    shape = f"group {rows.schema[group].dataType.simpleString()}, low double, high double, n long, wins long"
    low = F.col(score).cast("double").alias("low")
    counts = rows.groupBy(F.col(group).alias("group"), low).agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("wins"))
    ranges = F.floor(F.least(F.greatest("low", F.lit(0.0)), F.lit(1.0)) * RANGES).alias("range")
    pooled = counts.select("group", "low", F.col("low").alias("high"), "n", "wins", ranges).groupBy("group", "range").applyInArrow(pool, shape)
    return pooled.groupBy("group").applyInArrow(pool, shape).withColumn("value", F.col("wins") / F.col("n"))


def read_curve(scores: np.ndarray, curve: pa.Table) -> np.ndarray:
    """Values at ``scores``: straight lines between blocks, level beyond the ends, NaN for NaN."""
    if not len(curve):
        return np.full(len(scores), np.nan)
    curve = curve.sort_by("low")
    places = np.column_stack([curve["low"], curve["high"]]).ravel()
    values = np.repeat(curve["value"].to_numpy(), 2)
    # rounding must not lift a line above the block it leads to
    ahead = values[np.minimum(np.searchsorted(places, scores), len(values) - 1)]
    return np.minimum(np.interp(scores, places, values), ahead)


def apply_isotonic(rows: DataFrame, curves: DataFrame, group: str, score: str = "s", out: str = "calibrated") -> DataFrame:
    """``rows`` with the value of their group's curve at their score.

    Null where the score is null or not finite, or the group has no curve.  Each
    group is dealt over all shuffle partitions, each with a copy of its curve.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    copies = curves.select("group", "low", "high", "value", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("__part"))

    def calibrate(left: pa.Table, right: pa.Table) -> pa.Table:
        scores = left[score].cast(pa.float64()).to_numpy(zero_copy_only=False)
        scores = np.where(np.isfinite(scores), scores, np.nan)
        values = read_curve(scores, right)
        return left.drop_columns(["__part"]).append_column(out, pa.array(values, mask=np.isnan(values)))

    shape = StructType([*rows.schema.fields, StructField(out, DoubleType())])
    return dealt.groupBy(group, "__part").cogroup(copies.groupBy("group", "__part")).applyInArrow(calibrate, shape)
