"""Exact global positions without a single-partition window.

A ``row_number()`` over the whole table puts every row in one task.  Instead
rows are bucketed by an expression that preserves the sort order (a day, the
top bits of a hash), buckets are counted, the running offsets of the small
bucket table are computed, and a window numbers rows within each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket: Column,
    groups: Sequence[str] = (),
    pos_col: str = "_k",
    size_col: str = "_n",
) -> DataFrame:
    """Add the 0-based position ``pos_col`` of each row in ``order`` within
    its ``groups`` and the group size ``size_col``.

    ``bucket`` must be non-decreasing along ``order`` (it is a coarsening of
    the sort key).  The offsets table has one row per (group, bucket); its
    size is bounded by the number of buckets, so it is broadcast.
    """
    groups = list(groups)
    df = df.withColumn("__bucket", bucket)
    counts = df.groupBy(*groups, "__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    w_prev = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*groups)
    offsets = counts.select(
        *groups,
        "__bucket",
        F.coalesce(F.sum("__cnt").over(w_prev), F.lit(0)).alias("__offset"),
        F.sum("__cnt").over(w_all).alias(size_col),
    )
    w_in = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    return (
        df.join(F.broadcast(offsets), [*groups, "__bucket"])
        .withColumn(pos_col, (F.col("__offset") + F.row_number().over(w_in) - 1).cast("bigint"))
        .drop("__bucket", "__offset")
    )


def time_split(
    df: DataFrame, order: Sequence[str], out: str, keys: DataFrame | None = None, train: float = 0.7, val_end: float = 0.85
) -> DataFrame:
    """Add ``out``: :func:`three_way_split` of the positions in ``order``.

    ``order`` starts with a day.  Only the first row of ``val`` and the first
    of ``test`` are looked up, each within its day; every other row is compared
    with them and stays in its task.  ``keys`` holds the rows that take up
    positions where these are not those of ``df``; it has the same columns.
    """
    place = F.struct(*order)
    placed = (df if keys is None else keys).select(F.col(order[0]).alias("__day"), place.alias("__place"))
    counts = placed.groupBy("__day").agg(F.count(F.lit(1)).alias("__cnt"))
    upto = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.select(
        "__day",
        "__cnt",
        F.coalesce(F.sum("__cnt").over(upto), F.lit(0)).alias("__offset"),
        F.sum("__cnt").over(Window.partitionBy()).alias("__n"),
    )
    n = F.col("__n").cast("double")
    starts = (("val", train), ("test", val_end))
    ends = F.array(*[F.struct(F.lit(name).alias("end"), F.floor(F.lit(part) * n).alias("at")) for name, part in starts])
    days = days.select("__day", "__offset", "__cnt", F.inline(ends))
    days = days.where((F.col("at") >= F.col("__offset")) & (F.col("at") < F.col("__offset") + F.col("__cnt")))
    days = days.select(F.col("__day").alias("__cut_day"), "end", (F.col("at") - F.col("__offset") + 1).alias("__r"))
    in_day = Window.partitionBy("end").orderBy("__place")
    cuts = placed.join(F.broadcast(days), F.col("__day").eqNullSafe(F.col("__cut_day")))
    cuts = cuts.withColumn("__k", F.row_number().over(in_day)).where("__k = __r")
    cuts = cuts.agg(*[F.max(F.when(F.col("end") == name, F.col("__place"))).alias(f"__{name}") for name in ("val", "test")])
    label = F.when(place < F.col("__val"), "train").when(place < F.col("__test"), "val").otherwise("test")
    return df.crossJoin(F.broadcast(cuts)).withColumn(out, label).drop("__val", "__test")


def hash_bucket(h: Column, bits: int = 12) -> Column:
    """Top ``bits`` bits of a 32-bit hash: an order-preserving bucket."""
    return F.shiftright(h, 32 - bits)


def three_way_split(k: Column, n: Column, train: float = 0.7, val_end: float = 0.85) -> Column:
    """``'train'`` below ``floor(train*n)``, ``'val'`` below ``floor(val_end*n)``,
    else ``'test'``; the cut points use double arithmetic."""
    n_d = n.cast("double")
    return (
        F.when(k < F.floor(F.lit(train) * n_d), F.lit("train"))
        .when(k < F.floor(F.lit(val_end) * n_d), F.lit("val"))
        .otherwise(F.lit("test"))
    )
