"""Profiling and data-quality passes that work on any DataFrame.

Per-column passes unpivot the table into ``(column, value)`` rows, which
Spark aggregates with partial (map-side) aggregation.  Exact quantiles come
from counts per distinct value and running counts along the value order
(:func:`mapduel.operators.history.prior_totals`, bucketed by an
order-preserving coarsening of the value), so no task buffers a column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapduel.operators.comoments import pair_correlations
from mapduel.operators.history import prior_totals
from mapduel.operators.lookup import top_k
from mapduel.operators.metrics import attach_scalar

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.ByteType, T.FloatType)


def numeric_columns(df: DataFrame) -> list[str]:
    """INT, BIGINT and DOUBLE columns (and their narrower kin) in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def long_values(df: DataFrame, columns: Sequence[str], cast: str = "double") -> DataFrame:
    """Unpivot ``columns`` into ``(column, v)`` rows (nulls kept)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias("v")) for c in columns])
    return df.select(F.inline(pairs))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count and the table's row count."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(df.columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"__nn_{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return agg.select(F.inline(rows), F.col("__rows").alias("rows"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: null count, null percentage and exact distinct non-null values."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__null_{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"__dist_{i}"))
    agg = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"__null_{i}").alias("null_count"),
                (F.lit(100.0) * F.col(f"__null_{i}") / F.col("__rows")).alias("null_pct"),
                F.col(f"__dist_{i}").alias("distinct"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return agg.select(F.inline(rows))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows, and rows that repeat an earlier row exactly (nulls equal)."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("duplicates"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, v, cnt)`` for every distinct non-null value."""
    return long_values(df, columns).where(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("cnt"))


def order_bucket(v: Column) -> Column:
    """An integer that never decreases as ``v`` grows: sign, binary exponent
    and the top eight mantissa bits."""
    a = F.abs(v)
    e = F.floor(F.log2(a))
    frac = F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * 256)
    mag = (e + 1100) * 256 + frac
    return F.when(v == 0, F.lit(0)).when(v > 0, mag).otherwise(-mag).cast("long")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Per column: ``n`` and linear-interpolation quantiles (position
    ``p (n - 1)`` between order statistics) as ``q0, q1, ...``."""
    vc = value_counts(df, columns).withColumn("__b", order_bucket(F.col("v")))
    vc = prior_totals(vc, ["column"], {"c": F.col("cnt")}, bucket="__b", order=["v"])
    n = vc.groupBy("column").agg(F.sum("cnt").alias("n"))
    vc = vc.join(F.broadcast(n), "column")
    aggs = []
    def covers(k: Column) -> Column:
        return (F.col("c_before") <= k) & (k < F.col("c_before") + F.col("cnt"))

    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when(covers(lo), F.col("v"))).alias(f"__lo{i}"))
        aggs.append(F.max(F.when(covers(hi), F.col("v"))).alias(f"__hi{i}"))
        aggs.append(F.first(h - lo).alias(f"__fr{i}"))
    out = vc.groupBy("column", "n").agg(*aggs)
    return out.select(
        "column",
        "n",
        *[
            (F.col(f"__lo{i}") + F.col(f"__fr{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max per numeric column."""
    columns = list(columns or numeric_columns(df))
    lv = long_values(df, columns).where(F.col("v").isNotNull())
    moments = lv.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    return moments.join(q, "column", "left").select(
        "column",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("sd")).alias("sd"),
        "min",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        "max",
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: Tukey fences and the count and share of values
    strictly outside them (share of all rows)."""
    columns = list(columns or numeric_columns(df))
    q = exact_quantiles(df, columns, [0.25, 0.75]).select(
        "column",
        (F.col("q0") - 1.5 * (F.col("q1") - F.col("q0"))).alias("lower"),
        (F.col("q1") + 1.5 * (F.col("q1") - F.col("q0"))).alias("upper"),
    )
    vc = value_counts(df, columns).join(F.broadcast(q), "column")
    outside = (F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))
    cnt = vc.groupBy("column").agg(F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("outliers"))
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    out = attach_scalar(q.join(cnt, "column", "left"), total)
    return out.select(
        "column",
        "lower",
        "upper",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        (F.lit(100.0) * F.coalesce(F.col("outliers"), F.lit(0)) / F.col("__rows")).alias("outlier_pct"),
    )


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins of non-null values per column; the maximum
    falls in the last bin; empty bins have count 0.  A constant column has
    one bin with ``lo = hi`` = the value."""
    columns = list(columns or numeric_columns(df))
    vc = value_counts(df, columns)
    rng = vc.groupBy("column").agg(F.min("v").alias("__min"), F.max("v").alias("__max"))
    width = (F.col("__max") - F.col("__min")) / bins
    b = F.least(F.floor((F.col("v") - F.col("__min")) / width) + 1, F.lit(bins))
    counted = (
        vc.join(F.broadcast(rng), "column")
        .withColumn("bin", F.when(F.col("__max") == F.col("__min"), F.lit(1)).otherwise(b).cast("int"))
        .groupBy("column", "bin")
        .agg(F.sum("cnt").alias("count"))
    )
    frame = rng.select(
        "column",
        "__min",
        "__max",
        F.explode(
            F.when(F.col("__max") == F.col("__min"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
        ).alias("bin"),
    )
    w = (F.col("__max") - F.col("__min")) / bins
    return frame.join(counted, ["column", "bin"], "left").select(
        "column",
        "bin",
        (F.col("__min") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == bins, F.col("__max")).otherwise(F.col("__min") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(df: DataFrame, columns: Sequence[str], points: int = 101) -> DataFrame:
    """Gaussian kernel density on ``points`` equal steps from min to max,
    bandwidth ``sample sd * n^(-1/5)``.  Distinct values carry their counts,
    so the work is (distinct values x grid points)."""
    vc = value_counts(df, columns)
    stats = (
        long_values(df, columns)
        .where(F.col("v").isNotNull())
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp("v").alias("__sd"), F.min("v").alias("__min"), F.max("v").alias("__max"))
        .withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
        .where(F.col("__h") > 0)
    )
    grid = vc.join(F.broadcast(stats), "column").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    )
    x = F.col("__min") + F.col("i") * (F.col("__max") - F.col("__min")) / (points - 1)
    k = F.exp(-F.pow((x - F.col("v")) / F.col("__h"), 2) / 2.0) / (F.col("__h") * math.sqrt(2 * math.pi))
    return grid.groupBy("column", "i").agg(
        F.first(x).alias("x"), (F.sum(F.col("cnt") * k) / F.first("__n")).alias("density")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included) over pairwise
    non-null rows; null for fewer than two rows or a constant side."""
    columns = list(columns or numeric_columns(df))
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    every = df.sparkSession.createDataFrame(pairs, "a string, b string")
    upper = every.join(pair_correlations(df, columns), ["a", "b"], "left")
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return upper.select(F.explode(both).alias("pair"), "r").select("pair.*", "r")


def strong_correlations(corr: DataFrame, cutoff: float = 0.7) -> DataFrame:
    """Pairs with ``a < b`` and ``|r| > cutoff``, strongest first."""
    strong = corr.where((F.col("a") < F.col("b")) & (F.abs(F.col("r")) > cutoff))
    order = Window.orderBy(F.abs(F.col("r")).desc(), F.col("a"), F.col("b"))
    return strong.select(F.row_number().over(order).cast("int").alias("pos"), "a", "b", "r")


def top_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """Per text column: the ``k`` commonest values (ties by value), their
    share of all rows, the distinct count and how many values are left over."""
    columns = list(columns or string_columns(df))
    vc = long_values(df, columns, cast="string").where(F.col("v").isNotNull()).groupBy("column", "v").agg(
        F.count(F.lit(1)).alias("count")
    )
    distinct = vc.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    top = top_k(vc, ["column"], [F.col("count").desc(), F.col("v").asc()], k)
    out = attach_scalar(top.join(distinct, "column"), total)
    return out.select(
        "column",
        "pos",
        F.col("v").alias("value"),
        "count",
        (F.col("count") / F.col("__rows")).alias("share"),
        "distinct",
        F.greatest(F.col("distinct") - k, F.lit(0)).alias("others"),
    )


def completeness_summary(df: DataFrame) -> DataFrame:
    """Missing share of all cells, non-null share of text cells and of
    numeric cells (percentages)."""
    num = numeric_columns(df)
    txt = string_columns(df)
    nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0))
    txt_nn = sum((F.col(c).isNotNull().cast("long") for c in txt), F.lit(0))
    num_nn = sum((F.col(c).isNotNull().cast("long") for c in num), F.lit(0))
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(nulls).alias("__nulls"),
        F.sum(txt_nn).alias("__txt"),
        F.sum(num_nn).alias("__num"),
    )
    return agg.select(
        (F.lit(100.0) * F.col("__nulls") / (F.col("__rows") * len(df.columns))).alias("missing_pct"),
        (F.lit(100.0) * F.col("__txt") / (F.col("__rows") * max(len(txt), 1))).alias("string_pct"),
        (F.lit(100.0) * F.col("__num") / (F.col("__rows") * max(len(num), 1))).alias("numeric_pct"),
    )


def approx_distinct_profile(df: DataFrame, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) of every column; columns
    whose estimate is small are recounted exactly in a second pass, which is
    cheap because they have few values."""
    cols = df.columns
    approx = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.approx_count_distinct(F.col(c), rsd).alias(f"__a{i}") for i, c in enumerate(cols)],
    ).first()
    small = [i for i, _ in enumerate(cols) if approx[f"__a{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(cols[i])).alias(f"__e{i}") for i in small]).first()
        exact = {i: row[f"__e{i}"] for i in small}
    spark = df.sparkSession
    data = [(c, int(exact.get(i, approx[f"__a{i}"])), int(approx["__rows"])) for i, c in enumerate(cols)]
    return spark.createDataFrame(data, "column string, approx_distinct bigint, rows bigint")


def approx_quantiles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna sketches, partial aggregation)."""
    columns = list(columns or numeric_columns(df))
    lv = long_values(df, columns).where(F.col("v").isNotNull())
    q = lv.groupBy("column").agg(F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("__q"))
    return q.select("column", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
