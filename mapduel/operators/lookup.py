"""Per-entity listings, search and latest-state lookups.

Per-entity "newest k" lists use ``row_number() <= k`` over a window
partitioned by the entity.  Spark plans that as a window group limit: each
task keeps at most ``k`` rows per entity before the shuffle, so a very
active team sends at most ``k`` rows per task, not its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapduel.functions.text import strip_ws


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows of each partition in ``order``, numbered 1..k."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w).cast("int")).where(F.col(pos_col) <= k)


def entity_sides(df: DataFrame, ids: Sequence[Column], out: str) -> DataFrame:
    """One row per distinct non-null id among ``ids`` of each row."""
    arr = F.array_distinct(F.filter(F.array(*ids), lambda x: x.isNotNull()))
    return df.withColumn(out, F.explode(arr))


def search_rank(name: Column, q: Column) -> Column:
    """Match tier of a name for a lower-case query: 0 exact, 1 prefix,
    2 substring, null no match."""
    low = F.lower(name)
    return (
        F.when(low == q, F.lit(0))
        .when(low.startswith(q), F.lit(1))
        .when(low.contains(q), F.lit(2))
    )


def search_names(entities: DataFrame, texts: Sequence[str], k: int = 4, carried: Sequence[str] = ()) -> DataFrame:
    """First ``k`` entities per search text, best match first: ``query, pos, id, name`` and what is ``carried``.

    The texts are a literal array on each entity row, so an entity emits
    only the texts it matches: no join and no pair enumeration.
    """
    qs = F.array(*[F.struct(F.lit(t).alias("query"), F.lower(strip_ws(F.lit(t))).alias("q")) for t in texts])
    named = entities.select("id", "name", *carried)
    hits = named.select("*", F.explode(F.filter(qs, lambda x: F.lower(named["name"]).contains(x["q"]))).alias("__q")).select(
        "*", "__q.query", search_rank(F.col("name"), F.col("__q.q")).alias("__tier")
    )
    return top_k(hits, ["query"], [F.col("__tier"), F.col("id")], k).select("query", "pos", "id", "name", *carried)


def first_hit_per_name(queries: DataFrame, entities: DataFrame, q_col: str = "q") -> DataFrame:
    """For each query row, the best entity by (tier, id).

    The query table is a bounded dimension (the tracked list) that the
    caller marks for broadcast; rows are matched with a substring predicate.
    """
    cond = F.lower(entities["name"]).contains(queries[q_col])
    pairs = entities.join(queries, cond, "inner")
    pairs = pairs.withColumn("__tier", search_rank(F.col("name"), F.col(q_col)))
    return pairs.groupBy(q_col).agg(
        F.min_by(F.struct(*[F.col(c) for c in entities.columns]), F.struct("__tier", "id")).alias("hit")
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, by a partial aggregate
    (skewed keys are reduced before the shuffle)."""
    best = F.max_by(F.struct(*df.columns), F.struct(*order))
    return df.groupBy(key).agg(best.alias("__r")).select("__r.*")
