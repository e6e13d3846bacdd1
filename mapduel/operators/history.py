"""Point-in-time history features over the contest table.

Every feature is read *before* the current contest: a row's history is the
earlier contests in the order ``(date, match_id, map_number)`` whose label is
known.  Contests with a null label are scored but add nothing.

Design for skew.  A single team may take part in a third of all contests, so
no window is partitioned by team alone.  Running totals are computed in two
levels: within (key, period) by a window, and across periods from a small
table of per-(key, period) totals.  Form works alike: the last k results of
each (team, month) are carried to that team's later months.  Every step over
all rows partitions by (key, period), which spreads a hot team over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("date", "match_id", "map_number")


def appearances(contests: DataFrame, label: str = "winner_is_A", extra: Sequence[str] = ("date", "map")) -> DataFrame:
    """Two rows per contest, one per side: ``side, team, opponent, won``.

    ``won`` is the label for side A and one minus it for side B (null when
    the label is null).  One scan, no union.
    """
    y = F.col(label)
    carried = [F.col(c) for c in extra]
    side_a = F.struct(
        F.lit("A").alias("side"),
        F.col("team_A").alias("team"),
        F.col("team_B").alias("opponent"),
        y.cast("int").alias("won"),
    )
    side_b = F.struct(
        F.lit("B").alias("side"),
        F.col("team_B").alias("team"),
        F.col("team_A").alias("opponent"),
        (1 - y).cast("int").alias("won"),
    )
    return contests.select("match_id", "map_number", *carried, F.inline(F.array(side_a, side_b)))


def prior_totals(
    rows: DataFrame,
    keys: Sequence[str],
    values: dict[str, Column],
    bucket: str = "date",
    order: Sequence[str] = ("match_id", "map_number"),
) -> DataFrame:
    """Add ``<name>_before``: the sum of each value over rows of the same key
    strictly earlier in ``(bucket, *order)``.  Rows tied on the whole order
    (the same contest) never see each other.
    """
    keys = list(keys)
    w_upto = Window.partitionBy(*keys, bucket).orderBy(*order)  # RANGE frame: includes tied rows
    w_tied = Window.partitionBy(*keys, bucket, *order)
    rows = rows.withColumns({f"__{name}_v": F.coalesce(v, F.lit(0)) for name, v in values.items()})
    rows = rows.withColumns(
        {
            f"__{name}_in": F.sum(f"__{name}_v").over(w_upto) - F.sum(f"__{name}_v").over(w_tied)
            for name in values
        }
    )
    totals = rows.groupBy(*keys, bucket).agg(*[F.sum(f"__{n}_v").alias(f"__{n}_t") for n in values])
    w_days = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"__{n}_t").over(w_days), F.lit(0)).alias(f"__{n}_prev") for n in values],
    )
    rows = rows.join(earlier, [*keys, bucket], "left")
    rows = rows.withColumns({f"{name}_before": F.col(f"__{name}_in") + F.col(f"__{name}_prev") for name in values})
    return rows.drop(*[f"__{name}_{s}" for name in values for s in ("v", "in", "prev")])


def decided_history(rows: DataFrame, keys: Sequence[str], won: str = "won") -> DataFrame:
    """Add ``n_before`` (earlier decided appearances of the key) and
    ``w_before`` (wins among them)."""
    decided = F.col(won).isNotNull().cast("long")
    return prior_totals(rows, keys, {"n": decided, "w": F.col(won).cast("long")})


def last_k_wins(
    rows: DataFrame, keys: Sequence[str], k: int, out: str, won: str = "won", known: DataFrame | None = None
) -> DataFrame:
    """Add ``out``: wins among the key's last ``k`` earlier decided appearances.

    Needs ``n_before`` and ``w_before``.  The running win total after the
    j-th decided appearance is looked up for ``j = n_before - k`` with an
    equi-join on (key, j); before the first appearance it is 0.  ``known``
    holds appearances before those of ``rows``, with the same columns.
    """
    keys = list(keys)
    needed = [*keys, won, "n_before", "w_before"]
    index = (
        (rows if known is None else rows.select(*needed).unionByName(known.select(*needed)))
        .where(F.col(won).isNotNull())
        .select(
            *keys,
            (F.col("n_before") + 1).alias("__j"),
            (F.col("w_before") + F.col(won)).alias("__w_at"),
        )
        .dropDuplicates([*keys, "__j"])
    )
    rows = rows.withColumn("__j", F.col("n_before") - k)
    rows = rows.join(index, [*keys, "__j"], "left")
    return rows.withColumn(
        out,
        F.col("w_before") - F.when(F.col("__j") <= 0, F.lit(0)).otherwise(F.coalesce(F.col("__w_at"), F.lit(0))),
    ).drop("__j", "__w_at")


def _rate(wins: Column, plays: Column) -> Column:
    return wins.cast("double") / plays.cast("double")


def to_contests(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot appearance-level features back to contest level as ``<f>_A`` and
    ``<f>_B`` (one shuffle by contest key)."""
    aggs = []
    for f in features:
        aggs.append(F.max(F.when(F.col("side") == "A", F.col(f))).alias(f"{f}_A"))
        aggs.append(F.max(F.when(F.col("side") == "B", F.col(f))).alias(f"{f}_B"))
    return rows.groupBy("match_id", "map_number").agg(*aggs)


def _monthly_appearances(contests: DataFrame, label: str) -> DataFrame:
    return appearances(contests, label).withColumn("month", F.trunc("date", "month"))


def _latest_results(rows: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Per key and month with appearances: ``carried``, the key's last ``k``
    results before that month, newest first."""
    newest = Window.partitionBy(*keys, "month").orderBy(
        F.col("won").isNull(), *[F.col(c).desc() for c in (*ORDER, "side")]
    )
    # At most k rows of a month are kept, already before they are shuffled.
    last = rows.withColumn("__r", F.row_number().over(newest)).where(F.col("__r") <= k)
    result = F.when(F.col("won").isNotNull(), F.struct("__r", "won"))
    months = last.groupBy(*keys, "month").agg(F.array_sort(F.collect_list(result)).alias("__last"))
    months = months.withColumn("__last", F.when(F.size("__last") > 0, F.col("__last.won")))
    # Counted in months with a result: k of them hold k results.
    seen = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("__m", F.count("__last").over(seen))
    before = Window.partitionBy(*keys).orderBy("__m").rangeBetween(-k, -1)
    carried = F.slice(F.flatten(F.reverse(F.collect_list("__last").over(before))), 1, k)
    return months.select(*keys, "month", carried.alias("carried"))


def _with_recent_form(rows: DataFrame, window: int, keys: Sequence[str] = ("team",), out: str = "recent_form") -> DataFrame:
    """Add ``out``, the win rate over the key's previous ``window`` decided
    appearances, to appearances with their ``month``; null with no history."""
    in_month = Window.partitionBy(*keys, "month")
    before = in_month.orderBy(*ORDER, "side").rowsBetween(Window.unboundedPreceding, -1)
    last = in_month.orderBy("__n").rangeBetween(-window, -1)
    carried = _latest_results(rows, keys, window)
    rows = rows.withColumn("__n", F.count("won").over(before))
    rows = rows.withColumn("__last", F.struct(F.count("won").over(last).cast("int").alias("plays"), F.sum("won").over(last).alias("wins")))
    # Rows tied on the whole order never see each other: all read what the first reads.
    tied = Window.partitionBy(*keys, "month", *ORDER).orderBy("__n", "side")
    rows = rows.withColumn("__last", F.first("__last").over(tied)).join(carried, [*keys, "month"], "left")
    older = F.slice(F.coalesce("carried", F.array().cast("array<int>")), F.lit(1), window - F.col("__last.plays"))
    wins = F.coalesce("__last.wins", F.lit(0)) + F.aggregate(older, F.lit(0), lambda total, won: total + won)
    plays = F.col("__last.plays") + F.size(older)
    return rows.withColumn(out, F.when(plays > 0, _rate(wins, plays))).drop("__n", "__last", "carried")


def _with_segment_rate(rows: DataFrame, min_history: int) -> DataFrame:
    """Add ``map_winrate`` to appearances with their ``month``."""
    earlier = Window.partitionBy("team", "map").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.where(F.col("map").isNotNull()).groupBy("team", "month", "map").agg(F.count("won").alias("n"), F.sum("won").alias("w"))
    before = F.struct(*[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "w")])
    totals = totals.select("team", "month", "map", before.alias("before"))
    # One row per team and month, the key by which form is counted too, so that
    # appearances are dealt out once for both.
    months = totals.groupBy("team", "month").agg(F.map_from_entries(F.collect_list(F.struct("map", "before"))).alias("__maps"))
    rows = rows.join(months, ["team", "month"], "left").withColumn("__before", F.try_element_at("__maps", "map")).drop("__maps")
    in_month = Window.partitionBy("team", "month", "map")
    upto = in_month.orderBy(*ORDER)  # RANGE frame: includes tied rows
    tied = Window.partitionBy("team", "month", "map", *ORDER)
    won = F.coalesce("won", F.lit(0))
    plays = F.col("__before.n") + F.count("won").over(upto) - F.count("won").over(tied)
    wins = F.col("__before.w") + F.sum(won).over(upto) - F.sum(won).over(tied)
    rows = rows.withColumns({"__plays": plays, "__wins": wins})
    enough = (F.col("__plays") >= min_history) & (F.col("__plays") > 0)
    return rows.withColumn("map_winrate", F.when(enough, _rate(F.col("__wins"), F.col("__plays")))).drop("__before", "__plays", "__wins")


def recent_form(contests: DataFrame, window: int = 10, label: str = "winner_is_A") -> DataFrame:
    """Win rate over each side's previous ``window`` decided maps; null with no
    history.  Returns ``match_id, map_number, recent_form_A, recent_form_B``."""
    return to_contests(_with_recent_form(_monthly_appearances(contests, label), window), ["recent_form"])


def capped_form(contests: DataFrame, cap: int = 10, min_history: int = 3, label: str = "winner_is_A") -> DataFrame:
    """All earlier wins divided by ``min(earlier decided maps, cap)``; null
    below ``min_history`` maps.  It can exceed one by design.  Returns
    ``match_id, map_number, form_A, form_B``."""
    rows = decided_history(appearances(contests, label), ["team"])
    rows = rows.withColumn(
        "form",
        F.when(
            F.col("n_before") >= min_history,
            _rate(F.col("w_before"), F.least(F.col("n_before"), F.lit(cap))),
        ),
    )
    return to_contests(rows, ["form"])


def segment_win_rate(contests: DataFrame, min_history: int = 1, label: str = "winner_is_A") -> DataFrame:
    """Win rate over all earlier decided plays of this map; null below
    ``min_history`` plays.  Returns ``map_winrate_A/B``."""
    return to_contests(_with_segment_rate(_monthly_appearances(contests, label), min_history), ["map_winrate"])


def last5_segment_rate(contests: DataFrame, window: int = 5, default: float = 0.5, label: str = "winner_is_A") -> DataFrame:
    """Win rate over the previous ``window`` decided plays of this map;
    ``default`` with none.  Returns ``last5_map_rate_A/B``."""
    rows = _with_recent_form(_monthly_appearances(contests, label), window, ["team", "map"], "last5_map_rate")
    return to_contests(rows.fillna(default, subset=["last5_map_rate"]), ["last5_map_rate"])


def head_to_head(contests: DataFrame, default: float = 0.5, label: str = "winner_is_A") -> DataFrame:
    """Share of earlier decided meetings of the two teams (either side) won by
    team A; ``default`` with none.  Returns ``h2h_rate_A_vs_B``."""
    rows = appearances(contests, label).where(F.col("side") == "A")
    # Both orientations of a pair share one key: (low name, high name).
    lo = F.least("team", "opponent")
    hi = F.greatest("team", "opponent")
    a_is_lo = F.col("team") <= F.col("opponent")
    rows = rows.withColumn("__lo", lo).withColumn("__hi", hi).withColumn(
        "__lo_won", F.when(a_is_lo, F.col("won")).otherwise(1 - F.col("won"))
    )
    rows = prior_totals(
        rows,
        ["__lo", "__hi"],
        {"n": F.col("won").isNotNull().cast("long"), "w": F.col("__lo_won").cast("long")},
    )
    a_wins = F.when(a_is_lo, F.col("w_before")).otherwise(F.col("n_before") - F.col("w_before"))
    return rows.select(
        "match_id",
        "map_number",
        F.when(F.col("n_before") > 0, _rate(a_wins, F.col("n_before")))
        .otherwise(F.lit(default))
        .alias("h2h_rate_A_vs_B"),
    )


def pre_match_rates(
    contests: DataFrame,
    form_window: int = 10,
    min_history: int = 1,
    label: str = "winner_is_A",
) -> DataFrame:
    """``map_winrate_A/B`` and ``recent_form_A/B`` of the veto-log contest
    table, joined onto ``contests``."""
    rows = _with_recent_form(_monthly_appearances(contests, label), form_window)
    rates = to_contests(_with_segment_rate(rows, min_history), ["map_winrate", "recent_form"])
    return contests.join(rates, ["match_id", "map_number"], "left")
