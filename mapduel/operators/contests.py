"""The ML-ready contest table built from the raw veto log.

The veto log holds one row per veto action (pick, ban, decider, leftover).
A contest is a played map: match, date, map, both teams, ranks, pick flags,
label, pre-map win rates and form, and two split columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapduel.functions.text import strip_ws, veto_map_name
from mapduel.operators.columns import number_in_group, played_rows, rank_gap
from mapduel.operators.history import pre_match_rates
from mapduel.operators.names import normalize_names
from mapduel.operators.splits import split_groups_by_time, split_rows_by_time

VETO_COLUMNS = (
    "match_id",
    "team1",
    "team2",
    "map",
    "pick_ban_action",
    "team_action",
    "winner",
    "map_winner",
    "date",
    "map_was_played",
)

CONTEST_COLUMNS = (
    "match_id",
    "date",
    "map",
    "map_number",
    "team_A",
    "team_B",
    "winner",
    "team_A_rank",
    "team_B_rank",
    "rank_diff",
    "abs_rank_diff",
    "picked_by_is_A",
    "is_decider",
    "map_winrate_A",
    "map_winrate_B",
    "recent_form_A",
    "recent_form_B",
    "winner_is_A",
    "split_row",
    "split_match",
)


def side_label(c) -> F.Column:
    """``'team1'`` gives 1, ``'team2'`` gives 0, anything else null."""
    return F.when(c == "team1", F.lit(1)).when(c == "team2", F.lit(0)).cast("int")


def distinct_veto_rows(picks: DataFrame) -> DataFrame:
    """Exact repeated rows counted once, keeping the first position in table
    order (``_file``, ``_row``).

    A grouped minimum rather than a window: the partial aggregate collapses
    copies inside each scan task, so even a row repeated millions of times
    sends one row per task to the shuffle.
    """
    first = F.min(F.struct("_file", "_row")).alias("__pos")
    return picks.groupBy(*VETO_COLUMNS).agg(first).select(*VETO_COLUMNS, "__pos._file", "__pos._row")


def played_contests(picks: DataFrame, aliases: DataFrame, rankings: DataFrame, default_rank: int = 51) -> DataFrame:
    """Played maps of the veto log with names, ranks, flags and labels.

    ``picks`` must carry ``_file`` and ``_row`` (table order).  Repeated
    rows, rows not marked played and undated rows are dropped; map_number is
    the position among the match's kept rows in table order, match_date the
    earliest date among them.
    """
    kept = played_rows(picks).where(F.col("date").isNotNull())
    kept = distinct_veto_rows(kept)
    kept = number_in_group(kept, "match_id", [F.struct("_file", "_row")])
    kept = kept.withColumn("match_date", F.min("date").over(Window.partitionBy("match_id")))
    kept = normalize_names(kept, aliases, {"team_A": "team1", "team_B": "team2"})
    y = side_label(F.col("map_winner"))
    kept = kept.select(
        F.col("match_id").cast("bigint").alias("match_id"),
        "date",
        "match_date",
        veto_map_name(F.col("map")).alias("map"),
        "map_number",
        "team_A",
        "team_B",
        F.when(y == 1, F.col("team_A")).when(y == 0, F.col("team_B")).alias("winner"),
        F.coalesce((F.col("pick_ban_action") == "pick") & (F.col("team_action") == "team1"), F.lit(False))
        .cast("int")
        .alias("picked_by_is_A"),
        F.coalesce(F.col("pick_ban_action") == "decider", F.lit(False)).cast("int").alias("is_decider"),
        y.alias("winner_is_A"),
    )
    ranks = rankings.groupBy(F.lower(strip_ws(F.col("name"))).alias("__rname")).agg(F.min("rank").alias("__rank"))
    for side in ("A", "B"):
        kept = (
            kept.join(ranks, F.lower(kept[f"team_{side}"]) == ranks["__rname"], "left")
            .withColumn(f"team_{side}_rank", F.coalesce(F.col("__rank"), F.lit(default_rank)).cast("int"))
            .drop("__rname", "__rank")
        )
    return rank_gap(kept)


def ml_dataset(
    picks: DataFrame,
    aliases: DataFrame,
    rankings: DataFrame,
    default_rank: int = 51,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The ML-ready contest table (``CONTEST_COLUMNS``).

    The played contests are read by several branches (history and two splits).  ``stage``, when given, materialises them first (for
    example to Parquet in the checkpoint folder), so each branch starts from
    a scan instead of recomputing the cleaning steps.
    """
    contests = played_contests(picks, aliases, rankings, default_rank)
    if stage is not None:
        contests = stage(contests)
    rated = pre_match_rates(contests)
    rated = split_rows_by_time(rated, stored=contests)
    rated = split_groups_by_time(rated, first_date="match_date", stored=contests)
    return rated.select(*CONTEST_COLUMNS)
