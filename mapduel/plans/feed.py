"""Jobs over landed match documents (``match_feed``) and the tracked-team list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.functions.dates import parse_day as parse_day_expr
from mapduel.functions.text import segment_display, segment_key, segment_slug, veto_map_name
from mapduel.operators import feed as ops
from mapduel.operators.names import name_table
from mapduel.operators.spellings import missing_aliases
from mapduel.session import materialize
from mapduel.sources.tables import bounded_broadcast, table

DEFAULT_AS_OF = "2027-01-01 12:00:00"
PICK_COLUMNS = ["team1", "team2", "match_maps", "games"]


def _dims(spark: SparkSession, data_dir: str):
    rankings = bounded_broadcast(table(spark, data_dir, "rankings"))
    aliases = bounded_broadcast(table(spark, data_dir, "team_aliases"))
    return rankings, aliases


def dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of each match id (earliest fetch, then lowest requesting team)."""
    docs = ops.first_delivery(table(spark, data_dir, "match_feed"), ["status", "slug"])
    return docs.select("id", "fetched_for", "fetched_at", "status", "slug")


def filter_recent(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Deliveries whose start day lies within the 180 days before ``as_of``."""
    feed = table(spark, data_dir, "match_feed")
    return feed.where(ops.recent_predicate(as_of)).select(
        "id", "fetched_at", "start_date", parse_day_expr(F.col("start_date")).alias("day")
    )


def filter_finished(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each delivery's series or tournament is finished at ``as_of``."""
    feed = table(spark, data_dir, "match_feed")
    return feed.select("id", "fetched_at", ops.finished_predicate(as_of).alias("finished"))


def explode_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pick or decider of each match's veto."""
    docs = ops.first_delivery(table(spark, data_dir, "match_feed"), PICK_COLUMNS)
    return ops.exploded_picks(docs).select(
        "match_id", F.col("veto_order").cast("int"), "choice_type", "team_id", "map_name", "map_slug"
    )


def match_picks_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pick or decider with the first game of its match played on that map."""
    docs = ops.first_delivery(table(spark, data_dir, "match_feed"), PICK_COLUMNS)
    picks = ops.picks_with_games(ops.exploded_picks(docs))
    return picks.select(
        "match_id", F.col("veto_order").cast("int"), "game_pos", "winner_id", "team1_score", "team2_score"
    )


def pick_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who picked each map: team name, ``decider`` or ``unknown``, and the flags."""
    from mapduel.operators.names import normalize_names

    _, aliases = _dims(spark, data_dir)
    docs = ops.first_delivery(table(spark, data_dir, "match_feed"), PICK_COLUMNS)
    picks = ops.exploded_picks(docs).withColumn("__n1", F.col("team1")["name"]).withColumn("__n2", F.col("team2")["name"])
    picks = normalize_names(picks, aliases, {"team_A": "__n1", "team_B": "__n2"})
    return ops.pick_context(picks).select(
        "match_id", F.col("veto_order").cast("int"), "picked_by", "picked_by_is_A", "is_decider"
    )


def attach_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' tracked-list ranks per match (51 when unlisted)."""
    rankings, _ = _dims(spark, data_dir)
    docs = ops.first_delivery(table(spark, data_dir, "match_feed"), ["team1", "team2"]).select(
        F.col("id").alias("match_id"),
        F.col("team1")["id"].alias("team_A_id"),
        F.col("team2")["id"].alias("team_B_id"),
    )
    return ops.attach_ranks(docs, rankings).select("match_id", "team_A_rank", "team_B_rank", "rank_diff", "abs_rank_diff")


def tracked_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with at least one tracked team, and how many of the two are tracked."""
    rankings, _ = _dims(spark, data_dir)
    ids = rankings.select(F.col("id").alias("tid")).distinct()
    feed = table(spark, data_dir, "match_feed")
    sides = feed.select(
        "id", F.explode(F.array_distinct(F.array(F.col("team1")["id"], F.col("team2")["id"]))).alias("tid")
    )
    return (
        sides.join(ids, "tid", "left_semi")
        .groupBy("id")
        .agg(F.count_distinct("tid").cast("int").alias("tracked_sides"))
    )


def extract_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of each document's veto and games, and the maps it has results for."""
    docs = ops.first_delivery(table(spark, data_dir, "match_feed"), ["match_maps", "games"])
    names = F.transform(F.col("games"), lambda g: F.replace(F.lower(g["map_name"]), F.lit("de_"), F.lit("")))
    return docs.select(
        "id",
        F.greatest(F.coalesce(F.size(F.col("match_maps")), F.lit(0)), F.lit(0)).cast("int").alias("n_veto"),
        F.greatest(F.coalesce(F.size(F.col("games")), F.lit(0)), F.lit(0)).cast("int").alias("n_games"),
        F.coalesce(
            F.sort_array(F.array_distinct(F.filter(names, lambda x: x.isNotNull()))),
            F.array().cast("array<string>"),
        ).alias("played_maps"),
    )


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean form of every raw team name of the feed and the veto log."""
    _, aliases = _dims(spark, data_dir)
    feed = table(spark, data_dir, "match_feed")
    picks = table(spark, data_dir, "map_picks")
    raw = (
        feed.select(F.col("team1")["name"].alias("raw"))
        .union(feed.select(F.col("team2")["name"].alias("raw")))
        .union(picks.select(F.col("team1").alias("raw")))
        .union(picks.select(F.col("team2").alias("raw")))
    )
    return name_table(raw, aliases)


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the feed that split a team's history, as rows for the alias list."""
    sides = table(spark, data_dir, "match_feed").select(F.col("id").alias("match_id"), F.inline(F.array(*(
        F.struct(F.col(side)["id"].alias("team_id"), F.col(side)["name"].alias("name")) for side in ("team1", "team2")
    ))))
    teams, aliases = (bounded_broadcast(table(spark, data_dir, name)) for name in ("teams", "team_aliases"))
    return missing_aliases(sides, teams, aliases)


def segment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment key, slug and display name of every raw map name."""
    feed = table(spark, data_dir, "match_feed")
    picks = table(spark, data_dir, "map_picks")
    raw = (
        picks.select(F.col("map").alias("raw"))
        .union(feed.select(F.explode(F.col("match_maps")["maps"]["name"]).alias("raw")))
        .union(feed.select(F.explode(F.col("games")["map_name"]).alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    r = F.col("raw")
    return raw.select("raw", segment_key(r).alias("key"), segment_slug(r).alias("slug"), segment_display(r).alias("display"))


def parse_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day of every distinct start-date text."""
    feed = table(spark, data_dir, "match_feed")
    return (
        feed.select("start_date")
        .where(F.col("start_date").isNotNull())
        .distinct()
        .select("start_date", parse_day_expr(F.col("start_date")).alias("day"))
    )


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document (first delivery per id) flattened to played maps."""
    rankings, aliases = _dims(spark, data_dir)
    docs = ops.first_delivery(table(spark, data_dir, "match_feed"), ops.FLATTEN_COLUMNS)
    return ops.flatten_documents(docs, rankings, aliases)


def ingest_match_feed(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Played maps of admitted documents: deduplicated, this discipline,
    recent and finished at ``as_of``."""
    rankings, aliases = _dims(spark, data_dir)
    return ops.ingest_documents(table(spark, data_dir, "match_feed"), rankings, aliases, as_of)


def trailing_entity_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Maps played, won and win rate per team and per (team, map) over the
    180 days before ``as_of``."""
    rows = ingest_match_feed(spark, data_dir, as_of)
    return team_map_stats(rows)


def team_map_stats(rows: DataFrame) -> DataFrame:
    """Per team (map null) and per (team, map): played, won, win rate."""
    sides = rows.select(
        "map",
        F.inline(
            F.array(
                F.struct(F.col("team_A").alias("team"), (F.col("winner_is_A") == 1).cast("long").alias("won")),
                F.struct(F.col("team_B").alias("team"), (F.col("winner_is_A") == 0).cast("long").alias("won")),
            )
        ),
    )
    stats = sides.rollup("team", "map").agg(
        F.count(F.lit(1)).alias("played"),
        F.coalesce(F.sum("won"), F.lit(0)).alias("won"),
        F.grouping_id().alias("__gid"),
    )
    return stats.where(F.col("__gid") < 3).select(
        "team", "map", "played", "won", (F.col("won") / F.col("played")).alias("win_rate")
    )


def player_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Maps played, decided and won per player and per (player, map) over the
    180 days before ``as_of``; a player's side is the one of their current team."""
    rankings, aliases = _dims(spark, data_dir)
    docs = materialize(ops.admitted_documents(table(spark, data_dir, "match_feed"), as_of, extra=["player_ids"]), "admitted-documents")
    rows = ops.flatten_documents(docs, rankings, aliases).select("match_id", veto_map_name(F.col("map")).alias("map"), "team_A_id", "team_B_id", "winner_is_A")
    listed = docs.select(F.col("id").alias("match_id"), F.explode(F.array_distinct("player_ids")).alias("player_id")).where("player_id IS NOT NULL")
    teams = table(spark, data_dir, "players").select(F.col("id").alias("player_id"), "team_id")
    played = listed.join(teams, "player_id", "left").join(rows, "match_id")
    is_a, is_b = (F.coalesce(F.col("team_id") == F.col(side), F.lit(False)) for side in ("team_A_id", "team_B_id"))
    decided = is_a != is_b
    won = decided & (is_a == (F.col("winner_is_A") == 1))
    stats = played.select("player_id", "map", decided.alias("decided"), won.alias("won")).rollup("player_id", "map").agg(
        F.count("*").alias("played"), F.count_if("decided").alias("decided"), F.count_if("won").alias("won"), F.grouping_id().alias("level")
    )
    rate = F.when(F.col("decided") > 0, F.col("won") / F.col("decided"))
    return stats.where("level < 3").select("player_id", "map", "played", "decided", "won", rate.alias("win_rate"))
