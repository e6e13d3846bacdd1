"""Listing, search and latest-state jobs over the feed, news, transfers and polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.functions.dates import as_of_literal, parse_start
from mapduel.functions.text import strip_ws
from mapduel.operators import lookup as ops
from mapduel.operators.feed import latest_delivery
from mapduel.operators.snapshots import parse_payloads
from mapduel.sources.tables import bounded_broadcast, table

DEFAULT_AS_OF = "2027-01-01 12:00:00"
TEAM_TEXTS = ("nova", " IRON ", "ünited", "ro", "zz")
GAMES = "array<struct<map: string, score1: int, score2: int, winner_id: bigint>>"
PLAYER_TEXTS = ("sho", " TOR ", "Shogon", "fybri", "zz")


def _matches(spark: SparkSession, data_dir: str, extra=(), discipline_id: int = 1) -> DataFrame:
    """Latest delivery of each match of the discipline, with a parsed start;
    only the listed document fields are read."""
    columns = ["slug", "status", "tier_rank", "start_date", "discipline_id", *extra]
    docs = latest_delivery(table(spark, data_dir, "match_feed"), columns)
    return docs.where(F.col("discipline_id") == discipline_id).withColumn("start", parse_start(F.col("start_date")))


def matches_by_status(spark: SparkSession, data_dir: str, statuses=("current", "finished"), limit: int = 100) -> DataFrame:
    """Per status, the first matches by tier, then newest start."""
    m = _matches(spark, data_dir).where(F.col("status").isin(*statuses))
    order = [F.col("tier_rank").asc_nulls_last(), F.col("start").desc_nulls_last(), F.col("id").asc()]
    return ops.top_k(m, ["status"], order, limit).select("status", "pos", "id", "slug", "tier_rank", "start")


def matches_on_day(spark: SparkSession, data_dir: str, day: str = "2026-06-15", limit: int = 100) -> DataFrame:
    """Upcoming matches starting strictly inside a day (00:00 to 23:59)."""
    d = dt.date.fromisoformat(day)
    lo = as_of_literal(dt.datetime.combine(d, dt.time(0, 0)))
    hi = as_of_literal(dt.datetime.combine(d, dt.time(23, 59)))
    m = _matches(spark, data_dir).where((F.col("status") == "upcoming") & (F.col("start") > lo) & (F.col("start") < hi))
    order = [F.col("tier_rank").asc_nulls_last(), F.col("start").desc_nulls_last(), F.col("id").asc()]
    return ops.top_k(m, [], order, limit).select("pos", "id", "slug", "tier_rank", "start")


def _team_rows(m: DataFrame) -> DataFrame:
    return ops.entity_sides(m, [F.col("team1")["id"], F.col("team2")["id"]], "team_id")


def team_match_history(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 180, limit: int = 50
) -> DataFrame:
    """Per team, the newest finished matches started strictly inside the
    ``days`` before ``as_of``."""
    now = as_of_literal(as_of)
    m = _matches(spark, data_dir, ["team1", "team2"]).where(
        (F.col("status") == "finished")
        & (F.col("start") > now - F.make_interval(days=F.lit(days)))
        & (F.col("start") < now)
    )
    rows = _team_rows(m)
    order = [F.col("start").desc(), F.col("id").desc()]
    return ops.top_k(rows, ["team_id"], order, limit).select(
        "team_id", "pos", F.col("id").alias("match_id"), "start"
    )


def team_upcoming_matches(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Per team, upcoming or current matches, latest start first."""
    m = _matches(spark, data_dir, ["team1", "team2"]).where(F.col("status").isin("upcoming", "current"))
    rows = _team_rows(m)
    order = [F.col("start").desc_nulls_last(), F.col("id").desc()]
    return ops.top_k(rows, ["team_id"], order, limit).select(
        "team_id", "pos", F.col("id").alias("match_id"), "status", "start"
    )


def player_matches(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Per player, the newest matches listing them, in four statuses."""
    m = _matches(spark, data_dir, ["player_ids"]).where(F.col("status").isin("upcoming", "current", "finished", "defwin"))
    rows = m.withColumn("player_id", F.explode(F.array_distinct(F.filter("player_ids", lambda x: x.isNotNull()))))
    order = [F.col("start").desc_nulls_last(), F.col("id").desc()]
    return ops.top_k(rows, ["player_id"], order, limit).select(
        "player_id", "pos", F.col("id").alias("match_id"), "start"
    )


def lookup_with_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked team found by slug, with its current roster."""
    slugs = table(spark, data_dir, "rankings").select("slug").distinct()
    teams = table(spark, data_dir, "teams")
    roster = (
        table(spark, data_dir, "players")
        .where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.sort_array(F.collect_list("id")).alias("players"))
    )
    found = teams.join(bounded_broadcast(slugs), "slug", "left_semi")
    out = found.join(roster, found["id"] == roster["team_id"], "left")
    return out.select(
        "slug",
        "id",
        "name",
        "rank",
        F.coalesce(F.col("players"), F.array().cast("array<bigint>")).alias("players"),
    )


def search_entities(spark: SparkSession, data_dir: str, texts=TEAM_TEXTS, limit: int = 4, discipline_id: int = 1) -> DataFrame:
    """First four teams of the discipline per search text: exact, prefix, then substring matches."""
    teams = table(spark, data_dir, "teams").where(F.col("discipline_id") == discipline_id)
    return ops.search_names(teams, texts, limit).withColumnRenamed("id", "team_id")


def search_players(spark: SparkSession, data_dir: str, texts=PLAYER_TEXTS, limit: int = 4, discipline_id: int = 1) -> DataFrame:
    """First four players of the discipline per search text: exact, prefix, then substring matches."""
    players = table(spark, data_dir, "players").where(F.col("discipline_id") == discipline_id)
    return ops.search_names(players, texts, limit, ["slug"]).withColumnRenamed("id", "player_id")


def players_by_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player that has a slug, found by it, with the current team; free agents have none."""
    players = table(spark, data_dir, "players").where(F.col("slug").isNotNull()).select("slug", "id", "name", "team_id")
    teams = table(spark, data_dir, "teams").select(F.col("id").alias("team_id"), F.col("name").alias("team"), F.col("rank").alias("team_rank"))
    return players.join(teams, "team_id", "left").select("slug", "id", "name", "team_id", "team", "team_rank")


def matches_by_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match that has a slug, found by it, with its teams, players and played maps."""
    matches = _matches(spark, data_dir, ["team1", "team2", "player_ids", "games"]).where(F.col("slug").isNotNull())
    return matches.select(
        "slug", "id", "status", "start", F.col("team1.id").alias("team1_id"), F.col("team2.id").alias("team2_id"),
        F.coalesce(F.sort_array(F.array_distinct("player_ids")), F.array().cast("array<bigint>")).alias("players"),
        F.coalesce(F.col("games.map_name"), F.array().cast("array<string>")).alias("maps"),
    )


def _team_columns(teams: DataFrame, prefix: str, key: str) -> DataFrame:
    return teams.select(F.col("id").alias(key), *(F.col(c).alias(f"{prefix}_{c}") for c in ("name", "slug", "rank")))


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match that has a slug, in full: both teams, the state of its series and tournament, and its games."""
    columns = ["slug", "status", "start_date", "series", "tournament", "team1", "team2", "games"]
    docs = latest_delivery(table(spark, data_dir, "match_feed"), columns).where("slug IS NOT NULL")
    teams = bounded_broadcast(table(spark, data_dir, "teams"))
    for side in ("team1", "team2"):
        docs = docs.withColumn(f"{side}_id", F.col(side)["id"]).join(_team_columns(teams, side, f"{side}_id"), f"{side}_id", "left")
    games = F.transform(
        F.filter("games", lambda g: g.isNotNull()),
        lambda g: F.struct(
            g["map_name"].alias("map"), g["team1_score"].alias("score1"), g["team2_score"].alias("score2"),
            g["winner_team_clan"]["team"]["id"].alias("winner_id"),
        ),
    )
    return docs.withColumn("games", F.coalesce(games, F.array().cast(GAMES))).select(
        "slug", F.col("id").alias("match_id"), "status", parse_start(F.col("start_date")).alias("start"),
        F.col("series.status").alias("series_status"), F.col("tournament.status").alias("tournament_status"),
        *(f"{side}_{c}" for side in ("team1", "team2") for c in ("name", "slug", "rank")), "games",
    )


def player_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player with the current team; free agents have none."""
    teams = _team_columns(table(spark, data_dir, "teams"), "team", "team_id")
    players = table(spark, data_dir, "players").select("slug", F.col("id").alias("player_id"), "name", "team_id")
    return players.join(teams, "team_id", "left").select("slug", "player_id", "name", "team_id", "team_name", "team_slug", "team_rank")


def top_ranked_entities(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Tracked-list names resolved to teams by search; the best 50 by world rank."""
    names = bounded_broadcast(
        table(spark, data_dir, "rankings").select(F.lower(strip_ws(F.col("name"))).alias("q")).distinct()
    )
    teams = table(spark, data_dir, "teams").select("id", "name", "rank")
    hits = ops.first_hit_per_name(names, teams).select("hit.*").where(F.col("rank") > 0).distinct()
    order = [F.col("rank").asc(), F.col("id").asc()]
    return ops.top_k(hits, [], order, limit).select("pos", F.col("id").alias("team_id"), "name", "rank")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last poll of each live match (greatest time, then greatest id)."""
    snaps = table(spark, data_dir, "snapshots")
    return ops.latest_per_key(snaps, "match_id", ["ts", "id"]).select("match_id", "id", "ts", "payload")


def tagged_news(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Per tracked team slug, the newest English section-1 news tagged with it."""
    slugs = bounded_broadcast(table(spark, data_dir, "rankings").select(F.col("slug").alias("tag")).distinct())
    news = table(spark, data_dir, "news").where(
        F.col("rank").between(0, 2)
        & (F.col("locale") == "en")
        & (F.col("section") == 1)
        & (F.col("discipline_id") == 1)
    )
    tagged = news.select("id", "published_at", F.explode(F.array_distinct("tags")).alias("tag"))
    tagged = tagged.join(slugs, "tag", "left_semi")
    order = [F.col("published_at").desc(), F.col("id").desc()]
    return ops.top_k(tagged, ["tag"], order, limit).select(
        F.col("tag").alias("slug"), "pos", F.col("id").alias("news_id"), "published_at"
    )


def team_transfers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Per team, the newest transfers in or out."""
    t = table(spark, data_dir, "transfers")
    rows = ops.entity_sides(t, [F.col("team_from_id"), F.col("team_to_id")], "team_id")
    order = [F.col("action_date").desc(), F.col("id").desc()]
    return ops.top_k(rows, ["team_id"], order, limit).select(
        "team_id",
        "pos",
        F.col("id").alias("transfer_id"),
        "action_date",
        F.when(F.col("team_id") == F.col("team_to_id"), F.lit("in")).otherwise(F.lit("out")).alias("direction"),
    )


def player_transfers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Per player, the newest transfers as a player (not as a coach)."""
    t = table(spark, data_dir, "transfers").where(F.col("is_coach") == F.lit(False))
    order = [F.col("action_date").desc(), F.col("id").desc()]
    return ops.top_k(t, ["player_id"], order, limit).select(
        "player_id", "pos", F.col("id").alias("transfer_id"), "action_date", "team_from_id", "team_to_id"
    )


def parse_snapshot_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed state of every poll whose payload parses."""
    valid, _ = parse_payloads(table(spark, data_dir, "snapshots"))
    return valid
