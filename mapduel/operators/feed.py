"""Match documents: deduplication, admission rules and flattening.

A match document carries two teams, series and tournament status, the veto
(``match_maps``: picks, bans, decider) and the played games.  Flattening
turns one document into one row per played pick or decider.  All of it is
per-document work with higher-order array functions, so the only shuffle is
the deduplication by match id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapduel.functions.dates import as_of_literal, midnight, parse_day
from mapduel.operators.names import normalize_names
from mapduel.session import materialize
from mapduel.sources.tables import bounded_broadcast

FINISHED_STATUSES = ("finished", "completed", "ended")

# Document fields in the order that tells tied deliveries apart.
DOCUMENT_COLUMNS = (
    "match_maps", "games", "slug", "status", "tier_rank", "start_date", "discipline_id", "team1", "team2", "series", "tournament", "player_ids",
)

# Document fields that flattening reads, and those the admission rules add.
FLATTEN_COLUMNS = ("start_date", "team1", "team2", "match_maps", "games")
INGEST_COLUMNS = FLATTEN_COLUMNS + ("discipline_id", "series", "tournament")

CONTEST_COLUMNS = (
    "match_id",
    "veto_order",
    "date",
    "map",
    "map_number",
    "team_A",
    "team_B",
    "team_A_id",
    "team_B_id",
    "winner",
    "winner_is_A",
    "winner_binary",
    "score_A",
    "score_B",
    "team_A_rank",
    "team_B_rank",
    "rank_diff",
    "abs_rank_diff",
    "picked_by",
    "picked_by_is_A",
    "is_decider",
)

CONTEST_SCHEMA = (
    "match_id BIGINT, veto_order INT, date DATE, map STRING, map_number INT, team_A STRING, team_B STRING, "
    "team_A_id BIGINT, team_B_id BIGINT, winner STRING, winner_is_A INT, winner_binary STRING, score_A INT, "
    "score_B INT, team_A_rank INT, team_B_rank INT, rank_diff INT, abs_rank_diff INT, picked_by STRING, "
    "picked_by_is_A INT, is_decider INT"
)


def _fullest(feed: DataFrame) -> tuple[list[Column], list[Column]]:
    """What decides between deliveries of a match with equal fetch keys.

    More veto entries, then more games, then the greater content, column by
    column.  All columns are compared, whichever a job needs, so every job keeps
    the same delivery.
    """
    sizes = [F.coalesce(F.greatest(F.size(c), F.lit(0)), F.lit(0)).alias(f"n_{c}") for c in ("match_maps", "games") if c in feed.columns]
    return sizes, [F.col(c) for c in DOCUMENT_COLUMNS if c in feed.columns]


def _one_per_match(feed: DataFrame, columns, order: list[Column]) -> DataFrame:
    """The delivery of each match that comes last by ``order``, then by :func:`_fullest`.

    Few matches have deliveries that only their content tells apart.  So the rows
    that are sorted and shuffled hold the wanted columns and a hash of the content,
    and whole documents are compared only for matches where that hash differs
    between the best deliveries.
    """
    wanted = list(dict.fromkeys(feed.columns if columns is None else ["id", "fetched_at", "fetched_for", *columns]))
    sizes, content = _fullest(feed)
    # JSON with its nulls, because a hash of the columns themselves passes over nulls
    digest = F.xxhash64(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}))
    rows = feed.select(F.struct(*wanted).alias("__doc"), F.struct(*order, *sizes).alias("__order"), digest.alias("__hash"))
    best = rows.groupBy(F.col("__doc.id").alias("__id")).agg(
        F.max_by("__doc", F.struct("__order", "__hash")).alias("__doc"),
        F.max(F.struct("__order", "__hash"))["__hash"].alias("__greatest"),
        F.max(F.struct("__order", F.bitwise_not("__hash").alias("h")))["h"].alias("__least"),
    )
    tied = F.col("__greatest") != F.bitwise_not("__least")
    best = materialize(best.select("__doc.*", tied.alias("__tied")), "deliveries")
    ids = best.where("__tied").select(F.col("id").alias("__id"))
    if ids.isEmpty():
        return best.drop("__tied")
    ids = bounded_broadcast(ids)
    again = feed.join(ids, feed["id"].eqNullSafe(ids["__id"]), "left_semi")
    compared = again.groupBy("id").agg(F.max_by(F.struct(*wanted), F.struct(*order, *sizes, *content)).alias("__doc"))
    return best.where("NOT __tied").drop("__tied").unionByName(compared.select("__doc.*"))


def first_delivery(feed: DataFrame, columns=None) -> DataFrame:
    """One document per id: the earliest ``fetched_at``, ties by the smallest
    ``fetched_for``, then the fullest.  ``columns`` limits the document to what
    the caller needs.  An aggregate with partial aggregation: repeated
    deliveries are reduced before the shuffle.  The result is stored."""
    return _one_per_match(feed, columns, [F.expr("timestamp_ntz'2000-01-01' - fetched_at").alias("at"), (-F.col("fetched_for")).alias("by")])


def latest_delivery(feed: DataFrame, columns=None) -> DataFrame:
    """One document per id: the latest ``fetched_at``, ties by the largest
    ``fetched_for``, then the fullest."""
    return _one_per_match(feed, columns, [F.col("fetched_at"), F.col("fetched_for")])


def recent_predicate(as_of: dt.datetime | str | None = None, days: int = 180, start_col: str = "start_date") -> Column:
    """Start day (text before ``T``, read strictly as ``yyyy-MM-dd``) at
    midnight is no earlier than ``as_of - days``; undated rows fail."""
    day = parse_day(F.col(start_col))
    cutoff = as_of_literal(as_of) - F.make_interval(days=F.lit(days))
    return F.coalesce(midnight(day) >= cutoff, F.lit(False))


def finished_predicate(as_of: dt.datetime | str | None = None, min_age_days: int = 7) -> Column:
    """Whether a document's series or tournament is finished at ``as_of``.

    The first rule that applies decides: a finished status of the series; a
    readable series end date (``end < as_of``, final even when false); the
    same two for the tournament; a readable start date more than
    ``min_age_days`` whole days old; else false.
    """
    now = as_of_literal(as_of)

    def rules(part: Column):
        status_done = part.isNotNull() & F.lower(F.coalesce(part["status"], F.lit(""))).isin(*FINISHED_STATUSES)
        end = parse_day(part["end_date"])
        has_end = part.isNotNull() & end.isNotNull()
        return status_done, has_end, midnight(end) < now

    s_done, s_has_end, s_ended = rules(F.col("series"))
    t_done, t_has_end, t_ended = rules(F.col("tournament"))
    start = parse_day(F.col("start_date"))
    return (
        F.when(s_done, F.lit(True))
        .when(s_has_end, s_ended)
        .when(t_done, F.lit(True))
        .when(t_has_end, t_ended)
        .when(start.isNotNull(), F.datediff(F.to_date(now), start) > min_age_days)
        .otherwise(F.lit(False))
    )


def picks_and_deciders(veto: Column) -> Column:
    """Veto entries that are picks (1) or the decider (3)."""
    return F.filter(veto, lambda x: x["choice_type"].isin(1, 3))


def _norm_de(c: Column) -> Column:
    return F.replace(c, F.lit("de_"), F.lit(""))


def first_game_for(games: Column, map_name: Column, map_slug: Column) -> Column:
    """The first game (in array order) played on a pick's map, as
    ``struct(pos, game)``; null when none matches.

    A game matches when its map name with every ``de_`` removed equals the
    pick's slug with every ``de_`` removed (case counts), or when its
    lower-cased name contains the pick's lower-cased display name.  An
    empty or null pick name matches nothing.
    """
    indexed = F.transform(games, lambda g, i: F.struct((i + 1).alias("pos"), g.alias("game")))

    def matches(x: Column) -> Column:
        g = x["game"]["map_name"]
        same_slug = _norm_de(g) == _norm_de(map_slug)
        contains = F.lower(g).contains(F.lower(map_name))
        return map_name.isNotNull() & (map_name != "") & F.coalesce(same_slug | contains, F.lit(False))

    return F.try_element_at(F.filter(indexed, matches), F.lit(1))


def exploded_picks(docs: DataFrame) -> DataFrame:
    """One row per pick or decider: ``match_id, veto_order, choice_type,
    team_id, map_name, map_slug``, plus the document columns it needs."""
    rows = docs.select(
        F.col("id").alias("match_id"),
        "team1",
        "team2",
        "games",
        F.inline(picks_and_deciders(F.col("match_maps"))),
    )
    return rows.select(
        "match_id",
        "team1",
        "team2",
        "games",
        F.col("order").alias("veto_order"),
        "choice_type",
        "team_id",
        F.col("maps")["name"].alias("map_name"),
        F.col("maps")["map_name"].alias("map_slug"),
    )


def picks_with_games(picks: DataFrame) -> DataFrame:
    """Attach ``game_pos, winner_id, team1_score, team2_score`` of each
    pick's first matching game."""
    hit = first_game_for(F.col("games"), F.col("map_name"), F.col("map_slug"))
    return picks.withColumn("__hit", hit).select(
        *[c for c in picks.columns],
        F.col("__hit")["pos"].cast("int").alias("game_pos"),
        F.col("__hit")["game"]["winner_team_clan"]["team"]["id"].alias("winner_id"),
        F.col("__hit")["game"]["team1_score"].alias("team1_score"),
        F.col("__hit")["game"]["team2_score"].alias("team2_score"),
    )


def pick_context(picks: DataFrame, name_a: str = "team_A", name_b: str = "team_B") -> DataFrame:
    """``picked_by`` (team name, ``decider`` or ``unknown``),
    ``picked_by_is_A`` and ``is_decider`` from the pick's team id."""
    ct = F.col("choice_type")
    tid = F.col("team_id")
    return picks.withColumns(
        {
            "picked_by": F.when(ct == 3, F.lit("decider"))
            .when(tid == F.col("team1")["id"], F.col(name_a))
            .when(tid == F.col("team2")["id"], F.col(name_b))
            .otherwise(F.lit("unknown")),
            "picked_by_is_A": ((ct == 1) & F.coalesce(tid == F.col("team1")["id"], F.lit(False))).cast("int"),
            "is_decider": (ct == 3).cast("int"),
        }
    )


def attach_ranks(docs: DataFrame, rankings: DataFrame, default_rank: int = 51, a_id: str = "team_A_id", b_id: str = "team_B_id") -> DataFrame:
    """Tracked-list rank of both teams by id (``default_rank`` if unlisted),
    ``rank_diff`` and ``abs_rank_diff``.  ``rankings`` may hold copies of a
    row; one rank per id is kept."""
    ranks = rankings.groupBy(F.col("id").alias("__rid")).agg(F.min("rank").alias("__rank"))
    for side, key in (("A", a_id), ("B", b_id)):
        docs = (
            docs.join(ranks, docs[key] == ranks["__rid"], "left")
            .withColumn(f"team_{side}_rank", F.coalesce(F.col("__rank"), F.lit(default_rank)).cast("int"))
            .drop("__rid", "__rank")
        )
    return docs.withColumn("rank_diff", (F.col("team_A_rank") - F.col("team_B_rank")).cast("int")).withColumn(
        "abs_rank_diff", F.abs(F.col("rank_diff")).cast("int")
    )


def played_picks() -> Column:
    """A document's picks and deciders with the game played on each; those
    with an empty name, without a game or without a winner are left out."""
    t1 = F.col("team1")["id"]
    t2 = F.col("team2")["id"]
    entries = F.filter(
        picks_and_deciders(F.col("match_maps")),
        lambda x: x["maps"]["name"].isNotNull() & (x["maps"]["name"] != ""),
    )
    with_game = F.transform(
        entries,
        lambda x: F.struct(
            x["order"].alias("veto_order"),
            x["choice_type"].alias("choice_type"),
            x["team_id"].alias("team_id"),
            x["maps"]["name"].alias("map"),
            first_game_for(F.col("games"), x["maps"]["name"], x["maps"]["map_name"])["game"].alias("game"),
        ),
    )
    return F.filter(
        with_game,
        lambda r: r["game"].isNotNull()
        & F.coalesce(r["game"]["winner_team_clan"]["team"]["id"].isin(t1, t2), F.lit(False)),
    )


def flatten_documents(docs: DataFrame, rankings: DataFrame, aliases: DataFrame, default_rank: int = 51) -> DataFrame:
    """One row per played pick or decider of each document (``CONTEST_COLUMNS``).

    Picks with an empty name, without a matching game, or whose game winner
    is neither team yield no row.  ``map_number`` is the 1-based position of
    the pick among the document's remaining rows in veto order; it is
    computed inside the document, without a shuffle.
    """
    rows = docs.select(
        F.col("id").cast("bigint").alias("match_id"),
        parse_day(F.col("start_date")).alias("date"),
        "team1",
        "team2",
        F.posexplode(F.sort_array(played_picks())).alias("__pos", "__r"),
    )
    rows = rows.select(
        "match_id",
        "date",
        "team1",
        "team2",
        F.col("team1")["name"].alias("__name1"),
        F.col("team2")["name"].alias("__name2"),
        F.col("team1")["id"].cast("bigint").alias("team_A_id"),
        F.col("team2")["id"].cast("bigint").alias("team_B_id"),
        F.col("__r")["veto_order"].cast("int").alias("veto_order"),
        (F.col("__pos") + 1).cast("int").alias("map_number"),
        F.col("__r")["choice_type"].alias("choice_type"),
        F.col("__r")["team_id"].alias("team_id"),
        F.col("__r")["map"].alias("map"),
        F.col("__r")["game"]["winner_team_clan"]["team"]["id"].alias("__winner_id"),
        F.coalesce(F.col("__r")["game"]["team1_score"], F.lit(0)).cast("int").alias("score_A"),
        F.coalesce(F.col("__r")["game"]["team2_score"], F.lit(0)).cast("int").alias("score_B"),
    )
    rows = normalize_names(rows, aliases, {"team_A": "__name1", "team_B": "__name2"})
    a_won = F.col("__winner_id") == F.col("team_A_id")
    rows = rows.withColumns(
        {
            "winner": F.when(a_won, F.col("team_A")).otherwise(F.col("team_B")),
            "winner_is_A": a_won.cast("int"),
            "winner_binary": F.when(a_won, F.lit("team_A")).otherwise(F.lit("team_B")),
        }
    )
    rows = pick_context(rows)
    rows = attach_ranks(rows, rankings, default_rank)
    return rows.select(*CONTEST_COLUMNS)


def admitted_documents(feed: DataFrame, as_of: dt.datetime | str | None = None, discipline_id: int = 1, extra=()) -> DataFrame:
    """First delivery of each match, kept when it belongs to the discipline,
    started within the last 180 days and is finished at ``as_of``.  ``extra``
    names document fields to keep beside those that flattening reads."""
    docs = first_delivery(feed, [*INGEST_COLUMNS, *extra])
    return docs.where(admitted(as_of, discipline_id))


def admitted(as_of: dt.datetime | str | None = None, discipline_id: int = 1) -> Column:
    """Whether a delivery belongs to the discipline, is recent and is finished."""
    return (F.col("discipline_id") == discipline_id) & recent_predicate(as_of) & finished_predicate(as_of)


def complete_deliveries(feed: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Deliveries that are admitted and yield at least one played map."""
    return feed.where(admitted(as_of) & (F.size(played_picks()) > 0))


def ingest_documents(
    feed: DataFrame,
    rankings: DataFrame,
    aliases: DataFrame,
    as_of: dt.datetime | str | None = None,
    discipline_id: int = 1,
    default_rank: int = 51,
) -> DataFrame:
    """Contest rows of admitted documents: a match delivered several times
    gives its rows once, whatever the file order."""
    return flatten_documents(admitted_documents(feed, as_of, discipline_id), rankings, aliases, default_rank)
