"""Live match state polls: parse JSON payloads into typed columns.

A payload is kept when it is a JSON object with a text ``map``, an integer
``round`` and a two-integer ``score`` array.  Everything else goes to a
quarantine table with a reason, so bad polls are counted, not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "map string, round int, score array<int>, side string, events array<string>"

STATE_COLUMNS = ("id", "match_id", "ts", "map", "round", "score_a", "score_b", "side", "n_events")

# The map value must be a JSON string, not a number that the parser would
# turn into text.
_MAP_IS_TEXT = r'"map"\s*:\s*"'


def _parsed(snapshots: DataFrame) -> DataFrame:
    j = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    return snapshots.withColumn("__j", j)


def _reason():
    j = F.col("__j")
    score = j["score"]
    return (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(
            j.isNull() | (j["map"].isNull() & j["round"].isNull() & score.isNull()),
            F.lit("unparseable"),
        )
        .when(j["map"].isNull() | ~F.col("payload").rlike(_MAP_IS_TEXT), F.lit("bad_map"))
        .when(j["round"].isNull(), F.lit("bad_round"))
        .when(
            score.isNull() | (F.size(score) != 2) | score[0].isNull() | score[1].isNull(),
            F.lit("bad_score"),
        )
    )


def parse_payloads(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split polls into ``(valid, rejected)``.

    ``valid`` has ``STATE_COLUMNS``: map with every ``de_`` removed, round,
    both scores, side and the number of events (0 if absent).  ``rejected``
    keeps the poll's id, match, time and payload with a ``reason``.
    """
    df = _parsed(snapshots).withColumn("__reason", _reason())
    j = F.col("__j")
    valid = df.where(F.col("__reason").isNull()).select(
        "id",
        "match_id",
        "ts",
        F.replace(j["map"], F.lit("de_"), F.lit("")).alias("map"),
        j["round"].alias("round"),
        j["score"][0].alias("score_a"),
        j["score"][1].alias("score_b"),
        j["side"].alias("side"),
        F.coalesce(F.size(j["events"]), F.lit(0)).cast("int").alias("n_events"),
    )
    valid = valid.withColumn("n_events", F.greatest(F.col("n_events"), F.lit(0)))
    rejected = df.where(F.col("__reason").isNotNull()).select(
        "id", "match_id", "ts", "payload", F.col("__reason").alias("reason")
    )
    return valid, rejected


def latest_states(valid: DataFrame) -> DataFrame:
    """Per match: the poll with the greatest ``ts`` (ties by greatest id) and
    the number of valid polls.  A partial aggregate, so matches with many
    polls are reduced map-side."""
    best = F.max_by(
        F.struct("id", "ts", "map", "round", "score_a", "score_b"),
        F.struct("ts", "id"),
    )
    return valid.groupBy("match_id").agg(best.alias("__s"), F.count(F.lit(1)).alias("n_polls")).select(
        "match_id",
        "__s.id",
        "__s.ts",
        "__s.map",
        "__s.round",
        "__s.score_a",
        "__s.score_b",
        "n_polls",
    )
