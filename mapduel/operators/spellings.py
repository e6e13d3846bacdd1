"""Team spellings that the alias dictionary misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.functions.text import strip_ws


def missing_aliases(sides: DataFrame, teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """``spelling, canonical, n_matches, n_teams``: alias rows that would join split histories.

    ``sides`` name ``match_id, team_id, name``.  A spelling is a stripped name in
    lower case.  It is missing if it differs from the name of the team with that
    id, no alias covers it and it is no other team's name.  It goes to the team
    found with it in most matches, ties to the smallest id.  ``teams`` and
    ``aliases`` are dimension tables; the caller may mark them for broadcast.
    """
    stripped = strip_ws(F.col("name"))
    seen = sides.select("match_id", "team_id", stripped.alias("given"), F.lower(stripped).alias("spelling")).where("spelling <> ''")
    known = aliases.select(F.lower("alias").alias("spelling"))
    named = teams.select(F.col("id").alias("team_id"), F.col("name").alias("own"))
    taken = teams.select(F.lower("name").alias("taken"), F.col("id").alias("holder"))
    found = seen.join(named, "team_id").where(F.col("given") != F.col("own")).join(known, "spelling", "left_anti")
    found = found.join(taken, (F.col("spelling") == F.col("taken")) & (F.col("team_id") != F.col("holder")), "left_anti")
    matches = found.groupBy("spelling", "team_id", "own").agg(F.count_distinct("match_id").alias("n_matches"))
    best = F.max_by(F.struct("own", "n_matches"), F.struct("n_matches", -F.col("team_id"))).alias("best")
    return matches.groupBy("spelling").agg(best, F.count("*").alias("n_teams")).select(
        "spelling", F.col("best.own").alias("canonical"), "best.n_matches", "n_teams"
    )
