"""Features of contests that have not happened: every team's state after all history.

The feature table reads each contest's past row by row.  For contests to come the
past is the whole history, so one pass of aggregates per kind of state is enough:
by team, by team and map, by pair of teams, and by map.  A forecast looks its
states up; it is never history for another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapduel.operators.features import KEY, difference_features, with_maturity
from mapduel.operators.history import ORDER, appearances
from mapduel.operators.metrics import attach_scalar
from mapduel.operators.ratings import BASE, K_FACTOR, SCALE, elo_ratings
from mapduel.session import materialize

def latest_ratings(history: DataFrame, keys: list[str], out: str, label: str = "winner_is_A") -> DataFrame:
    """Elo after each team's last contest, in pools by all ``keys`` but ``team``."""
    rated = elo_ratings(history, pool=[k for k in keys if k != "team"], label=label).join(history.select(*ORDER, "map", "team_A", "team_B", label), KEY)
    gain = F.coalesce(K_FACTOR * (F.col(label) - 1 / (1 + F.pow(F.lit(10.0), (F.col("elo_B") - F.col("elo_A")) / SCALE))), F.lit(0.0))
    sides = F.array(
        F.struct(F.col("team_A").alias("team"), (F.col("elo_A") + gain).alias("rating"), F.lit(0).alias("side")),
        F.struct(F.col("team_B").alias("team"), (F.col("elo_B") - gain).alias("rating"), F.lit(1).alias("side")),
    )
    return rated.select("map", *ORDER, F.inline(sides)).groupBy(*keys).agg(F.max_by("rating", F.struct(*ORDER, "side")).alias(out))


def latest_rate(decided: DataFrame, keys: list[str], last: int, out: str) -> DataFrame:
    """Win rate over the ``last`` decided contests of each key; each task keeps no more of them before the shuffle."""
    newest = Window.partitionBy(*keys).orderBy(*(F.desc(c) for c in (*ORDER, "side")))
    recent = decided.withColumn("__back", F.row_number().over(newest)).where(F.col("__back") <= last)
    return recent.groupBy(*keys).agg(F.avg("won").alias(out))


def forecast_features(contests: DataFrame, history: DataFrame, smoothing: float = 5.0, label: str = "winner_is_A") -> DataFrame:
    """``contests`` with the features of the feature table, as if each were the first after all ``history``.

    ``contests`` name ``date, map, team_A, team_B``.  History rows count as
    training rows.  Teams, maps and pairs without history get the feature
    table's defaults.
    """
    decided = appearances(history, label, extra=("date", "map")).where("won IS NOT NULL")
    teams = latest_ratings(history, ["team"], "elo", label)
    totals = decided.groupBy("team").agg(F.count("*").alias("n"), F.sum("won").alias("wins"))
    for state in (latest_rate(decided, ["team"], 10, "recent_form"), totals):
        teams = teams.join(state, "team", "left")
    played = latest_ratings(history, ["team", "map"], "map_elo", label)
    for state in (decided.groupBy("team", "map").agg(F.avg("won").alias("map_winrate")), latest_rate(decided, ["team", "map"], 5, "last5_map_rate")):
        played = played.join(state, ["team", "map"], "left")
    # several lookups each: the states are stored once
    teams, played = materialize(teams, "team-states"), materialize(played, "team-map-states")

    out = attach_scalar(contests, history.agg(F.avg(F.col(label).cast("double")).alias("__mean")))
    defaults = {"elo": BASE, "recent_form": 0.5, "map_elo": BASE, "map_winrate": 0.5, "last5_map_rate": 0.5}
    for side in ("A", "B"):
        team = f"team_{side}"
        out = out.join(teams.withColumnRenamed("team", team), team, "left").join(played.withColumnRenamed("team", team), [team, "map"], "left")
        encoding = (F.coalesce("wins", F.lit(0)) + smoothing * F.col("__mean")) / (F.coalesce("n", F.lit(0)) + smoothing)
        found = {f"{name}_{side}": F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        out = out.withColumns(found | {f"{team}_te": encoding}).drop("n", "wins", *defaults)

    # both orders of a pair share one key
    ordered = F.col("team_A") <= F.col("team_B")
    pair = [F.least("team_A", "team_B").alias("__low"), F.greatest("team_A", "team_B").alias("__high")]
    met = history.where(F.col(label).isNotNull()).groupBy(*pair).agg(F.avg(F.when(ordered, F.col(label)).otherwise(1 - F.col(label))).alias("__rate"))
    rate = F.when(ordered, F.col("__rate")).otherwise(1 - F.col("__rate"))
    out = out.select("*", *pair).join(met, ["__low", "__high"], "left").withColumn("h2h_rate_A_vs_B", F.coalesce(rate, F.lit(0.5)))
    return difference_features(with_maturity(out, history)).drop("__low", "__high", "__rate", "__mean")
