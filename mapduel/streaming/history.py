"""History features of stored contests, kept up to date as contests arrive.

A contest that arrives late changes the features of every later contest of
its two teams, and of no other.  So the store keeps, with each side of each
contest, the running totals of the team, of the team on that map and of the
pair of teams.  A refresh takes each touched team's totals up to its earliest
arrival from the store and counts on from there.

The store is a versioned folder (:mod:`mapduel.streaming.store`).  A refresh
commits one version with the sides it counted; the newest version of a side is
valid.  A refresh that fails leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators import history
from mapduel.session import materialize
from mapduel.streaming import store

KEY = ("match_id", "map_number")
SIDE = "match_id BIGINT, map_number INT, side STRING, date DATE, map STRING, team STRING, opponent STRING, won INT"
SIDE_COLUMNS = ("match_id", "map_number", "side", "date", "map", "team", "opponent", "won")
TOTALS = {"team": ("team",), "map": ("team", "map"), "pair": ("team", "opponent")}
RATES = ("map_winrate", "recent_form", "last5_map_rate", "h2h_rate")
SCHEMA = ", ".join([SIDE, *(f"n_{t} BIGINT, w_{t} BIGINT" for t in TOTALS), *(f"{r} DOUBLE" for r in RATES), "load INT"])

FORM_WINDOW, MAP_WINDOW = 10, 5


def counted(total: str):
    """Whether an appearance counts for a total: a team's meeting with itself is one meeting."""
    decided = F.col("won").isNotNull()
    return decided & ((F.col("side") == "A") | (F.col("team") != F.col("opponent"))) if total == "pair" else decided


def count_on(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """``rows`` with running totals and rates, continuing those of ``earlier``.

    ``earlier`` holds all appearances of the same teams before the first of ``rows``.
    """
    for total, keys in TOTALS.items():
        n, w = f"n_{total}", f"w_{total}"
        step = counted(total).cast("long")
        won = F.when(counted(total), F.col("won")).otherwise(0).cast("long")
        # Totals only grow, so the greatest are the latest.
        reached = earlier.groupBy(*keys).agg(F.max(F.col(n) + step).alias("__n"), F.max(F.col(w) + won).alias("__w"))
        rows = history.prior_totals(rows, keys, {"n": step, "w": won}).join(reached, list(keys), "left")
        rows = rows.withColumns({"n_before": F.col("n_before") + F.coalesce("__n", F.lit(0)), "w_before": F.col("w_before") + F.coalesce("__w", F.lit(0))}).drop("__n", "__w")
        window = {"team": FORM_WINDOW, "map": MAP_WINDOW}.get(total)
        if window:
            known = earlier.withColumnsRenamed({n: "n_before", w: "w_before"})
            rows = history.last_k_wins(rows, keys, window, f"last_{total}", known=known)
        rows = rows.withColumnsRenamed({"n_before": n, "w_before": w})

    def rate(wins: str, plays) -> F.Column:
        return F.when(plays > 0, F.col(wins).cast("double") / plays)

    return rows.withColumns({
        "map_winrate": rate("w_map", F.col("n_map")),
        "recent_form": rate("last_team", F.least("n_team", F.lit(FORM_WINDOW))),
        "last5_map_rate": F.coalesce(rate("last_map", F.least("n_map", F.lit(MAP_WINDOW))), F.lit(0.5)),
        "h2h_rate": F.coalesce(rate("w_pair", F.col("n_pair")), F.lit(0.5)),
    }).drop("last_team", "last_map")


class HistoryStore:
    """Contests with their history features, as committed refreshes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def sides(self) -> DataFrame:
        """The valid appearance of each side of each stored contest."""
        rows = store.read_versions(self.spark, self.root, SCHEMA)
        return rows.groupBy(*KEY, "side").agg(F.max_by(F.struct(*rows.columns), "load").alias("__row")).select("__row.*")

    def refresh(self, contests: DataFrame) -> int:
        """Add the contests that the store lacks and count on from each; returns the version.

        ``contests`` needs ``match_id, map_number, date, map, team_A, team_B,
        winner_is_A``, every one dated.  Stored contests stay as they are, and
        repeated rows of a new one count once.
        """
        done = store.versions(self.spark, self.root)
        version = done[-1] + 1 if done else 0
        stored = self.sides()
        new = contests.dropDuplicates(KEY).join(stored.select(*KEY).distinct(), list(KEY), "left_anti")
        arrived = materialize(history.appearances(new).select(*SIDE_COLUMNS), "arrived-sides")
        place = F.struct(*history.ORDER)
        first = arrived.groupBy("team").agg(F.min(place).alias("__first"))
        touched = materialize(stored.join(first, "team").withColumn("__later", place > F.col("__first")), "touched-sides")
        later = touched.where("__later").select(*SIDE_COLUMNS)
        rows = count_on(arrived.unionByName(later), touched.where("not __later"))
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        store.commit(self.spark, rows.withColumn("load", F.lit(version)).select(*names), self.root, version)
        return version

    def read(self, since: int | None = None) -> DataFrame:
        """One row per contest with its features and what became of it after version ``since``.

        ``change`` is ``new``, ``revised`` (a feature differs) or ``kept``.
        Without ``since`` it tells what the last refresh did.
        """
        if since is None:
            since = (store.versions(self.spark, self.root) or [0])[-1] - 1
        rows = store.read_versions(self.spark, self.root, SCHEMA)
        state = F.struct("date", "map", "team", *RATES)
        seen = rows.groupBy(*KEY, "side").agg(
            F.max_by(state, "load").alias("now"), F.max_by(state, F.when(F.col("load") <= since, F.col("load"))).alias("then")
        )
        sides = {s: [F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{c}_{s}") for c in ("now", "then")] for s in "AB"}
        both = seen.groupBy(*KEY).agg(*sides["A"], *sides["B"])

        def features(when: str) -> dict[str, F.Column]:
            a, b = F.col(f"{when}_A"), F.col(f"{when}_B")
            return {
                "map_winrate_A": a["map_winrate"], "map_winrate_B": b["map_winrate"],
                "recent_form_A": a["recent_form"], "recent_form_B": b["recent_form"],
                "h2h_rate_A_vs_B": a["h2h_rate"],
                "last5_map_rate_A": a["last5_map_rate"], "last5_map_rate_B": b["last5_map_rate"],
            }

        now, then = features("now"), features("then")
        same = F.struct(*then.values()).eqNullSafe(F.struct(*now.values()))
        return both.select(
            *KEY, "now_A.date", "now_A.map", F.col("now_A.team").alias("team_A"), F.col("now_B.team").alias("team_B"),
            *(value.alias(name) for name, value in now.items()),
            F.when(F.col("then_A").isNull(), "new").when(same, "kept").otherwise("revised").alias("change"),
        )
