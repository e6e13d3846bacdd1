"""The full feature table: ratings, head-to-head, map rates, maturity and
team encodings on top of the ML-ready contest table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.functions.hashing import seeded_hash
from mapduel.operators import history
from mapduel.operators.contests import CONTEST_COLUMNS, ml_dataset
from mapduel.operators.metrics import attach_scalar
from mapduel.operators.ratings import elo_ratings, segment_elo_ratings
from mapduel.operators.splits import group_folds

KEY = ["match_id", "map_number"]

FEATURE_COLUMNS = CONTEST_COLUMNS + (
    "elo_A",
    "elo_B",
    "map_elo_A",
    "map_elo_B",
    "h2h_rate_A_vs_B",
    "last5_map_rate_A",
    "last5_map_rate_B",
    "elo_diff",
    "map_elo_diff",
    "last5_map_diff",
    "h2h_diff",
    "h2h_raw",
    "map_count_train",
    "map_age_days",
    "new_map_flag",
    "team_A_te",
    "team_B_te",
)


def with_maturity(rows: DataFrame, train: DataFrame, min_count: int = 50, min_age: int = 30, unseen_age: int = 9999) -> DataFrame:
    """``rows`` with the count of ``train`` contests on their map and its age in days at
    their date; a new-map flag when the count is below ``min_count`` or the age below ``min_age``."""
    maps = train.groupBy("map").agg(F.count(F.lit(1)).alias("__cnt"), F.min("date").alias("__first"))
    cnt = F.coalesce(F.col("__cnt"), F.lit(0)).cast("int")
    age = F.coalesce(F.datediff(F.col("date"), F.col("__first")), F.lit(unseen_age)).cast("int")
    return (
        rows.join(maps, "map", "left")
        .withColumns({"map_count_train": cnt, "map_age_days": age, "new_map_flag": ((cnt < min_count) | (age < min_age)).cast("int")})
        .drop("__cnt", "__first")
    )


def segment_maturity(contests: DataFrame, min_count: int = 50, min_age: int = 30, unseen_age: int = 9999) -> DataFrame:
    """Per contest: how established its map is in the training data, as ``with_maturity`` tells."""
    train = contests.where(F.col("split_row") == "train")
    out = with_maturity(contests.select(*KEY, "map", "date"), train, min_count, min_age, unseen_age)
    return out.select(*KEY, "map_count_train", "map_age_days", "new_map_flag")


def target_encoding(contests: DataFrame, smoothing: float = 5.0, label: str = "winner_is_A") -> DataFrame:
    """Smoothed train win rate per team over both sides,
    ``(wins + m g) / (n + m)``; teams without train rows get ``g``."""
    train = contests.where((F.col("split_row") == "train") & F.col(label).isNotNull())
    g = train.agg(F.avg(F.col(label).cast("double")).alias("__g"))
    app = history.appearances(train, label, extra=())
    per_team = app.groupBy("team").agg(F.count(F.lit(1)).alias("__n"), F.sum("won").alias("__w"))
    per_team = attach_scalar(per_team, g).select(
        "team", ((F.col("__w") + smoothing * F.col("__g")) / (F.col("__n") + smoothing)).alias("__te")
    )
    out = attach_scalar(contests.select(*KEY, "team_A", "team_B"), g)
    for side in ("A", "B"):
        te = per_team.withColumnsRenamed({"team": f"team_{side}", "__te": f"__te_{side}"})
        out = out.join(te, f"team_{side}", "left").withColumn(
            f"team_{side}_te", F.coalesce(F.col(f"__te_{side}"), F.col("__g"))
        )
    return out.select(*KEY, "team_A_te", "team_B_te")


def out_of_fold_encoding(contests: DataFrame, folds: int = 3, smoothing: float = 5.0, label: str = "winner_is_A") -> DataFrame:
    """``target_encoding`` for which a train contest never reads its own match.

    Train contests are encoded from the labelled train rows of the other folds,
    all others from all of them.  Each team's totals are summed once; leaving a
    fold out is a subtraction.  Returns ``fold, team_A_te, team_B_te`` by
    contest, with null encodings where there is nothing to read.
    """
    assigned = contests.select(*KEY, "team_A", "team_B", "split_row", label).join(group_folds(contests, folds).select(*KEY, "fold"), KEY, "left")
    sources = assigned.where((F.col("split_row") == "train") & F.col(label).isNotNull())

    def totals(rows: DataFrame, won: str, *keys: str) -> DataFrame:
        """``n, wins`` without each fold, and with all of them as fold -1."""
        per_fold = rows.groupBy(*keys, "fold").agg(F.count("*").alias("n"), F.sum(won).alias("w"))
        every = per_fold.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("w").alias("w"), F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "w")))).alias("own"))
        left_out = F.transform(
            F.sequence(F.lit(-1), F.lit(folds - 1)),
            lambda f: F.struct(
                f.alias("without"),
                (F.col("n") - F.coalesce(F.try_element_at("own", f)["n"], F.lit(0))).alias("n"),
                (F.col("w") - F.coalesce(F.try_element_at("own", f)["w"], F.lit(0))).alias("wins"),
            ),
        )
        return every.select(*keys, F.inline(left_out))

    # one row per fold
    base = F.broadcast(totals(sources, label).select("without", F.when(F.col("n") > 0, F.col("wins") / F.col("n")).alias("g")))
    teams = totals(history.appearances(sources, label, extra=["fold"]), "won", "team")
    out = assigned.withColumn("without", F.coalesce("fold", F.lit(-1))).join(base, "without", "left")
    for side in ("A", "B"):
        own = teams.select("without", F.col("team").alias(f"team_{side}"), "n", "wins")
        rate = (F.coalesce("wins", F.lit(0)) + smoothing * F.col("g")) / (F.coalesce("n", F.lit(0)) + smoothing)
        out = out.join(own, ["without", f"team_{side}"], "left").withColumn(f"team_{side}_te", rate).drop("n", "wins")
    return out.select(*KEY, "fold", "team_A_te", "team_B_te")


def difference_features(df: DataFrame) -> DataFrame:
    """A minus B for Elo, map Elo and last-five map rate; centred and raw
    head-to-head rate."""
    return df.withColumns(
        {
            "elo_diff": F.col("elo_A") - F.col("elo_B"),
            "map_elo_diff": F.col("map_elo_A") - F.col("map_elo_B"),
            "last5_map_diff": F.col("last5_map_rate_A") - F.col("last5_map_rate_B"),
            "h2h_diff": F.col("h2h_rate_A_vs_B") - 0.5,
            "h2h_raw": F.col("h2h_rate_A_vs_B"),
        }
    )


def feature_table(contests: DataFrame, fill: float = 0.5) -> DataFrame:
    """All later pre-map features joined onto the contest table by key; null
    map win rates and form become ``fill``."""
    out = contests
    for part in (
        elo_ratings(contests),
        segment_elo_ratings(contests),
        history.head_to_head(contests),
        history.last5_segment_rate(contests),
        segment_maturity(contests),
        target_encoding(contests),
    ):
        out = out.join(part, KEY, "left")
    out = difference_features(out)
    out = out.fillna(fill, subset=["map_winrate_A", "map_winrate_B", "recent_form_A", "recent_form_B"])
    return out.select(*FEATURE_COLUMNS)


def hash_split(match_id: str = "match_id", seed: int = 42, train: float = 0.70, val_end: float = 0.85) -> F.Column:
    """Split label of a new match from a seeded hash of its id: the last
    15% of the hash range is test, the 15% before it val, the rest train."""
    u = seeded_hash(seed, match_id).cast("double") / float(1 << 32)
    return F.when(u >= val_end, F.lit("test")).when(u >= train, F.lit("val")).otherwise(F.lit("train"))


def extend_contests(old: DataFrame, picks: DataFrame, aliases: DataFrame, rankings: DataFrame, seed: int = 42) -> DataFrame:
    """Recompute the contest table over the whole veto log; rows already in
    ``old`` keep their split labels, new rows are labelled by match hash."""
    fresh = ml_dataset(picks, aliases, rankings)
    kept = old.select(*KEY, F.col("split_row").alias("__old_row"), F.col("split_match").alias("__old_match"))
    out = fresh.join(kept, KEY, "left")
    new_label = hash_split(seed=seed)
    return out.withColumns(
        {
            "split_row": F.coalesce(F.col("__old_row"), new_label),
            "split_match": F.coalesce(F.col("__old_match"), new_label),
        }
    ).select(*CONTEST_COLUMNS)


def eligible_segments(contests: DataFrame) -> DataFrame:
    """Per map: support counts and whether it may get a specialist
    (>= 50 rows, >= 30 train, >= 1 test) and a bootstrap (>= 20 test, >= 10 train)."""
    s = F.col("split_row")
    agg = contests.groupBy("map").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(s == "train").alias("n_train"),
        F.count_if(s == "val").alias("n_val"),
        F.count_if(s == "test").alias("n_test"),
    )
    return agg.withColumns(
        {
            "specialist": (F.col("n") >= 50) & (F.col("n_train") >= 30) & (F.col("n_test") >= 1),
            "bootstrap": (F.col("n_test") >= 20) & (F.col("n_train") >= 10),
        }
    )
