"""Forecasts: the state after all history equals the feature table's view of one more contest."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mapduel.operators import features
from mapduel.operators.forecast import forecast_features
from mapduel.operators.history import pre_match_rates
from mapduel.plans import scoring
from mapduel.sources.tables import table

COMPARED = [
    "elo_A", "elo_B", "map_elo_A", "map_elo_B", "map_winrate_A", "map_winrate_B", "recent_form_A", "recent_form_B", "last5_map_rate_A", "last5_map_rate_B",
    "h2h_rate_A_vs_B", "elo_diff", "map_elo_diff", "last5_map_diff", "h2h_diff", "h2h_raw", "team_A_te", "team_B_te", "map_count_train", "map_age_days", "new_map_flag",
]


def test_equals_the_feature_table_with_one_more_contest(spark):
    rng, day = random.Random(6), dt.date(2026, 3, 1)
    rows = []
    for m in range(220):
        a, b = rng.sample(["a", "b", "c", "d", "hot", "hot2"], 2)
        rows += [(m, day + dt.timedelta(m // 3), rng.choice(["Harbor", "Quarry", "Marsh"]), k, a, b, rng.choice([0, 1, 1, None]), "train") for k in (1, 2)]
    later = [("Harbor", "a", "hot"), ("Marsh", "hot", "a"), ("New", "b", "c"), ("Quarry", "stranger", "d")]
    coming = [(1000 + i, dt.date(2027, 1, 1), m, 1, a, b, None, "none") for i, (m, a, b) in enumerate(later)]
    schema = "match_id long, date date, map string, map_number int, team_A string, team_B string, winner_is_A int, split_row string"
    everything = spark.createDataFrame(rows + coming, schema)
    filler = {c: F.lit(None).cast("int") for c in features.CONTEST_COLUMNS if c not in everything.columns and "rate_" not in c and "form_" not in c}
    want = features.feature_table(pre_match_rates(everything).withColumns(filler)).where("match_id >= 1000")
    history, contests = everything.where("match_id < 1000"), everything.where("match_id >= 1000").select("match_id", "date", "map", "team_A", "team_B")
    found = {r.match_id: r for r in forecast_features(contests, history).collect()}
    want = {r.match_id: r for r in want.collect()}
    assert len(found) == len(want) == len(later)
    for i, r in want.items():
        assert [found[i][c] for c in COMPARED] == pytest.approx([r[c] for c in COMPARED])


def test_one_forecast_per_upcoming_match_and_map(spark, sf_small):
    rows = scoring.forecast_upcoming(spark, sf_small).collect()
    feed = table(spark, sf_small, "match_feed").where("status = 'upcoming' AND discipline_id = 1").select("id").distinct().count()
    maps = table(spark, sf_small, "models").where("map IS NOT NULL").select("map").distinct().count()
    assert len({(r.match_id, r.map) for r in rows}) == len(rows) and 0 < len(rows) <= feed * maps and len(rows) % maps == 0
    assert all(0 < r.pred_probability < 1 and r.pred_label == int(r.pred_probability >= r.threshold) for r in rows)
