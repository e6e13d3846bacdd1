"""Team encodings against sums in plain Python."""

from __future__ import annotations

import math
import random

from mapduel.operators import features
from mapduel.operators.splits import group_folds

SCHEMA = "match_id long, map_number int, team_A string, team_B string, winner_is_A int, split_row string"


def contests(seed=1):
    rng, rows = random.Random(seed), []
    for m in range(60):
        a, b = rng.sample("abcdefg", 2)
        split = "train" if m < 45 else rng.choice(["val", "test"])
        rows += [(m, k, a, "new" if m == 50 else b, rng.choice([0, 1, 1, None]), split) for k in range(1, rng.randint(2, 4))]
    return rows


def encoded(rows, team):
    known = [r for r in rows if r[4] is not None]
    if not known:
        return None
    g = sum(r[4] for r in known) / len(known)
    wins = sum(r[4] if r[2] == team else 1 - r[4] for r in known if team in r[2:4])
    return (wins + 5 * g) / (sum(team in r[2:4] for r in known) + 5)


def by_key(frame):
    return {(r.match_id, r.map_number): r for r in frame.collect()}


def test_encodings_equal_plain_sums(spark):
    rows = contests()
    frame = spark.createDataFrame(rows, SCHEMA)
    folds = {k: r.fold for k, r in by_key(group_folds(frame)).items()}
    train = [r for r in rows if r[5] == "train"]
    plain, without = by_key(features.target_encoding(frame)), by_key(features.out_of_fold_encoding(frame))
    assert len(plain) == len(without) == len(rows)
    for r in rows:
        key, fold = r[:2], folds.get(r[:2])
        assert without[key].fold == fold
        others = [t for t in train if fold is None or folds[t[:2]] != fold]
        for team, column in ((r[2], "team_A_te"), (r[3], "team_B_te")):
            assert math.isclose(plain[key][column], encoded(train, team))
            assert math.isclose(without[key][column], encoded(others, team))


def test_a_match_never_reads_its_own_labels(spark):
    rows = contests(2)
    turned = [(*r[:4], None if r[4] is None else 1 - r[4], r[5]) if r[0] == 7 else r for r in rows]
    before, after = (by_key(features.out_of_fold_encoding(spark.createDataFrame(x, SCHEMA))) for x in (rows, turned))
    assert all(before[k] == after[k] for k in before if k[0] == 7)
    assert any(before[k] != after[k] for k in before)


def test_encoding_without_other_folds_is_null(spark):
    one = spark.createDataFrame([(1, 1, "a", "b", 1, "train"), (2, 1, "a", "b", None, "test")], SCHEMA)
    found = by_key(features.out_of_fold_encoding(one))
    assert found[1, 1].team_A_te is None and found[1, 1].team_B_te is None
    assert math.isclose(found[2, 1].team_A_te, 1.0)
