"""The veto-log contest table against a sequential computation."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from mapduel.plans import contests as plans
from mapduel.plans.profiling import violations
from tests.helpers import close
from tests.sequential.contests import build


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_contest_table_matches_sequential_build(spark, request, folder):
    path = request.getfixturevalue(folder)
    picks = pq.read_table(os.path.join(path, "map_picks.parquet")).to_pylist()
    aliases = [(r["alias"], r["canonical"]) for r in pq.read_table(os.path.join(path, "team_aliases.parquet")).to_pylist()]
    rankings = [(r["name"], r["rank"]) for r in pq.read_table(os.path.join(path, "rankings.parquet")).to_pylist()]
    want = build(picks, aliases, rankings)
    got = {(r.match_id, r.map_number): r.asDict() for r in plans.build_ml_dataset(spark, path).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, val in w.items():
            assert close(got[k][col], val) if isinstance(val, float) else got[k][col] == val, (k, col, got[k][col], val)


def test_quality_rules_always_reported(spark, sf_small):
    rules = {r.rule for r in violations(plans.build_ml_dataset(spark, sf_small)).collect()}
    assert rules == {"bad_date", "bad_label", "foreign_winner", "bad_rank"}


def test_repeated_rows_collapse_to_first_position(spark):
    from mapduel.operators.contests import VETO_COLUMNS, distinct_veto_rows

    base = (7, "Alpha", "Beta", "de_nuke", "pick", "team1", "team1", "team1", None, True)
    other = (7, "Alpha", "Beta", "de_nuke", "ban", "team2", "team1", None, None, False)
    rows = [(*base, "f1", i) for i in range(3, 3000)] + [(*other, "f0", 9), (*base, "f0", 50), (*other, "f2", 1)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(
        VETO_COLUMNS,
        ["bigint", "string", "string", "string", "string", "string", "string", "string", "date", "boolean"],
    )) + ", _file string, _row bigint"
    got = distinct_veto_rows(spark.createDataFrame(rows, schema).repartition(8)).collect()
    firsts = {tuple(r[c] for c in VETO_COLUMNS): (r["_file"], r["_row"]) for r in got}
    assert len(got) == 2
    assert firsts[base] == ("f0", 50)
    assert firsts[other] == ("f0", 9)
