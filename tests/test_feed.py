"""Match-document rules: edge cases and a sequential computation on real tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mapduel.functions.dates import parse_day
from mapduel.functions.text import segment_display, segment_key, segment_slug, title_case
from mapduel.operators import feed as ops
from mapduel.operators.names import name_table
from mapduel.plans import feed as plans
from tests.sequential import feed as seq

FEED_DDL = (
    "id BIGINT, start_date STRING, series STRUCT<status: STRING, end_date: STRING>, "
    "tournament STRUCT<status: STRING, end_date: STRING>"
)


def test_title_case_and_names(spark):
    aliases = spark.createDataFrame([("mouz esports", "MOUZ")], "alias string, canonical string")
    raw = spark.createDataFrame([(" MOUZ ",), ("",), ("3DMAX",), ("\tmouz esports\n",), (None,)], "raw string")
    got = {r.raw: (r.name, r.name_title) for r in name_table(raw, aliases).collect()}
    assert got[" MOUZ "] == ("MOUZ", "Mouz")
    assert got[""] == ("", "")
    assert got["3DMAX"] == ("3DMAX", "3Dmax")
    assert got["\tmouz esports\n"] == ("MOUZ", "MOUZ")
    assert got[None] == ("", "")
    out = spark.createDataFrame([("o'neil",)], "s string").select(title_case(F.col("s"))).first()[0]
    assert out == "O'Neil"


def test_segment_keys(spark):
    df = spark.createDataFrame([("de_dust2 ",), ("DE_Harbor",), ("Old Town",)], "raw string")
    rows = {r.raw: r for r in df.select("raw", segment_key(F.col("raw")).alias("k"), segment_slug(F.col("raw")).alias("s"), segment_display(F.col("raw")).alias("d")).collect()}
    assert (rows["de_dust2 "].k, rows["de_dust2 "].s, rows["de_dust2 "].d) == ("dust2", "dust2", "Dust2")
    assert rows["DE_Harbor"].k == "DE_Harbor"
    assert (rows["Old Town"].s, rows["Old Town"].d) == ("old_town", "Old Town")


def test_parse_day_strict(spark):
    df = spark.createDataFrame([("2026-01-29T18:45:00Z",), ("2026-01-29",), ("",), ("TBD",), ("2026-1-5",), ("2026-02-30",), (None,)], "s string")
    got = [r.d for r in df.select(parse_day(F.col("s")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2026-01-29", "2026-01-29", None, None, None, None, None]


def test_recent_and_finished_edges(spark):
    rows = [
        (1, "2026-07-05T23:00:00Z", None, None),  # 180 days before a midday as_of: dropped
        (2, "2026-07-06", None, None),
        (3, "2026-12-20", ("ongoing", "2027-02-01T00:00:00Z"), ("finished", None)),
        (4, "2026-12-25T10:00:00", None, None),  # 7 whole days old: not finished
        (5, "2026-12-24T10:00:00", None, None),  # 8 whole days old: finished
        (6, None, ("", "soon"), ("COMPLETED", None)),
    ]
    df = spark.createDataFrame(rows, FEED_DDL)
    got = {r.id: (r.recent, r.fin) for r in df.select("id", ops.recent_predicate().alias("recent"), ops.finished_predicate().alias("fin")).collect()}
    assert got[1][0] is False and got[2][0] is True
    assert got[3][1] is False
    assert got[4][1] is False and got[5][1] is True
    assert got[6] == (False, True)


def _tables(path):
    feed = pq.read_table(os.path.join(path, "match_feed.parquet")).to_pylist()
    aliases = {r["alias"]: r["canonical"] for r in pq.read_table(os.path.join(path, "team_aliases.parquet")).to_pylist()}
    ranks = {}
    for r in pq.read_table(os.path.join(path, "rankings.parquet")).to_pylist():
        ranks[r["id"]] = min(r["rank"], ranks.get(r["id"], 10**9))
    return feed, aliases, ranks


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_flatten_and_ingest_match_sequential(spark, request, folder):
    path = request.getfixturevalue(folder)
    feed, aliases, ranks = _tables(path)
    norm = seq.normalizer(aliases)
    first = seq.first_deliveries(feed)
    kept = {r.id: (r.fetched_for, r.status, r.slug) for r in plans.dedup_matches(spark, path).collect()}
    assert kept == {i: (d["fetched_for"], d["status"], d["slug"]) for i, d in first.items()}
    flat = [r for d in first.values() for r in seq.flatten(d, norm, ranks)]
    admitted = [r for d in first.values() if d["discipline_id"] == 1 and seq.recent(d) and seq.finished(d) for r in seq.flatten(d, norm, ranks)]
    for job, expect in ((plans.flatten_matches, flat), (plans.ingest_match_feed, admitted)):
        got = {(r.match_id, r.veto_order): r.asDict() for r in job(spark, path).collect()}
        want = {(r["match_id"], r["veto_order"]): r for r in expect}
        assert got.keys() == want.keys()
        for k, w in want.items():
            for col, val in w.items():
                assert got[k][col] == val, (k, col)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_team_and_player_totals_match_sequential(spark, request, folder):
    path = request.getfixturevalue(folder)
    feed, aliases, ranks = _tables(path)
    norm, first = seq.normalizer(aliases), seq.first_deliveries(feed)
    teams = {r["id"]: r["team_id"] for r in pq.read_table(os.path.join(path, "players.parquet")).to_pylist()}
    by_team, by_player = {}, {}
    for d in first.values():
        if d["discipline_id"] != 1 or not seq.recent(d) or not seq.finished(d):
            continue
        for r in seq.flatten(d, norm, ranks):
            for side, won in (("team_A", r["winner_is_A"]), ("team_B", 1 - r["winner_is_A"])):
                for m in (None, r["map"]):
                    total = by_team.setdefault((r[side], m), [0, 0])
                    total[0] += 1
                    total[1] += won
            for p in set(d["player_ids"] or []) - {None}:
                sides = [w for s, w in (("team_A_id", r["winner_is_A"]), ("team_B_id", 1 - r["winner_is_A"])) if teams.get(p) is not None and r[s] == teams[p]]
                for m in (None, r["map"].strip().capitalize()):
                    total = by_player.setdefault((p, m), [0, 0, 0])
                    total[0] += 1
                    if len(sides) == 1:
                        total[1] += 1
                        total[2] += sides[0]
    assert {(r.team, r.map): [r.played, r.won] for r in plans.trailing_entity_stats(spark, path).collect()} == by_team
    rows = plans.player_stats(spark, path).collect()
    assert {(r.player_id, r.map): [r.played, r.decided, r.won] for r in rows} == by_player and len(rows) == len(by_player)
    assert all(r.win_rate == (r.won / r.decided if r.decided else None) for r in rows)


def test_suggested_aliases_leave_nothing_to_suggest(spark, sf_small):
    from mapduel.operators.spellings import missing_aliases
    from mapduel.sources.tables import table

    found = plans.suggest_aliases(spark, sf_small)
    aliases = table(spark, sf_small, "team_aliases").unionByName(found.select(F.col("spelling").alias("alias"), "canonical"))
    feed = table(spark, sf_small, "match_feed")
    sides = feed.select(F.col("id").alias("match_id"), "team1.*").union(feed.select("id", "team2.*")).withColumnRenamed("id", "team_id")
    assert found.count() > 0
    assert missing_aliases(sides, table(spark, sf_small, "teams"), aliases).count() == 0


def test_first_matching_game_wins(spark):
    doc = spark.createDataFrame(
        [([("de_harbor", 13, 5, 7), ("harbor", 2, 13, 8)], "Harbor", "de_harbor")],
        "games array<struct<map_name: string, team1_score: int, team2_score: int, w: int>>, name string, slug string",
    )
    hit = doc.select(ops.first_game_for(F.col("games"), F.col("name"), F.col("slug")).alias("h")).first().h
    assert hit.pos == 1 and hit.game.w == 7
    empty = doc.select(ops.first_game_for(F.col("games"), F.lit(""), F.col("slug")).alias("h")).first().h
    assert empty is None


DELIVERY_DDL = (
    "id BIGINT, fetched_at TIMESTAMP_NTZ, fetched_for BIGINT, slug STRING, status STRING, "
    "match_maps ARRAY<STRUCT<a: INT, b: INT>>, games ARRAY<INT>"
)


def _deliveries(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [
        (1, at, 1, "early", None, [(1, 1)], None),
        (1, at + dt.timedelta(days=1), 1, "late", None, [(1, 1), (2, 2)], None),
        # tied on everything but content, and there only by where the null is
        (2, at, 1, "x", None, [(None, 1)], [1]),
        (2, at, 1, None, "x", [(1, None)], [1]),
        (2, at, 1, "zz", "zz", [(None, 9)], [1]),
        (None, at, 1, "a", None, None, None),
        (None, at, 1, "b", None, None, None),
    ]
    return spark.createDataFrame(rows, DELIVERY_DDL)


def test_tied_deliveries_are_told_apart_by_their_whole_content(spark):
    feed = _deliveries(spark)
    for rows in (feed, feed.orderBy(F.desc("slug"))):
        assert {r.id: (r.slug, r.status) for r in ops.first_delivery(rows, ["slug", "status"]).collect()} == {
            1: ("early", None), 2: (None, "x"), None: ("b", None)
        }
        assert {r.id: r.slug for r in ops.latest_delivery(rows, ["slug"]).collect()} == {1: "late", 2: None, None: "b"}


def test_deliveries_without_ties_keep_only_the_wanted_columns(spark):
    """Whole documents are neither sorted nor shuffled to find a match's first delivery."""
    first = ops.first_delivery(_deliveries(spark).where("id = 1"), ["slug"])
    assert [r.slug for r in first.collect()] == ["early"]
    assert "match_maps" not in first._jdf.queryExecution().toString()
