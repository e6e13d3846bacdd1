"""Search and lookup by slug over the small tables."""

from __future__ import annotations

from mapduel.plans import lookups
from mapduel.sources.tables import table


def test_search_ranks_exact_then_prefix_then_substring(spark, tmp_path):
    """Only the discipline's own names count, and case and outer spaces do not."""
    names = [(5, "Nova", 1), (4, "Supernova", 1), (3, "NOVA Kids", 1), (2, "nova", 2), (1, None, 1), (9, "nova", 1), (8, "Novae", 1), (7, "Iron", 1)]
    rows = [(i, n, f"s{i}", d) for i, n, d in names]
    for name in ("teams", "players"):
        spark.createDataFrame(rows, "id long, name string, slug string, discipline_id int").write.parquet(str(tmp_path / f"{name}.parquet"))
    texts = ["  NOVA\t", "iron", "zz"]
    teams = lookups.search_entities(spark, str(tmp_path), texts=texts).collect()
    assert [(r.query, r.pos, r.team_id) for r in teams if r.query == texts[0]] == [(texts[0], 1, 5), (texts[0], 2, 9), (texts[0], 3, 3), (texts[0], 4, 8)]
    players = lookups.search_players(spark, str(tmp_path), texts=texts)
    assert players.columns == ["query", "pos", "player_id", "name", "slug"]
    assert [(r.player_id, r.name, r.slug) for r in players.where("query = 'iron'").collect()] == [(7, "Iron", "s7")]


def test_lookups_by_slug(spark, sf_small):
    teams = {r.id: r.name for r in table(spark, sf_small, "teams").collect()}
    players = {r.id: r for r in table(spark, sf_small, "players").where("slug IS NOT NULL").collect()}
    rows = lookups.players_by_slug(spark, sf_small).collect()
    assert len(rows) == len(players) and all(r.team == teams.get(players[r.id].team_id) for r in rows)
    matches = lookups.matches_by_slug(spark, sf_small).collect()
    assert len({r.id for r in matches}) == len(matches) > 0 and all(r.players == sorted(set(r.players)) for r in matches)
