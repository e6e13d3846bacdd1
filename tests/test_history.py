"""History features on hand-sized contests, and their invariants."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mapduel.operators import history, ratings
from tests.helpers import by_key, close, contests

# Six contests of three invented teams; expected values follow from the
# feature definitions (pre-contest, order (date, match_id, map_number)).
ROWS = [
    (1, "2025-01-01", 1, "m1", "Ash", "Birch", 1),
    (1, "2025-01-01", 2, "m2", "Ash", "Birch", 0),
    (1, "2025-01-01", 3, "m3", "Ash", "Birch", 1),
    (2, "2025-01-02", 1, "m1", "Birch", "Ash", 0),
    (3, "2025-01-02", 1, "m1", "Ash", "Cedar", 0),
    (4, "2025-01-03", 1, "m1", "Ash", "Birch", 1),
]
EXPECTED = {
    # key: (form_A, form_B, map_rate_A, h2h, elo_A, elo_B, map_elo_A)
    (1, 1): (None, None, None, 0.5, 1500.0, 1500.0, 1500.0),
    (1, 2): (1.0, 0.0, None, 1.0, 1510.0, 1490.0, 1500.0),
    (1, 3): (0.5, 0.5, None, 0.5, 1499.425, 1500.575, 1500.0),
    (2, 1): (1 / 3, 2 / 3, 0.0, 1 / 3, 1490.5419, 1509.4581, 1490.0),
    (3, 1): (0.75, None, 1.0, 0.5, 1518.9142, 1500.0, 1519.425),
    (4, 1): (0.6, 0.25, 2 / 3, 0.75, 1508.3703, 1481.0858, 1508.8665),
}


def test_hand_sized_features(spark):
    c = contests(spark, ROWS)
    form = by_key(history.recent_form(c))
    rate = by_key(history.segment_win_rate(c))
    h2h = by_key(history.head_to_head(c))
    elo = by_key(ratings.elo_ratings(c))
    melo = by_key(ratings.segment_elo_ratings(c))
    for key, (fa, fb, ra, hh, ea, eb, ma) in EXPECTED.items():
        assert close(form[key]["recent_form_A"], fa), key
        assert close(form[key]["recent_form_B"], fb), key
        assert close(rate[key]["map_winrate_A"], ra), key
        assert close(h2h[key]["h2h_rate_A_vs_B"], hh), key
        assert close(elo[key]["elo_A"], ea, 1e-4), key
        assert close(elo[key]["elo_B"], eb, 1e-4), key
        assert close(melo[key]["map_elo_A"], ma, 1e-4), key


def test_twelve_straight_wins(spark):
    rows = [(i, f"2025-02-{i:02d}", 1, "m1", "Ash", f"T{i}", 1) for i in range(1, 14)]
    c = contests(spark, rows)
    last = (13, 1)
    assert close(by_key(history.recent_form(c))[last]["recent_form_A"], 1.0)
    assert close(by_key(history.capped_form(c))[last]["form_A"], 1.2)
    assert by_key(history.capped_form(c))[(3, 1)]["form_A"] is None
    assert close(by_key(history.capped_form(c))[(4, 1)]["form_A"], 1.0)


def test_elo_golden_steps(spark):
    # From 1500, a win and then a loss, each against a 1500-rated team.
    rows = [(1, "2025-03-01", 1, "m1", "Ash", "X1", 1), (2, "2025-03-02", 1, "m1", "Ash", "X2", 0), (3, "2025-03-03", 1, "m1", "Ash", "X3", 1)]
    e = by_key(ratings.elo_ratings(contests(spark, rows)))
    assert close(e[(2, 1)]["elo_A"], 1510.0)
    assert close(e[(3, 1)]["elo_A"], 1499.71225631668, 1e-12)


def _random_rows(n=120, teams=7, maps=3, seed=7, nulls=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.sample(range(teams), 2)
        y = rnd.choice([0, 1, None]) if nulls else rnd.choice([0, 1])
        day = 1 + i // 9
        rows.append((100 + i // 2, f"2025-04-{day:02d}", 1 + i % 2, f"m{rnd.randrange(maps)}", f"T{a}", f"T{b}", y))
    return rows


def _brute(rows):
    """Straight sequential computation of the history features."""
    ordered = sorted(rows, key=lambda r: (r[1], r[0], r[2]))
    hist, maph, pair = {}, {}, {}
    elo = {}
    out = {}
    for m, d, n, mp, a, b, y in ordered:
        ha, hb = hist.get(a, []), hist.get(b, [])
        last5a = maph.get((a, mp), [])[-5:]
        pa = pair.get((a, b), [])
        ea, eb = elo.get(a, 1500.0), elo.get(b, 1500.0)
        out[(m, n)] = dict(
            recent_form_A=sum(ha[-10:]) / len(ha[-10:]) if ha else None,
            recent_form_B=sum(hb[-10:]) / len(hb[-10:]) if hb else None,
            last5_map_rate_A=sum(last5a) / len(last5a) if last5a else 0.5,
            h2h_rate_A_vs_B=sum(pa) / len(pa) if pa else 0.5,
            elo_A=ea,
            elo_B=eb,
        )
        if y is not None:
            hist.setdefault(a, []).append(y)
            hist.setdefault(b, []).append(1 - y)
            maph.setdefault((a, mp), []).append(y)
            maph.setdefault((b, mp), []).append(1 - y)
            pair.setdefault((a, b), []).append(y)
            pair.setdefault((b, a), []).append(1 - y)
            p = 1 / (1 + 10 ** ((eb - ea) / 400))
            elo[a], elo[b] = ea + 20 * (y - p), eb - 20 * (y - p)
    return out


def test_matches_sequential_brute_force(spark):
    rows = _random_rows()
    c = contests(spark, rows)
    expect = _brute(rows)
    got = {}
    for part in (history.recent_form(c), history.last5_segment_rate(c), history.head_to_head(c), ratings.elo_ratings(c)):
        for k, v in by_key(part).items():
            got.setdefault(k, {}).update(v)
    for k, e in expect.items():
        for col, val in e.items():
            assert close(got[k][col], val), (k, col, got[k][col], val)


def test_form_goes_back_over_months(spark):
    rnd = random.Random(5)
    # Two or three contests a month; none is decided in March and April.
    rows = [
        (m * 10 + i, f"2025-{m:02d}-{3 * i + 1:02d}", 1, "m1", *rnd.sample(["Ash", "Birch", "Cedar"], 2), None if m in (3, 4) else rnd.choice([0, 1]))
        for m in range(1, 13)
        for i in range(2 + m % 2)
    ]
    got = by_key(history.recent_form(contests(spark, rows)))
    for key, want in _brute(rows).items():
        assert close(got[key]["recent_form_A"], want["recent_form_A"]) and close(got[key]["recent_form_B"], want["recent_form_B"]), key


def test_form_after_a_team_met_itself(spark):
    rows = [(1, "2025-04-01", 1, "m1", "Ash", "Birch", 1), (2, "2025-04-02", 1, "m1", "Ash", "Ash", 1)]
    rows += [(i, f"2025-04-{i:02d}", 1, "m1", "Ash", "Birch", 1) for i in range(3, 14)]
    got = by_key(history.recent_form(contests(spark, rows)))
    assert close(got[(2, 1)]["recent_form_A"], 1.0) and close(got[(2, 1)]["recent_form_B"], 1.0)
    # The meeting counts as a win and then as a loss.
    assert close(got[(11, 1)]["recent_form_A"], 0.9) and close(got[(12, 1)]["recent_form_A"], 0.9)
    assert close(got[(13, 1)]["recent_form_A"], 1.0)


def test_no_leakage_from_later_outcomes(spark):
    rows = _random_rows(seed=11, nulls=False)
    ordered = sorted(rows, key=lambda r: (r[1], r[0], r[2]))
    k = 60
    flipped = [r if r != ordered[k] else r[:6] + (1 - r[6],) for r in rows]
    a = by_key(history.recent_form(contests(spark, rows)))
    b = by_key(history.recent_form(contests(spark, flipped)))
    for r in ordered[: k + 1]:
        key = (r[0], r[2])
        assert a[key] == b[key]


def test_independent_of_partitioning(spark):
    c = contests(spark, _random_rows(seed=3))
    a = sorted(history.recent_form(c).collect())
    b = sorted(history.recent_form(c.repartition(5).sortWithinPartitions(F.rand(1))).collect())
    assert a == b


def test_elo_conserves_total(spark):
    rows = _random_rows(seed=5, nulls=False)
    e = by_key(ratings.elo_ratings(contests(spark, rows)))
    final = {}
    for m, d, n, mp, a, b, y in sorted(rows, key=lambda r: (r[1], r[0], r[2])):
        ra, rb = e[(m, n)]["elo_A"], e[(m, n)]["elo_B"]
        p = 1 / (1 + 10 ** ((rb - ra) / 400))
        final[a], final[b] = ra + 20 * (y - p), rb - 20 * (y - p)
    assert abs(sum(final.values()) - 1500 * len(final)) < 1e-6
