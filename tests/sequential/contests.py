"""Sequential construction of the veto-log contest table."""

from __future__ import annotations

import math
import re
from collections import defaultdict


def build(picks, aliases, rankings):
    """picks: list of dicts in table order; returns dict keyed by (match_id, map_number)."""
    amap = dict(aliases)
    rmap = {}
    for name, rank in rankings:
        k = name.strip().lower()
        rmap[k] = min(rank, rmap.get(k, 10**9))

    def norm(s):
        s = "" if s is None else s.strip()
        return "" if s == "" else amap.get(s.lower(), s)

    def map_name(m):
        s = re.sub(r"^(?i:de_)", "", m.strip())
        return s[:1].upper() + s[1:].lower()

    seen, kept, number = set(), [], defaultdict(int)
    for r in picks:
        if r["map_was_played"] is not True or r["date"] is None:
            continue
        key = tuple(r.values())
        if key in seen:
            continue
        seen.add(key)
        number[r["match_id"]] += 1
        y = {"team1": 1, "team2": 0}.get(r["map_winner"])
        a, b = norm(r["team1"]), norm(r["team2"])
        kept.append(
            dict(
                match_id=r["match_id"], date=r["date"], map=map_name(r["map"]), map_number=number[r["match_id"]],
                team_A=a, team_B=b, winner=a if y == 1 else b if y == 0 else None,
                team_A_rank=rmap.get(a.lower(), 51), team_B_rank=rmap.get(b.lower(), 51),
                picked_by_is_A=int(r["pick_ban_action"] == "pick" and r["team_action"] == "team1"),
                is_decider=int(r["pick_ban_action"] == "decider"), winner_is_A=y,
            )
        )
    kept.sort(key=lambda c: (c["date"], c["match_id"], c["map_number"]))
    hist, mh = defaultdict(list), defaultdict(list)
    for c in kept:
        y = c["winner_is_A"]
        for side, team in (("A", c["team_A"]), ("B", c["team_B"])):
            h = hist[team][-10:]
            c[f"recent_form_{side}"] = sum(h) / len(h) if h else None
            m = mh[(team, c["map"])]
            c[f"map_winrate_{side}"] = sum(m) / len(m) if m else None
        if y is not None:
            hist[c["team_A"]].append(y)
            hist[c["team_B"]].append(1 - y)
            mh[(c["team_A"], c["map"])].append(y)
            mh[(c["team_B"], c["map"])].append(1 - y)
    n = len(kept)
    for k, c in enumerate(kept):
        c["split_row"] = "train" if k < math.floor(0.7 * n) else "val" if k < math.floor(0.85 * n) else "test"
    first = {}
    for c in kept:
        first.setdefault(c["match_id"], c["date"])
    order = sorted(first, key=lambda m: (first[m], m))
    nm = len(order)
    split = {m: "train" if k < math.floor(0.7 * nm) else "val" if k < math.floor(0.85 * nm) else "test" for k, m in enumerate(order)}
    for c in kept:
        c["split_match"] = split[c["match_id"]]
    return {(c["match_id"], c["map_number"]): c for c in kept}
