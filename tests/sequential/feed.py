"""Sequential flattening of match documents, written directly from the rules."""

from __future__ import annotations

import datetime as dt
import re

AS_OF = dt.datetime(2027, 1, 1, 12)


def parse_day(s):
    if s is None:
        return None
    head = s.split("T")[0]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def normalizer(aliases):
    def norm(s):
        s = "" if s is None else s.strip()
        return "" if s == "" else aliases.get(s.lower(), s)

    return norm


DOCUMENT = ["match_maps", "games", "slug", "status", "tier_rank", "start_date", "discipline_id", "team1", "team2", "series", "tournament", "player_ids"]


def comparable(value):
    """Null below everything, structs by field, lists by entry and then length."""
    if value is None:
        return ()
    if isinstance(value, dict):
        return (tuple(comparable(v) for v in value.values()),)
    if isinstance(value, (list, tuple)):
        return (tuple(comparable(v) for v in value),)
    return (value,)


def fullness(doc):
    return (len(doc["match_maps"] or []), len(doc["games"] or []), *(comparable(doc[c]) for c in DOCUMENT))


def first_deliveries(feed):
    by_id = {}
    for doc in feed:
        by_id.setdefault(doc["id"], []).append(doc)
    first = {}
    for i, docs in by_id.items():
        fetched = min((d["fetched_at"], d["fetched_for"]) for d in docs)
        first[i] = max((d for d in docs if (d["fetched_at"], d["fetched_for"]) == fetched), key=fullness)
    return first


def finished(doc, as_of=AS_OF):
    for part in ("series", "tournament"):
        p = doc[part]
        if p is not None and (p["status"] or "").lower() in ("finished", "completed", "ended"):
            return True
        if p is not None and parse_day(p["end_date"]) is not None:
            return dt.datetime.combine(parse_day(p["end_date"]), dt.time()) < as_of
    s = parse_day(doc["start_date"])
    if s is not None:
        return (as_of - dt.datetime.combine(s, dt.time())).days > 7
    return False


def recent(doc, as_of=AS_OF):
    s = parse_day(doc["start_date"])
    return s is not None and dt.datetime.combine(s, dt.time()) >= as_of - dt.timedelta(days=180)


def flatten(doc, norm, ranks, default_rank=51):
    out = []
    if not doc["match_maps"]:
        return out
    t1, t2 = doc["team1"], doc["team2"]
    for e in doc["match_maps"]:
        if e["choice_type"] not in (1, 3):
            continue
        name = e["maps"]["name"] if e["maps"] else None
        slug = e["maps"]["map_name"] if e["maps"] else None
        if not name:
            continue
        game = None
        for g in doc["games"] or []:
            gm = g["map_name"]
            if gm is None:
                continue
            if (slug is not None and gm.replace("de_", "") == slug.replace("de_", "")) or name.lower() in gm.lower():
                game = g
                break
        if game is None:
            continue
        wid = ((game["winner_team_clan"] or {}).get("team") or {}).get("id")
        if wid is None or wid not in (t1["id"], t2["id"]):
            continue
        a, b = norm(t1["name"]), norm(t2["name"])
        ct = e["choice_type"]
        picked = "decider" if ct == 3 else a if e["team_id"] == t1["id"] else b if e["team_id"] == t2["id"] else "unknown"
        ra, rb = ranks.get(t1["id"], default_rank), ranks.get(t2["id"], default_rank)
        out.append(
            dict(
                match_id=doc["id"], veto_order=e["order"], date=parse_day(doc["start_date"]), map=name, team_A=a, team_B=b,
                team_A_id=t1["id"], team_B_id=t2["id"], winner=a if wid == t1["id"] else b,
                winner_is_A=int(wid == t1["id"]), winner_binary="team_A" if wid == t1["id"] else "team_B",
                score_A=game["team1_score"] or 0, score_B=game["team2_score"] or 0, team_A_rank=ra, team_B_rank=rb,
                rank_diff=ra - rb, abs_rank_diff=abs(ra - rb), picked_by=picked,
                picked_by_is_A=int(ct == 1 and e["team_id"] == t1["id"]), is_decider=int(ct == 3),
            )
        )
    out.sort(key=lambda r: r["veto_order"])
    for i, r in enumerate(out):
        r["map_number"] = i + 1
    return out
