"""Small helpers for building contest tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math

CONTEST_DDL = (
    "match_id BIGINT, date DATE, map STRING, map_number INT, team_A STRING, team_B STRING, "
    "winner_is_A INT, split_row STRING"
)


def contests(spark, rows):
    """rows: (match_id, 'YYYY-MM-DD', map_number, map, team_A, team_B, winner_is_A[, split_row])."""
    data = []
    for r in rows:
        split = r[7] if len(r) > 7 else "train"
        data.append((r[0], dt.date.fromisoformat(r[1]), r[3], r[2], r[4], r[5], r[6], split))
    return spark.createDataFrame(data, CONTEST_DDL)


def by_key(df, key=("match_id", "map_number")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
