"""Each query with a DuckDB statement returns the same rows in Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from mapduel.plans import columns, contests, evaluation, features, feed, lookups, profiling, scoring
from mapduel.plans.sql import load_all

MODULES = (columns, contests, feed, lookups, evaluation, profiling, features, scoring)
STATEMENTS = load_all()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 1e15 else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    for f in os.listdir(sf_mid):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_mid, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, sf_mid, duck, name):
    got = job(name)(spark, sf_mid)
    columns = got.columns
    result = duck.execute(STATEMENTS[name])
    assert [d[0] for d in result.description] == columns
    duck_rows = _sorted(result.fetchall())
    spark_rows = _sorted(tuple(r) for r in got.collect())
    assert len(spark_rows) == len(duck_rows)
    assert spark_rows == duck_rows
