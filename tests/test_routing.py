"""Routing rules on hand-sized inputs, and the bootstrap against its normal limit."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from mapduel.operators import routing
from tests.helpers import close

# Per-map test log-losses and counts, invented for the test.
RECS = [("A", 40, 0.70, 0.65), ("B", 25, 0.60, 0.60), ("C", 10, 0.68, 0.60), ("D", 50, 0.66, 0.70)]


def _recs(spark, margin=0.0, min_count=0):
    df = spark.createDataFrame(RECS, "map string, test_count long, global_logloss double, per_map_logloss double")
    return df.withColumn("recommendation", routing.routing_choice(margin, min_count))


def test_rule_and_policy(spark):
    r = {x.map: x.recommendation for x in _recs(spark).collect()}
    assert r == {"A": "per_map", "B": "global", "C": "per_map", "D": "global"}
    assert {x.map: x.recommendation for x in _recs(spark, 0.0, 20).collect()}["C"] == "global"
    v = routing.policy_value(_recs(spark)).first()
    n = sum(c for _, c, _, _ in RECS)
    g = sum(c * gl for _, c, gl, _ in RECS) / n
    rl = (40 * 0.65 + 25 * 0.60 + 10 * 0.60 + 50 * 0.66) / n
    assert close(v.global_loss, g) and close(v.routed_loss, rl) and v.maps_routed == 2
    assert close(v.rel_gain, (g - rl) / g)


def test_sensitivity_never_routes_more_with_stricter_rules(spark):
    pairs = []
    rnd = random.Random(8)
    for m, n, shift in (("A", 40, 0.05), ("B", 25, 0.0), ("C", 18, 0.08)):
        for i in range(n):
            gl = rnd.uniform(0.4, 0.9)
            pairs.append((m, i, 1, gl, gl - shift + rnd.gauss(0, 0.02)))
    df = spark.createDataFrame(pairs, "map string, match_id long, map_number int, global_loss double, per_map_loss double")
    df = df.withColumn("g", F.col("global_loss") - F.col("per_map_loss"))
    cells = {(r.margin, r.min_count): r.maps_routed for r in routing.policy_sensitivity(df).collect()}
    assert len(cells) == 9
    for (m, c), k in cells.items():
        for (m2, c2), k2 in cells.items():
            if m2 >= m and c2 >= c:
                assert k2 <= k


def test_bootstrap_close_to_normal_interval(spark):
    rnd = random.Random(5)
    rows = []
    for m, n, mu in (("A", 400, 0.05), ("B", 60, -0.1), ("C", 10, 0.0)):
        for i in range(n):
            g = rnd.gauss(mu, 0.3)
            rows.append((m, i, 1, 0.7, 0.7 - g, g))
    df = spark.createDataFrame(rows, "map string, match_id long, map_number int, global_loss double, per_map_loss double, g double")
    out = {r.map: r for r in routing.paired_bootstrap(df).collect()}
    assert "C" not in out
    for m in ("A", "B"):
        gs = [r[5] for r in rows if r[0] == m]
        n = len(gs)
        mean = sum(gs) / n
        se = math.sqrt(sum((x - mean) ** 2 for x in gs) / n) / math.sqrt(n)
        r = out[m]
        assert close(r.mean_diff, mean, 1e-9)
        assert abs(r.ci_low - (mean - 1.96 * se)) <= 0.25 * se
        assert abs(r.ci_high - (mean + 1.96 * se)) <= 0.25 * se
        p_norm = 0.5 * (1 + math.erf((-mean / se) / math.sqrt(2)))
        assert abs(r.p_value - p_norm) <= 0.05
    assert routing.paired_bootstrap(df).where("map = 'B'").select(routing.verdict(F.col("ci_low"), F.col("ci_high"))).first()[0] == "worse"


def test_verdicts(spark):
    df = spark.createDataFrame([(0.1, 0.3), (-0.3, -0.1), (-0.1, 0.1), (None, 0.2)], "lo double, hi double")
    assert [r[0] for r in df.select(routing.verdict(F.col("lo"), F.col("hi"))).collect()] == ["better", "worse", "inconclusive", "unknown"]
