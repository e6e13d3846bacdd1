"""History features refreshed after arrivals equal those of a full rebuild."""

from __future__ import annotations

import random
import uuid

from pyspark.sql import functions as F

from mapduel.operators import history
from mapduel.plans import feed as feed_plans
from mapduel.session import checkpoint_root
from mapduel.sources.tables import table
from mapduel.streaming.history import HistoryStore
from mapduel.streaming.ingest import ContestStore
from tests.helpers import by_key, close, contests

RATES = ("map_winrate_A", "map_winrate_B", "recent_form_A", "recent_form_B", "h2h_rate_A_vs_B", "last5_map_rate_A", "last5_map_rate_B")


def _store(spark):
    return HistoryStore(spark, f"{checkpoint_root(spark)}/test-history-{uuid.uuid4().hex[:8]}")


def _rebuilt(rows):
    key = ["match_id", "map_number"]
    return by_key(history.pre_match_rates(rows).join(history.head_to_head(rows), key).join(history.last5_segment_rate(rows), key))


def _contests():
    rng = random.Random(11)
    rows = []
    for i in range(160):
        # one team plays every third contest; two far-off teams meet only each other
        a, b = rng.sample(range(7), 2) if i % 3 else (0, rng.randrange(1, 7))
        if i % 20 == 0:
            a, b = "X", "Y"
        rows.append((i // 2, f"2025-05-{1 + i // 12:02d}", 1 + i % 2, f"m{rng.randrange(3)}", f"T{a}", f"T{b}", rng.choice([0, 1, 1, None])))
    return rows


def test_refresh_equals_rebuild_also_after_late_contests(spark):
    rows = _contests()
    late = [r for r in rows if (r[0] % 7 == 3 or r[0] > 70) and r[4] != "TX"]
    early = [r for r in rows if r not in late]
    st = _store(spark)
    st.refresh(contests(spark, early))
    before = by_key(st.read())
    assert {r["change"] for r in before.values()} == {"new"}
    # Stored contests that come again, and repeated new ones, change nothing.
    st.refresh(contests(spark, late + late[:5] + early[:40]))
    after, expected = by_key(st.read()), _rebuilt(contests(spark, rows))
    assert after.keys() == expected.keys() == {(r[0], r[2]) for r in rows}
    for key, row in after.items():
        assert all(close(row[c], expected[key][c]) for c in RATES), key
        differs = key in before and any(not close(row[c], before[key][c]) for c in RATES)
        assert row["change"] == ("new" if key not in before else "revised" if differs else "kept"), key
    assert {r["change"] for r in after.values()} == {"new", "revised", "kept"}
    st.refresh(contests(spark, rows))
    assert {r["change"] for r in by_key(st.read()).values()} == {"kept"}


def test_refresh_counts_only_what_arrivals_can_change(spark):
    st = _store(spark)
    st.refresh(contests(spark, [(1, "2025-05-01", 1, "m", "A", "B", 1), (2, "2025-05-03", 1, "m", "A", "B", 0), (3, "2025-05-03", 1, "m", "C", "D", 0)]))
    st.refresh(contests(spark, [(4, "2025-05-02", 1, "m", "A", "E", 0)]))
    counted = spark.read.parquet(f"{st.root}/v=00000001").select("match_id", "team").collect()
    assert sorted(map(tuple, counted)) == [(2, "A"), (4, "A"), (4, "E")]


def test_empty_store_and_empty_arrivals(spark):
    st = _store(spark)
    st.refresh(contests(spark, []))
    assert st.read().count() == 0


def test_patient_store_takes_the_first_complete_delivery(spark, sf_small):
    feed = table(spark, sf_small, "match_feed")
    rankings, aliases = table(spark, sf_small, "rankings"), table(spark, sf_small, "team_aliases")
    root = f"{checkpoint_root(spark)}/test-patient-{uuid.uuid4().hex[:8]}"
    st = ContestStore(spark, root, patient=True)
    # Made up for the test: every match arrives without a date first, and is not complete.
    assert st.append(feed.withColumn("start_date", F.lit("TBD")), rankings, aliases)["rows"] == 0
    st.append(feed, rankings, aliases)
    whole = feed_plans.ingest_match_feed(spark, sf_small)
    stored = st.read()
    assert whole.subtract(stored).count() == 0
    assert st.append(feed, rankings, aliases)["rows"] == 0
