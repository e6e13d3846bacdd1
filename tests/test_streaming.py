"""Appends, the ingest stream and the live-state stream."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from mapduel.plans import feed as feed_plans
from mapduel.plans import lookups
from mapduel.session import checkpoint_root
from mapduel.sources.tables import table
from mapduel.streaming import store
from mapduel.streaming.ingest import ContestStore
from mapduel.streaming.live_state import LiveStateTable


def _root(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _same(a, b):
    return a.subtract(b).count() == 0 and b.subtract(a).count() == 0 and a.count() == b.count()


def test_append_is_idempotent_and_splits_compose(spark, sf_small):
    feed = table(spark, sf_small, "match_feed")
    rankings = table(spark, sf_small, "rankings")
    aliases = table(spark, sf_small, "team_aliases")
    whole = feed_plans.ingest_match_feed(spark, sf_small)
    cut = feed.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    first, second = feed.where(F.col("fetched_at") <= cut), feed.where(F.col("fetched_at") > cut)
    st = ContestStore(spark, _root(spark, "store"))
    st.append(first, rankings, aliases)
    st.append(second, rankings, aliases)
    assert _same(st.read(), whole)
    report = st.append(second, rankings, aliases)
    assert report["rows"] == 0 and report["skipped_ids"] >= 0
    assert _same(st.read(), whole)


def test_replayed_version_writes_nothing(spark, sf_small):
    feed = table(spark, sf_small, "match_feed")
    st = ContestStore(spark, _root(spark, "replay"))
    r1 = st.append(feed, table(spark, sf_small, "rankings"), table(spark, sf_small, "team_aliases"), version=0)
    r2 = st.append(feed, table(spark, sf_small, "rankings"), table(spark, sf_small, "team_aliases"), version=0)
    assert r1["committed"] and not r2["committed"]
    assert store.versions(spark, st.root) == [0]


def test_live_state_batches_equal_one_pass(spark, sf_small):
    snaps = table(spark, sf_small, "snapshots")
    ids = sorted(r.id for r in snaps.select("id").collect())
    mid = ids[len(ids) // 2]
    t = LiveStateTable(spark, _root(spark, "live"))
    t.apply(snaps.where(F.col("id") <= mid), 0)
    t.apply(snaps.where(F.col("id") > mid), 1)
    t.apply(snaps.where(F.col("id") > mid), 1)
    valid = lookups.parse_snapshot_payloads(spark, sf_small)
    from mapduel.operators.snapshots import latest_states

    assert _same(t.read(), latest_states(valid))
    rejected = t.quarantine()
    assert rejected.count() == snaps.count() - valid.count()


def test_first_delivery_decides_across_appends(spark, sf_small):
    feed = table(spark, sf_small, "match_feed")
    rankings, aliases = table(spark, sf_small, "rankings"), table(spark, sf_small, "team_aliases")
    stored = ContestStore(spark, _root(spark, "redelivered"))
    # Made up for the test: every match arrives without a date first, and is not admitted.
    stored.append(feed.withColumn("start_date", F.lit("TBD")), rankings, aliases)
    report = stored.append(feed, rankings, aliases)
    assert stored.read().count() == 0 and report["skipped_ids"] == feed.select("id").distinct().count()


def test_append_reads_only_the_id_spans_it_needs(spark, sf_small, capsys):
    feed = table(spark, sf_small, "match_feed")
    rankings, aliases = table(spark, sf_small, "rankings"), table(spark, sf_small, "team_aliases")
    stored = ContestStore(spark, _root(spark, "spans"))
    stored.append(feed, rankings, aliases)
    later = feed.withColumn("id", F.col("id") + 10_000_000)
    stored.append(later, rankings, aliases)
    assert stored.read().count() == 2 * feed_plans.ingest_match_feed(spark, sf_small).count()
    known = stored.delivered(later, 1)
    assert known.count() == later.select("id").distinct().count()
    known.explain("formatted")
    assert "PartitionFilters: [isnotnull(span" in capsys.readouterr().out
