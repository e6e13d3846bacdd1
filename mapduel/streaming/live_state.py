"""Current state of live matches from a stream of state polls.

Each micro-batch parses its polls (bad ones go to a quarantine folder with a
reason), reduces them to one candidate state and a poll count per match, and
merges that into the state table: the newer of the two states by
``(ts, id)`` wins and counts add up.  A late poll with an older ``ts`` never
replaces a newer state.  The state table is a versioned folder keyed by the
micro-batch id, so a replayed batch changes nothing and a restart resumes
from the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators.snapshots import latest_states, parse_payloads
from mapduel.streaming import store

STATE_SCHEMA = (
    "match_id BIGINT, id BIGINT, ts TIMESTAMP, map STRING, round INT, score_a INT, score_b INT, n_polls BIGINT"
)
QUARANTINE_SCHEMA = "id BIGINT, match_id BIGINT, ts TIMESTAMP, payload STRING, reason STRING"


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two state tables: newest state by ``(ts, id)``, summed counts."""
    both = old.unionByName(new)
    best = F.max_by(F.struct("id", "ts", "map", "round", "score_a", "score_b"), F.struct("ts", "id"))
    return both.groupBy("match_id").agg(best.alias("__s"), F.sum("n_polls").alias("n_polls")).select(
        "match_id", "__s.id", "__s.ts", "__s.map", "__s.round", "__s.score_a", "__s.score_b", "n_polls"
    )


class LiveStateTable:
    """State per live match, kept as versions numbered by micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_root = f"{self.root}/state"
        self.quarantine_root = f"{self.root}/quarantine"

    def read(self) -> DataFrame:
        return store.read_latest(self.spark, self.state_root, STATE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return store.read_versions(self.spark, self.quarantine_root, QUARANTINE_SCHEMA)

    def apply(self, polls: DataFrame, version: int) -> dict:
        """Merge one batch of polls; a version already committed is skipped."""
        if version in store.versions(self.spark, self.state_root):
            return {"version": version, "committed": False}
        valid, rejected = parse_payloads(polls)
        valid = valid.persist()
        batch_state = latest_states(valid)
        merged = merge_states(store.read_latest(self.spark, self.state_root, STATE_SCHEMA, before=version), batch_state)
        store.commit(self.spark, rejected, self.quarantine_root, version)
        store.commit(self.spark, merged, self.state_root, version)
        report = {"version": version, "committed": True, "parsed": valid.count(), "rejected": rejected.count()}
        valid.unpersist()
        return report


def run_live_state_stream(
    spark: SparkSession,
    landing: str,
    schema,
    table: LiveStateTable,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> list[dict]:
    """Process every landed poll file available now, then stop."""
    reports: list[dict] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports.append(table.apply(batch, int(batch_id)))

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return reports
