"""Contest store with atomic appends, and the restartable ingest stream.

The store is a versioned folder (:mod:`mapduel.streaming.store`); each append
commits one version holding only the new rows, partitioned by month.  The
stream reads landed match documents file by file, and each micro-batch is
appended with its batch id as the version number: a micro-batch replayed
after a failure finds its version committed and writes nothing.

No watermark is set: a match is admitted only once it is finished, which can
be weeks after its start, and a watermark on match time would drop it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators.feed import CONTEST_COLUMNS, CONTEST_SCHEMA, complete_deliveries, ingest_documents
from mapduel.operators.incremental import with_month
from mapduel.streaming import store

# Delivered ids are stored in partitions of this many consecutive ids.
SPAN = 1 << 16


def id_span() -> Column:
    return F.floor(F.col("id") / SPAN).alias("span")


class ContestStore:
    """The played-map contest table kept as committed append versions.

    By default the first delivery of a match decides whether it is admitted, so
    appends in any number equal one run over the whole feed.  A store that is
    ``patient`` passes over incomplete deliveries: a match that first arrives
    unfinished is added when a finished delivery follows.
    """

    def __init__(self, spark: SparkSession, root: str, patient: bool = False):
        self.spark = spark
        self.patient = patient
        self.root = root.rstrip("/")
        self.delivered_root = f"{self.root}-delivered"

    def read(self, upto: int | None = None) -> DataFrame:
        """All committed rows (up to version ``upto``)."""
        return store.read_versions(self.spark, self.root, CONTEST_SCHEMA, upto).select(*CONTEST_COLUMNS)

    def delivered(self, batch: DataFrame, upto: int) -> DataFrame:
        """Ids delivered up to version ``upto``, from the spans that ``batch`` has ids in.

        Match ids rise with time, so an append of new matches reads few spans,
        however many matches are stored.
        """
        spans = [r.span for r in batch.select(id_span()).distinct().collect()]
        known = store.read_versions(self.spark, self.delivered_root, "id bigint, span bigint", upto)
        return known.where(F.col("span").isin(spans)).select("id")

    def append(
        self,
        batch: DataFrame,
        rankings: DataFrame,
        aliases: DataFrame,
        as_of: dt.datetime | str | None = None,
        version: int | None = None,
    ) -> dict:
        """Append the rows of admitted matches that ``batch`` delivers first.

        The ids of all deliveries that could decide are remembered, so a later
        one adds nothing.

        Returns a report: documents read, rows written, ids skipped as
        already stored, and whether the version was committed (False for a
        replayed version).  If the write fails the store is unchanged.
        """
        existing = store.versions(self.spark, self.root)
        if version is None:
            version = (existing[-1] + 1) if existing else 0
        if version in existing:
            return {"version": version, "committed": False, "documents": 0, "rows": 0, "skipped_ids": 0}
        documents = batch.count()
        if self.patient:
            batch = complete_deliveries(batch, as_of)
        delivered = self.delivered(batch, version - 1)
        skipped = batch.select("id").distinct().join(delivered, "id", "left_semi")
        first = batch.join(delivered, "id", "left_anti")
        # Before the rows: a replay after a failure in between finds the same earlier versions.
        ids = first.select("id", id_span()).distinct().repartition("span")
        store.commit(self.spark, ids, self.delivered_root, version, partition_by=["span"])
        fresh = ingest_documents(first, rankings, aliases, as_of).persist()
        rows = fresh.count()
        committed = store.commit(self.spark, with_month(fresh), self.root, version, partition_by=["month"])
        report = {
            "version": version,
            "committed": committed,
            "documents": documents,
            "rows": rows,
            "skipped_ids": skipped.count(),
        }
        fresh.unpersist()
        return report


def feed_stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Landed match documents (Parquet files) as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_ingest_stream(
    spark: SparkSession,
    landing: str,
    schema,
    contest_store: ContestStore,
    rankings: DataFrame,
    aliases: DataFrame,
    checkpoint: str,
    as_of: dt.datetime | str | None = None,
    files_per_batch: int | None = None,
) -> list[dict]:
    """Process every file available now, then stop.  Progress lives in
    ``checkpoint``; calling again resumes after the last processed file."""
    reports: list[dict] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports.append(contest_store.append(batch, rankings, aliases, as_of, version=int(batch_id)))

    query = (
        feed_stream(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return reports

