"""Jobs that write their results and return a small report.

The query jobs elsewhere return DataFrames; these run them end to end the
way a scheduled pipeline would: compute, validate, write to ``out``, report.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mapduel.operators import feed as feed_ops
from mapduel.operators.snapshots import parse_payloads
from mapduel.plans import contests, evaluation, scoring
from mapduel.plans.profiling import violations
from mapduel.sources.files import read_match_documents, write_partitioned
from mapduel.sources.tables import bounded_broadcast, table

DEFAULT_AS_OF = "2027-01-01 12:00:00"


def ingest_report(spark: SparkSession, feed, rankings, aliases, out: str, as_of: str = DEFAULT_AS_OF, rejected: int = 0) -> dict:
    """Ingest ``feed`` into a month-partitioned contest table at ``out``."""
    feed = feed.persist()
    read = feed.count()
    docs = feed_ops.first_delivery(feed, feed_ops.INGEST_COLUMNS).persist()
    unique = docs.count()
    admitted = docs.where(
        (F.col("discipline_id") == 1) & feed_ops.recent_predicate(as_of) & feed_ops.finished_predicate(as_of)
    )
    rows = feed_ops.flatten_documents(admitted, rankings, aliases)
    write_partitioned(rows, out)
    written = spark.read.parquet(out).count()
    report = {
        "documents_read": read,
        "documents_rejected": rejected,
        "duplicates_dropped": read - unique,
        "filtered_out": unique - admitted.count(),
        "rows_written": written,
    }
    docs.unpersist()
    feed.unpersist()
    return report


def ingest_match_feed(spark: SparkSession, data_dir: str, out: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Landed Parquet feed of ``data_dir`` to a contest table at ``out``."""
    rankings = bounded_broadcast(table(spark, data_dir, "rankings"))
    aliases = bounded_broadcast(table(spark, data_dir, "team_aliases"))
    return ingest_report(spark, table(spark, data_dir, "match_feed"), rankings, aliases, out, as_of)


def ingest_json_documents(spark: SparkSession, json_path: str, data_dir: str, out: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Landed JSON documents (``{"results": [...]}``) to a contest table;
    files that do not parse are counted and set aside."""
    docs, bad = read_match_documents(spark, json_path)
    docs = docs.withColumn("fetched_for", F.lit(None).cast("bigint")).withColumn(
        "fetched_at", F.lit(None).cast("timestamp")
    )
    rankings = bounded_broadcast(table(spark, data_dir, "rankings"))
    aliases = bounded_broadcast(table(spark, data_dir, "team_aliases"))
    return ingest_report(spark, docs, rankings, aliases, out, as_of, rejected=bad.count())


def build_ml_dataset(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the contest table and report its rule violations."""
    table_df = contests.build_ml_dataset(spark, data_dir)
    table_df.write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    return {r.rule: r.violations for r in violations(written).collect()}


def threshold_tuning(spark: SparkSession, data_dir: str, out: str) -> int:
    """Write tuned thresholds as one long table keyed by (model, map)."""
    evaluation.threshold_tuning(spark, data_dir).select("model", "map", "threshold", "tn", "fp", "fn", "tp").write.mode(
        "errorifexists"
    ).parquet(out)
    return spark.read.parquet(out).count()


def platt_calibration(spark: SparkSession, data_dir: str, out: str) -> int:
    """Store each calibrator as a row keyed by model."""
    evaluation.platt_calibration(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).count()


def batch_predictions(spark: SparkSession, data_dir: str, out: str) -> int:
    """Write the long prediction table."""
    scoring.batch_predictions(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).count()


def routed_inference(spark: SparkSession, data_dir: str, out: str) -> int:
    """Write the scoring rows with ``pred_probability`` and ``pred_label`` added."""
    rows = table(spark, data_dir, "inference_rows")
    scored = scoring.routed_inference(spark, data_dir)
    result = rows.join(scored.select("row_id", "pred_probability", "pred_label"), "row_id", "left")
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).count()


def parse_snapshot_payloads(spark: SparkSession, data_dir: str, out: str, quarantine: str) -> dict:
    """Write parsed polls and, with a reason, the polls that do not parse."""
    valid, rejected = parse_payloads(table(spark, data_dir, "snapshots"))
    valid.write.mode("errorifexists").parquet(out)
    rejected.write.mode("errorifexists").parquet(quarantine)
    return {"parsed": spark.read.parquet(out).count(), "rejected": spark.read.parquet(quarantine).count()}

