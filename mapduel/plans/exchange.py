"""Jobs that hand tables to other tools as files and read them back.

Contest tables go out as headed CSV, predictions come in as CSV of unknown
types, per-map thresholds go out as one JSON object keyed by model and map.
Each job writes below the checkpoint folder and returns what a reader of
the written files gets, so a round trip can be checked against the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.operators.contests import CONTEST_COLUMNS
from mapduel.plans.contests import contest_table
from mapduel.plans.evaluation import threshold_tuning
from mapduel.session import scratch_path
from mapduel.sources import files
from mapduel.sources.tables import table

THRESHOLD_FIELDS = "threshold double, tn bigint, fp bigint, fn bigint, tp bigint"


def write_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contest table written as headed CSV in its column order, read
    back with the table's own types."""
    contests = contest_table(spark, data_dir).select(*CONTEST_COLUMNS)
    path = scratch_path(spark, "contests-csv")
    files.write_table_csv(contests, path)
    return files.read_table_csv(spark, path, contests.schema)


def read_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions exchanged as headed CSV and read back with
    inferred types, as a tool receiving an unknown CSV would."""
    path = scratch_path(spark, "predictions-csv")
    files.write_table_csv(table(spark, data_dir, "predictions"), path)
    return files.read_table_csv(spark, path)


def write_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, map) thresholds and test confusion counts written as one
    JSON object keyed ``model/map`` and read back as rows.

    The object holds one entry per model and map, so its size is fixed by
    the number of models and maps, not by the rows scored.
    """
    report = threshold_tuning(spark, data_dir)
    keyed = report.select(
        F.concat_ws("/", F.col("model"), F.coalesce(F.col("map"), F.lit(""))).alias("key"),
        "threshold",
        "tn",
        "fp",
        "fn",
        "tp",
    )
    path = scratch_path(spark, "threshold-report")
    files.write_json_report(keyed, path, key="key")
    return files.read_keyed_report(spark, path, THRESHOLD_FIELDS)
