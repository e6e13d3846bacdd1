"""Reading the Parquet tables of a data folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables have a fixed size for a given data set; growing tables
# (feeds, logs, predictions) gain rows with the data.
DIMENSIONS = ("teams", "rankings", "team_aliases", "players", "models")

# Broadcast limit for dimension tables, in rows.  Above it joins fall back to
# a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_in_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its file order exposed as ``_file`` and ``_row``.

    Parquet keeps a row index per file, so "table order" is
    ``(_file, _row)`` regardless of how Spark splits the scan.
    """
    df = table(spark, data_dir, name)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check runs a small count job (it stops after ``max_rows + 1`` rows).
    A larger table is returned unmarked, so the join stays a shuffle join
    and adaptive execution decides at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
