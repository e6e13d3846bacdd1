"""Incremental maintenance of the contest tables.

New deliveries are appended without touching stored rows; the feature table
is recomputed over all rows (a late match changes every later feature of
both teams) while split labels already assigned are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_month(df: DataFrame) -> DataFrame:
    """Partition column ``month`` (``yyyy-MM`` of the date; ``unknown`` if undated)."""
    return df.withColumn("month", F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("unknown")))

