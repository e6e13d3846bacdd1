"""Versioned Parquet folders with atomic commits.

A table is a folder of numbered versions ``v=<n>``.  A version is written
under a staging name and renamed into place when Spark has committed it, so
readers only ever see whole versions, a failed write leaves the table as it
was, and writing a version that already exists is a no-op (replays of a
micro-batch are harmless).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def commit(spark: SparkSession, df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as version ``version`` of ``root``.  Returns False (and
    writes nothing) when that version is already committed."""
    if version in versions(spark, root):
        return False
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, version_path(root, version))
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit version {version} of {root}")
    return True


def read_versions(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    """Union of all committed versions (up to ``upto``), or an empty frame."""
    vs = [v for v in versions(spark, root) if upto is None or v <= upto]
    if not vs:
        return spark.createDataFrame([], schema)
    typed = spark.createDataFrame([], schema).schema
    df = spark.read.schema(schema).option("basePath", root.rstrip("/")).parquet(*[version_path(root, v) for v in vs])
    return df.select(*[f.name for f in typed.fields])


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed version (below ``before``), or an empty frame."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, vs[-1]))
