"""Readers and writers for the file formats around the contest tables.

Tables are headed CSV or Parquet; match documents arrive as JSON wrapped in
``{"results": [...]}``; rankings are a JSON array; reports keyed by map or
model are JSON objects that may contain bare ``NaN`` or be empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEAM = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
STATUS = T.StructType([T.StructField("status", T.StringType()), T.StructField("end_date", T.StringType())])
VETO = T.StructType(
    [
        T.StructField("choice_type", T.IntegerType()),
        T.StructField("order", T.IntegerType()),
        T.StructField("team_id", T.LongType()),
        T.StructField(
            "maps", T.StructType([T.StructField("name", T.StringType()), T.StructField("map_name", T.StringType())])
        ),
    ]
)
GAME = T.StructType(
    [
        T.StructField("map_name", T.StringType()),
        T.StructField("team1_score", T.IntegerType()),
        T.StructField("team2_score", T.IntegerType()),
        T.StructField(
            "winner_team_clan",
            T.StructType([T.StructField("team", T.StructType([T.StructField("id", T.LongType())]))]),
        ),
    ]
)
MATCH_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tier_rank", T.IntegerType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("discipline_id", T.IntegerType()),
        T.StructField("team1", TEAM),
        T.StructField("team2", TEAM),
        T.StructField("series", STATUS),
        T.StructField("tournament", STATUS),
        T.StructField("match_maps", T.ArrayType(VETO)),
        T.StructField("games", T.ArrayType(GAME)),
        T.StructField("player_ids", T.ArrayType(T.LongType())),
    ]
)
RANKING = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A headed CSV table; with no schema the types are inferred."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_table_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """A headed CSV table in a fixed column order."""
    df.select(*(columns or df.columns)).write.mode("errorifexists").option("header", "true").csv(path)


def read_match_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Match documents from JSON files holding ``{"results": [...]}``.

    Returns ``(documents, rejected)``: documents parsed with the declared
    nested schema, one row per element of ``results``; rejected holds the
    raw text of files that do not parse or have another shape.
    """
    envelope = T.StructType(
        [T.StructField("results", T.ArrayType(MATCH_DOCUMENT)), T.StructField("_corrupt", T.StringType())]
    )
    raw = (
        spark.read.schema(envelope)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .json(path)
        .withColumn("_source", F.input_file_name())
    )
    raw = raw.cache()
    bad = raw.where(F.col("_corrupt").isNotNull() | F.col("results").isNull()).select("_source", "_corrupt")
    docs = raw.where(F.col("_corrupt").isNull()).select(F.explode("results").alias("d")).select("d.*")
    return docs, bad


def read_rankings(spark: SparkSession, path: str) -> DataFrame:
    """The tracked-team list: a JSON array of ``name, id, slug, rank``."""
    return spark.read.schema(RANKING).option("multiLine", "true").json(path)


def read_keyed_report(spark: SparkSession, path: str, value_schema: str) -> DataFrame:
    """A JSON object keyed by map or model, as ``key`` plus the value's
    fields.  Bare ``NaN`` is read as not-a-number; an empty object gives no
    rows."""
    text = spark.read.option("wholetext", "true").text(path)
    parsed = text.select(
        F.from_json(F.col("value"), f"map<string, struct<{value_schema}>>", {"allowNonNumericNumbers": "true"}).alias("m")
    )
    return parsed.select(F.explode("m").alias("key", "v")).select("key", "v.*")


def write_json_report(df: DataFrame, path: str, key: str | None = None) -> None:
    """Rows as JSON records, or, with ``key``, one JSON object keyed by that
    column (the report must be small: it is written as one file)."""
    if key is None:
        df.write.mode("errorifexists").json(path)
        return
    others = [c for c in df.columns if c != key]
    keyed = df.agg(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.struct(*others)))).alias("m"))
    keyed.select(F.to_json("m").alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def write_partitioned(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Parquet partitioned by the month (``yyyy-MM``) of ``date_col``."""
    out = df.withColumn("month", F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit("unknown")))
    out.write.mode("errorifexists").partitionBy("month").parquet(path)
