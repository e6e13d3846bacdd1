"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.llm import bpe, disclosure, line_templates, packing, quality_ratio, shingle_join, token_counts
from mapduel.llm.expressions import row_key
from mapduel.llm.queries import VOCABULARY
from mapduel.session import materialize
from mapduel.sources.tables import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, by labels of trusted texts."""
    ratios = quality_ratio.log_ratios(docs, quality_ratio.trusted_ids(table(spark, sf_dir, "labels")))
    return quality_ratio.with_quality(docs, ratios).where("quality.kept").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs; those with nothing else go."""
    cleaned = line_templates.without_recurring_lines(docs)
    left = cleaned.where((F.col("n_dropped_lines") == 0) | (F.btrim("text") != ""))
    changed = F.when(F.col("n_dropped_lines") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast("long"))
    return left.withColumn("n_chars", changed).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: 5-word shingles, similarity 0.8."""
    groups = shingle_join.similar_documents(docs)
    kept = groups.where("kept").select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", row_key("doc_id", "text")).join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def take_out_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and the terms that disclose it replaced."""
    cleaned = disclosure.without_personal_data(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(token_counts.with_token_counts(docs, bpe.vocabulary_path(VOCABULARY)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_similar),
    ("personal data", take_out_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
