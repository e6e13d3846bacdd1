"""Jobs over the tables of one data folder; each takes (spark, data_dir).

Vocabulary files come from the folder in $TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapduel.llm import bpe, disclosure, language_model, phrases, quality_ratio, secret_scan, shingle_join, token_counts, vector_links, window_packing
from mapduel.sources.tables import table

VOCABULARY = "byte_bpe_50k.json"


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return token_counts.token_budget(table(spark, data_dir, "documents"), bpe.vocabulary_path(VOCABULARY))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(table(spark, data_dir, "documents"), bpe.vocabulary_path(VOCABULARY))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return quality_ratio.quality_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language_model.language_report(table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that give it away."""
    return disclosure.personal_data_report(table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: 4-word shingles, similarity 0.85."""
    groups = shingle_join.similar_documents(table(spark, data_dir, "documents"), width=4, percent=85)
    return groups.select(groups["id"].alias("doc_id"), "n_shingles", "component_id")


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and representative of every embedding at a cosine of 0.9."""
    return vector_links.link_vectors(table(spark, data_dir, "embeddings"))


def pack_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each ended by id 0, in sequences of 1024 tokens without padding."""
    return window_packing.pack_windows(table(spark, data_dir, "documents"), bpe.vocabulary_path(VOCABULARY))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of every language."""
    return phrases.collocations(table(spark, data_dir, "documents"))
