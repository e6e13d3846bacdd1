"""Language identification on held-out texts, and the whole pipeline on small and odd tables."""

from __future__ import annotations

import zlib

import corpus_pipeline
from mapduel.llm import language_model
from mapduel.sources.tables import table


def test_held_out_documents_are_recognised(spark, sf_mid):
    docs = table(spark, sf_mid, "documents")
    lang = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = language_model.language_report(docs).collect()
    assert len(rows) == len(lang) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in tested) >= 0.97 * len(tested)


def test_texts_without_letters_are_undetermined(spark, make_docs):
    docs = make_docs([None, "", "123 !? —", "hello there", "x" * 200_000])
    found = {r.doc_id: r.lang_pred for r in language_model.with_language(docs, language_model.fit_languages(docs)).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "en", 4: "en"}
    assert {r.lang_pred for r in language_model.with_language(docs, language_model.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_every_stage_keeps_the_columns(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.schema.simpleString() == table(spark, odd_dir, "documents").schema.simpleString(), name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_pipeline_of_an_empty_table(spark, sf_small):
    docs = table(spark, sf_small, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame([], stage(spark, docs, sf_small).schema)
    assert docs.columns == ["sequence_id", "place", "doc_id", "first_token", "n_tokens"]
