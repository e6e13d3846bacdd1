"""Encoding, decoding and counting against the library that owns the vocabulary file."""

from __future__ import annotations

import hashlib
from array import array

import pytest
from tokenizers import Tokenizer

from mapduel.llm import bpe, token_counts

TEXTS = [
    None, "", " ", "\n\n  x ", "It's we'll they've", "Ünïcödé 日本語 テキスト 🙂👍🏽", "a<|endoftext|>b <|endoftext|>", "aaaa" * 5000,
    "x = 12345;  // note\t\r\n", "THE THE the", "THE THE the",
]


@pytest.fixture(scope="module")
def path():
    return bpe.vocabulary_path("byte_bpe_50k.json")


def test_ids_and_text_match_the_library(spark, make_docs, path):
    library = Tokenizer.from_file(path)
    docs = make_docs(TEXTS)
    coded = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    assert coded.columns == [*docs.columns, "token_ids", "decoded"]
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert list(array("I", bytes(row.token_ids))) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    for row in bpe.encoding_digests(docs, path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest())


def test_counts_match_and_replace_a_clashing_column(spark, make_docs, path):
    library = Tokenizer.from_file(path)
    docs = make_docs(TEXTS).withColumnRenamed("n_chars", "n_tokens")
    rows = token_counts.with_token_counts(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    budget = {r.doc_id: r for r in token_counts.token_budget(docs, path).collect()}
    assert budget[7].over_limit and not budget[0].over_limit and budget[5].n_bytes == len(TEXTS[5].encode())
    assert token_counts.token_budget(make_docs([]), path).count() == 0


def test_whole_tokens_are_proved_by_merging(path):
    codec = bpe.BytePairCodec.from_file(path)
    whole = token_counts.whole_tokens(codec)
    assert " the" in whole and all(len(codec.merge(w.encode())) == 1 for w in sorted(whole)[::500])


def test_every_code_point_splits_as_in_the_library():
    path = bpe.vocabulary_path("byte_bpe_50k.json")
    codec, library = bpe.BytePairCodec.from_file(path), Tokenizer.from_file(path)
    points = [chr(c) for c in [*range(0x20, 0xD800), *range(0xE000, 0x35000), *range(0xE0000, 0xE0200)]]
    for start in range(0, len(points), 5000):
        text = "".join(f"a{c}'s 1{c} !{c}{c}" for c in points[start : start + 5000])
        assert list(memoryview(codec.encode(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids, hex(ord(points[start]))
