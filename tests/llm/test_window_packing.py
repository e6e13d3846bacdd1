"""Window packing: the best fit against a plain search, and whole documents put back together."""

from __future__ import annotations

import random
from array import array
from collections import defaultdict
from zlib import crc32

from tokenizers import Tokenizer

from mapduel.llm.bpe import vocabulary_path
from mapduel.llm.queries import VOCABULARY
from mapduel.llm.window_packing import best_fit_decreasing, close_gaps, pack_windows

PATH = vocabulary_path(VOCABULARY)


def test_best_fit_equals_plain_search():
    rng = random.Random(1)
    for _ in range(30):
        capacity = rng.choice([7, 64, 100])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randrange(300))), reverse=True)
        rooms, want = [], 0
        for n in lengths:
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - n)
        found = best_fit_decreasing(lengths, capacity)
        assert sorted(capacity - sum(n for _, _, n in w) for w in found) == sorted(rooms)
        closed = close_gaps(found, capacity)
        sizes = [sum(n for _, _, n in w) for w in closed]
        assert all(n == capacity or n & (n - 1) == 0 for n in sizes)
        assert sum(n < capacity for n in sizes) <= capacity.bit_length()
        covered = sorted((i, s + k) for w in closed for i, s, n in w for k in range(n))
        assert covered == [(i, k) for i, n in enumerate(lengths) for k in range(n)]


def test_documents_are_whole_and_unpadded(spark, make_docs, prose):
    texts = [prose(i, 20 + 37 * i % 900) for i in range(120)]
    texts += [None, "", prose(1, 6000), " " * 2_000_000, "end<|endoftext|>of text", "naïve 東京 ࢏'s \x00", "w1", "w1"]
    docs = make_docs(texts).withColumnRenamed("lang", "shard").withColumnRenamed("source", "copy")
    rows = pack_windows(docs.unionByName(docs.where("doc_id = 5")), PATH).collect()
    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for doc, found in pieces.items():
        ids = array("I", library.encode(texts[doc] or "", add_special_tokens=False).ids + [0])
        times = 2 if doc == 5 else 1
        assert {r.doc_tokens for r in found} == {len(ids)}
        assert sorted(k for r in found for k in range(r.start, r.start + r.length)) == sorted([*range(len(ids))] * times)
        assert all(r.ids_crc32 == crc32(ids[r.start : r.start + r.length].tobytes()) for r in found)
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        ends = [0]
        for r in found:
            assert r.offset == ends[-1]
            ends.append(r.offset + r.length)
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0


def test_no_documents(spark, make_docs):
    assert pack_windows(make_docs([]), PATH).count() == 0
