"""Byte-pair encoding and decoding of whole texts.

A pre-token is merged with a priority queue of merge ranks over a doubly
linked list of symbols: the queue hands out the best merge, entries whose pair
has changed meanwhile are skipped, and a merge only touches its two
neighbours.  A pre-token of n bytes takes O(n log n) steps, so one endless
word costs no more per byte than prose.  Decoding joins the vocabulary's byte
strings.

The vocabulary file is read where the job is planned and broadcast; its size
is that of the vocabulary and does not depend on the data.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

# How byte-level vocabularies split text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Remembered pre-tokens per Python worker; beyond it the memory starts anew.
MEMORY_ENTRIES = 500_000
MEMORY_KEY_CHARS = 48

# Bits for a place in a pre-token in an entry of the merge queue; a text has fewer than 2**31 bytes.
PLACE_BITS = 32
PLACE_MASK = (1 << PLACE_BITS) - 1


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the code
    points from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def unknown_letters() -> str:
    """Letters and numbers here that the tokenizers library's tables lack, as ranges of a character class.

    Unicode grows, and the two libraries follow it at their own pace.
    """
    missing = []
    for start, category in (("a", "L"), ("1", "N")):
        known = regex.findall(rf"\p{{{category}}}", "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])))
        pieces = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f" {start}{c}" for c in known))
        joined = {end // 3 for _, (begin, end) in pieces if end - begin == 3}
        missing += [ord(c) for i, c in enumerate(known, 1) if i not in joined]
    runs: list[list[int]] = []
    for point in sorted(missing):
        if runs and runs[-1][1] == point - 1:
            runs[-1][1] = point
        else:
            runs.append([point, point])
    return "".join(f"{chr(low)}-{chr(high)}" for low, high in runs)


class Remembered(dict):
    """Results of ``make`` by pre-token, forgotten together when there are too many.

    Those in ``known`` are there from the start and stay.
    """

    def __init__(self, make: Callable[[str], object], known: Mapping[str, object] | None = None):
        super().__init__(known or {})
        self.make, self.known = make, known or {}

    def __missing__(self, key: str):
        value = self.make(key)
        if len(key) <= MEMORY_KEY_CHARS:
            if len(self) >= MEMORY_ENTRIES + len(self.known):
                self.clear()
                self.update(self.known)
            self[key] = value
        return value


class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary file in JSON form."""

    def __init__(self, vocabulary: dict[str, int], merges: list, specials: dict[str, int]):
        symbols = byte_symbols()
        size = max([*vocabulary.values(), *specials.values()]) + 1
        self.pieces = [b""] * size
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(symbols[c] for c in token)
        for token, number in specials.items():
            self.pieces[number] = token.encode()
        self.byte_ids = [0] * 256
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocabulary[char]
        # (left id, right id) packed in one integer -> rank, and the id that each rank makes
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocabulary[left] << 32 | vocabulary[right], rank)
            self.merged.append(vocabulary[left + right])
        self.specials = specials
        self.symbols = unknown_letters()
        self._ready()

    def _ready(self) -> None:
        self.pattern = regex.compile(PRE_TOKEN)
        self.unknown = re.compile(f"[{self.symbols}]" if self.symbols else "(?!)")
        by_length = sorted(self.specials, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")").split if by_length else None
        self.packed = Remembered(lambda word: array("I", self.merge(word.encode())).tobytes())

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("pattern", "unknown", "special_split", "packed")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._ready()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        return cls(spec["model"]["vocab"], spec["model"]["merges"], specials)

    def split(self, text: str) -> list[str]:
        """Pre-tokens of a text; letters that the vocabulary's library lacks count as symbols."""
        if text.isascii() or not self.unknown.search(text):
            return self.pattern.findall(text)
        # One symbol stands in for each, so places stay the same.
        return [text[slice(*m.span())] for m in self.pattern.finditer(self.unknown.sub("§", text))]

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one pre-token."""
        ids = [self.byte_ids[b] for b in data]
        last = len(ids) - 1
        if last < 1:
            return ids
        rank_of, merged_id, pop, push = self.ranks.get, self.merged, heapq.heappop, heapq.heappush
        before, after = list(range(-1, last)), [*range(1, last + 1), -1]
        # A queue entry is one integer: the rank, then the place of the left symbol.
        found = [rank_of(a << 32 | b) for a, b in pairwise(ids)]
        queue = [rank << PLACE_BITS | i for i, rank in enumerate(found) if rank is not None]
        heapq.heapify(queue)
        while queue:
            entry = pop(queue)
            i = entry & PLACE_MASK
            j = after[i]
            # One side may have been merged away or changed since.
            if j < 0 or ids[i] < 0 or rank_of(ids[i] << 32 | ids[j]) != entry >> PLACE_BITS:
                continue
            merged = ids[i] = merged_id[entry >> PLACE_BITS]
            ids[j] = -1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                rank = rank_of(merged << 32 | ids[k])
                if rank is not None:
                    push(queue, rank << PLACE_BITS | i)
            h = before[i]
            if h >= 0:
                rank = rank_of(ids[h] << 32 | merged)
                if rank is not None:
                    push(queue, rank << PLACE_BITS | h)
        return [x for x in ids if x >= 0]

    def parts(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text cut at special strings: (text, None) or (special string, id)."""
        if self.special_split is None or not any(s in text for s in self.specials):
            yield text, None
            return
        for part in self.special_split(text):
            if part:
                yield part, self.specials.get(part)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        packed = self.packed
        return b"".join(
            array("I", [special]).tobytes() if special is not None else b"".join(map(packed.__getitem__, self.split(part)))
            for part, special in self.parts(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text whose token ids are ``ids``; broken UTF-8 becomes U+FFFD."""
        numbers = array("I")
        numbers.frombytes(ids)
        return b"".join(map(self.pieces.__getitem__, numbers)).decode("utf-8", "replace")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_codec(spark: SparkSession, path: str):
    """The codec of the file at ``path``, broadcast to the executors."""
    return spark.sparkContext.broadcast(BytePairCodec.from_file(path))


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in the binary column ``ids``.

    Ids are packed as little-endian unsigned 32-bit integers.  A null or empty
    text has no tokens.  Special strings inside a text become their own id.
    A column already named ``ids`` is replaced.
    """
    codec = shared_codec(docs.sparkSession, path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([codec.value.encode(t.as_py() or "") for t in texts], pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the packed ``ids`` stand for; null ids give an empty text."""
    codec = shared_codec(docs.sparkSession, path)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([codec.value.decode(p.as_py() or b"") for p in packed], pa.string())

    return docs.withColumn(text, decode(F.col(ids)))


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: number of tokens, hash of the ids and hash of the decoded text."""
    codec = shared_codec(docs.sparkSession, path)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        counts, hashes, decoded = [], [], []
        for t in texts:
            ids = codec.value.encode(t.as_py() or "")
            counts.append(len(ids) // 4)
            hashes.append(hashlib.sha256(ids).hexdigest())
            decoded.append(hashlib.sha256(codec.value.decode(ids).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return docs.select("doc_id", digest("text").alias("digest")).select("doc_id", "digest.*")
