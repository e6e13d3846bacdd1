"""Token counts of whole texts without encoding most of them.

A byte-pair vocabulary holds many strings that encode alone as exactly one
token.  Which ones is proved once, by merging every vocabulary string with the
full rules where the job is planned.  A pre-token in that set counts as one
without a merge; only the rest is merged.  Most of the rest are words of a few
letters, where looking through all pairs for the best one is quicker than
keeping a queue.
"""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.llm.bpe import BytePairCodec, Remembered

# Bytes up to which a pre-token is merged without a queue; the count is the same.
SHORT = 32
NO_MERGE = 1 << 62


def merged_length(codec: BytePairCodec, data: bytes) -> int:
    """The number of tokens of one pre-token."""
    if len(data) > SHORT:
        return len(codec.merge(data))
    ids, rank_of = [codec.byte_ids[b] for b in data], codec.ranks.get
    ranks = [rank_of(a << 32 | b, NO_MERGE) for a, b in pairwise(ids)]
    while ranks and (rank := min(ranks)) != NO_MERGE:
        i = ranks.index(rank)
        ids[i] = codec.merged[rank]
        del ids[i + 1], ranks[i]
        if i:
            ranks[i - 1] = rank_of(ids[i - 1] << 32 | ids[i], NO_MERGE)
        if i < len(ranks):
            ranks[i] = rank_of(ids[i] << 32 | ids[i + 1], NO_MERGE)
    return len(ids)


def whole_tokens(codec: BytePairCodec) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    found = set()
    for number, piece in enumerate(codec.pieces):
        try:
            token = piece.decode()
        except UnicodeDecodeError:
            continue  # part of a character: never a pre-token
        if token and codec.split(token) == [token] and codec.merge(piece) == [number]:
            found.add(token)
    return frozenset(found)


class TokenCounter:
    """Counts tokens: one for each proved pre-token, merges for the others."""

    def __init__(self, codec: BytePairCodec):
        self.codec, self.whole = codec, whole_tokens(codec)
        self._ready()

    def _ready(self) -> None:
        self.tokens = Remembered(lambda word: merged_length(self.codec, word.encode()), dict.fromkeys(self.whole, 1))

    def __getstate__(self):
        return {"codec": self.codec, "whole": self.whole}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._ready()

    def count(self, text: str) -> int:
        total, tokens = 0, self.tokens
        for part, special in self.codec.parts(text):
            total += 1 if special is not None else sum(map(tokens.__getitem__, self.codec.split(part)))
        return total


def with_token_counts(docs: DataFrame, path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text under the vocabulary at ``path``.

    A null or empty text has 0 tokens.  A special string inside a text is one
    token.  A column already named ``count`` is replaced.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(BytePairCodec.from_file(path)))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([counter.value.count(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn(count, tokens(F.col(text)))


def token_budget(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    sized = docs.select("doc_id", "text").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return with_token_counts(sized, path).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
