"""Collocations: phrases whose words meet far more often than chance would have it.

Counting every phrase of up to five words takes a suffix tree of the corpus.  It
is built the way that lets trees outgrow memory.  Word prefixes are counted by
growing length and grouped so that the suffixes starting with them fit a memory
budget; a prefix that is too frequent for it is extended by a word.  Each group
then builds its own subtree, truncated to five words, and the count of a phrase
is the total of the leaves below it.

A phrase is never more frequent than its parts, so suffixes end where a prefix or
a part of it is known to be too rare.  Counts of prefixes are kept by hash in
tables of bounded size; a rare prefix that they let through costs room and
changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapduel.session import materialize

LONGEST = 5
# Suffixes in a group of prefixes, about.
BUDGET = 1_000_000
# Text worked on at a time, in bytes.
CHUNK = 2**22
# Words in the prefixes that are counted to leave out rare ones.
COUNTED = 3
# Hash buckets for the counts of prefixes: one for so many words of text, within bounds.
WORDS_A_BUCKET, FEWEST_BUCKETS, MOST_BUCKETS = 256, 2**16, 2**27
FACTOR = np.uint64(0x9E3779B97F4A7C15)

SPACE, STOP = 0x20, 0x2E
# Upper case to lower case, tabs to spaces, and all that ends a piece to a full stop.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 10)


def folded_chunks(texts: list[str], chunk: int = CHUNK) -> Iterator[bytes]:
    """The texts joined, folded and cut between pieces into parts of about ``chunk`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text.encode().translate(FOLDED))
        size += len(held[-1]) + 1
        if size >= chunk:
            data, at = b".".join(held), 0
            while len(data) - at > chunk and (end := data.find(b".", at + chunk)) >= 0:
                yield data[at:end]
                at = end
            yield data[at:]
            held, size = [], 0
    yield b".".join(held)


def words_and_pieces(data: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a folded chunk and the number of the piece that each is in."""
    values = np.frombuffer(data, np.uint8)
    inside = (values != SPACE) & (values != STOP)
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    offsets = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values[inside])])
    return words.dictionary_encode(), np.cumsum(values == STOP)[starts]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    """Words and pieces of each chunk of the ``lang, text`` rows, one language at a time."""
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts[lang].append(text.as_py() or "")
        for lang, found in texts.items():
            for data in folded_chunks(found):
                words, pieces = words_and_pieces(data)
                if len(words):
                    yield lang, words, pieces


def counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, _ in by_language(batches):
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.record_batch({"lang": pa.repeat(lang, len(counts)), "phrase": words.dictionary, "n": counts.astype(np.int64)})


class Prefixes:
    """Which prefixes are frequent, and which group a suffix belongs to."""

    def __init__(self, buckets: int, slots: int):
        self.buckets, self.slots = np.uint64(buckets), slots
        self.frequent: list[np.ndarray] = []  # by words in the prefix: a bit for each bucket
        self.heavy: list[np.ndarray] = []  # and the slots that are over the budget

    def learn(self, counts: pa.Table, budget: int) -> None:
        """Take in the counts of prefixes one word longer: ``at, bits, n`` for each 64 buckets."""
        at = counts["at"].to_numpy()
        bits, load = np.zeros(int(self.buckets) // 64, np.uint64), np.zeros(self.slots)
        bits[at] = counts["bits"].to_numpy().view(np.uint64)
        np.add.at(load, at % self.slots, counts["n"].to_numpy())
        self.frequent.append(bits)
        self.heavy.append(load > budget)

    def hashed_words(self, lang: str, words: pa.DictionaryArray) -> np.ndarray:
        start = crc32(lang.encode() + b"\0")
        return np.array([crc32(w.encode(), start) for w in words.dictionary.to_pylist()], np.uint64)

    def reach(self, hashes: np.ndarray, pieces: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """From each word on, how many words may be a frequent phrase, and their hash at ``longest`` words.

        Prefixes of lengths that are not counted yet pass if their two parts do.
        """
        count = len(hashes)
        prefix, going, length = np.zeros(count, np.uint64), np.ones(count, bool), np.zeros(count, np.int64)
        for k in range(longest):
            prefix = prefix[: count - k] * FACTOR + hashes[k:]
            going = (going[:-1] & going[1:] & (pieces[k:] == pieces[: count - k])) if k else going
            if k < len(self.frequent):
                bucket = prefix % self.buckets
                going = going & (self.frequent[k][bucket >> np.uint64(6)] >> (bucket & np.uint64(63)) & np.uint64(1)).astype(bool)
            length[: len(going)][going] = k + 1
            if not len(going):
                break
        return length, prefix

    def groups(self, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The group of each suffix: the slot of its shortest prefix that fits the budget, and that prefix's length.

        ``places`` holds the words of each suffix, ended by -1.  A suffix that
        ends before its prefix fits counts as one word longer.
        """
        depth, slot = np.ones(len(places), np.int64), np.zeros(len(places), np.int64)
        prefix, searching = np.zeros(len(places), np.uint64), np.ones(len(places), bool)
        for k in range(LONGEST):
            searching &= places[:, k] >= 0
            prefix[searching] = prefix[searching] * FACTOR + hashes[places[searching, k]]
            slot[searching] = (prefix[searching] % self.buckets >> np.uint64(6)).astype(np.int64) % self.slots
            if k == len(self.heavy):
                break
            searching &= self.heavy[k][slot]
            depth[searching] += 1
        return depth * self.slots + slot


def subtree(rows: pa.Table, slots: int, least: int) -> pa.Table:
    """Counts of the phrases of one group of prefixes, from the leaves upwards.

    Phrases shorter than the group's prefixes have leaves in other groups as well.
    """
    whole = rows["group"][0].as_py() // slots
    leaves = rows.select(["lang", "phrase", "n"]).append_column("words", pc.add(pc.count_substring(rows["phrase"], " "), 1))
    nodes, found = leaves.slice(0, 0), []
    for k in range(LONGEST, 1, -1):
        level = pa.concat_tables([nodes.select(["lang", "phrase", "n"]), leaves.filter(pc.equal(leaves["words"], k)).select(["lang", "phrase", "n"])])
        nodes = level.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        found.append(nodes.filter(pc.greater_equal(nodes["n"], least if k >= whole else 0)))
        shorter = pc.list_element(pc.split_pattern(nodes["phrase"], " ", max_splits=1, reverse=True), 0)
        nodes = nodes.set_column(nodes.column_names.index("phrase"), "phrase", shorter)
    return pa.concat_tables([t.select(["lang", "phrase", "n"]) for t in found])


def phrase_counts(docs: DataFrame, words: DataFrame, least: int, budget: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of two to five words that occur ``least`` times or more.

    ``docs`` holds ``lang, text`` and ``words`` the counts of their words.
    """
    context = docs.sparkSession.sparkContext
    total = words.agg(F.sum("n")).first()[0] or 0
    buckets = min(MOST_BUCKETS, max(FEWEST_BUCKETS, 1 << (total // WORDS_A_BUCKET).bit_length()))
    prefixes = Prefixes(buckets, min(buckets // 64, 4 * total // budget + 1))

    def counted_prefixes(batches):
        longest = len(known.value.frequent) + 1
        for lang, found, pieces in by_language(batches):
            length, prefix = known.value.reach(known.value.hashed_words(lang, found)[found.indices.to_numpy()], pieces, longest)
            bucket, n = np.unique(prefix[length[: len(prefix)] == longest] % known.value.buckets, return_counts=True)
            yield pa.record_batch({"bucket": bucket.astype(np.int64), "n": n})

    counts = words.select((F.crc32(F.concat("lang", F.lit("\0"), "phrase").cast("binary")) % buckets).alias("bucket"), "n")
    while True:
        bit = F.when(F.col("n") >= least, F.expr("shiftleft(1L, cast(bucket % 64 as int))")).otherwise(0)
        summed = counts.groupBy("bucket").agg(F.sum("n").alias("n"))
        prefixes.learn(summed.groupBy(F.shiftright("bucket", 6).alias("at")).agg(F.bit_or(bit).alias("bits"), F.sum("n").alias("n")).toArrow(), budget)
        known = context.broadcast(prefixes)
        # longer prefixes are only counted where shorter ones are too frequent for a group
        if len(prefixes.frequent) == LONGEST or len(prefixes.frequent) >= COUNTED and not prefixes.heavy[-1].any():
            break
        counts = docs.mapInArrow(counted_prefixes, "bucket long, n long")

    def suffixes(batches):
        for lang, found, pieces in by_language(batches):
            codes, hashes = found.indices.to_numpy(), known.value.hashed_words(lang, found)
            length, _ = known.value.reach(hashes[codes], pieces, LONGEST)
            starts = np.flatnonzero(length > 1)
            places = {str(k): np.where(length[starts] > k, codes[np.minimum(starts + k, len(codes) - 1)], -1) for k in range(LONGEST)}
            distinct = pa.table(places).group_by(list(places), use_threads=False).aggregate([([], "count_all")])
            columns = [distinct[k].to_numpy() for k in places]
            parts = [found.dictionary.take(pa.array(c, mask=c < 0)) for c in columns]
            yield pa.record_batch({
                "group": known.value.groups(np.column_stack(columns), hashes), "lang": pa.repeat(lang, len(distinct)),
                "phrase": pc.binary_join_element_wise(*parts, " ", null_handling="skip"), "n": distinct["count_all"].to_numpy(),
            })

    slots = prefixes.slots
    grouped = docs.mapInArrow(suffixes, "group long, lang string, phrase string, n long").groupBy("group")
    nodes = grouped.applyInArrow(lambda rows: subtree(rows, slots, least), "lang string, phrase string, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, top: int = 2000, budget: int = BUDGET) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the first ``top`` phrases of each language.

    ASCII letters are lower-cased, pieces end at ``.,;:!?`` and line ends, words
    at spaces and tabs.  A phrase has two to five words of one piece and occurs
    ``a`` times, at least ``least``.  Cut in two, its parts occur ``l`` and ``r``
    times, and among ``n`` words it is ``a * n / (l * r)`` times as frequent as
    chance would have it; ``score`` is that in thousandths, rounded down, for the
    cut where it is lowest (the first of them).  A phrase that only occurs within
    one longer phrase is left to that one.  Order is by score, then ``a``, then
    the bytes of the phrase.

    A null text is empty and a null language is ``und``.  Repeated rows count as
    often as they occur.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = materialize(docs.mapInArrow(counted_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = materialize(phrase_counts(docs, words, least, budget), "phrase-counts")
    parts = phrases.unionByName(words.where(F.col("n") >= least))

    split = F.split("phrase", " ")
    k = F.col("k")
    cuts = (
        phrases.select("lang", "phrase", F.col("n").alias("a"), split.alias("words"), F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), k), " ").alias("first"), F.array_join(F.slice("words", k + 1, F.size("words") - k), " ").alias("rest"))
        .join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "l", "r", "total")}
    score = F.expr(f"(1000 * {exact['a']} * {exact['total']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The longest phrase that hides another hides all between them, so one more word is enough to look at.
    longer = phrases.where(F.size(split) > 2).select("lang", F.col("n").alias("a"), split.alias("words"))
    ends = F.array(*(F.array_join(F.slice("words", F.lit(at), F.size("words") - 1), " ") for at in (1, 2)))
    hidden = longer.select("lang", "a", F.explode(ends).alias("phrase")).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.join(hidden, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
