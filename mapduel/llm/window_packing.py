"""Packing tokenised documents into training windows with next to no padding.

Best-fit decreasing: overlong documents are first cut into full windows, then
the rests are placed from the longest to the shortest, each into the open
window with the least room that still fits it.  A segment tree over the amounts
of room finds that window in a logarithm of the window's length.

What best fit leaves open is closed afterwards: the emptiest windows are taken
apart to fill the gaps of the fullest.  The last one is cut at powers of two,
lengths at which sequences need no padding.

Documents are tokenised once and dealt at random into shards of bounded size,
each packed on its own.  The token ids of a rest travel with it, so that pieces
cut later are summed from the ids themselves.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mapduel.llm.bpe import PRE_TOKEN, BytePairCodec

# Documents in a shard, about.
SHARD = 20_000
# Bytes of token ids in a batch handed back to Spark, about.
BATCH_BYTES = 2**23


class Encoder:
    """Token ids as the vocabulary's own library gives them.

    A quicker library gives the same ids; it refuses texts with extremely long
    runs of white space, which go to the first.
    """

    def __init__(self, path: str):
        codec = BytePairCodec.from_file(path)
        special = set(codec.specials.values())
        ranks = {piece: i for i, piece in enumerate(codec.pieces) if i not in special}
        self.quick = tiktoken.Encoding(path, pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=codec.specials)
        self.plain = Tokenizer.from_file(path)
        self.plain.no_truncation()
        self.plain.no_padding()

    def ids(self, text: str) -> list[int]:
        try:
            return self.quick.encode(text, allowed_special="all")
        except ValueError:
            return self.plain.encode(text, add_special_tokens=False).ids


class Rooms:
    """Open windows by the room they have left, below a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # windows below each node
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, size: int) -> int | None:
        """Remove and return a window with the least room that is at least ``size``."""
        node = self.leaves + size
        while not self.open[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces ``(item, start, length)``; ``lengths`` fall and none exceeds ``capacity``."""
    rooms, left, windows = Rooms(capacity), [], []
    for item, length in enumerate(lengths):
        window = rooms.take(length)
        if window is None:
            window = len(windows)
            windows.append([])
            left.append(capacity)
        windows[window].append((item, 0, length))
        left[window] -= length
        if left[window]:
            rooms.add(left[window], window)
    return windows


def close_gaps(windows: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """The same pieces in full windows, and a rest in windows whose lengths are powers of two."""
    filled = [sum(length for _, _, length in w) for w in windows]
    order = sorted((i for i, n in enumerate(filled) if n < capacity), key=lambda i: (-filled[i], i))
    done = [w for w, n in zip(windows, filled) if n == capacity]
    first, last = 0, len(order) - 1
    while first < last:
        window, gap = windows[order[first]], capacity - filled[order[first]]
        while gap and first < last:
            donor = windows[order[last]]
            gap -= move(donor, window, gap)
            last -= not donor
        if gap:  # this window is the last one
            break
        done.append(window)
        first += 1
    if first == last:
        rest = windows[order[first]]
        while size := sum(length for _, _, length in rest):
            part, gap = [], 1 << (size.bit_length() - 1)
            while gap:
                gap -= move(rest, part, gap)
            done.append(part)
    return done


def move(source: list[tuple[int, int, int]], target: list[tuple[int, int, int]], most: int) -> int:
    """Move the last piece of ``source``, or as many tokens of its end as ``most``; returns how many."""
    item, start, length = source.pop()
    if length > most:
        source.append((item, start, length - most))
        item, start, length = item, start + length - most, most
    target.append((item, start, length))
    return length


def cut_documents(batches: Iterator[pa.RecordBatch], encoder: Encoder, end: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Full windows of each document, summed, and its rest with the token ids."""
    rows, size = [], 0
    for batch in batches:
        key = batch.schema.field("doc_id").type
        for doc, copy, text in zip(batch["doc_id"].to_pylist(), batch["copy"].to_pylist(), batch["text"]):
            ids = array("I", encoder.ids(text.as_py() or ""))
            ids.append(end)
            data, total = memoryview(ids).cast("B"), len(ids)
            for start in range(0, total - capacity + 1, capacity):
                rows.append((doc, copy, total, start, capacity, crc32(data[4 * start : 4 * (start + capacity)]), None))
            if rest := total % capacity:
                rows.append((doc, copy, total, total - rest, rest, None, bytes(data[4 * (total - rest) :])))
            size += 4 * rest + 64 * (total // capacity)
            if size > BATCH_BYTES:
                yield record_batch(rows, ("doc_id", "copy", "doc_tokens", "start", "length", "ids_crc32", "ids"), {"doc_id": key, "ids": pa.binary()})
                rows, size = [], 0
    if rows:
        yield record_batch(rows, ("doc_id", "copy", "doc_tokens", "start", "length", "ids_crc32", "ids"), {"doc_id": key, "ids": pa.binary()})


def record_batch(rows: list[tuple], names: tuple[str, ...], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows as columns; those not in ``types`` are 64-bit integers."""
    return pa.record_batch({n: pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, zip(*rows))})


def pack_shard(rows: pa.Table, capacity: int) -> pa.Table:
    """The pieces of one shard with the sequence and offset each goes to."""
    rows = rows.sort_by([("length", "descending"), ("copy", "ascending"), ("start", "ascending")])
    shard = rows["shard"][0].as_py()
    docs, starts, lengths, sums, totals, ids = (rows[c].to_pylist() for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"))
    full = next((i for i, length in enumerate(lengths) if length < capacity), len(lengths))
    placed = [(docs[i], starts[i], capacity, sums[i], totals[i], shard << 32 | i, 0) for i in range(full)]
    for number, window in enumerate(close_gaps(best_fit_decreasing(lengths[full:], capacity), capacity), full):
        offset = 0
        for item, start, length in window:
            i = full + item
            placed.append((docs[i], starts[i] + start, length, crc32(ids[i][4 * start : 4 * (start + length)]), totals[i], shard << 32 | number, offset))
            offset += length
    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    return pa.Table.from_batches([record_batch(placed, names, {"doc_id": rows.schema.field("doc_id").type})])


def pack_windows(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024, end: int = 0) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: one row per piece of a document.

    A document is the token ids of its text under the vocabulary at ``path``,
    followed by the id ``end``; a null or empty text is that id alone.  Its
    piece of ``length`` ids from ``start`` on fills its sequence from ``offset``
    on.  A sequence holds ``capacity`` ids, or a power of two of them where the
    rest of a shard does not fill another one.  ``ids_crc32`` sums a piece's ids
    as little-endian unsigned 32-bit integers.  Repeated rows are documents of
    their own.  Other columns are not returned.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(path))
    shards = max(1, math.ceil(docs.count() / SHARD))
    # the row's position tells repeated rows apart
    numbered = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("copy"), F.col(text).alias("text"))
    key = f"doc_id {numbered.schema['doc_id'].dataType.simpleString()}"
    pieces = numbered.mapInArrow(
        lambda batches: cut_documents(batches, encoder.value, end, capacity),
        f"{key}, copy long, doc_tokens long, start long, length long, ids_crc32 long, ids binary",
    )
    packed = pieces.withColumn("shard", F.pmod(F.xxhash64("copy", "start"), F.lit(shards))).groupBy("shard").applyInArrow(
        lambda rows: pack_shard(rows, capacity),
        f"{key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("doc_id", doc_id)
