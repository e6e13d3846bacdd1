"""Language identification by partial matching over bytes.

For every language a context tree holds how often each byte followed the
bytes before it.  A byte is coded in the longest context that has been seen;
where it did not occur there, an escape is paid and the next shorter context
decides.  With frozen counts the code length of a byte depends only on the
bytes before it, so all code lengths are worked out once into a table, and a
text's code length under each language is a sum of lookups.  The language with
the shortest code wins.

Case, digits, punctuation and runs of white space carry no weight: they are
folded before counting and coding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents per language that the trees are counted over, about, chosen by hash.
SAMPLE = 4000
# Contexts of three bytes that the table holds, the most frequent ones; the
# others are coded from two bytes on.
LONG_CONTEXTS = 8192
UNKNOWN = "und"
FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def folded(text: str) -> bytes:
    """Lower-case letters and single spaces, with the context of a text's start before it."""
    return b"   " + b" ".join(text.lower().encode().translate(FOLD).split()) + b" "


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def gram_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``(lang, gram, times)``: how often four bytes followed each other, packed in one number."""

    def counted(batches):
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in sorted(set(langs)):
                data = np.frombuffer(b"".join(folded(t) for t, x in zip(texts, langs) if x == name), np.uint8).astype(np.int64)
                grams, times = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
                yield pa.record_batch({"lang": [name] * len(grams), "gram": grams, "times": times})

    return docs.select(text, lang).mapInArrow(counted, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))


def code_lengths(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Bits of each next symbol (last axis), escaping to the lengths of the shorter context."""
    total, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen, escape = np.log2((total + kinds) / counts), np.log2((total + kinds) / kinds)
    return np.where(total == 0, shorter, np.where(counts > 0, seen, escape + shorter)).astype(np.float32)


class LanguageTable:
    """Code lengths of every symbol in every context, for all languages."""

    def __init__(self, langs: np.ndarray, grams: np.ndarray, times: np.ndarray):
        self.names = sorted(set(langs))
        parts = np.stack([grams >> shift & 255 for shift in (24, 16, 8, 0)])
        alphabet = np.unique(parts)
        size = len(alphabet) + 1  # the last symbol stands for bytes never seen
        self.symbols = np.full(256, size - 1, np.int64)
        self.symbols[alphabet] = np.arange(size - 1)
        a, b, c, d = self.symbols[parts]
        contexts, place = np.unique((a * size + b) * size + c, return_inverse=True)
        chosen = np.argsort(-np.bincount(place, times), kind="stable")[:LONG_CONTEXTS]
        self.nodes = np.tile(np.arange(size * size, dtype=np.int32), size)
        self.nodes[contexts[chosen]] = size * size + np.arange(len(chosen))
        row = np.full(len(contexts), -1)
        row[chosen] = np.arange(len(chosen))
        row, short = row[place], contexts[chosen] % (size * size)
        self.size, tables = size, []
        for name in self.names:
            own = langs == name
            two = np.bincount((b[own] * size + c[own]) * size + d[own], times[own], size**3).reshape(size, size, size)
            one, none = two.sum(axis=0), two.sum(axis=(0, 1))
            own &= row >= 0
            three = np.bincount(row[own] * size + d[own], times[own], len(chosen) * size).reshape(-1, size)
            bits = code_lengths(none, np.full(size, 8.0))
            bits = code_lengths(one, bits[None])
            bits = code_lengths(two, bits[None]).reshape(size * size, size)
            tables.append(np.concatenate([bits, code_lengths(three, bits[short])]))
        self.bits = np.stack(tables, axis=-1).reshape(-1, len(self.names))

    def lengths(self, text: str) -> np.ndarray:
        """Bits that the whole text takes under each language."""
        x = self.symbols[np.frombuffer(folded(text), np.uint8)]
        node = self.nodes[(x[:-3] * self.size + x[1:-2]) * self.size + x[2:-1]]
        return self.bits[node * self.size + x[3:]].sum(axis=0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not has_letter(text):
            return UNKNOWN, 0.0
        bits = self.lengths(text)
        best = int(bits.argmin())
        return self.names[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageTable | None:
    """Count the trees over about ``sample`` documents per language; None without any.

    Documents are chosen by a hash of their text, so copies are chosen
    together.  Rows without text or language are left out.
    """
    usable = labelled.select(text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for name, n in sorted(counts.items()) for x in (name, int(1_000_000 * min(1.0, sample / n)))))
    grams = gram_counts(usable.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share[F.col(lang)]), text, lang).toArrow()
    if not len(grams):
        return None
    return LanguageTable(np.array(grams.column("lang").to_pylist()), grams.column("gram").to_numpy(), grams.column("times").to_numpy())


def with_language(docs: DataFrame, model: LanguageTable | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of the likelihood.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text without a model.  Ties go to the first name.  Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        table = shared.value
        found = [table.predict(t.as_py()) if table else (UNKNOWN, 0.0) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"]
        )

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(text).alias("_found")).select(*kept, "_found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, by checksum, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: whether it was held out, the predicted language and its score."""
    model = fit_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
