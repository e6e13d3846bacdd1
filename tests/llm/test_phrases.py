"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from mapduel.llm.phrases import collocations, folded_chunks


def direct(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in frequent.items():
        inside = any(
            p[0] == lang and len(p) - 1 > len(words) and b >= a and any(list(p[i : i + len(words)]) == words for i in range(1, len(p))) for p, b in frequent.items()
        )
        if not inside:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((lang, score, a, " ".join(words), left, right))
    found.sort(key=lambda f: (f[0], -f[1], -f[2], f[3].encode()))
    ranks = Counter()
    for lang, score, a, phrase, left, right in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase, a, left, right, totals[lang], score


@pytest.mark.parametrize("budget", [1_000_000, 20])
def test_equals_plain_counting(spark, budget):
    """A small budget extends frequent prefixes to five words."""
    rng = random.Random(2)
    words = ["the", "The", "of", "a", "É", "x\x00y", "東京", "zz", "\x1cq", *(f"rare{i}" for i in range(300))]
    weights = [30, 5, 20, 20, 6, 5, 5, 5, 5, *([0.2] * 300)]
    rows = [(None, None), ("en", ""), ("en", " \t.,!"), ("fr", "one two three four five six, seven eight " * 30)]
    for i in range(150):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", "!?"]) for w in rng.choices(words, weights, k=80))
        rows.append((rng.choice(["en", "en", "de", None]), text + "in the same old place " * (i % 3)))
    rows += rows[:9]
    docs = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    found = collocations(docs, least=12, top=40, budget=budget).collect()
    want = list(direct(rows, 12, 40))
    assert len(want) > 70
    assert sorted(map(tuple, found)) == sorted(want)


def test_long_texts_are_cut_between_pieces():
    text = "One piece, another piece! " * 50 + "x" * 300
    chunks = list(folded_chunks([text, "", "End"], 100))
    assert len(chunks) > 10
    assert b".".join(chunks).replace(b"..", b".").strip(b".") == (text.lower().replace(",", ".").replace("!", ".") + ".end").encode()


def test_no_documents(spark, make_docs):
    assert collocations(make_docs([])).count() == 0
    assert collocations(make_docs([None, ""])).count() == 0
