"""Quality measures against a plain count, template line dedup on small tables."""

from __future__ import annotations

import re
from collections import Counter

from mapduel.llm import quality_ratio

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered, lines = Counter(windows), set(), [x for x in (text or "").split("\n") if WORD.search(x)]
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdict(spark, make_docs, prose):
    good = [prose(i, 120) for i in range(30)]
    junk = [" ".join(w + "###" for w in prose(90 + i, 120).split()) for i in range(30)]
    odd = [None, "", " \n\t", "one two", "a b c d e " * 30, "same line here\nsame line here\n\x0b\n\n", "ü🙂 " * 12, "w " * 20_000]
    texts = good + junk + odd
    labels = spark.createDataFrame([(i, 1, 0) for i in range(15)] * 2, "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality_ratio.quality_report(make_docs(texts), labels).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert all(rows[i].kept for i in range(30)) and not any(rows[i].kept for i in range(30, 65))


def test_a_few_insults_in_normal_prose_are_noticed(spark, make_docs, prose):
    # The insulting word is made up for the test.
    clean = [prose(i, 300) for i in range(80)]
    rude = [f"{prose(i, 150)} you snorgle, snorgle and snorgle {prose(200 + i, 150)}" for i in range(80, 160)]
    labels = spark.createDataFrame([(i, 1, int(i >= 80)) for i in range(160)], "doc_id long, quality int, toxic int")
    rows = quality_ratio.quality_report(make_docs(clean + rude), labels).collect()
    assert all(r.score > quality_ratio.THRESHOLD for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(80))


def test_no_labels_and_no_documents(spark, make_docs, prose):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_ratio.quality_report(make_docs([prose(1, 50)]), none).first().kept
    assert quality_ratio.quality_report(make_docs([]), none).count() == 0
