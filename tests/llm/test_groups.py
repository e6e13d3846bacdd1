"""Similarity joins against brute force; packing against its rules."""

from __future__ import annotations

import random

import numpy as np

from mapduel.llm.components import connected_components
from mapduel.llm.shingle_join import similar_documents
from mapduel.llm.vector_links import link_vectors


def groups(nodes, links):
    up = {n: n for n in nodes}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 430)] + [(900, 900)] + [(500, i) for i in range(501, 540)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups({x for link in links for x in link}, links)


def test_near_copies_match_brute_force(spark, make_docs, prose):
    rng, texts = random.Random(5), [None, "", "  \n", "one two", "One  TWO", "one two three"]
    for i in range(12):
        words = prose(i, 80).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy) + (" shared closing words of many pages here" if rng.random() < 0.5 else ""))
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + 4]) for j in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = groups(sets, links)
    rows = similar_documents(make_docs(texts), width=4, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert {r.id for r in rows if r.kept} == set(expected.values())
    assert similar_documents(make_docs([])).count() == 0


def test_copies_with_own_endings_stay_with_their_source(spark, make_docs, prose):
    """Every copy has a similarity of exactly 0.85 to the first text and less to the others."""
    source = prose(4, 88)
    texts = [source] + [source + "".join(f" own{i}x{k}" for k in range(15)) for i in range(2000)]
    rows = similar_documents(make_docs(texts), width=4, percent=85).collect()
    assert {r.component_id for r in rows} == {0}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 12))
    vectors = [*base, *(base[:20] + rng.normal(scale=0.25, size=(20, 12))), *[base[0]] * 4]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 12), (102, [1.0] * 11 + [float("nan")]), (103, [1.0] * 11 + [None]), (104, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = groups(range(len(rows)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert found == {i: (int(near[i].sum()) - 1, expected[i], expected[i] == i) for i in expected} | {i: (0, i, True) for i, _ in odd}
    assert link_vectors(table.limit(0)).count() == 0
