"""Near-duplicate groups against all pairs; the texts are made up for the tests."""

import random

import numpy as np
import pytest

from scoreline.functions.graph import connected_components
from scoreline.llm.near_dedup import near_duplicates, signature


def _groups(nodes, links):
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in nodes}


def _set(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "one", "One", "ONE two", "one two"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randrange(3, 200))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary).upper()
            texts.append(" ".join(copy))
            if rng.random() < 0.5:
                base = copy  # chains of small changes
    rng.shuffle(texts)
    _compare(spark, texts, size, percent)


def test_large_group_at_the_limit(spark):
    """Copies of one text with few to many changes, some of them shared: many pairs are just below the limit."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    shared = [(rng.randrange(150), f"s{i}") for i in range(30)]
    texts = []
    for _ in range(500):
        copy = list(base)
        for place, word in rng.sample(shared, rng.choice([0, 0, 3, 9])) + [(rng.randrange(150), f"x{rng.random()}") for _ in range(rng.randrange(1, 15))]:
            copy[place] = word
        texts.append(" ".join(copy))
    _compare(spark, texts, 3, 85)


def _compare(spark, texts, size, percent):
    sets = [_set(t, size) for t in texts]
    n = len(texts)
    links = [(i, j) for i in range(n) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    root = _groups(range(n), links)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size, percent).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(sets[i]), root[i], root[i] == i) for i in range(n)]


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    nodes = {x for a, b in links if a != b for x in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: v for k, v in _groups(range(200), links).items() if k in nodes}


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    shifts = np.arange(180, dtype=np.uint32)
    estimates = (signature(np.concatenate([shared, a]), shifts) == signature(np.concatenate([shared, b]), shifts)).mean()
    assert abs(estimates - 0.8) < 0.1


def test_odd_tables(spark):
    schema = "doc_id long, text string, component string, bands string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(map(str, range(30)))
    rows = [(None, text, "a", "b"), (4, text, "a", "b"), (4, text, "a", "b"), (2, text, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(2, 2, True), (4, 2, False), (4, 2, False)]
    assert [r.kept for r in got if r.doc_id is None] == [True]
