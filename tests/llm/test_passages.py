"""Repeated passages are found exactly; the texts here are made up for the tests."""

import random

import numpy as np
import pytest

from scoreline.llm import bwt_dedup
from scoreline.llm.bwt_dedup import drop_repeated_bytes
from scoreline.llm.substring_dedup import SuffixAutomaton, drop_repeated_passages


def _texts(seed, symbols="abcdef", n=60):
    rng = random.Random(seed)
    shared = [" ".join(rng.choices(symbols, k=40)) for _ in range(4)]
    texts = [None, "", "   ", "a " * 200]
    for _ in range(n):
        parts = [" ".join(rng.choices(symbols + symbols.upper(), k=rng.randrange(30)))]
        for _ in range(rng.randrange(4)):
            words = rng.choice(shared).split()
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "x"
            parts += [" ".join(words), " ".join(rng.choices(symbols, k=rng.randrange(12)))]
        texts.append("\n".join(parts))
    return texts + texts[10:14]


def _expected(texts, length):
    seen, out = {}, []
    words = [(t or "").split() for t in texts]
    for i, w in enumerate(words):
        for s in range(len(w) - length + 1):
            seen.setdefault(tuple(w[s : s + length]), i)
    for i, w in enumerate(words):
        gone = {s + k for s in range(len(w) - length + 1) if seen[tuple(w[s : s + length])] < i for k in range(length)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("length", [5, 12, 30])
def test_words_equal_brute_force(spark, length):
    texts = _texts(length)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = drop_repeated_passages(docs, length).collect()
    assert sorted(tuple(r) for r in got) == _expected(texts, length)


def test_automaton_knows_exactly_the_substrings():
    rng = random.Random(3)
    known = SuffixAutomaton()
    added = [[rng.randrange(3) for _ in range(rng.randrange(1, 25))] for _ in range(12)]
    for x in added:
        known.add(x)
    probe = [rng.randrange(3) for _ in range(300)]
    text = [" ".join(map(str, x)) for x in added]
    for end, size in enumerate(known.matching_lengths(probe)):
        best = max(n for n in range(end + 2) if any(" ".join(map(str, probe[end + 1 - n : end + 1])) in t for t in text))
        assert size == best


def test_empty_table_missing_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, start int, anchor string, spans string"
    assert drop_repeated_passages(spark.createDataFrame([], schema), 5).collect() == []
    same = "p q r s t u v"
    rows = [(None, same, 1, "a", "b"), (1, same, 1, "a", "b"), (1, same, 1, "a", "b"), (2, same, None, None, None)]
    got = drop_repeated_passages(spark.createDataFrame(rows, schema), 5).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 7)]


def _expected_bytes(texts, length):
    seen, out = set(), []
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = set()
        for s in range(len(data) - length + 1):
            window = data[s : s + length]
            if window in seen:
                gone.update(range(s, s + length))
            seen.add(window)
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
    return out


@pytest.mark.parametrize("length", [51, 60, 100])
def test_bytes_equal_brute_force(spark, length, monkeypatch):
    texts = _texts(length, "abcdeé", 80) + ["é" * 300, "ab" * 200 + "c" * 150]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(docs, length).collect())
    assert got == _expected_bytes(texts, length)


def test_merged_windows_equal_brute_force(monkeypatch):
    monkeypatch.setattr(bwt_dedup, "SHARD", 50)
    rng = random.Random(5)
    pieces = [bytes(rng.choices(b"ab", k=rng.randrange(6, 40))) + b"\0" for _ in range(60)]
    groups, width = [i // 20 for i in range(60)], 6
    seen, expected, at = set(), [], 0
    for piece, group in zip(pieces, groups):
        for s in range(len(piece) - width):
            window = (group, piece[s : s + width])
            expected += [at + s] * (window in seen)
            seen.add(window)
        at += len(piece)
    assert bwt_dedup.repeated_windows(pieces, np.array(groups), width).tolist() == expected


def test_bytes_of_odd_tables(spark):
    schema = "doc_id long, text string, start int, anchor string, wanted string"
    assert drop_repeated_bytes(spark.createDataFrame([], schema)).collect() == []
    same = "".join(random.Random(1).choices("abcdefgh", k=180))
    rows = [(None, same, 1, "a", "b"), (1, same, 1, "a", "b"), (1, same, 1, "a", "b"), (2, same + "x", None, None, None)]
    got = drop_repeated_bytes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 180, 1)]
    with pytest.raises(ValueError):
        drop_repeated_bytes(spark.createDataFrame(rows, schema), 50)
