"""Fingerprints against exact similarity; the texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from scoreline.llm.fingerprints import compare_with_edits, fingerprint_documents, likeness, sample_terms


def test_equal_samples_are_as_frequent_as_the_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(60):
        terms = np.unique(rng.integers(0, 2**63, 120, dtype=np.uint64))
        a, b = (rng.integers(0, 5, len(terms)) for _ in range(2))
        exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        prints = [sample_terms(terms[w > 0], w[w > 0]).tobytes() for w in (a, b)]
        errors.append(likeness(*prints) - exact)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def _pairs(text):
    words = text.split()
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter(words)


def test_edits_follow_the_next_document(spark):
    rng = random.Random(2)
    texts = {i * 3: " ".join(f"w{rng.randrange(400)}é" for _ in range(rng.randrange(300))) for i in range(900)}
    texts[30], texts[33] = None, texts[36]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    ids = sorted(texts)
    errors = []
    for a, b in zip(ids, ids[1:] + ids[:1]):
        text, after = texts[a] or "", texts[b] or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert got[a].n_chars == len(text)
        assert got[a].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        x, y = _pairs(text), _pairs(edited)
        if x or y:
            errors.append(got[a].near_edited - sum((x & y).values()) / sum((x | y).values()))
    assert len(got) == len(ids)
    assert got[33].fingerprint == got[36].fingerprint and got[33].near_next == 1
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.1


@pytest.mark.parametrize("n", [0, 1, 2])
def test_small_tables(spark, n):
    rows = [(None, "a b c d", "x"), (1, None, None)][:n]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edge string")
    assert len(compare_with_edits(docs).collect()) == n == len(fingerprint_documents(docs).collect())
    assert len(compare_with_edits(docs.union(docs)).collect()) == 2 * n
