"""Collocations against a plain count of all phrases; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scoreline.llm.collocations import collocations, parse

SCHEMA = "doc_id long, text string, lang string, phrase string, times int"


def _pieces(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", x) for x in re.split(r"[.,;:!?\x0A-\x0D]", low)]


def _brute(rows, least=30, covered=80, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for words in _pieces(text):
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found, candidates = [], {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longer[p] < covered * a:
                found.append((-score, -a, " ".join(p).encode(), " ".join(p), a, count[p[:k]], count[p[k:]], n[lang], score))
        out += [(lang, i + 1, *x[3:]) for i, x in enumerate(sorted(found)[:top])]
    return sorted(out)


def _texts(seed, n):
    rng = random.Random(seed)
    words = ["The", "the", "of", "a", "été", "b\x0cc", "x-1", "日本", "new", "york", "city", "\x1c", "_"]
    phrases = ["new york city hall", "as far as i know", "in spite of"]
    texts = []
    for _ in range(n):
        parts = [rng.choice(phrases) if rng.random() < 0.15 else rng.choice(words) for _ in range(rng.randrange(80))]
        texts.append("".join(x + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "! "]) for x in parts))
    return texts


@pytest.mark.parametrize(("least", "top"), [(30, 2000), (5, 40)])
def test_equals_plain_count(spark, least, top):
    texts = _texts(1, 250)
    texts += [texts[3]] * 40 + [None, "", " ", "...", "one", "word " * 5000]
    rows = [(i, t, ["en", "de", None, "und"][i % 4], "x", i) for i, t in enumerate(texts)]
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top=top).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows, least, top=top)


def test_chunks_repeat_and_give_back_the_words():
    texts = _texts(2, 60)
    shared = " ".join(f"w{i}" for i in range(400))
    texts += [f"a b c {shared}", f"other words before {shared} and after"]
    chunks, text, final, own = parse(pa.array(texts))
    for i, expected in enumerate(texts):
        words = []
        for j in np.flatnonzero(text == i):
            words += chunks[j].decode().replace("\n", " ").split(" ")[: own[j]]
        assert words == [w for piece in _pieces(expected) for w in piece]
    assert [final[text == i].tolist().count(True) for i in range(len(texts))] == [int(any(_pieces(t))) for t in texts]
    one, two = (set(np.array(chunks, object)[text == len(texts) - i]) for i in (1, 2))
    assert len(one & two) >= len(one) - 4


def test_odd_tables(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).collect() == []
