"""Packing: exact round trips through the tokenizer, and little padding. The texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from scoreline.llm.packing import WordCachingEncoder, cutting_patterns, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    rng = random.Random(4)
    parts = ["the", "Größe", "don't", " ", "  ", "\n", "\t", " ", " ", "x1y2", "日本", "🙂", "<|endoftext|>", "it's,", "½", "\x1c", "''", "!!", "é"]
    texts = ["", " ", "a", " a", "a ", "a b", "\n", "a\n", "<|endoftext|>", "a <|endoftext|> b"]
    return texts + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(400)]


def test_cached_words_give_the_ids_of_the_tokenizer():
    texts = _texts()
    reference = Tokenizer.from_file(FILE)
    encode = WordCachingEncoder(FILE)
    for _ in range(2):
        got = [np.frombuffer(x, "<u4").tolist() for x in encode(texts)]
        assert got == [reference.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_cover_documents_and_sequences(spark):
    rng = random.Random(1)
    texts = [None, *_texts()[:50], *(" ".join(rng.choices(["alpha", "be", "gamma7"], k=rng.randrange(1500))) for _ in range(150))]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(5, texts[5], None)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, rank string"), FILE).collect()
    reference = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)[:: 2 if i == 5 else 1]
        assert [x for r in own for x in r.ids] == ids
        assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) for r in own)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sum(r.length for r in got) > 0.97 * 1024 * (len(sequences) - 1)


def test_very_long_white_space(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000 + "end", "a " * 400_000]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FILE).collect()
    reference = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        ids = [x for r in sorted((r for r in got if r.doc_id == i), key=lambda r: r.start) for x in r.ids]
        assert ids == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_patterns_come_close_to_a_perfect_packing(seed):
    rng = np.random.default_rng(seed)
    full = np.zeros(64, int)  # demand of 5,000 sequences without any padding
    for _ in range(5000):
        cuts = np.unique(np.append(rng.integers(1, 64, rng.integers(0, 5)), 64))
        np.add.at(full, np.diff(cuts, prepend=0) - 1, 1)
    plan = cutting_patterns(full)
    assert (sum(p * n for p, n in plan) == full).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 5000 + 10
