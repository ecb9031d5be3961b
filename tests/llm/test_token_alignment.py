"""Tokenizer alignment against a plain statement of its rules; the texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from scoreline.llm.token_alignment import Vocabularies, align_chunk, align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, a long, chunk string"


def _brute(rows):
    slow, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    slow.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found = {}
    for doc, text, *_ in rows:
        found[doc] = None
        if not text:
            continue
        a = [(i, len(bytes(byte_of[c] for c in slow.id_to_token(i)))) for i in slow.encode(" " + text, add_special_tokens=False).ids]
        names = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        b = [(i, bytes([int(x[3:5], 16)]) if x.startswith("<0x") and len(x) == 6 else x.replace("▁", " ").encode()) for i, x in names]
        if b"".join(x for _, x in b) == (" " + text).encode():
            sides = []
            for side in (a, [(i, len(x)) for i, x in b]):
                at, spans = 0, []
                for i, n in side:
                    spans.append((i, at, at + n))
                    at += n
                sides.append(spans)
            found[doc] = sides
    links = {d: [(i, j) for i, s, e in x[0] for j, u, v in x[1] if s < v and u < e] for d, x in found.items() if x}
    count = Counter(pair for x in links.values() for pair in set(x))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    out = {}
    for doc, sides in found.items():
        if not sides:
            out[doc] = (0, 0, 0, 0, 0, 0, "")
            continue
        cuts = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups = [tuple(",".join(str(i) for i, _, e in side if low < e <= high) for side in sides) for low, high in zip([0, *cuts], cuts)]
        own = links[doc]
        digest = hashlib.sha256(";".join("|".join(x) for x in groups).encode()).hexdigest()
        out[doc] = (len(sides[0]), len(sides[1]), len(groups), len(own), sum(count[x] == most[x[0]] for x in own), sum(count[x] for x in own), digest)
    return out


def _texts():
    rng = random.Random(5)
    parts = ["the", "Größe", "don't", " ", "  ", "\n", "\t", " ", " ", "x1y2", "日本", "🙂", "<|endoftext|>", "<s>", "<0x41>", "à", "it's,", "½", "\x1c", "\x00", "!!", "é"]
    texts = [None, "", " ", "a", " a", "a ", "a b", "\n", "a\n b", "a▁b", "▁", "one ▁ two", "a \n b", "\n a", "the the the"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(60))) for _ in range(200)]
    return texts


@pytest.mark.parametrize("chunk", [1 << 10, 1 << 23])
def test_equals_plain_statement(spark, chunk):
    rows = [(i, t, i, "x") for i, t in enumerate(_texts())]
    got = align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), *FILES, chunk).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _brute(rows)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *FILES).collect() == []
    rows = [(None, "a b", 1, "x"), (3, "a b", None, None), (3, "a b", None, None), (4, None, None, None)]
    got = align_tokenizers(spark.createDataFrame(rows, SCHEMA), *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum, r.n_best) for r in got) == [(0, 2, 6, 2), (3, 2, 6, 2), (3, 2, 6, 2), (4, 0, 0, 0)]


def test_very_long_texts(spark):
    rows = [(1, "word " * 300_000, 0, ""), (2, " " * 1_000_000, 0, ""), (3, "x" * 200_000, 0, "")]
    got = {r.doc_id: r for r in align_tokenizers(spark.createDataFrame(rows, SCHEMA), *FILES).collect()}
    assert got[1].n_links >= 300_000 and min(got[2].n_a, got[2].n_b, got[3].n_a) > 0


def test_memory_of_a_chunk():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(50_000)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(1500)]
    rows, vocabularies = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": texts}), Vocabularies(*FILES)
    tracemalloc.start()
    try:
        found = align_chunk(rows, vocabularies)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found["doc_id"]) == len(texts)
    assert peak < 12 * sum(map(len, texts))
