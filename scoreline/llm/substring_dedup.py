"""Remove word passages that an earlier document already has, with suffix automata.

The reference for a document is every document with a smaller doc_id.  That grows with the
corpus, so its automata are not sent whole to every task: the reference is cut into shards
by the anchors of :mod:`scoreline.llm.passages`, and each document streams only those of its
pieces whose anchor the shard holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreline.llm.passages import Windows, covered, repeated_spans
from scoreline.llm.sequences import RangeHash, text_slices, word_bounds

#: Words that represent a window. More make chance anchors rarer, fewer make pieces longer.
ANCHOR_WORDS = 25


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]

    def add(self, sequence: list[int]) -> None:
        following, link, length = self._next, self._link, self._length

        def state(size: int, edges: dict[int, int], suffix: int) -> int:
            following.append(edges)
            link.append(suffix)
            length.append(size)
            return len(length) - 1

        def split(origin: int, symbol: int) -> int:
            """The state of origin's longest string with the symbol after it."""
            target = following[origin][symbol]
            if length[target] == length[origin] + 1:
                return target
            copy = state(length[origin] + 1, dict(following[target]), link[target])
            link[target] = copy
            while origin >= 0 and following[origin].get(symbol) == target:
                following[origin][symbol] = copy
                origin = link[origin]
            return copy

        last = 0
        for symbol in sequence:
            if symbol in following[last]:
                last = split(last, symbol)
                continue
            new = state(length[last] + 1, {}, 0)
            at, last = last, new
            while at >= 0 and symbol not in following[at]:
                following[at][symbol] = new
                at = link[at]
            if at >= 0:
                link[new] = split(at, symbol)

    def matching_lengths(self, sequence: list[int]) -> Iterator[int]:
        """For each position, the length of the longest known substring that ends there."""
        following, link, length = self._next, self._link, self._length
        at = size = 0
        for symbol in sequence:
            while at and symbol not in following[at]:
                at = link[at]
                size = length[at]
            if symbol in following[at]:
                at = following[at][symbol]
                size += 1
            yield size


def match_earlier_documents(length: int):
    """Stream each document's pieces against the automaton of those with smaller ids, then add them."""

    def match(ids: list[int], starts: list[int], codes: list[bytes]) -> Iterator[tuple[int, int, int]]:
        known = SuffixAutomaton()
        sequences = [np.frombuffer(x, np.int64).tolist() for x in codes]
        for doc_id, rows in groupby(range(len(ids)), ids.__getitem__):
            own = list(rows)
            for i in own if doc_id != ids[0] else ():
                hits = [end - length + 1 for end, size in enumerate(known.matching_lengths(sequences[i])) if size >= length]
                for _, run in groupby(enumerate(hits), lambda x: x[1] - x[0]):
                    run = [x[1] for x in run]
                    yield i, run[0], run[-1] + 1
            for i in own if doc_id != ids[-1] else ():
                known.add(sequences[i])

    return match


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word, and where each document's words begin."""
    starts, ends, bounds = word_bounds(data, offsets)
    return RangeHash.of_bytes(data)(starts, ends), bounds


def _drop_words(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                starts, ends, bounds = word_bounds(data, offsets)
                drop = covered(rows.column("spans"), bounds, length)
                removed = np.diff(np.concatenate([[0], np.cumsum(drop)])[bounds])
                raw = data.tobytes()
                texts = []
                for a, b, gone in zip(bounds[:-1].tolist(), bounds[1:].tolist(), removed.tolist()):
                    kept = np.flatnonzero(~drop[a:b]) + a if gone else slice(a, b)
                    texts.append(b" ".join([raw[x:y] for x, y in zip(starts[kept].tolist(), ends[kept].tolist())]).decode())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return run


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word in a run of ``length`` words that also starts in a document with a smaller doc_id.

    Words are runs of anything but ASCII white space, compared exactly.  Runs are judged on the
    texts as given, not on what is left of them.  Returns one row for each row of ``docs``:
    doc_id, n_words, n_removed and text, the words left, joined by single spaces.

    A null or empty text has no words.  A row without doc_id is neither changed nor used as a
    reference.  Rows that repeat a doc_id must repeat its text; they do not count as earlier than
    each other.  Other columns are ignored.
    """
    windows = Windows(word_codes, length, min(ANCHOR_WORDS, length), within_document=False)
    spans = repeated_spans(docs, windows, match_earlier_documents(length))
    return (
        docs.select("doc_id", "text")
        .join(spans, "doc_id", "left")
        .mapInArrow(_drop_words(length), "doc_id long, n_words long, n_removed long, text string")
    )
