"""Phrases whose words stand together more often than apart, counted by prefix-free parsing.

Texts are parsed into chunks that end wherever the last three words have a certain hash and overlap by these
words, so equal passages give equal chunks wherever they stand.  The dictionary of different chunks, with how
often each occurs, replaces the corpus: phrases are counted once in each chunk, weighted, and a phrase in an
overlap belongs to the later chunk.

Most phrases are rare.  A first pass over the dictionary adds up hashed words and pairs in a fixed number of
counters, a second one those triples whose pairs all have a counter that reaches the limit.  Only phrases whose
parts all reach it are then counted as strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.sequences import RangeHash, flat_bytes, lower_ascii, mix, text_slices, word_bounds
from scoreline.session import materialize

#: Longest phrase; chunks overlap by one word less.
LONGEST = 4
OVERLAP = LONGEST - 1
#: One in so many places ends a chunk.
CHUNK_WORDS = 32
#: Counters, as a power of two, and the parts in which tasks add them up.
COUNTER_BITS, PARTS = 26, 512
#: Bytes of the dictionary whose phrases a task counts together before they are shuffled.
GATHERED_BYTES = 1 << 23

_KIND = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?\n\v\f\r"]] = 2


def parse(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of all texts, with the text of each, whether it is its last, and the words that only it has.

    In a chunk, words of a piece are separated by a space and pieces by a line feed.
    """
    data, offsets = flat_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("\n", "")), null_handling="replace"))
    data, kind = lower_ascii(data), _KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return [], *np.zeros((3, 0), np.int64)
    breaks = np.concatenate([[0], np.cumsum(kind == 2)])
    apart = np.append(breaks[starts[1:]] > breaks[ends[:-1]], True)
    kept = kind == 0
    kept[ends] = True
    data = data.copy()
    data[ends] = np.where(apart, 10, 32)
    clean = data[kept].tobytes()
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])

    bounds = np.searchsorted(starts, offsets)
    words = RangeHash(RangeHash.of_bytes(data)(starts, ends))
    last = np.zeros(len(starts), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    ends_chunk = np.zeros(len(starts), bool)
    if len(starts) >= OVERLAP:
        ends_chunk[OVERLAP - 1 :] = words.windows(OVERLAP) % np.uint64(CHUNK_WORDS) == 0
        ends_chunk[OVERLAP - 1 :] &= text[OVERLAP - 1 :] == text[: len(text) - OVERLAP + 1]
    stops = np.flatnonzero(ends_chunk | last)
    final = last[stops]
    begins = np.concatenate([[0], np.where(final, stops + 1, stops + 1 - OVERLAP)[:-1]])
    chunks = [clean[i:j] for i, j in zip(at[begins].tolist(), (at[stops + 1] - 1).tolist())]
    return chunks, text[stops], final, stops + 1 - begins - np.where(final, 0, OVERLAP)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, _ in text_slices(batch):
            chunks, text, final, own = parse(rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(text)), pa.array(chunks, pa.string()), pa.array(final, pa.bool_()), pa.array(own, pa.int64())], ["lang", "text", "final", "own"])


class Phrases:
    """All phrases of up to ``LONGEST`` words in a slice of the dictionary, by their first word."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.data, (self.starts, self.ends, bounds) = data, word_bounds(data, offsets)
        size = np.diff(bounds)
        self.chunk = np.repeat(np.arange(len(size)), size)
        self.times = rows.column("times").to_numpy()[self.chunk]
        lang = RangeHash.of_bytes((named := flat_bytes(rows.column("lang")))[0])(named[1][:-1], named[1][1:])[self.chunk]
        place = np.arange(len(self.chunk)) - bounds[self.chunk]
        final = rows.column("final").to_numpy(zero_copy_only=False)[self.chunk]
        self._own = final | (place < size[self.chunk] - OVERLAP)
        self._words, self._lang = RangeHash(RangeHash.of_bytes(data)(self.starts, self.ends)), lang
        padded = np.append(data, 10)
        self._joined = (padded[self.ends] == 32) & np.append(self.chunk[1:] == self.chunk[:-1], False)[: len(self.chunk)]

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the phrases of one length that lie in one piece, overlaps included."""
        here = np.ones(max(0, len(self.chunk) - length + 1), bool)
        for i in range(length - 1):
            here &= self._joined[i : i + len(here)]
        first = np.flatnonzero(here)
        return first, mix(self._words.windows(length)[first] ^ self._lang[first])

    def own(self, first: np.ndarray) -> np.ndarray:
        """Whether phrases with these first words count here and not in the next chunk."""
        return self._own[first]


def _gather(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, the sum of each one's times, and where one of them stands."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0], order[first]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _candidates(phrases: Phrases, full: list[np.ndarray], longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The phrases of each length that may be frequent, as first words and hashes; ``full`` has the full counters of the first lengths."""
    frequent = np.ones(len(phrases.chunk) + LONGEST, bool)
    for length in range(1, longest + 1):
        first, hashes = phrases.of(length)
        here = frequent[first] & frequent[first + (length > 1)]
        if length <= len(full):
            counter = _counter(hashes)
            here &= (full[length - 1][counter >> 3] >> (7 - (counter & 7)).astype(np.uint8)) & 1 == 1
        frequent[:] = False
        frequent[first[here]] = True
        own = here & phrases.own(first)
        yield length, first[own], hashes[own]


def _tally(least: int, lengths: tuple[int, ...], full):
    """For each part of the counters: which counters these chunks raise, and by how much (``least`` at most)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, size=GATHERED_BYTES):
                phrases = Phrases(rows, data, offsets)
                found = [(_counter(hashes).astype(np.uint32), phrases.times[first]) for length, first, hashes in _candidates(phrases, full.value, max(lengths)) if length in lengths]
                counter, total, _ = _gather(*map(np.concatenate, zip(*found)))
                cuts = np.searchsorted(counter, np.arange(PARTS + 1) << (COUNTER_BITS - PARTS.bit_length() + 1))
                total = np.minimum(total, least).astype(np.uint32)
                parts = [(i, counter[a:b].tobytes(), total[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary()))], ["part", "counters", "times"])

    return run


def _full_counters(least: int):
    """One bit for each counter of a part: whether it reaches ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (1 << COUNTER_BITS) // PARTS
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counters, times in zip(*(x.to_pylist() for x in batch.columns)):
                total = sums.setdefault(part, np.zeros(size, np.uint32))
                at = np.frombuffer(counters, np.uint32) - part * size
                total[at] = np.minimum(total[at] + np.frombuffer(times, np.uint32), least)
        if sums:
            bits = [np.packbits(x >= least).tobytes() for x in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits)], ["part", "bits"])

    return run


def _count(full):
    """Count the phrases that may be frequent, as strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, size=GATHERED_BYTES):
                phrases = Phrases(rows, data, offsets)
                for length, first, hashes in _candidates(phrases, full.value):
                    _, total, at = _gather(hashes, phrases.times[first])
                    first = first[at]
                    names = _slices(data, phrases.starts[first], phrases.ends[first + length - 1])
                    langs = rows.column("lang").take(pa.array(phrases.chunk[first]))
                    yield pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(first), length, np.int32)), names, pa.array(total)], ["lang", "words", "phrase", "times"])

    return run


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings from each start to its end."""
    size = ends - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    chars = data[np.repeat(starts - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(chars)]).cast(pa.string())


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words that occur at least ``least`` times: (lang, words, phrase, times); and (lang, n), all words."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_parse, "lang string, text string, final boolean, own long")
    chunks = materialize(chunks.groupBy("lang", "text", "final").agg(F.count("*").alias("times"), F.first("own").alias("own")))
    dictionary, full = chunks.drop("own"), []
    for lengths in ((1, 2), (3,)):
        tallied = dictionary.mapInArrow(_tally(least, lengths, spark.sparkContext.broadcast(full)), "part int, counters binary, times binary")
        bits = np.zeros((PARTS, (1 << COUNTER_BITS) // PARTS // 8), np.uint8)
        # One bit for each counter (8 MB) reaches the driver and the tasks, however large the corpus is.
        for row in tallied.repartition("part").mapInArrow(_full_counters(least), "part int, bits binary").collect():
            bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        full = [*full, *[bits.ravel()] * len(lengths)]
    counted = dictionary.mapInArrow(_count(spark.sparkContext.broadcast(full)), "lang string, words int, phrase string, times long")
    phrases = counted.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return materialize(phrases), chunks.groupBy("lang").agg(F.sum(F.col("times") * F.col("own")).alias("n"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts have A-Z in lower case.  They are split at ``.,;:!?`` and line ends into pieces, and those at spaces
    and tabs into words.  A candidate has 2 to 4 words of one piece and occurs a >= ``least`` times, overlaps
    included.  Cut in two, its parts occur l and r times; the cut with the least score floor(2000000 a / (l + r)) counts,
    the earliest of equal ones.  A candidate is dropped if a longer one that holds it occurs at least ``covered``
    percent as often.  Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, by score and
    a, highest first, then by phrase.

    A null text is empty and a null lang is ``und``.  Every row counts, also if its doc_id repeats.
    """
    phrases, words = frequent_phrases(docs, least)
    long = phrases.where("words > 1").select("lang", "words", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("list"))
    part = lambda start, size: F.array_join(F.slice("list", start, size), " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = long.select("*", cut).select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    best = cuts.select("lang", "phrase", "a", "cut", "l", "r", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(list, i, n), ' '))))")).alias("phrase")
    holding = long.where("words > 2").select("lang", F.col("a").alias("longer"), inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = best.join(holding, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("best.a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "best.a", "best.l", "best.r", "n", "best.score")
