"""Find long passages that several documents share, without comparing documents in pairs.

Every window of ``length`` symbols (words or bytes) is represented by its anchor: the
``anchor`` consecutive symbols in it with the least hash.  Equal windows have equal
anchors, so only places with a common anchor can share a window.  Neighbouring windows
mostly have the same anchor; such a run is one *piece*, and a text has one piece for
every ten or more windows.  Pieces that are equal as a whole need one comparison of
hashes.  Only pieces with equal anchors in different surroundings are read again and
matched symbol by symbol, by the method the caller brings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.sequences import RangeHash, mix, sliding_min, text_slices
from scoreline.session import materialize

#: codes (one 64-bit integer for each symbol) and document offsets of a slice of texts
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_PIECE = "anchor long, content long, doc_id long, start int, windows int"
_HIGH = np.uint64(32)


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: windows of ``length`` symbols, anchored at ``anchor`` of them."""

    symbols: Symbols
    length: int
    anchor: int
    within_document: bool  # whether an earlier start in the same document counts too


def split_pieces(codes: np.ndarray, offsets: np.ndarray, length: int, anchor: int):
    """Pieces of all documents: (anchor hash, content hash, document, start, number of windows)."""
    if len(codes) < length:
        empty = np.zeros(0, np.int64)
        return (empty.view(np.uint64),) * 2 + (empty,) * 3
    ranges = RangeHash(codes)
    keys = ranges.windows(anchor) >> _HIGH << _HIGH
    keys |= np.arange(len(keys), dtype=np.uint64)  # the leftmost of equal hashes is the least
    place = (sliding_min(keys, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.zeros(len(place), bool)
    heads[0] = True
    np.not_equal(place[1:], place[:-1], out=heads[1:])
    heads[offsets[:-1][offsets[:-1] < len(place)]] = True
    start = np.flatnonzero(heads)
    document = np.searchsorted(offsets, start, side="right") - 1
    stop = np.minimum(np.append(start[1:], len(place)), offsets[document + 1] - length + 1)
    whole = stop > start
    start, stop, document = start[whole], stop[whole], document[whole]
    at = place[start]
    content = ranges(start, stop + length - 1) ^ mix((at - start).astype(np.uint64))
    return ranges(at, at + anchor), content, document, start - offsets[document], stop - start


def _find_pieces(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                codes, bounds = windows.symbols(data, offsets)
                anchor, content, document, start, n = split_pieces(codes, bounds, windows.length, windows.anchor)
                ids = rows.column("doc_id").to_numpy()[document]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), ids, start.astype(np.int32), n.astype(np.int32))],
                    ["anchor", "content", "doc_id", "start", "windows"],
                )

    return run


def _read_pieces(windows: Windows):
    """Cut the symbols of the wanted pieces out of their documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                codes, bounds = windows.symbols(data, offsets)
                wanted = rows.column("wanted")
                lengths = np.diff(wanted.offsets.to_numpy())
                items = wanted.flatten()
                document = np.repeat(np.arange(len(lengths)), lengths)
                start = items.field("start").to_numpy()
                first = bounds[document] + start
                last = first + items.field("windows").to_numpy() + windows.length - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        items.field("anchor"),
                        items.field("content"),
                        pa.array(rows.column("doc_id").to_numpy()[document]),
                        pa.array(start),
                        pa.array([codes[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                    ],
                    ["anchor", "content", "doc_id", "start", "codes"],
                )

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Runs of rows with one anchor, from rows sorted by anchor: (anchor, contents, ids, starts, codes)."""
    anchor, rows = None, []
    for batch in batches:
        for key, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "doc_id", "start", "codes"))):
            if key != anchor and rows:
                yield anchor, *map(list, zip(*rows))
                rows = []
            anchor = key
            rows.append(row)
    if rows:
        yield anchor, *map(list, zip(*rows))


def repeated_spans(docs: DataFrame, windows: Windows, match: Callable) -> DataFrame:
    """Spans of windows that also start earlier: (doc_id, spans array<struct<start, stop>>), in symbols.

    "Earlier" is a smaller doc_id or, with ``within_document``, an earlier start in the same
    document.  ``match`` gets the pieces of one anchor, ordered by (doc_id, start), as lists
    (doc_ids, starts, codes) and yields (index, first window, last window + 1) for windows of
    a piece that start earlier in another piece.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    pieces = materialize(texts.mapInArrow(_find_pieces(windows), _PIECE))
    # Sums are written before they are joined, so that Spark can split the join at a frequent anchor.
    shared = materialize(
        pieces.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("varied"))
        .where("n > 1")
        .drop("n")
    )
    places = materialize(pieces.join(shared, "anchor"))
    firsts = materialize(
        places.groupBy("anchor", "content").agg(
            F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.first("varied").alias("varied")
        )
    )
    wanted = (
        firsts.where("varied")
        .groupBy(F.col("first.doc_id").alias("doc_id"))
        .agg(F.collect_list(F.struct("anchor", "content", "first.start", "first.windows")).alias("wanted"))
    )

    def match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, contents, ids, starts, codes in _groups(batches):
            found = [(anchor, contents[i], a, b) for i, a, b in match(ids, starts, codes)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    ["anchor", "content", "from", "to"],
                )

    matched = (
        texts.join(wanted, "doc_id")
        .mapInArrow(_read_pieces(windows), "anchor long, content long, doc_id long, start int, codes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(match_groups, "anchor long, content long, from int, to int")
    )
    later = F.col("doc_id") > F.col("first.doc_id")
    if windows.within_document:
        later |= (F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") > F.col("first.start"))
    placed = places.drop("varied").join(firsts, ["anchor", "content"]).withColumn("later", later)
    wholly = placed.where("later").select("doc_id", "start", (F.col("start") + F.col("windows")).alias("stop"))
    partly = (
        placed.where("varied and not later")
        .join(matched, ["anchor", "content"])
        .select("doc_id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("stop"))
    )
    return wholly.unionByName(partly).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def covered(spans: pa.ListArray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Which symbols of a slice of documents lie in a window of their document's spans."""
    lengths = np.diff(spans.offsets.to_numpy())
    items = spans.flatten()
    base = np.repeat(bounds[:-1], lengths)
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    np.add.at(change, base + items.field("start").to_numpy(), 1)
    np.add.at(change, base + items.field("stop").to_numpy() + length - 1, -1)
    return np.cumsum(change)[:-1] > 0
