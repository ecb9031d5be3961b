"""Remove byte strings that occur earlier in the corpus, by merging Burrows-Wheeler transforms.

Sorting every suffix of a corpus is out of reach, and most of a text is not repeated.  A first
pass therefore sends one row of hashes for each piece (see :mod:`scoreline.llm.passages`) and
settles pieces that are equal as a whole.  Pieces whose anchor also occurs in other surroundings
are read again and split into shards; each shard gets its transform, and the transforms of all
shards are merged by refining their interleave one symbol at a time.  Neighbours in the merged
order with a common prefix as long as a window are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.passages import covered, split_pieces
from scoreline.llm.sequences import RangeHash, byte_codes, text_slices
from scoreline.session import materialize

#: Bytes that represent a window. The merge refines as many symbols as a window has besides them.
ANCHOR_BYTES = 50
#: Symbols whose transform is built at once, and symbols merged at once (a larger group stays whole).
SHARD, BLOCK = 1 << 14, 1 << 17
#: Stands for the anchor of a piece; no UTF-8 text holds it. Ends a piece; sorts before all text.
_ANCHOR, _END = 255, 0

_PACKED = {"anchor": np.uint32, "content": np.uint64, "doc_id": np.int64, "start": np.int32, "windows": np.uint8}


def rotation_order(text: np.ndarray, following: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` symbols (or more) that follow each, by prefix doubling."""
    rank, size = text.astype(np.int64), 1
    while True:
        if size < depth:
            rank = rank * (int(rank.max()) + 1) + rank[following]
        order = np.argsort(rank, kind="stable")
        if size >= depth:
            return order
        step = np.zeros(len(order), np.int64)
        step[1:] = np.diff(rank[order]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(step)
        following, size = following[following], size * 2


def merge_transforms(transforms: list[np.ndarray], depth: int) -> np.ndarray:
    """The interleave that merges several transforms: for each place of the merged order, its shard.

    It starts as one shard after the other.  Each round reads the transforms through the present
    interleave and deals the shard numbers out by the symbol read, which orders them by one more
    symbol; no suffix is compared again.
    """
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(x) for x in transforms])
    read = np.empty_like(symbols)
    for _ in range(depth):
        read[np.argsort(shard, kind="stable")] = symbols
        shard = shard[np.argsort(read, kind="stable")]
    return shard


def repeated_windows(pieces: list[bytes], groups: np.ndarray, width: int) -> np.ndarray:
    """Starts, in the joined pieces, of the windows that also start earlier in a piece of the same group."""
    lengths = np.array([len(x) for x in pieces])
    ends = np.cumsum(lengths)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    previous, following = np.arange(-1, len(text) - 1), np.arange(1, len(text) + 1)
    previous[ends - lengths], following[ends - 1] = ends - 1, ends - lengths
    edges = [0, *ends[np.flatnonzero(np.diff(ends // SHARD))].tolist(), len(text)]
    orders = [rotation_order(text[a:b], following[a:b] - a, width) + a for a, b in zip(edges, edges[1:]) if a < b]
    shard = merge_transforms([text[previous[x]] for x in orders], width)
    merged = np.empty(len(text), np.int64)
    merged[np.argsort(shard, kind="stable")] = np.concatenate(orders)

    piece = np.searchsorted(ends, merged, side="right")
    merged = merged[merged + width < ends[piece]]  # a piece ends with its end mark
    if len(merged) < 2:
        return merged[:0]
    window = np.lib.stride_tricks.sliding_window_view(text, width)
    same = np.concatenate([(window[merged[i + 1 : i + 4097]] == window[merged[i : i + 4096][: len(merged) - i - 1]]).all(1) for i in range(0, len(merged) - 1, 4096)])
    interval = np.concatenate([[0], np.cumsum(~same)])
    group = groups[np.searchsorted(ends, merged, side="right")]
    order = np.lexsort((merged, group, interval))
    again = (np.diff(interval[order]) == 0) & (np.diff(group[order]) == 0)
    return np.sort(merged[order][1:][again])


def _same_place(pieces: dict[str, np.ndarray]) -> np.ndarray:
    """Whether a piece has the document and start of the one before it: its row is a repeated one."""
    return (np.diff(pieces["doc_id"]) == 0) & (np.diff(pieces["start"]) == 0)


def _pack(shards: int, length: int):
    """For each slice of texts and shard of anchors: the first piece of each kind; later ones are repeats already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                anchor, content, document, start, windows = split_pieces(byte_codes(data), offsets, length, ANCHOR_BYTES)
                doc_id = rows.column("doc_id").to_numpy()[document]
                shard = (anchor >> np.uint64(32)) % np.uint64(shards)
                order = np.lexsort((start, doc_id, content, shard))
                values = {"anchor": anchor, "content": content, "doc_id": doc_id, "start": start, "windows": windows}
                values = {k: values[k][order].astype(t) for k, t in _PACKED.items()}
                shard = shard[order].astype(np.int32)
                first, copy = np.ones(len(order), bool), np.zeros(len(order), bool)
                first[1:] = np.diff(values["content"]) != 0
                copy[1:] = ~first[1:] & _same_place(values)
                edges = np.searchsorted(shard[first], np.arange(shards + 1)).tolist()
                packed = [[x[first][a:b].tobytes() for a, b in zip(edges, edges[1:])] for x in values.values()]
                home = int(doc_id[0] % shards) if len(doc_id) else 0
                repeats = [b""] * shards
                repeats[home] = np.stack([values[k][~first & ~copy].astype(np.int64) for k in ("doc_id", "start", "windows")]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(shards, dtype=np.int32)), *(pa.array(x, pa.binary()) for x in (*packed, repeats))],
                    ["shard", *_PACKED, "repeats"],
                )

    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each shard's pieces: repeats of a whole piece, and first pieces whose anchor has other surroundings too."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("shard", *_PACKED, "repeats"))))
    for _, shard in groupby(rows, lambda row: row[0]):
        _, *columns, repeats = zip(*shard)
        anchor, content, doc_id, start, windows = (np.frombuffer(b"".join(x), t) for x, t in zip(columns, _PACKED.values()))
        order = np.lexsort((start, doc_id, content, anchor))
        anchor, content, doc_id, start, windows = (x[order] for x in (anchor, content, doc_id, start, windows))
        new_anchor, new = np.ones(len(anchor), bool), np.ones(len(anchor), bool)
        new_anchor[1:] = np.diff(anchor) != 0
        new[1:] = new_anchor[1:] | (np.diff(content) != 0)
        group = np.cumsum(new_anchor) - 1
        varied = np.bincount(group, new)[group] > 1 if len(group) else new
        take = ~new | varied
        take[1:] &= new[1:] | ~_same_place({"doc_id": doc_id, "start": start})
        done = [np.frombuffer(x, np.int64).reshape(3, -1) for x in repeats if x]
        done = np.concatenate(done, axis=1) if done else np.zeros((3, 0), np.int64)
        start, windows = start.astype(np.int64), windows.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([doc_id[take], done[0]])),
                pa.array(np.concatenate([start[take], done[1]]).astype(np.int32)),
                pa.array(np.concatenate([(start + windows)[take], done[1] + done[2]]).astype(np.int32)),
                pa.array(np.concatenate([new[take], np.zeros(done.shape[1], bool)])),
            ],
            ["doc_id", "start", "stop", "open"],
        )


def _read(length: int):
    """The open pieces of each document, with one symbol for the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                wanted = rows.column("wanted")
                lengths = np.diff(wanted.offsets.to_numpy())
                document = np.repeat(np.arange(len(lengths)), lengths)
                start, stop = (wanted.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "stop"))
                first, last = offsets[document] + start, offsets[document] + stop + length - 1
                ranges = RangeHash(byte_codes(data))
                keys = ranges.windows(ANCHOR_BYTES) >> np.uint64(32)
                raw, end = data.tobytes(), bytes([_END])
                # All windows of a piece share the anchor, so it lies in the last one.
                at = np.array([b + int(np.argmin(keys[b : b + length - ANCHOR_BYTES + 1])) for b in (last - length).tolist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ranges(at, at + ANCHOR_BYTES).view(np.int64)),
                        pa.array(rows.column("doc_id").to_numpy()[document]),
                        pa.array(start.astype(np.int32)),
                        pa.array([raw[a:x] + bytes([_ANCHOR]) + raw[x + ANCHOR_BYTES : b] + end for a, x, b in zip(first.tolist(), at.tolist(), last.tolist())], pa.binary()),
                    ],
                    ["anchor", "doc_id", "start", "piece"],
                )

    return run


def _merge(width: int):
    def found(block: list[tuple]) -> pa.RecordBatch:
        anchors, ids, starts, pieces = zip(*block)
        again = repeated_windows(list(pieces), np.unique(anchors, return_inverse=True)[1], width)
        ends = np.cumsum([len(x) for x in pieces])
        piece = np.searchsorted(ends, again, side="right")
        head = np.ones(len(again), bool)
        head[1:] = (np.diff(again) != 1) | (np.diff(piece) != 0)
        tail = np.append(head[1:], True)[: len(again)]
        piece = piece[head]
        base = np.array(starts, np.int64)[piece] - np.append(0, ends)[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids, np.int64)[piece]), pa.array((again[head] + base).astype(np.int32)), pa.array((again[tail] + 1 + base).astype(np.int32))],
            ["doc_id", "start", "stop"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "piece"))))
        block, size = [], 0
        for row in rows:
            if block and row[:3] == block[-1][:3]:  # of a repeated row
                continue
            if size >= BLOCK and row[0] != block[-1][0]:
                yield found(block)
                block, size = [], 0
            block.append(row)
            size += len(row[3])
        if block:
            yield found(block)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                drop = covered(rows.column("spans"), offsets, length)
                head = drop.copy()
                head[1:] &= ~drop[:-1]
                first = offsets[:-1][np.diff(offsets) > 0]
                head[first] = drop[first]
                count = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
                kept = data[~drop].tobytes()
                ends = np.cumsum(np.diff(offsets) - count(drop)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(x) for x in (np.diff(offsets), count(drop), count(head))), pa.array([kept[a:b] for a, b in zip([0, *ends], ends)], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes and strings never cross documents.  "Earlier" is a smaller
    doc_id, or an earlier start in the same document; overlapping repeats count.  Strings are judged
    on the texts as given.  Returns one row for each row of ``docs``: doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept, the bytes left (binary, as a cut may split a character).

    ``length`` lies between 51 and 300.  A null or empty text has no bytes.  A row without doc_id is
    neither changed nor used as a reference.  Rows that repeat a doc_id must repeat its text; only
    repeats inside that text count for them.  Other columns are ignored.  The number of shards
    follows ``spark.sql.shuffle.partitions``, which should grow with the corpus.
    """
    if not ANCHOR_BYTES < length <= ANCHOR_BYTES + 250:
        raise ValueError(f"length must be from {ANCHOR_BYTES + 1} to {ANCHOR_BYTES + 250}")
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null")
    shards = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    binary = ", ".join(f"{x} binary" for x in (*_PACKED, "repeats"))
    settled = materialize(
        known.mapInArrow(_pack(shards, length), f"shard int, {binary}")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_settle, "doc_id long, start int, stop int, open boolean")
    )
    wanted = settled.where("open").groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("wanted"))
    merged = (
        known.join(wanted, "doc_id")
        .mapInArrow(_read(length), "anchor long, doc_id long, start int, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_merge(length - ANCHOR_BYTES + 1), "doc_id long, start int, stop int")
    )
    spans = (
        settled.where("not open").drop("open").unionByName(merged)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    none = F.lit(None).cast("array<struct<start: int, stop: int>>").alias("spans")
    return (
        known.join(spans, "doc_id", "left")
        .unionByName(texts.where("doc_id is null").select("*", none))
        .mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
