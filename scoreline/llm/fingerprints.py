"""Document fingerprints by consistent weighted sampling.

A document is a set of terms (pairs of neighbouring words) weighted by their number.  For each of
the coordinates, fixed gamma variates of a term turn its weight into a sample and a rank; the
document keeps the sample of least rank.  Two documents keep the same sample with a chance equal
to their generalised Jaccard similarity: the sum of the smaller weights over that of the larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.sequences import RangeHash, mix, text_slices, word_bounds
from scoreline.session import materialize

#: Coordinates of a fingerprint, each stored as two bytes.
COORDINATES = 64
#: Sets of gamma variates; terms share them by hash, but never a sample.
_VARIATES = 1 << 15


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(20240607))
    shape = (_VARIATES, COORDINATES)
    r, c = (random.gamma(2.0, 1.0, shape).astype(np.float32) for _ in range(2))
    beta = random.random(shape, np.float32)
    log_c = np.log(c)
    return r, log_c, beta, log_c + r * beta - r  # the last: rank of a term with weight 1


def sample_terms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The kept samples of a weighted set, as 16-bit integers; distinct terms in sorted order."""
    r, log_c, beta, once = _variates()
    at = (mix(terms) >> np.uint64(49)).astype(np.int64)
    level = np.zeros(COORDINATES, np.int64)
    best, rank = np.zeros(COORDINATES, np.int64), np.full(COORDINATES, np.inf, np.float32)
    each = np.arange(COORDINATES)
    for kind in (np.flatnonzero(weights == 1), np.flatnonzero(weights > 1)):
        for part in np.array_split(kind, len(kind) // 4096 + 1):
            if not len(part):
                continue
            if weights[part[0]] == 1:
                steps, ranks = None, once[at[part]]
            else:
                own = at[part]
                steps = np.floor(np.log(weights[part].astype(np.float32))[:, None] / r[own] + beta[own])
                ranks = log_c[own] - r[own] * (steps - beta[own]) - r[own]
            least = ranks.argmin(0)
            better = ranks[least, each] < rank
            rank = np.where(better, ranks[least, each], rank)
            best = np.where(better, part[least], best)
            level = np.where(better, 0 if steps is None else steps[least, each].astype(np.int64), level)
    return (mix(terms[best] + level.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def fingerprints_of(column: pa.Array) -> Iterator[bytes]:
    """The fingerprint of each text; an empty one for a text without words."""
    for _, data, offsets in text_slices(pa.RecordBatch.from_arrays([column], ["text"])):
        starts, ends, bounds = word_bounds(data, offsets)
        words = RangeHash(RangeHash.of_bytes(data)(starts, ends))
        pairs = words.windows(2)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if a == b:
                yield b""
            else:
                terms = pairs[a : b - 1] if b - a > 1 else words(np.array([a]), np.array([b]))
                yield sample_terms(*np.unique(terms, return_counts=True)).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal samples: an estimate of the similarity; 1 for two texts without words."""
    if not a or not b:
        return float(a == b)
    return float((np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)).mean())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of each row; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.hex() for x in fingerprints_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_next double"


def _compare(rows: list[tuple], following: tuple) -> pa.RecordBatch:
    """Results of neighbouring documents (doc_id, text, fingerprint), the last of them followed by ``following``."""
    texts = [text for _, text, _ in rows]
    edited = []
    for text, after in zip(texts, [*texts[1:], following[1]]):
        quarter = len(text) // 4
        edited.append(text[: len(text) - quarter] + after[:quarter])
    prints = [fp for _, _, fp in rows]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r[0] for r in rows], pa.int64()),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(prints, pa.binary()),
            pa.array(fingerprints_of(pa.array(edited, pa.string())), pa.binary()),
            pa.array([likeness(a, b) for a, b in zip(prints, [*prints[1:], following[2]])]),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_next"],
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, bytes]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [x or "" for x in part.column("text").to_pylist()]
            yield from zip(part.column("doc_id").to_pylist(), texts, fingerprints_of(part.column("text")))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All but the last document of a sorted partition; its first and last text are passed on as edges."""

    def edge(row: tuple, last: bool) -> pa.RecordBatch:
        found = _compare([row], (None, "", b""))
        return found.append_column("edge", pa.array([int(last)], pa.int32())).append_column("text", pa.array([row[1]], pa.string()))

    held: list[tuple] = []
    started = False
    for row in _rows(batches):
        if not started:
            yield edge(row, False)
            started = True
        held.append(row)
        if len(held) > 256:
            found = _compare(held[:-1], held[-1])
            yield found.append_column("edge", pa.nulls(found.num_rows, pa.int32())).append_column("text", pa.nulls(found.num_rows, pa.string()))
            held = held[-1:]
    if len(held) > 1:
        found = _compare(held[:-1], held[-1])
        yield found.append_column("edge", pa.nulls(found.num_rows, pa.int32())).append_column("text", pa.nulls(found.num_rows, pa.string()))
    if held:
        yield edge(held[-1], True)


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last document of each partition, followed by the first of the next one, or of all."""
    first = last = None
    for batch in batches:
        for doc_id, text, fingerprint, edge in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "fingerprint", "edge"))):
            row = (doc_id, text, fingerprint)
            if edge:
                last = row
            else:
                if last:
                    yield _compare([last], row)
                first = first or row
    if last:
        yield _compare([last], first)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited text of it, and compare them: a standing check of the fingerprints.

    The edited text has its last quarter of characters (rounded down) replaced by as many from the start
    of the next document, by doc_id; the last document is followed by the first.  Returns doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (hexadecimal), near_edited and near_next (likeness
    to the edited text and to the next document).

    Documents are range-sorted; within a partition each meets its successor, and only the first and last
    document of each partition go through one more, streaming task.  Rows that repeat a doc_id follow each
    other by text; a row without doc_id comes first.
    """
    done = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_compare_neighbours, f"{_RESULT}, edge int, text string")
    )
    edges = done.where("edge is not null").select("doc_id", "text", "fingerprint", "edge")
    edges = edges.repartition(1).sortWithinPartitions("doc_id", "edge").mapInArrow(_join_edges, _RESULT)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("fingerprint").to_pylist(), batch.column("edited_fingerprint").to_pylist())
            yield batch.append_column("near_edited", pa.array([likeness(a, b) for a, b in pairs], pa.float64()))

    rows = done.where("edge is null").drop("edge", "text").unionByName(edges).mapInArrow(near, f"{_RESULT}, near_edited double")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
    )
