"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both tokenizers start a new token at a single space between two words, so texts are cut there and equal
pieces are tokenised once for each chunk of documents.  Inside a piece, the byte offsets where tokens
end are running sums over flattened token lists.  A full outer hash join on these ends lays the two
tokenizations side by side: each row is a stretch of bytes that one token of either side covers.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.byte_tokenizer import ByteTokenizer
from scoreline.llm.sequences import flat_bytes, text_slices
from scoreline.session import materialize

#: Bytes of text that one table of pieces covers.  A longer document is a chunk of its own.
CHUNK_BYTES = 1 << 23
#: Bytes of text, or of different pieces, whose tokens are laid out at once.  A longer document or piece is a step of its own.
STEP_BYTES = 1 << 19
_DOCUMENT = ("n_a", "n_b", "n_groups", "n_links")
_CHUNK = (
    "chunk string, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
    "linked_doc array<int>, linked_pair array<int>, times array<int>, a array<int>, b array<int>, documents array<int>"
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

_WHITE = np.zeros(256, bool)
_WHITE[[*range(9, 14), *range(28, 33)]] = True
#: First bytes of the characters among which Unicode has more white space.
_TWO, _THREE = np.zeros(256, bool), np.zeros(256, bool)
_TWO[0xC2] = True
_THREE[[0xE1, 0xE2, 0xE3]] = True


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A space and each text, cut before every single space between two other characters: (pieces, first piece of each text)."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, offsets = flat_bytes(pc.binary_join_element_wise(nothing, pc.fill_null(texts.cast(pa.large_string()), nothing), space))
    around = np.pad(data, (3, 1), constant_values=32)
    before = _WHITE[around[2:-2]] | _TWO[around[1:-3]] | _THREE[around[:-4]]
    after = _WHITE[around[4:]] | _TWO[around[4:]] | _THREE[around[4:]]
    cut = (data == 32) & ~before & ~after
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), np.searchsorted(starts, offsets)


class Vocabularies:
    """The two tokenizers: a byte-level BPE file (a) and a SentencePiece model (b)."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self._bytes, self._pieces = ByteTokenizer(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        plain = lambda x: bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode()
        self.tokens = [pa.array(x, pa.large_binary()) for x in (self._bytes.tokens, [plain(x) for x in names])]
        # How a token is written in a group: followed by the next of its side, or by what follows the side.
        sizes = [len(x) for x in self.tokens]
        self._sizes = np.array([len(x) for x in self._bytes.tokens])
        self.written = pa.array([f"{i}{mark}".encode() for size, marks in zip(sizes, (",|", ",;")) for i in range(size) for mark in marks], pa.large_binary())

    def encode(self, pieces: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of pieces that start with a space, which the second tokenizer adds by itself."""
        second = pa.array(self._pieces.encode([x[1:] for x in pieces], num_threads=1), pa.large_list(pa.int32()))
        # Pieces without white space at their ends keep their tokens next to others, so one call encodes them all.
        loose = [i for i, x in enumerate(pieces) if x[1:2].isspace() or x[-1].isspace()]
        alone = pa.array([self._bytes.encode(pieces[i]) for i in loose], pa.large_list(pa.int32()))
        sizes = np.array([len(x.encode()) for x in pieces])
        sizes[loose] = 0
        ids = np.array(self._bytes.encode("".join([x for x, size in zip(pieces, sizes.tolist()) if size])), np.int32)
        ends = np.cumsum(self._sizes[ids]) if len(ids) else np.zeros(0, np.int64)
        offsets = np.searchsorted(ends, np.concatenate([[0], np.cumsum(sizes)]), side="right")
        order = np.arange(len(pieces))
        order[loose] = len(pieces) + np.arange(len(loose))
        return pa.concat_arrays([pa.LargeListArray.from_arrays(offsets, pa.array(ids)), alone]).take(pa.array(order)), second


def _joined(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The binary values from each offset to the next, joined; they lie one after another already."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[offsets]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), values.buffers()[2]])


def _ends(lists: pa.Array, tokens: pa.Array, name: str) -> pa.Table:
    """A row for each token: its id, and a key of its piece and the offset in it where the token ends."""
    ids, piece = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    reached = np.cumsum(pc.binary_length(tokens.take(ids)).to_numpy(zero_copy_only=False), dtype=np.int64)
    base = np.concatenate([[0], reached])[lists.offsets.to_numpy()[:-1]]
    return pa.table({"end": (piece << 32) + reached - base[piece], name: ids})


def align_pieces(pieces: pa.Array, vocabularies: Vocabularies) -> dict[str, np.ndarray | pa.Array]:
    """Compare the tokenizations of each piece.

    Returns known (whether both give back its bytes), the four counts, written (its groups, each followed
    by a semicolon), and for all links, in the order of their pieces: a and b (ids), with their number in n_links.
    """
    lists = vocabularies.encode(pieces.to_pylist())
    tokens, size = vocabularies.tokens, len(pieces)
    whole = pieces.cast(pa.large_binary())
    known = pc.and_(*(pc.equal(_joined(t.take(x.flatten()), x.offsets.to_numpy()), whole) for x, t in zip(lists, tokens)))
    at = np.flatnonzero(known.to_numpy(zero_copy_only=False))
    lists = [x.filter(known) for x in lists]
    sides = _ends(lists[0], tokens[0], "a").join(_ends(lists[1], tokens[1], "b"), "end", join_type="full outer", use_threads=False)
    links = sides.sort_by("end").combine_chunks()
    piece = links["end"].to_numpy() >> 32
    has_a, has_b = (links[x].is_valid().to_numpy() for x in "ab")
    a, b = (pc.fill_null_backward(links[x]).to_numpy() for x in "ab")
    both = has_a & has_b

    # In a group, all tokens of one side come before those of the other.
    group = np.cumsum(both) - both
    so_far = [np.concatenate([[0], np.cumsum(x)[both]]) for x in (has_a, has_b)]
    order = np.empty(int(has_a.sum() + has_b.sum()), np.int64)
    order[np.arange(has_a.sum()) + so_far[1][group[has_a]]] = (2 * a + both)[has_a]
    order[np.arange(has_b.sum()) + so_far[0][group[has_b] + 1]] = (2 * (len(tokens[0]) + b.astype(np.int64)) + both)[has_b]
    count = lambda rows: np.bincount(at[piece[rows]], minlength=size) if len(at) else np.zeros(size, np.int64)
    counts = {"n_a": count(has_a), "n_b": count(has_b), "n_groups": count(both), "n_links": count(slice(None))}
    written = _joined(vocabularies.written.take(pa.array(order)), np.concatenate([[0], np.cumsum(counts["n_a"] + counts["n_b"])]))
    return counts | {"known": known.to_numpy(zero_copy_only=False), "written": written, "a": a, "b": b}


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run, one run after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _align_all(pieces: pa.Array, vocabularies: Vocabularies) -> dict[str, np.ndarray | pa.Array]:
    """What ``align_pieces`` returns for all pieces, found in steps of ``STEP_BYTES``."""
    steps = text_slices(pa.record_batch({"text": pieces}), size=STEP_BYTES)
    found = [align_pieces(part.column("text"), vocabularies) for part, _, _ in steps]
    return {x: (pa.concat_arrays if x == "written" else np.concatenate)([part[x] for part in found]) for x in found[0]}


def align_chunk(rows: pa.RecordBatch, vocabularies: Vocabularies) -> dict[str, object]:
    """One chunk of documents: their counts, the id pairs linked in each, and in how many of them a pair is.

    Equal pieces are aligned once for the chunk.  Their links are laid out for documents of about
    ``STEP_BYTES`` at a time, because they take many times the memory of the texts.
    """
    pieces, bounds = cut_pieces(rows.column("text"))
    encoded = pieces.dictionary_encode()
    piece, found = encoded.indices.to_numpy(), _align_all(encoded.dictionary, vocabularies)
    del pieces, encoded
    pairs = pa.array(found.pop("a").astype(np.int64) << 32 | found.pop("b")).dictionary_encode()
    ids, found["pair"] = pairs.dictionary.to_numpy(), pairs.indices.to_numpy()
    found["first_link"] = np.cumsum(found["n_links"]) - found["n_links"]

    parts, done = [], 0
    for part, _, _ in text_slices(rows, size=STEP_BYTES):
        at = bounds[done : done + part.num_rows + 1]
        parts.append(_documents(part, piece[at[0] : at[-1]], at - at[0], found, len(ids)))
        parts[-1]["linked_doc"] += done
        done += part.num_rows
    out = {x: np.concatenate([part[x] for part in parts]) for x in parts[0]}
    return out | {
        "doc_id": rows.column("doc_id").to_pylist(), "a": ids >> 32, "b": ids & 0xFFFFFFFF,
        "documents": np.bincount(out["linked_pair"], minlength=len(ids)),
    }


def _documents(rows: pa.RecordBatch, piece: np.ndarray, bounds: np.ndarray, found: dict[str, np.ndarray | pa.Array], n_pairs: int) -> dict[str, np.ndarray]:
    """The counts, groups and linked pairs of documents, from what was found for their pieces."""
    firsts = bounds[:-1]
    filled = pc.fill_null(pc.binary_length(rows.column("text")), 0).to_numpy(zero_copy_only=False) > 0
    known = np.logical_and.reduceat(found["known"][piece], firsts) & filled
    out = {x: np.where(known, np.add.reduceat(found[x][piece], firsts), 0) for x in _DOCUMENT}

    written = found["written"].take(pa.array(piece))
    text, ends = memoryview(written.buffers()[2] or b""), np.frombuffer(written.buffers()[1], np.int64)[bounds]
    hashes = [hashlib.sha256(text[i : j - 1]).hexdigest() if ok else "" for i, j, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), known.tolist())]
    out["groups_sha256"] = np.array(hashes, object)

    doc = np.repeat(np.arange(len(known)), np.diff(bounds))
    held = pa.table({"key": (doc * len(found["known"]) + piece)[known[doc]]}).group_by("key", use_threads=False).aggregate([([], "count_all")])
    doc, piece = np.divmod(held["key"].to_numpy(), len(found["known"]))
    each, size = found["n_links"][piece], max(1, n_pairs)
    pair = found["pair"][_spread(found["first_link"][piece], each)]
    linked = pa.table({"key": np.repeat(doc, each) * size + pair, "times": np.repeat(held["count_all"].to_numpy(), each)})
    linked = linked.group_by("key", use_threads=False).aggregate([("times", "sum")])
    doc, pair = np.divmod(linked["key"].to_numpy(), size)
    return out | {"linked_doc": doc.astype(np.int32), "linked_pair": pair.astype(np.int32), "times": linked["times_sum"].to_numpy().astype(np.int32)}


def _align(byte_file: str, piece_file: str, chunk_bytes: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = None
        for batch in batches:
            vocabularies = vocabularies or Vocabularies(byte_file, piece_file)
            for rows, _, _ in text_slices(batch, size=chunk_bytes):
                found = align_chunk(rows, vocabularies) | {"chunk": uuid.uuid4().hex}
                yield pa.RecordBatch.from_arrays([pa.array([found[f.name]], f.type) for f in schema], schema=schema)
                del found
                pa.default_memory_pool().release_unused()

    return run


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, for each document of a chunk, what its links count in the whole corpus."""
    for batch in batches:
        for i in range(batch.num_rows):
            column = lambda name: batch.column(name)[i].values
            size = len(column("doc_id"))
            count, best = np.zeros((2, len(column("a"))), np.int64)
            if (pairs := column("pairs")) is not None:
                place = pairs.field("place").to_numpy()
                count[place], best[place] = pairs.field("count").to_numpy(), pairs.field("best").to_numpy(zero_copy_only=False)
            doc, pair, times = (column(x).to_numpy().astype(np.int64) for x in ("linked_doc", "linked_pair", "times"))
            sums = np.zeros((2, size), np.int64)
            np.add.at(sums[0], doc, times * best[pair])
            np.add.at(sums[1], doc, times * count[pair])
            yield pa.RecordBatch.from_arrays(
                [column("doc_id"), *(column(x) for x in _DOCUMENT), pa.array(sums[0]), pa.array(sums[1]), column("groups_sha256")],
                ["doc_id", *_DOCUMENT, "n_best", "count_sum", "groups_sha256"],
            )


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align the tokens that a byte-level BPE file (a) and a SentencePiece model (b) give for each text.

    The first tokenises a space and the text, the second the text, to which it adds the space; special
    tokens are plain text.  Offsets where tokens of both end cut a text into groups.  A link is an a token
    and a b token that share bytes.  An id pair counts the documents of ``docs`` that have it linked.
    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair has the highest count of its a id),
    count_sum (of the pairs' counts over all links) and groups_sha256 (of the groups, written like
    ``a1,a2|b1;a3|b2,b3``).

    A text that is null or empty, or that a tokenizer does not give back byte for byte, has no tokens:
    its counts are 0 and its hash is empty.  Every row counts as a document, also if its doc_id repeats
    or is null.  The files must be readable by the executors.

    Documents stay where they are read.  Only the pairs of each chunk, with their counts, are shuffled
    to be added up, and come back to their chunk.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_CHUNK))
    chunks = materialize(docs.select("doc_id", "text").mapInArrow(_align(byte_file, piece_file, chunk_bytes, schema), _CHUNK))
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair")).select("chunk", "place", "pair.*")
    counts = materialize(pairs.groupBy("a", "b").agg(F.sum("documents").alias("count")).where("count > 0"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    known = pairs.join(counts, ["a", "b"]).groupBy("chunk").agg(F.collect_list(F.struct("place", "count", "best")).alias("pairs"))
    return chunks.drop("b", "documents").join(known, "chunk", "left").mapInArrow(_score, _RESULT)
