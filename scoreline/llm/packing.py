"""Pack tokenised documents into sequences of fixed length by cutting-stock column generation."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.byte_tokenizer import ByteTokenizer
from scoreline.llm.ordering import running_total
from scoreline.session import materialize

#: Tokens in a unit of length. Patterns count in units, so a piece wastes less than one.
UNIT = 8
#: Words whose ids a task remembers.
CACHED_WORDS = 1_000_000


class WordCachingEncoder:
    """The ids that a byte-level BPE file of the ``tokenizers`` library gives, as little-endian 32-bit integers.

    A single space between two words always starts a token, so the ids of a text are those of its
    words one after another, and most words are known from earlier texts.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = ByteTokenizer(tokenizer_file)
        self._size = np.array([len(x) for x in self._tokenizer.tokens])
        self._known: dict[str, bytes | None] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, special=True), "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        clean = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        self._known |= dict.fromkeys(words)  # None: white space touches the single space
        ids = self._encode(" " + " ".join(clean)) if clean else b""
        ends = np.cumsum(self._size[np.frombuffer(ids, "<u4")])
        cuts = (np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in clean])) + 1) * 4
        for word, a, b in zip(clean, [0, *cuts.tolist()], cuts.tolist()):
            self._known[word] = ids[a:b]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.split(" ") for text in texts]
        inner = [words[1:-1] for words in split]
        if new := set().union(*inner).difference(self._known):
            self._learn(list(new))
            if missing := set().union(*inner).difference(self._known):
                self._learn(list(missing))
        for text, words, middle in zip(texts, split, inner):
            ids = [self._known[w] for w in middle]
            edges = [words[0][-1:], words[-1][:1]]
            if len(words) < 2 or None in ids or any(not x or x.isspace() for x in edges):
                yield self._encode(text)
            else:
                yield b"".join([self._encode(words[0]), *ids, self._encode(" " + words[-1])])


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut it into pieces of at most ``length`` ids.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens
    and, if asked for, ids.  A null text is an empty one: a single piece with the end id.  A repeated
    row gives repeated pieces.  ``tokenizer_file`` must be readable by the executors.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or WordCachingEncoder(tokenizer_file)
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out = []
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encode([x or "" for x in rows.column("text").to_pylist()])):
                    ids += end
                    for i in range(0, len(ids), 4 * length):
                        piece = ids[i : i + 4 * length]
                        out.append((doc_id, i // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                columns = list(zip(*out))
                arrays = [pa.array(x, pa.int64()) for x in columns[:5]]
                if with_ids:
                    arrays.append(pa.ListArray.from_arrays(np.cumsum([0, *columns[2]]).astype(np.int32), pa.array(np.frombuffer(b"".join(columns[5]), np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: how many pieces of each size (1 to capacity) fill a sequence at the highest total price."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1][:room] + prices[:room]
        last[room] = int(values.argmax())
        best[room] = values[last[room]]
    pattern, room = np.zeros(capacity), capacity
    while room > 0:
        pattern[last[room]] += 1
        room -= last[room] + 1
    return pattern


def cutting_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that ``demand[i]`` pieces of size i + 1 fit into few sequences.

    A sequence has room for ``len(demand)`` units.  The linear program over all patterns starts with
    one pattern for each size; a knapsack at the program's prices finds each next pattern until none
    pays.  Uses are rounded down, and the few pieces left are packed largest first.
    """
    capacity = len(demand)
    sizes = np.arange(1, capacity + 1)
    basis = np.diag((capacity // sizes).astype(float))
    uses = demand / np.diag(basis)
    for _ in range(100 * capacity):
        prices = np.linalg.solve(basis.T, np.ones(capacity))
        pattern = _best_pattern(np.maximum(prices, 0), capacity)
        if pattern @ prices <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        basis[:, out], uses[out] = pattern, step
    left, plan = demand.astype(int).copy(), []
    for column, use in zip(basis.T.astype(int), np.floor(uses + 1e-6).astype(int)):
        use = min([use, *(left[column > 0] // column[column > 0])])
        if use > 0:
            left -= column * use
            plan.append((column, int(use)))
    while left.any():
        pattern, room = np.zeros(capacity, int), capacity
        for i in range(capacity - 1, -1, -1):
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        use = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= pattern * use
        plan.append((pattern, use))
    return plan


def _slots(spark: SparkSession, plan: list[tuple[np.ndarray, int]]) -> DataFrame:
    """Where the pieces of each size go: ranks from ``first`` to ``last``, ``each`` of them to a sequence from ``base`` on."""
    rows, base, filled = [], 0, np.zeros(len(plan[0][0]) if plan else 0, np.int64)
    for pattern, use in plan:
        for i in np.flatnonzero(pattern).tolist():
            each = int(pattern[i])
            rows.append((i + 1, int(filled[i]), int(filled[i]) + each * use, each, base))
            filled[i] += each * use
        base += use
    return spark.createDataFrame(rows, "units int, first long, last long, each long, base long")


def place_pieces(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``length`` ids, so that few sequences hold them all.

    Pieces in a sequence follow one another without a gap.  Only the histogram of lengths, one row for
    each of ``length / 8`` sizes, reaches the driver; the plan goes back as a table of a few rows for
    each size.  ``length`` must be a multiple of 8.  ``pieces`` is read several times: write it first.
    """
    units = F.ceil(F.col("length") / UNIT).cast("int")
    demand = np.zeros(length // UNIT, np.int64)
    for row in pieces.groupBy(units.alias("units")).count().collect():
        demand[row["units"] - 1] = row["count"]
    slots = _slots(pieces.sparkSession, cutting_patterns(demand))
    ranked = running_total(pieces.withColumns({"units": units, "one": F.lit(1)}), ["units"], ["doc_id", "start"], "one", "rank")
    rank = F.col("rank")
    placed = ranked.join(F.broadcast(slots), "units").where((rank >= F.col("first")) & (rank < F.col("last")))
    placed = placed.withColumn("sequence_id", F.col("base") + F.floor((rank - F.col("first")) / F.col("each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "units", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("offset", F.sum("length").over(earlier) - F.col("length")).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Tokenise, cut and place all documents: the columns of :func:`cut_documents`, sequence_id and offset.

    Pieces are placed by a number and their length alone; their ids are shuffled once, to join the places.
    """
    pieces = cut_documents(docs, tokenizer_file, length, end_id, with_ids)
    if not with_ids:
        return place_pieces(materialize(pieces), length)
    # Written once, so each piece keeps its number.
    pieces = materialize(pieces.withColumn("piece", F.monotonically_increasing_id()))
    placed = place_pieces(pieces.select("doc_id", "start", "length", "piece"), length)
    return pieces.join(placed.select("piece", "sequence_id", "offset"), "piece").drop("piece")
