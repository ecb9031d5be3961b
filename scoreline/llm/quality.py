"""Quality rules: counts with fixed limits, and calibrated classifiers of good quality and of toxic words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.sequences import RangeHash, mix, text_slices, word_bounds

#: Hash buckets of the word n-grams (1 and 2 words) and of the character n-grams (4 bytes).
BUCKETS = 1 << 16
#: Labelled rows the classifier is fitted on, at most; a fifth of them only calibrate it.
SAMPLE = 4000
#: Words a document needs, percent of words that may be repeated, and the least probability of good quality.
LEAST_WORDS, MOST_REPEATED, LEAST_QUALITY = 20, 30, 0.5
#: The probability from which a document is toxic, and how many standard deviations more toxic documents
#: than expected must have a word before it counts as a sign of them.
LEAST_TOXIC, DEVIATIONS = 0.5, 6

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PARTS = {"weights": np.float32, "line": float, "toxic_words": np.uint64, "toxic_weights": float, "toxic_line": float}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Slice:
    """Words and hashes of a slice of documents, shared by counts and n-grams."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.starts, self.ends, self.bounds = word_bounds(data, offsets)
        self.ranges = RangeHash.of_bytes(data)
        self.words = self.ranges(self.starts, self.ends)

    def per_document(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    def _repeated(self, hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of hashes within documents: which occur more than once, and which are not the first of their kind."""
        keys = hashes ^ mix(document.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = True
        several = again.copy()
        several[order[:-1][same]] = True
        return several, again

    def counts(self) -> dict[str, np.ndarray]:
        """The counts of the quality rules for each document."""
        data, offsets, bounds = self.data, self.offsets, self.bounds
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, self.starts, 1)
        np.subtract.at(inside, self.ends, 1)
        characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)

        breaks = np.flatnonzero(data == 10)
        first = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        last = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
        filled = np.searchsorted(self.starts, last) > np.searchsorted(self.starts, first)
        first, last = first[filled], last[filled]
        line_document = np.searchsorted(offsets, first, side="right") - 1
        copies = self._repeated(self.ranges(first, last), line_document)[1]

        repeated = np.zeros(len(self.words) + 1, np.int64)
        windows = RangeHash(self.words).windows(8)
        document = np.searchsorted(bounds, np.arange(len(windows)), side="right") - 1
        at = np.flatnonzero(np.arange(len(windows)) + 8 <= bounds[document + 1])
        at = at[self._repeated(windows[at], document[at])[0]]
        np.add.at(repeated, at, 1)
        np.subtract.at(repeated, at + 8, 1)
        return {
            "n_words": np.diff(bounds),
            "word_chars": self.per_document(characters, offsets),
            "n_symbols": self.per_document(_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(line_document[copies], minlength=len(offsets) - 1),
            "n_repeat_words": self.per_document(np.cumsum(repeated)[:-1] > 0, bounds),
        }

    def ngrams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hash buckets of all n-grams in order, and the bounds of each document: words, word pairs, characters."""
        shift = np.uint64(64 - BUCKETS.bit_length() + 1)
        pairs = RangeHash(self.words).windows(2)
        padded = np.append(self.data, np.zeros(3, np.uint8)).astype(np.uint32)
        four = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
        four = four * np.uint32(0x9E3779B1) >> np.uint32(33 - BUCKETS.bit_length())
        return [(self.words >> shift, self.bounds), (pairs >> shift, np.minimum(self.bounds, len(pairs))), (four, self.offsets)]


def _probability(score: np.ndarray, line: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(line[0] * score + line[1], -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of n-grams and of toxic words, each with the line that turns a score into log odds."""

    weights: np.ndarray  # (3, BUCKETS), one row for each kind of n-gram
    line: np.ndarray
    toxic_words: np.ndarray  # sorted hashes, none if the labels name no toxic documents
    toxic_weights: np.ndarray
    toxic_line: np.ndarray

    def quality(self, texts: Slice) -> np.ndarray:
        """Probability of good quality, from the share of each n-gram."""
        score = np.zeros(len(texts.offsets) - 1)
        for weights, (bucket, bounds) in zip(self.weights, texts.ngrams()):
            score += texts.per_document(weights[bucket], bounds) / np.maximum(np.diff(bounds), 1)
        return _probability(score, self.line)

    def toxicity(self, texts: Slice) -> np.ndarray:
        """Probability of a toxic text, from the toxic words it has, however long it is."""
        documents = len(texts.offsets) - 1
        if not len(self.toxic_words):
            return np.zeros(documents)
        at, word = _places(texts.words, self.toxic_words)
        found = np.unique(np.stack([np.searchsorted(texts.bounds, at, side="right") - 1, word]), axis=1)
        return _probability(np.bincount(found[0], self.toxic_weights[found[1]], documents), self.toxic_line)


def _places(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` are among the sorted ``known``, and where there."""
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    at = np.flatnonzero(known[place] == words)
    return at, place[at]


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each n-gram bucket in each labelled document, and its distinct words."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            texts = Slice(data, offsets)
            kinds = texts.ngrams()
            columns, shares, words = [], [], []
            for i in range(rows.num_rows):
                words.append(np.unique(texts.words[texts.bounds[i] : texts.bounds[i + 1]]).view(np.int64))
                found = [np.unique(b[x[i] : x[i + 1]], return_counts=True) for b, x in kinds]
                columns.append(np.concatenate([u.astype(np.int32) + k * BUCKETS for k, (u, _) in enumerate(found)]))
                shares.append(np.concatenate([n / max(1, n.sum()) for _, n in found]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "good", "toxic")), *(pa.array(x, pa.list_(t)) for x, t in ((columns, pa.int32()), (shares, pa.float32()), (words, pa.int64())))],
                ["doc_id", "good", "toxic", "buckets", "shares", "words"],
            )


def _logistic(columns, shares, row, good, size: int, rounds: int = 150, decay: float = 1e-6) -> np.ndarray:
    """Weights of a logistic regression on sparse rows, by accelerated gradient steps."""
    n = len(good)
    step = 4 / max(np.bincount(row, shares.astype(float) ** 2, n).max(), 1e-9)
    weights = ahead = np.zeros(size)
    offset = np.log(max(good.mean(), 1e-3) / max(1 - good.mean(), 1e-3))
    for k in range(rounds):
        score = np.bincount(row, ahead[columns] * shares, n) + offset
        error = 1 / (1 + np.exp(-score)) - good
        new = ahead - step * (np.bincount(columns, error[row] * shares, size) / n + decay * ahead)
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights


def _calibrate(score: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Platt scaling: slope and intercept of the log odds, with a weak pull that keeps them finite."""
    x = np.stack([score, np.ones_like(score)], 1)
    line = np.array([1.0, 0.0])
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    bound = np.linalg.inv(x.T @ x / 4 + 1e-3 * np.eye(2))  # of the curvature, so that no step overshoots
    for _ in range(2000):
        line -= bound @ (x.T @ (_probability(score, line) - target) + 1e-3 * (line - [1, 0]))
    return line


def _fit_toxic(lists: pa.ListArray, toxic: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that toxic documents have far more often than chance allows, their weights and the calibration."""
    words, row = lists.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    fit, rate = ~held[row], toxic[~held].mean()
    known, place, count = np.unique(words[fit], return_inverse=True, return_counts=True)
    excess = np.bincount(place, toxic[row[fit]], len(known)) - rate * count
    known = known[excess > DEVIATIONS * np.sqrt(count * rate * (1 - rate))]
    if not len(known):
        return known, np.zeros(0), np.zeros(2)
    at, word = _places(words, known)
    fit = fit[at]
    weights = _logistic(word[fit], np.ones(fit.sum()), (np.cumsum(~held) - 1)[row[at[fit]]], toxic[~held], len(known))
    return known, weights, _calibrate(np.bincount(row[at], weights[word], len(toxic))[held], toxic[held])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if found := list(batches):
        table = pa.Table.from_batches(found).sort_by("doc_id")
        good = table["good"].to_numpy().astype(float)
        held = np.arange(len(good)) % 5 == 0
        if 0 < good[~held].sum() < (~held).sum():
            buckets, shares = (table[c].combine_chunks() for c in ("buckets", "shares"))
            row = np.repeat(np.arange(len(good)), np.diff(buckets.offsets.to_numpy()))
            columns, shares = buckets.flatten().to_numpy(), shares.flatten().to_numpy()
            fit = ~held[row]
            place = np.cumsum(~held) - 1
            weights = _logistic(columns[fit], shares[fit], place[row[fit]], good[~held], 3 * BUCKETS)
            score = np.bincount(row, weights[columns] * shares, len(good))
            toxic = _fit_toxic(table["words"].combine_chunks(), table["toxic"].to_numpy().astype(float), held)
            parts = (weights.astype(np.float32), _calibrate(score[held], good[held]), *toxic)
            yield pa.RecordBatch.from_pydict({c: [x.tobytes()] for c, x in zip(_PARTS, parts)})


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit the classifiers on up to ``sample`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id, quality (1 good, 0 bad) and perhaps toxic (1 toxic; null counts as 0).  Rows without
    doc_id or quality are ignored, and a doc_id with several labels has the worst of each.  The rows are turned into n-gram counts where they lie; one task fits
    the weights.  Returns None if the sample does not hold both classes.
    """
    toxic = F.coalesce(F.max("toxic") > 0, F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    known = known.agg((F.min("quality") > 0).cast("int").alias("good"), toxic.cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = rows.mapInArrow(_rows_of, "doc_id long, good int, toxic int, buckets array<int>, shares array<float>, words array<long>")
    fitted = rows.repartition(1).mapInArrow(_fit, ", ".join(f"{c} binary" for c in _PARTS)).collect()
    if not fitted:
        return None
    weights, *others = (np.frombuffer(x, kind) for x, kind in zip(fitted[0], _PARTS.values()))
    return QualityModel(weights.reshape(3, BUCKETS), *others)


def _judge(texts: Slice, model: QualityModel | None) -> dict[str, np.ndarray]:
    counts = texts.counts()
    failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
    quality = model.quality(texts) if model else np.ones(len(failed))
    toxicity = model.toxicity(texts) if model else np.zeros(len(failed))
    kept = ~failed & (quality >= LEAST_QUALITY) & (toxicity < LEAST_TOXIC)
    return counts | {"base_failed": failed, "kept": kept, "quality": quality, "toxicity": toxicity}


def judge_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Counts, verdict and probabilities of good quality and of toxic text for each row of ``docs``.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with a word
    that equal an earlier one), n_repeat_words (words in runs of 8 that the text has more than once),
    base_failed (too few words or too many repeated ones), kept, quality and toxicity.  A null text counts as
    an empty one, which fails.  Without a model every text has quality 1 and toxicity 0.  doc_id is passed through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                found = _judge(Slice(data, offsets), model)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x) for x in found.values())], ["doc_id", *found])

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {counts}, base_failed boolean, kept boolean, quality double, toxicity double")


def keep_good_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield rows.filter(pa.array(_judge(Slice(data, offsets), model)["kept"]))

    return docs.mapInArrow(run, docs.schema)
