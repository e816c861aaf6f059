"""Quality of documents, scored by a factorisation machine.

A text is described by its distinct words, hashed to a fixed number of
features, by the levels of some statistics of its structure, and by the
magnitudes of numeric columns that come with it. Beside a weight, each feature
has a short vector; the score adds the dot products of all pairs of features,
so it also learns which of them count only together. The sum over pairs is
half the difference between the square of the summed vectors and the sum of
their squares, which takes one pass over the features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm import text as tx

WORDS = 1 << 18  # features that words are hashed to
LEVELS = 24  # of each statistic
RANK = 8  # length of each feature's vector

# Labelled rows of each label that a model is fitted on, at most.
MAX_LABELLED = 6000
# Features that fewer labelled texts have are not learned.
LEAST_TEXTS = 5

_bytes = np.arange(256)
_letters = ((_bytes | 32) >= 97) & ((_bytes | 32) <= 122) | (_bytes >= 0x80)
_digits = (_bytes >= 48) & (_bytes <= 57)
# Kinds of bytes whose shares of a text are statistics.
_KINDS = [
    (_bytes >= 65) & (_bytes <= 90),
    _digits,
    np.isin(_bytes, [9, 10, 11, 12, 13]),
    np.isin(_bytes, list(b".,;:?'\"()-")),
    ~_letters & ~_digits & (_bytes > 32) & ~np.isin(_bytes, list(b".,;:?'\"()-")),
]
STATISTICS = len(_KINDS) + 6


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the borders ``first``."""
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][first])


def _levels(shares: np.ndarray) -> np.ndarray:
    """Levels of shares between 0 and 1, finer near 0."""
    return np.minimum(np.sqrt(shares) * LEVELS, LEVELS - 1).astype(np.int64)


def _magnitude(x: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(x, 0) + 1), LEVELS - 1).astype(np.int64)


def _describe(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word features as sorted pairs of text number (upper half) and feature, and the levels of each text's statistics."""
    hashes, starts, ends, first = tx.hash_words(data, offsets, tx.SPACED_WORDS)
    texts = len(offsets) - 1
    of = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(first))
    pairs = np.unique(of << np.uint64(32) | hashes & np.uint64(WORDS - 1))
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(first), 1)
    levels = [_levels(_per_text(kind[data], offsets) / n_bytes) for kind in _KINDS]
    if len(hashes):
        again = np.r_[False, (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])]
        bare = ~_letters[data[ends - 1]] & ~np.isin(data[ends - 1], list(b".,"))
        length = ends - starts
    else:
        again = bare = length = np.zeros(0, np.int64)
    distinct = np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=texts)
    levels += [
        _levels(distinct / n_words),
        _levels(_per_text(again, first) / n_words),
        _levels(_per_text(bare, first) / n_words),
        _levels(_per_text(length == 1, first) / n_words),
        np.minimum(2 * _per_text(length, first) // n_words, LEVELS - 1),
        _magnitude(np.diff(first)),
    ]
    return pairs, np.stack(levels, axis=1)


def features(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Features of the texts in the first column of ``batch``, whose other columns are metadata.

    Gives one range of rows after another: first row, end row, and for each
    feature its number and its row in the range, in the order of rows.
    """
    data, offsets = tx.flat_bytes(batch.column(0))
    known = [pa.compute.fill_null(c.cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
    metadata = [np.where(np.isfinite(x), _magnitude(np.nan_to_num(x, posinf=0, neginf=0)), LEVELS - 1) for x in known]
    for i, j in tx.row_blocks(offsets):
        pairs, levels = _describe(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        levels = np.concatenate([levels, *(x[i:j, None] for x in metadata)], axis=1)
        levels += WORDS + LEVELS * np.arange(levels.shape[1])
        rows = np.r_[(pairs >> np.uint64(32)).astype(np.int64), np.repeat(np.arange(j - i), levels.shape[1])]
        order = np.argsort(rows, kind="stable")
        yield i, j, np.r_[pairs.astype(np.uint32), levels.ravel().astype(np.uint32)][order], rows[order]


def _values(names: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Value of each feature: the words of a text share a length of 1, and each level counts 1."""
    word = names < WORDS
    words = np.maximum(np.bincount(rows[word], minlength=n), 1)
    return np.where(word, 1 / np.sqrt(words[rows]), 1.0)


class FactorisationMachine:
    """Weights of single features and of their pairs."""

    def __init__(self, size: int, share: float):
        """``share`` of label 1 is what a text without features scores."""
        share = min(max(share, 1e-6), 1 - 1e-6)
        self.intercept = math.log(share / (1 - share))
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(1).normal(0, 0.01, (size, RANK))

    def score(self, names: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Scores from 0 to 1 of ``n`` texts."""
        x = _values(names, rows, n)
        score = self.intercept + np.bincount(rows, self.weights[names] * x, n)
        for vector in self.vectors.T:
            part = vector[names] * x
            score += (np.bincount(rows, part, n) ** 2 - np.bincount(rows, part * part, n)) / 2
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, rounds: int = 12, step: float = 0.05) -> None:
        """Learn from the features of each text by gradient steps, each weight with a rate of its own."""
        counts = np.bincount(np.concatenate(texts), minlength=len(self.weights))
        learned = counts >= LEAST_TEXTS
        self.vectors[~learned] = 0
        squares, squared_vectors = np.full(len(counts), 1e-6), np.full(self.vectors.shape, 1e-6)
        values = [_values(t, np.zeros(len(t), np.int64), 1) for t in texts]
        random = np.random.default_rng(2)
        for _ in range(rounds):
            for own in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 64)):
                names, x = np.concatenate([texts[i] for i in own]), np.concatenate([values[i] for i in own])
                rows = np.repeat(np.arange(len(own)), [len(texts[i]) for i in own])
                keep = learned[names]
                names, x, rows = names[keep], x[keep], rows[keep]
                part = self.vectors[names] * x[:, None]
                sums = np.stack([np.bincount(rows, p, len(own)) for p in part.T], axis=1)
                score = self.intercept + np.bincount(rows, self.weights[names] * x, len(own)) + (sums**2).sum(axis=1) / 2
                score -= np.bincount(rows, (part * part).sum(axis=1), len(own)) / 2
                error = (labels[own] - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) * importance[own]
                used, at = np.unique(names, return_inverse=True)
                pull = error[rows] * x
                slope = np.bincount(at, pull, len(used)) - 1e-3 * self.weights[used]
                squares[used] += slope**2
                self.weights[used] += step * slope / np.sqrt(squares[used])
                pull = pull[:, None] * (sums[rows] - part)
                slopes = np.stack([np.bincount(at, p, len(used)) for p in pull.T], axis=1) - 1e-3 * self.vectors[used]
                squared_vectors[used] += slopes**2
                self.vectors[used] += step * slopes / np.sqrt(squared_vectors[used])


def fit_quality(
    docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), max_labelled: int = MAX_LABELLED
) -> FactorisationMachine:
    """Fit on labelled rows (labels: doc_id, quality), at most ``max_labelled`` of either label.

    Rows are chosen by a hash of their id, and weighted so that both labels
    keep their true shares. Null labels are not used. Without a row of both
    labels every text scores the share of label 1 (0 without any).
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            found: list[bytes] = []
            for i, j, names, rows in features(batch.drop_columns(["quality"])):
                cuts = np.searchsorted(rows, np.arange(j - i + 1))
                found += [names[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("quality")], ["features", "quality"])

    size = WORDS + LEVELS * (STATISTICS + len(metadata))
    own = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality")).where("_quality in (0, 1)")
    total = {row["_quality"]: row["count"] for row in own.groupBy("_quality").count().collect()}
    share = total.get(1, 0) / max(1, sum(total.values()))
    model = FactorisationMachine(size, share)
    if len(total) < 2:
        model.vectors[:] = 0
        return model
    chosen = [own.where(F.col("_quality") == q).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled) for q in (0, 1)]
    rows = (
        docs.join(F.broadcast(chosen[0].unionAll(chosen[1])), F.col("doc_id") == F.col("_id"))
        .select("text", *metadata, F.col("_quality").alias("quality")).mapInArrow(described, "features binary, quality int").toArrow()
    )
    quality = np.array(rows.column("quality").to_pylist(), np.int64)
    if quality.size == 0:
        model.vectors[:] = 0
        return model
    importance = np.array([1 - share, share])[quality] / np.maximum(np.bincount(quality, minlength=2), 1)[quality]
    model.fit([np.frombuffer(x, np.uint32) for x in rows.column("features").to_pylist()], quality, importance / importance.mean())
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, quality).

    Returns doc_id and ``score`` from 0 to 1, one row per row. ``metadata``
    names numeric columns of ``docs`` that are inputs too. A null text counts
    as empty; an empty one is scored by its structure alone, and a null in the
    metadata is a level of its own. Other columns are ignored. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    tx.small_batches(spark)
    model = spark.sparkContext.broadcast(fit_quality(docs, labels, metadata, max_labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            scores = np.zeros(batch.num_rows)
            for i, j, names, rows in features(batch.drop_columns(["_doc"])):
                scores[i:j] = model.value.score(names, rows, j - i)
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("text", *metadata, F.col("doc_id").cast("long").alias("_doc")).mapInArrow(score, "doc_id long, score double")
