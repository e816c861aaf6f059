"""Toxicity of documents, scored on text whose disguises have been undone.

Writers hide words by look-alike characters (``1d10t``), by spacing
(``i d i o t``) and by repetition (``idiooot``). Such tokens are treated as
the output of a noisy channel: every way to read one makes a lattice of
characters, and Viterbi decoding finds the likeliest reading under a
character trigram model counted over the whole corpus. In spaced-out text it
also finds where one word ends and the next begins. A logistic model then
scores the words of the restored text and the first letters of each word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm import text as tx

# Letters that a character may stand for, beside itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
# Log probabilities of the channel: a look-alike was written, a letter was repeated.
SUBSTITUTED, REPEATED = math.log(0.1), math.log(0.2)

# Lengths in bytes of the word beginnings that are features beside the whole word.
STEMS = (4, 5, 6)

# Labelled rows of each label that a model is fitted on, at most.
MAX_LABELLED = 4000

_ALPHABET = 27  # a to z, and 0 for all between words
_letter = np.zeros(256, np.uint8)
_letter[97:123] = _letter[65:91] = np.arange(1, 27)
_disguise = np.zeros(256, bool)
_disguise[[ord(c) for c in LOOKALIKES]] = True


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, counted over every whole text of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_ALPHABET**3, np.int64)
        for batch in tx.slices(batches):
            data, offsets = tx.flat_bytes(batch.column(0))
            for i, j in tx.row_blocks(offsets):
                x = _letter[data[offsets[i] : offsets[j]]].astype(np.int32)
                total += np.bincount((x[:-2] * _ALPHABET + x[1:-1]) * _ALPHABET + x[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    total = np.full(_ALPHABET**3, 0.5)
    for row in counts.collect():  # at most 27 ** 3 rows
        total[row["gram"]] += row["n"]
    total = total.reshape(_ALPHABET, _ALPHABET, _ALPHABET)
    return np.log(total / total.sum(axis=2, keepdims=True))


def restore(token: str, model: np.ndarray, spaced: bool = False) -> str:
    """The likeliest plain reading of a disguised token, in lower case; empty if it has no letters.

    A token of letters that were written with spaces between them (``spaced``)
    may hold several words, which the reading has spaces between. Readings are
    kept as chains of their parts, so the time grows with the token's length.
    """
    lattice: list[tuple[str, int]] = []
    for c in token.lower():
        if not ("a" <= c <= "z" or c in LOOKALIKES):
            continue
        if lattice and lattice[-1][0] == c:
            lattice[-1] = (c, lattice[-1][1] + 1)
        else:
            lattice.append((c, 1))
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for c, repeats in lattice:
        letters = [(c, 0.0)] if c.isalpha() else [(x, SUBSTITUTED) for x in LOOKALIKES[c]]
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, read) in best.items():
            for x, cost in letters:
                k = ord(x) - 96
                once = score + cost + model[a, b, k]
                ways = [((b, k), once + (REPEATED if repeats > 1 else 0.0), (read, x))]
                if repeats > 1:
                    twice = once + cost + model[b, k, k] + (REPEATED if repeats > 2 else 0.0)
                    ways.append(((k, k), twice, (read, x + x)))
                    if spaced:
                        apart = once + cost + model[b, k, 0] + model[k, 0, k] + (REPEATED if repeats > 2 else 0.0)
                        ways.append(((0, k), apart, (read, x + " " + x)))
                if spaced:  # a word may end after each letter
                    ways += [((k, 0), s + model[a, k, 0], (r, " ")) for (a, k), s, r in ways]
                for state, s, r in ways:
                    if state not in following or s > following[state][0]:
                        following[state] = (s, r)
        best = following
    ends = [(score + model[a, b, 0], read) for (a, b), (score, read) in best.items() if b or not lattice]
    top = max(score for score, _ in ends)
    return max(_joined(read) for score, read in ends if score == top)


def _joined(chain: tuple) -> str:
    """The text of a chain of parts, each a pair of the chain before it and its own letters."""
    parts = []
    while chain:
        chain, part = chain
        parts.append(part)
    return "".join(reversed(parts))


def _disguised(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, bytes, bool]]:
    """Text number and bytes of each token that may hide a word, and whether it may hide several."""
    starts, ends, first = tx.word_spans(tx.SPACED_WORDS[data], offsets)
    if len(starts) == 0:
        return
    letter = _letter[data] > 0
    # A look-alike beside a letter, or the same letter three times in a row.
    odd = np.zeros(len(data), bool)
    odd[1:] = _disguise[data[1:]] & letter[:-1]
    odd[:-1] |= _disguise[data[:-1]] & letter[1:]
    odd[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    tokens = np.unique(np.searchsorted(starts, np.flatnonzero(odd), "right") - 1)
    docs = np.searchsorted(first, tokens, "right") - 1
    for t, doc in zip(tokens.tolist(), docs.tolist()):
        yield doc, data[starts[t] : ends[t]].tobytes(), False
    # Single characters, three or more in a row, are read as one word and as several.
    single = (ends - starts == 1) & (letter[starts] | _disguise[data[starts]])
    edges = np.flatnonzero(np.diff(np.r_[False, single, False]))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a >= 3:
            doc = int(np.searchsorted(first, a, "right")) - 1
            while a < b:  # such a run may go on into the next text
                end = min(b, int(first[doc + 1]))
                if end - a >= 3:
                    for several in (False, True):
                        yield doc, data[starts[a:end]].tobytes(), several
                a, doc = end, doc + 1


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit features and the text of each: every word, and its first bytes."""
    values = tx.PLAIN_WORDS[data]
    starts, ends, first = tx.word_spans(values, offsets)
    power, inverse = tx.powers(len(values) + 1)
    docs = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    features, of = [], []
    with np.errstate(over="ignore"):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:-1], out=sums[1:])
        for n in (0, *STEMS):
            own = slice(None) if n == 0 else np.flatnonzero(ends - starts >= n)
            a = starts[own]
            b = ends[own] if n == 0 else a + n
            features.append((tx.mix((sums[b] - sums[a]) * inverse[a] + np.uint64(n)) >> np.uint64(32)).astype(np.uint32))
            of.append(docs[own])
    return np.concatenate(features), np.concatenate(of)


def text_features(column: pa.Array, model: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Features of restored texts, for one range of rows after another: (first row, end row, features, row in range)."""
    read = lru_cache(100_000)(lambda token, several: restore(token.decode(errors="replace"), model, several))
    data, offsets = tx.flat_bytes(column)
    for i, j in tx.row_blocks(offsets):
        part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        features, docs = _word_features(part, own)
        hidden = [(doc, word) for doc, token, several in _disguised(part, own) if (word := read(token, several))]
        if hidden:
            words = [w.encode() for _, w in hidden]
            more, at = _word_features(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))
            features = np.concatenate([features, more])
            docs = np.concatenate([docs, np.array([d for d, _ in hidden], np.int32)[at]])
        yield i, j, features, docs


def _fit(toxic: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on the presence of features that lean to toxic texts: features, weights, intercept."""
    n_bad, n_good = int(toxic.sum()), int((~toxic).sum())
    names, bad = np.unique(np.concatenate([x for x, t in zip(sets, toxic) if t]), return_counts=True)
    names, bad = names[bad >= 3], bad[bad >= 3]
    good = np.zeros(len(names))
    places = []
    for own, t in zip(sets, toxic):
        place = np.searchsorted(own, names) if len(own) else np.zeros(0, np.int64)
        place = np.flatnonzero(own[np.minimum(place, len(own) - 1)] == names) if len(own) else place
        places.append(place.astype(np.int32))
        if not t:
            good[place] += 1
    lean = bad / n_bad > 5 * (good + 0.5) / n_good
    index = np.cumsum(lean) - 1
    places = [index[x[lean[x]]] for x in places]
    x, d = np.concatenate(places), np.repeat(np.arange(len(places)), [len(p) for p in places])
    names = names[lean]
    weights, intercept = np.zeros(len(names)), math.log(n_bad / n_good)
    norm = np.maximum(1.0, np.bincount(d, minlength=len(toxic)))[d]
    step, squares = 0.5, np.full(len(names), 1e-8)
    for _ in range(300):  # gradient steps, each weight with a rate of its own
        score = 1 / (1 + np.exp(-(np.bincount(d, weights[x], len(toxic)) + intercept)))
        error = toxic - score
        slope = np.bincount(x, error[d] / norm, len(names)) - 1e-3 * weights
        squares += slope**2
        weights += step * slope / np.sqrt(squares)
        intercept += 0.5 * float(error.mean())
    return names, weights, intercept


def fit_toxicity(docs: DataFrame, labels: DataFrame, model: np.ndarray, max_labelled: int = MAX_LABELLED):
    """Fit on labelled rows (labels: doc_id, toxic), at most ``max_labelled`` of either label.

    Rows are chosen by a hash of their id, and each distinct text counts
    once. Null labels are not used. Without a row of both labels nothing can
    be learned, and every text scores the share of toxic rows (0 without any).
    """
    def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            found: list[bytes] = []
            for i, j, features, of in text_features(batch.column(0), model):
                pairs = np.unique(of.astype(np.uint64) << np.uint64(32) | features)
                cuts = np.searchsorted(pairs, np.arange(j - i + 1, dtype=np.uint64) << np.uint64(32))
                own = pairs.astype(np.uint32)
                found += [own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "toxic"])

    own = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = own.where("toxic = 1").orderBy(F.xxhash64("_id"), "_id").limit(max_labelled).unionAll(
        own.where("toxic = 0").orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("text", "toxic").mapInArrow(feature_rows, "features binary, toxic int").distinct().toArrow()
    )
    toxic = np.array(rows.column("toxic").to_pylist(), bool)
    if toxic.all() or not toxic.any():
        return np.zeros(0, np.uint32), np.zeros(0), 30.0 if toxic.any() else -30.0
    sets = [np.frombuffer(x, np.uint32) for x in rows.column("features").to_pylist()]
    return _fit(toxic, sets)


class ToxicityModel:
    """A fitted scorer; it scores an Arrow column of texts at a time."""

    def __init__(self, docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED):
        """Count the characters of all texts in ``docs`` and learn from ``labels`` (see :func:`fit_toxicity`)."""
        tx.small_batches(docs.sparkSession)
        self.characters = character_model(docs)
        self.names, self.weights, self.intercept = fit_toxicity(docs, labels, self.characters, max_labelled)
        self.known = np.zeros(1 << 20, bool)
        self.known[self.names & np.uint32((1 << 20) - 1)] = True

    def score(self, column: pa.Array) -> np.ndarray:
        scores = np.full(len(column), self.intercept)
        for i, j, features, docs in text_features(column, self.characters):
            maybe = self.known[features & np.uint32(len(self.known) - 1)]
            features, docs = features[maybe], docs[maybe]
            if len(features):
                place = np.minimum(np.searchsorted(self.names, features), len(self.names) - 1)
                pairs = np.unique(np.stack([docs, place])[:, self.names[place] == features], axis=1)
                scores[i:j] += np.bincount(pairs[0], self.weights[pairs[1]], j - i)
        return 1 / (1 + np.exp(-scores))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, toxic).

    Returns doc_id and ``score`` from 0 to 1, one row per row. The character
    model covers all texts. A null or empty text has no features and scores
    the base rate. An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(docs, labels, max_labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts score below ``threshold``."""
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(docs, labels, max_labelled))
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            yield batch.filter(pa.array(model.value.score(batch.column(text)) < threshold))

    return docs.mapInArrow(keep, docs.schema)
