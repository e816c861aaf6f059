"""Languages of texts, by n-gram filters that answer for all languages at once.

A Bloom filter usually answers for one set. Here each slot holds one bit per
language (the filters of all languages, sliced by bit), so the slots of an
n-gram, combined by AND, give the mask of all languages that have it. A text
gets one count per language, corrected for the share of foreign n-grams that
the filter lets pass, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm import text as tx

UNDETERMINED = "und"

# Lengths in bytes of the n-grams, and how many different ones are told apart.
LENGTHS = (3, 4)
GRAM_BITS = 19

# Filter size in slots and slots per n-gram.
SLOT_BITS = 20
HASHES = 3

# A language's filter takes the n-grams that make up at least this share of its
# texts, and are at least this much as frequent there as in any other language.
# At most 1 / share n-grams pass, however long the texts are.
LEAST_SHARE = 2e-6
LEAST_RATIO = 0.3

# Letters in lower case; all else is a blank.
_folded = np.full(256, 32, np.uint8)
_folded[97:123] = _folded[65:91] = np.arange(97, 123)
_folded[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """Number of the n-gram that starts at each byte."""
    n = max(0, len(data) - length + 1)
    packed = np.zeros(n, np.uint32)
    for i in range(length):
        packed = (packed << np.uint32(8)) | data[i : i + n]
    return (packed * np.uint32(0x9E3779B1) + np.uint32(length * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - GRAM_BITS)


def _fold(data: np.ndarray) -> np.ndarray:
    folded = _folded[data]
    # Capital letters with accents (U+00C0 to U+00DE) as small ones.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] <= 0x9E)) + 1
    folded[accented] += 32
    return folded


def _gram_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """n-grams of ranges of rows: first row, end row, n-grams, and where those of each row begin (one more at the end)."""
    data, offsets = tx.flat_bytes(column)
    for i, j in tx.row_blocks(offsets):
        own = offsets[i : j + 1] - offsets[i]
        folded = _fold(data[offsets[i] : offsets[j]])
        # A blank after each text keeps n-grams from reaching far into the next one.
        folded = np.insert(folded, own[1:], 32)
        own = own + np.arange(len(own))
        for length in LENGTHS:
            grams = _grams(folded, length)
            yield i, j, grams, np.minimum(own, len(grams))


def gram_shares(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages of ``docs`` (text, lang), their share of all n-grams, and the share of each n-gram in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in tx.slices(batches):
            for lang in batch.column(1).unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column(1), lang))
                total = counts.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                for _, _, grams, _ in _gram_blocks(own.column(0)):
                    total += np.bincount(grams, minlength=len(total))
        for lang, total in counts.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(total[found])],
                ["lang", "gram", "n"],
            )

    counts = (
        docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, gram int, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}  # one row a language
    languages = sorted(totals)
    shares = np.zeros((len(languages), 1 << GRAM_BITS))
    for i, lang in enumerate(languages):
        # Only those frequent enough for the filter: a bounded number.
        own = counts.where((F.col("lang") == lang) & (F.col("n") >= LEAST_SHARE * totals[lang])).select("gram", "n").toArrow()
        shares[i, own.column(0).to_numpy()] = own.column(1).to_numpy() / totals[lang]
    sizes = np.array([totals[x] for x in languages], float)
    return languages, sizes / max(1.0, sizes.sum()), shares


class LanguageFilter:
    """The filters of all languages, one bit each in every slot."""

    def __init__(self, docs: DataFrame):
        """Learn from the texts and non-null languages of ``docs`` (text, lang)."""
        tx.small_batches(docs.sparkSession)
        self.languages, self.prior, shares = gram_shares(docs)
        n = len(self.languages)
        words = -(-max(n, 1) // 8)
        self.slots = np.zeros((words, 1 << SLOT_BITS), np.uint8)
        taken = (shares >= LEAST_SHARE) & (shares >= LEAST_RATIO * shares.max(axis=0, initial=0.0))
        for i in range(n):
            for places in self._places(np.flatnonzero(taken[i]).astype(np.uint32)):
                self.slots[i // 8, places] |= np.uint8(1 << (i % 8))
        filled = [float((self.slots[i // 8] >> (i % 8) & 1).mean()) for i in range(n)]
        self.false_share = np.array(filled) ** HASHES

    @staticmethod
    def _places(grams: np.ndarray) -> Iterator[np.ndarray]:
        for factor in (0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)[:HASHES]:
            yield ((grams + np.uint32(1)) * np.uint32(factor)) >> np.uint32(32 - SLOT_BITS)

    def counts(self, column: pa.Array) -> np.ndarray:
        """For each text, how many of its n-grams each language has, without the expected false ones."""
        n = len(self.languages)
        found, total = np.zeros((len(column), n)), np.zeros(len(column))
        for i, j, grams, starts in _gram_blocks(column):
            places = list(self._places(grams))
            total[i:j] += np.diff(starts)
            for word in range(len(self.slots)):
                mask = self.slots[word][places[0]]
                for more in places[1:]:
                    mask &= self.slots[word][more]
                for k in range(word * 8, min(n, word * 8 + 8)):
                    sums = np.concatenate([[0], np.cumsum(mask >> np.uint8(k % 8) & 1, dtype=np.int64)])
                    found[i:j, k] += np.diff(sums[starts])
        return np.maximum(0.0, (found - total[:, None] * self.false_share) / (1 - self.false_share))

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is the lead of the best language over the second, as a
        share of the best one's count.
        """
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        counts = self.counts(column)
        best = (counts + 1e-6 * self.prior).argmax(axis=1)
        ordered = np.sort(np.c_[counts, np.zeros(len(counts))], axis=1)
        scores = (ordered[:, -1] - ordered[:, -2]) / np.maximum(ordered[:, -1], 1.0)
        names = [self.languages[i] for i in best]
        data, offsets = tx.flat_bytes(column)
        plain = np.r_[0, np.cumsum((_folded[data] != 32) & (data < 128))]
        for i in np.flatnonzero(np.diff(plain[offsets]) == 0).tolist():  # no ASCII letter
            text = data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace")
            if not any(c.isalpha() for c in text):
                names[i], scores[i] = UNDETERMINED, 0.0
        return names, scores


def predict_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text), learned from ``labelled`` (text, lang).

    Returns doc_id, ``lang_pred`` and ``score`` (0 to 1), one row per row. A
    null text, or one without any letter, is ``und``; so is every text when
    there is nothing to learn from. A text with letters whose n-grams no
    language has gets the commonest language and score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(LanguageFilter(labelled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            names, scores = model.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
