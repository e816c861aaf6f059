"""Secrets in texts: fixed forms, and strings that zstandard cannot compress.

Three fixed forms give the *base* spans. Beyond them, any long string near a
word like ``key`` or ``auth`` is a candidate. It is judged by its novelty: how
many bytes it adds when it is compressed after the text around it, with a
dictionary of identifiers primed from the whole corpus. Names and paths cost
little; random keys cost about a byte for each character and are reported,
with all their copies.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_SENSITIVE = re.compile(r"(?i:password|passwd|passphrase|pwd|secret|token|key|auth|bearer|credential|private)", re.ASCII)
LEAST_LENGTH = 16
_STRING = re.compile(rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,30}")
# Texts without any of these have neither base spans nor candidates.
_ANY = r"(?i)password|passwd|passphrase|pwd|secret|token|key|auth|bearer|credential|private|akia|[0-9a-f]{16}"

# Characters before a string in which a sensitive word counts, and those on
# either side that it is compressed with.
NEAR, AROUND = 40, 400
# Bytes that a reported string adds, for each of its characters.
LEAST_NOVELTY = 0.85
# From this length on, letters of random strings are coded in fewer bits. Such a
# string is also reported if it adds this share of what a random one of the same
# length and letters adds.
LONG, LIKE_RANDOM = 64, 0.97
# Identifiers in the dictionary: the commonest ones of the corpus.
DICTIONARY_WORDS = 2000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed forms as (start, place in KINDS, end), in order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def identifier_dictionary(docs: DataFrame) -> bytes:
    """The commonest identifiers around sensitive words in all texts, commonest last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0).filter(pc.match_substring_regex(batch.column(0), _ANY)).to_pylist():
                end = 0
                for m in _SENSITIVE.finditer(text):
                    if m.end() > end:  # each stretch of text once
                        start, end = max(end, m.start() - NEAR), m.end() + NEAR
                        seen.update(_IDENTIFIER.findall(text, start, end))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    words = (
        docs.select("text").where("text is not null").mapInArrow(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
        .orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS)
    )
    return " ".join(r["word"] for r in reversed(words.collect())).encode()


class Novelty:
    """Judges strings by the bytes that they add to the compressed text around them."""

    def __init__(self, dictionary: bytes):
        import zstandard

        primed = {}
        if len(dictionary) >= 8:
            data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=3)
            primed["dict_data"] = data
        self._zstd = zstandard.ZstdCompressor(level=3, write_content_size=False, **primed)

    def _added(self, around: bytes, own: str) -> int:
        return len(self._zstd.compress(around + own.encode())) - len(self._zstd.compress(around))

    def __call__(self, text: str, start: int, end: int) -> bool:
        """Whether the string is novel. Copies of its value in the text around it do not make it known."""
        own = value_of(text[start:end])
        around = _around(text, start, end, own).encode() + b"\n"
        added = self._added(around, own)
        if added >= LEAST_NOVELTY * len(own):
            return True
        if len(own) < LONG:
            return False
        # Several, as it is near chance whether a string of middling length is coded at all.
        letters, rng = sorted(set(own)), random.Random(own)
        return added >= LIKE_RANDOM * min(self._added(around, "".join(rng.choices(letters, k=len(own)))) for _ in range(8))


def value_of(string: str) -> str:
    """What a string like ``name=value`` assigns, if that is long enough to be a secret; else the whole string."""
    value = string.rstrip("=").rpartition("=")[2]
    return value if len(value) >= LEAST_LENGTH else string


def _around(text: str, start: int, end: int, value: str) -> str:
    """The text on either side of a string, without other copies of ``value``."""
    left, right, n = max(0, start - AROUND), end + AROUND, len(value)
    # A copy that lies across an outer border is taken in whole, and so removed.
    first = text.find(value, max(0, left - n + 1), min(start, left + n - 1))
    last = text.find(value, max(end, right - n + 1), right + n - 1)
    left = left if first < 0 else min(left, first)
    right = right if last < 0 else max(right, last + n)
    return text[left:start].replace(value, "") + text[end:right].replace(value, "")


def novel_spans(text: str, base: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Incompressible strings near a sensitive word, and all their copies, that no base span touches."""
    free, novel, taken = [], set(), iter([*base, (len(text) + 1, 0, len(text) + 1)])
    start, _, end = next(taken)
    for m in _STRING.finditer(text):
        while end <= m.start():
            start, _, end = next(taken)
        if start >= m.end():
            value = value_of(m.group())
            free.append((*m.span(), value))
            if value not in novel and _SENSITIVE.search(text, max(0, m.start() - NEAR), m.start()) and novelty(text, *m.span()):
                novel.add(value)
    return [(a, 3, b) for a, b, value in free if value in novel]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, ``base`` and ``spans`` (base and novel ones), each an
    array of start, kind (place in :data:`KINDS`) and end in code points, in
    that order; one row for each row of ``docs``. A null or empty text has
    none.
    """
    dictionary = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(docs))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary.value)
        for batch in batches:
            base: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            every = list(base)
            some = pc.fill_null(pc.match_substring_regex(batch.column(1), _ANY), False)
            for i in pc.indices_nonzero(some).to_pylist():
                text = batch.column(1)[i].as_py()
                own = base_spans(text)
                more = sorted(own + novel_spans(text, own, novelty))
                base[i], every[i] = ([{"start": a, "kind": k, "end": b} for a, k, b in x] for x in (own, more))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, spans), pa.array(every, spans)], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, base array<struct<start: int, kind: int, end: int>>, spans array<struct<start: int, kind: int, end: int>>"
    )
