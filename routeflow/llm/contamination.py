"""Passages of a benchmark inside training documents, found by winnowing.

Both sides keep the smallest hash of the :data:`GRAM` -word runs in every
window of :data:`WINDOW` words. A passage of at least one window is cut into
the same windows on both sides, so it leaves the same fingerprint: no shared
passage of that length can be missed. Documents join the benchmark on these
fingerprints, and each hit is extended over the neighbouring windows and
confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm import text as tx

WINDOW = 10
GRAM = 5

# Benchmark text held at a time, in the driver and in each worker. A larger
# benchmark is taken in blocks, each against all documents.
BLOCK_BYTES = 2 << 20

_HITS = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
_ARROW_HITS = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


@dataclass
class Passages:
    """Windows of benchmark items: fingerprints, and the exact words of each window."""

    fingerprints: np.ndarray
    short: list[tuple[int, np.ndarray]]
    items_of: dict[bytes, set[str]]


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """A run of words in lower case, joined by spaces."""
    return b" ".join(data[a:b].tobytes().lower() for a, b in zip(starts, ends))


def index_passages(items: pa.Table) -> Passages:
    """Index the windows of items (id as text, text). An item of 1 to 9 words is one window."""
    ids = items.column(0).to_pylist()
    data, offsets = tx.flat_bytes(items.column(1))
    hashes, starts, ends, first = tx.hash_words(data, offsets, tx.PLAIN_WORDS)
    fingerprints, items_of = [np.zeros(0, np.uint64)], {}
    short: dict[int, list[np.ndarray]] = {}
    for i, item in enumerate(ids):
        a, b = first[i], first[i + 1]
        if a == b:
            continue
        if b - a < WINDOW:
            short.setdefault(int(b - a), []).append(tx.hash_runs(hashes[a:b], int(b - a)))
        else:
            fingerprints.append(tx.window_minima(tx.hash_runs(hashes[a:b], GRAM), WINDOW - GRAM + 1))
        width = min(WINDOW, b - a)
        for j in range(a, b - width + 1):
            items_of.setdefault(_words(data, starts[j : j + width], ends[j : j + width]), set()).add(item)
    return Passages(
        np.unique(np.concatenate(fingerprints)),
        [(n, np.unique(np.concatenate(x))) for n, x in sorted(short.items())],
        items_of,
    )


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if len(known) == 0:
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _candidates(hashes: np.ndarray, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
    """Window lengths, and where windows of that length start that share a fingerprint."""
    minima = tx.window_minima(tx.hash_runs(hashes, GRAM), WINDOW - GRAM + 1)
    if len(minima):
        # Neighbouring windows mostly keep the same minimum: look each up once.
        new = np.flatnonzero(np.r_[True, minima[1:] != minima[:-1]])
        hit = _among(minima[new], passages.fingerprints)
        if hit.any():
            yield WINDOW, np.flatnonzero(np.repeat(hit, np.diff(np.r_[new, len(minima)])))
    for n, known in passages.short:
        yield n, np.flatnonzero(_among(tx.hash_runs(hashes, n), known))


def _apart(spans: Iterable[tuple[int, int]]) -> list[dict]:
    """Spans in order, those that touch put together."""
    merged: list[dict] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1]["end"]:
            merged[-1]["end"] = max(b, merged[-1]["end"])
        else:
            merged.append({"start": a, "end": b})
    return merged


def _hits(batch: pa.RecordBatch, passages: Passages) -> Iterator[dict]:
    ids = batch.column(0).to_pylist()
    all_data, all_offsets = tx.flat_bytes(batch.column(1))
    for i, j in tx.row_blocks(all_offsets):
        data = all_data[all_offsets[i] : all_offsets[j]]
        hashes, starts, ends, first = tx.hash_words(data, all_offsets[i : j + 1] - all_offsets[i], tx.PLAIN_WORDS)
        covered: dict[int, tuple[list, set]] = {}
        for width, places in _candidates(hashes, passages):
            docs = np.searchsorted(first, places, "right") - 1
            inside = places + width <= first[docs + 1]
            for p, doc in zip(places[inside].tolist(), docs[inside].tolist()):
                items = passages.items_of.get(_words(data, starts[p : p + width], ends[p : p + width]))
                if items:
                    spans, found = covered.setdefault(doc, ([], set()))
                    spans.append((p - int(first[doc]), p - int(first[doc]) + width))
                    found |= items
        for doc, n in enumerate(np.diff(first).tolist()):
            spans, found = covered.get(doc, ((), ()))
            items = sorted(x for x in found if x is not None)
            yield {"doc_id": ids[i + doc], "n_words": n, "spans": _apart(spans), "items": items}


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items (id as text, text) in parts of about :data:`BLOCK_BYTES`."""
    tx.small_batches(benchmark.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // BLOCK_BYTES) + 1
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) for i in range(n)] if n > 1 else [items]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where whole documents (doc_id, text) repeat windows of benchmark items (item_id, text).

    One row per document: doc_id, n_words, ``spans`` of hit words (numbered
    from 0, end exclusive, apart from each other) and the ``items`` found, as
    text. Null and empty texts have no words; items without words hit
    nothing; items without an id hit words but are not listed. An empty
    benchmark hits nothing. Repeated document rows each get a row.

    Documents are read once. Where the benchmark takes several blocks, each row
    passes them one after another and gathers its hits on the way.
    """
    blocks = _blocks(benchmark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def against(rows: DataFrame, block: DataFrame, last: bool) -> DataFrame:
        passages = docs.sparkSession.sparkContext.broadcast(index_passages(block.toArrow()))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in tx.slices(batches):
                hits = list(_hits(batch, passages.value))
                if batch.num_columns > 2:  # with hits in earlier blocks
                    for hit, spans, items in zip(hits, batch.column("spans").to_pylist(), batch.column("items").to_pylist()):
                        hit["spans"] = _apart((x["start"], x["end"]) for x in spans + hit["spans"])
                        hit["items"] = sorted({*items, *hit["items"]})
                found = pa.RecordBatch.from_pylist(hits, schema=_ARROW_HITS)
                yield found if last else pa.RecordBatch.from_arrays(
                    [found.column(0), batch.column("text"), *found.columns[1:]], ["doc_id", "text", *found.schema.names[1:]]
                )

        return rows.mapInArrow(find, _HITS if last else _HITS.replace("doc_id long", "doc_id long, text string"))

    for i, block in enumerate(blocks):
        rows = against(rows, block, i == len(blocks) - 1)
    return rows


def n_hit_words(spans: str = "spans") -> F.Column:
    """Words that the spans cover."""
    return F.expr(f"aggregate({spans}, 0L, (n, x) -> n + x.end - x.start)")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no window of a benchmark item."""
    text = docs.columns.index("text")

    def clean(docs: DataFrame, block: DataFrame) -> DataFrame:
        passages = docs.sparkSession.sparkContext.broadcast(index_passages(block.toArrow()))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in tx.slices(batches):
                rows = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch.column(text)], ["doc_id", "text"])
                yield batch.filter(pa.array([not x["spans"] for x in _hits(rows, passages.value)], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    for block in _blocks(benchmark):
        docs = clean(docs, block)
    return docs
