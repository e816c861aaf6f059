"""Text that repeats earlier text, byte for byte, across a whole corpus.

A byte goes when it lies in a string of :data:`LENGTH` bytes that also starts
earlier in the corpus. No machine can hold a suffix array of all texts, so
strings are first dealt into groups in which every repeat must lie:

1. Each string has a *seed*, the :data:`SEED` bytes in it with the smallest
   hash. Neighbouring strings mostly share their seed and form a *segment*.
   Equal strings have equal seeds, so repeats meet at a seed.
2. Segments that repeat as a whole are found by their hash, and only the first
   of each goes on. Where different segments meet at a seed, their texts are
   brought together; these are the edges of repeated passages.
3. There, a Burrows-Wheeler transform is built, and intervals of suffixes with
   a common prefix are extended backwards, breadth first. This gives the
   common prefixes of neighbouring suffixes by increasing length, and it stops
   at :data:`LENGTH`: suffixes not told apart by then are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeflow.llm import text as tx
from routeflow.session import scratch_path

LENGTH = 100
SEED = 32

# Text of a Burrows-Wheeler transform, in bytes. Groups are put together up to it.
SHARD_BYTES = 4 << 20
# Segments of a group that are compared as they are. In a larger group each
# string is a segment of its own, so that only equal ones stay together.
GROUP_SEGMENTS = 25_000

_FILTER_BITS = 1 << 27
_POSITION_BITS = np.uint64(24)
_CHUNK = 1 << 23  # bytes cut into segments at a time

_NO_DOC = -(1 << 63)  # stands for a null doc_id


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of flat texts: hash of the seed, first string, and number of strings.

    A segment of ``n`` strings that starts at ``i`` covers ``n + LENGTH - 1``
    bytes. Texts shorter than LENGTH have none.
    """
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), _CHUNK):
        part = data[at : at + _CHUNK + LENGTH - 1]
        hashes, size = tx.BYTE_VALUES[part], 1
        with np.errstate(over="ignore"):
            while size < SEED:
                factor = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
                hashes = hashes[:-size] * factor + hashes[size:]
                size *= 2
        hashes = tx.mix(hashes)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        placed = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        seeds = tx.window_minima(placed, LENGTH - SEED + 1)
        whole = np.ones(len(seeds), bool)
        for end in offsets[1:][(offsets[1:] > at) & (offsets[1:] < at + len(part))].tolist():
            whole[max(0, end - at - LENGTH + 1) : end - at] = False
        edge = np.flatnonzero(np.r_[True, (seeds[1:] != seeds[:-1]) | (whole[1:] != whole[:-1]), True])
        starts, n = edge[:-1], np.diff(edge)
        starts, n = starts[whole[starts]], n[whole[starts]]
        place = (seeds[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
        found.append((hashes[place], starts + at, n))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _segment_rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Seed, hash, doc_id, start, number of strings, and bytes' place, of the segments of a batch (doc_id, text)."""
    import xxhash

    doc_ids = batch.column(0).to_numpy()
    data, offsets = tx.flat_bytes(batch.column(1))
    for i, j in tx.row_blocks(offsets):
        own, part = offsets[i : j + 1] - offsets[i], data[offsets[i] : offsets[j]]
        seeds, starts, n = segments(part, own)
        flat = memoryview(part)
        hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(flat[a:b]) for a, b in zip(starts.tolist(), (starts + n + LENGTH - 1).tolist())), np.uint64, len(starts)
        )
        docs = np.searchsorted(own, starts, "right") - 1
        yield seeds.view(np.int64), hashes.view(np.int64), doc_ids[i:j][docs], starts - own[docs], n, starts + offsets[i]


def _firsts(seeds: np.ndarray, hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the earliest place of each distinct segment, and rows with a later place."""
    order = np.lexsort((starts, docs, hashes, seeds))
    s, h, d, a = (x[order] for x in (seeds, hashes, docs, starts))
    first = np.r_[True, (s[1:] != s[:-1]) | (h[1:] != h[:-1])][: len(order)]
    lead = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = (d != d[lead]) | (a != a[lead])
    return order[first], order[later]


def _joined(docs: np.ndarray, starts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings, with those that follow each other in one document put together."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], (starts + n)[order]
    first = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] != ends[:-1])][: len(order)])
    if len(first) == 0:
        return docs, starts, ends
    return docs[first], starts[first], ends[np.r_[first[1:], len(order)] - 1] - starts[first]


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct segments of each batch, and as rows without a hash the strings known to repeat."""
    names = ["seed", "hash", "doc_id", "start", "n"]
    for batch in batches:
        rows = list(_segment_rows(batch))
        if not rows:
            continue
        seeds, hashes, docs, starts, n, _ = (np.concatenate(x) for x in zip(*rows))
        first, later = _firsts(seeds, hashes, docs, starts)
        yield pa.RecordBatch.from_arrays([pa.array(x[first]) for x in (seeds, hashes, docs, starts, n)], names)
        known = _joined(docs[later], starts[later], n[later])
        with np.errstate(over="ignore"):
            anywhere = tx.mix(known[0].astype(np.uint64) * np.uint64(31) + known[1].astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(anywhere), pa.nulls(len(anywhere), pa.int64()), *map(pa.array, known)], names)


def bit_filter(keys: DataFrame) -> np.ndarray:
    """Bits set at the hashes of a column of longs; a filter of fixed size."""
    (name,) = keys.columns
    bit = F.pmod(F.col(name), F.lit(_FILTER_BITS))
    rows = keys.groupBy(F.shiftright(bit, 15).alias("row")).agg(F.bitmap_construct_agg(bit % (1 << 15)).alias("bits"))
    bits = np.zeros((_FILTER_BITS >> 15, 4096), np.uint8)
    for row in rows.toLocalIterator():  # the filter itself, in rows of 4096 bytes
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % _FILTER_BITS
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _list_texts(shared):
    """Texts of the distinct segments whose seeds have several; strings one by one where those are too many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        mixed, large = shared.value
        for batch in batches:
            data, _ = tx.flat_bytes(batch.column(1))
            rows = list(_segment_rows(batch))
            if not rows:
                continue
            seeds, hashes, docs, starts, n, at = (np.concatenate(x) for x in zip(*rows))
            own = np.flatnonzero(_passes(mixed, seeds))
            own = own[_firsts(seeds[own], hashes[own], docs[own], starts[own])[0]]
            split = _passes(large, seeds[own])
            one, own = own[split], own[~split]
            texts = [data[a : a + k + LENGTH - 1].tobytes() for a, k in zip(at[own].tolist(), n[own].tolist())]
            rows = [(seeds[own], docs[own], starts[own], texts)]
            if len(one):
                step = np.arange(n[one].sum()) - np.repeat(np.cumsum(n[one]) - n[one], n[one])
                each = [data[a : a + LENGTH].tobytes() for a in (np.repeat(at[one], n[one]) + step).tolist()]
                keys = np.fromiter(map(xxhash.xxh3_64_intdigest, each), np.uint64, len(each)).view(np.int64)
                docs, starts = np.repeat(docs[one], n[one]), np.repeat(starts[one], n[one]) + step
                # Only the first of equal strings is compared further; the others are known to repeat, and have no text.
                first, later = _firsts(keys, keys, docs, starts)
                rows.append((keys[first], docs[first], starts[first], [each[i] for i in first]))
                rows.append((tx.mix(starts[later].astype(np.uint64)).view(np.int64), docs[later], starts[later], [b""] * len(later)))
            for keys, docs, starts, texts in rows:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs), pa.array(starts), pa.array(texts, pa.binary())], ["seed", "doc_id", "start", "text"])

    return run


def suffix_order(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first 128 bytes at least, and how many of their first 16 bytes neighbours share."""
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i : i + n]
    eight, size = keys, 8
    while True:
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        rank = np.zeros(n, np.uint64)
        rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
        if size >= 128:
            break
        follow = np.r_[rank[size:] + np.uint64(1), np.zeros(min(size, n), np.uint64)]
        keys, size = (rank << np.uint64(32)) | follow[:n], size * 2
    shared = np.zeros(n, np.int16)
    same = np.ones(n - 1, bool)
    for part in (eight[order], np.r_[eight[8:], np.zeros(min(8, n), np.uint64)][:n][order]):
        differ = part[1:] ^ part[:-1]
        for i in range(8):
            same &= (differ >> np.uint64(56 - 8 * i)) & np.uint64(255) == 0
            shared[1:] += same
    return order, shared


def common_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and the common prefix of each suffix with the one before, ``length`` standing for that or more.

    Intervals of suffixes that share their first ``k`` bytes are extended by
    each byte before them. The interval this gives ends where suffixes first
    differ after ``k`` bytes, unless a shorter extension has set that border.
    Prefixes of under 16 bytes are read off the sorted suffixes.
    """
    order, shared = suffix_order(data)
    # The empty suffix comes first; it stands for the end of the text, which is no byte (-1).
    order, shared = np.r_[len(data), order], np.r_[np.int16(0), shared]
    n = len(order)
    before = np.where(order > 0, data[order - 1], np.int16(-1)).astype(np.int16)  # the Burrows-Wheeler transform
    back = np.empty(n, np.int32)
    back[np.argsort(before, kind="stable")] = np.arange(n, dtype=np.int32)
    prefix = np.where(shared < 16, shared, length).astype(np.int16)
    prefix = np.r_[prefix, np.int16(-1)]
    # Borders after 15 shared bytes end the intervals of 16 bytes to begin with.
    borders = np.flatnonzero(prefix < 16)
    ends = np.flatnonzero(prefix == 15)
    low = borders[np.searchsorted(borders, ends) - 1]
    high = ends
    for k in range(16, length):
        if len(low) == 0:
            break
        sizes = high - low
        total = np.cumsum(sizes)
        own = np.repeat(np.arange(len(low), dtype=np.int32), sizes)
        rows = np.arange(total[-1]) + np.repeat(low - total + sizes, sizes)
        mapped, byte = back[rows], before[rows]
        # Within an interval, rows with the same byte keep their order and stay together.
        group = own.astype(np.int64) << 9 | (byte + 1)
        by_group = np.argsort(group, kind="stable")
        group = group[by_group]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        last = np.r_[first[1:], len(group)] - 1
        low, high = mapped[by_group[first]].astype(np.int64), mapped[by_group[last]].astype(np.int64) + 1
        new = prefix[high] == length
        low, high = low[new], high[new]
        prefix[high] = k
    return order[1:], prefix[1:-1]


def repeated_strings(docs: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings in ``texts`` that start earlier in another place: doc_id, start and number of runs of them."""
    if not texts:
        return docs, starts, starts
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    begin = np.cumsum(lengths + 1) - lengths - 1
    order, prefix = common_prefixes(data, LENGTH)
    group = np.cumsum(prefix < LENGTH)
    text = np.searchsorted(begin, order, "right") - 1
    whole = order - begin[text] + LENGTH <= lengths[text]
    group, text, order = group[whole], text[whole], order[whole]
    several = np.bincount(group, minlength=1)[group] > 1
    group, text, order = group[several], text[several], order[several]
    doc, start = docs[text], starts[text] + order - begin[text]
    _, later = _firsts(group, np.zeros_like(group), doc, start)
    return _joined(doc[later], start[later], np.ones(len(later), np.int64))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put whole groups together up to SHARD_BYTES, and list the strings that repeat in them."""
    held: list[pa.RecordBatch] = []
    size = 0

    def found(rows: pa.Table) -> pa.RecordBatch:
        docs, starts = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
        texts = rows.column("text").to_pylist()
        known = np.array([not t for t in texts])
        runs = repeated_strings(docs[~known], starts[~known], [t for t in texts if t])
        known = docs[known], starts[known], np.ones(int(known.sum()), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(runs, known)], ["doc_id", "start", "n"])

    for batch in batches:
        for i in range(0, batch.num_rows, 2000):
            held.append(batch.slice(i, 2000))
            size += held[-1].column("text").nbytes
            if size > SHARD_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                seeds = rows.column("seed").to_numpy()
                cut = int(np.searchsorted(seeds, seeds[-1]))  # the last group may go on
                if cut:
                    yield found(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
                    size = sum(x.column("text").nbytes for x in held)
    if held and sum(x.num_rows for x in held):
        yield found(pa.Table.from_batches(held).combine_chunks())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated strings."""
    for batch in batches:
        rows: list[tuple] = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data = (text or "").encode()
            spans: list[list[int]] = []
            for run in sorted(runs or (), key=lambda r: r["start"]):
                a, b = run["start"], run["start"] + run["n"] + LENGTH - 1
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            kept, at = hashlib.sha256(), 0
            for a, b in spans:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in spans), [{"start": a, "end": b} for a, b in spans], kept.hexdigest()))
        n, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, _SPANS), pa.array(kept, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"],
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Find text in ``docs`` (doc_id, text) that repeats earlier text.

    Earlier is a smaller doc_id, or a smaller place in the same document.
    Returns doc_id, ``n_bytes`` (UTF-8), ``n_removed``, ``removed`` (spans of
    bytes, apart from each other) and ``kept_sha256`` of the remaining bytes,
    one row for each row. Strings are judged on the texts as given, and never
    go over the border of two documents. Null and empty texts have no bytes.
    Rows that repeat both doc_id and text are the same document and not
    repeats of each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_DOC)).alias("doc_id"), "text")

    same, group = Window.partitionBy("seed", "hash").orderBy("doc_id", "start"), Window.partitionBy("seed")
    listed = (
        texts.mapInArrow(_list_segments, "seed long, hash long, doc_id long, start long, n long")
        .repartition("seed")
        .withColumn("later", F.col("hash").isNull() | (F.rank().over(same) > 1))
        .withColumns({"mixed": F.min("hash").over(group) != F.max("hash").over(group), "members": F.count("hash").over(group)})
        .where("later or mixed")
    )
    path = scratch_path(spark, "segments")
    listed.select("later", "seed", "members", "doc_id", "start", "n").write.parquet(path)
    listed = spark.read.parquet(path)
    met = listed.where("not later")
    filters = bit_filter(met.select("seed")), bit_filter(met.where(F.col("members") > GROUP_SEGMENTS).select("seed"))

    edges = (
        texts.mapInArrow(_list_texts(spark.sparkContext.broadcast(filters)), "seed long, doc_id long, start long, text binary")
        .repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(_compare, "doc_id long, start long, n long")
    )
    runs = (
        listed.where("later").select("doc_id", "start", "n").unionAll(edges)
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )
    found = texts.join(runs, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_sha256 string"
    )
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_DOC)))
