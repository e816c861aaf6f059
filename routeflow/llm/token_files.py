"""Token ids in compressed files: static range asymmetric numeral systems (rANS).

A token file set is a Parquet folder with one row per *segment*. A segment
holds the ids of consecutive documents, about :data:`SEGMENT_IDS` of them:

- ``part``, ``seq``: place of the segment; (part, seq) follows document order
- ``start``: ids of the same part before this segment
- ``doc_ids``, ``lengths``: its documents and how many ids each has
- ``symbols``, ``frequencies``, ``scale_bits``: one frequency table, counted
  over all ids of the segment and shared by its blocks
- ``blocks``: independent runs of up to :data:`BLOCK_IDS` ids. Each has a
  checkpoint to start decoding at (its first id's place and the states of its
  interleaved lanes), its code words, and the CRC-32 of its ids.

Any block can be decoded with its segment's table alone, so readers work in
parallel, and a damaged block is told by its checksum and harms no other.
Spark's own writer commits the files, so a lost executor leaves none behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow.llm import text as tx

SEGMENT_IDS = 1 << 21
BLOCK_IDS = 1 << 19
LANES = 1 << 10

SCHEMA = (
    "part int, seq int, start long, doc_ids array<long>, lengths array<long>,"
    " symbols binary, frequencies binary, scale_bits int,"
    " blocks array<struct<first: long, n: int, states: binary, words: binary, crc32: long>>"
)
_BLOCK = pa.struct(
    [("first", pa.int64()), ("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())]
)
_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("seq", pa.int32()), ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("symbols", pa.binary()), ("frequencies", pa.binary()), ("scale_bits", pa.int32()),
        ("blocks", pa.list_(_BLOCK)),
    ]
)

# A state lies in [2**31, 2**63); it gives or takes 32 bits at a time.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

# Kinds of bytes, for texts of plain characters: ASCII and the Latin letters
# U+00C0 to U+017F. Other texts go through the tokenizer whole.
_SPACE, _LETTER, _DIGIT, _SIGN, _UNUSUAL = range(5)
_kind = np.full(256, _UNUSUAL, np.uint8)
_kind[0x20:0x7F] = _SIGN
_kind[[0x09, 0x0A, 0x0D, 0x20]] = _SPACE
_kind[48:58] = _DIGIT
_kind[65:91] = _kind[97:123] = _kind[0x80:0xC0] = _kind[0xC3:0xC6] = _LETTER
_ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Slots of a worker's table of known pieces, 14 bytes each, and the longest piece it takes.
_SLOTS = 1 << 21
_LONGEST = 10_000


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces begin into which a byte-level tokenizer first cuts plain texts.

    A piece is a run of letters, digits or signs, with one space before it;
    the rest of a run of white space; or the ending after an apostrophe.
    """
    kind = _kind[data]
    first, last = np.zeros(len(data), bool), np.zeros(len(data), bool)
    full = offsets[:-1][np.diff(offsets) > 0]
    first[full] = True
    last[np.r_[full[1:], len(data)] - 1] = True
    before = np.r_[np.uint8(_UNUSUAL), kind[:-1]]
    turn = first | (kind != before)
    space = kind == _SPACE
    joined = np.r_[False, data[:-1] == 0x20] & ~first & ~space
    ends_run = space & ~last & np.r_[~space[1:], True]
    starts = (turn & ~joined) | ends_run
    for i in np.flatnonzero((data == 0x27) & starts).tolist():
        end = int(offsets[np.searchsorted(offsets, i, "right")])
        for ending in _ENDINGS:
            after = i + 1 + len(ending)
            if after <= end and data[i + 1 : after].tobytes() == ending:
                starts[i + 1] = False
                if after < end:
                    starts[after] = True
                break
    return np.flatnonzero(starts)


class TextEncoder:
    """Ids of texts by a file of the ``tokenizers`` library.

    Words repeat, so a piece of a text goes through the library when it is
    new, and its ids are then looked up by a 64-bit hash of the piece. The
    table has a fixed size; a piece that finds both its slots taken replaces
    another.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        # Only a plain byte-level tokenizer cuts texts into these pieces.
        self._by_piece = False
        probe = pa.array(["It's a  test,\n\n of_it 12 été we'll 'say' "])
        whole = self.encode(probe)[0]
        self._by_piece = True
        self._by_piece = np.array_equal(whole, self.encode(probe)[0])

    def _forget(self) -> None:
        self._hashes = np.zeros(_SLOTS, np.uint64)
        self._at = np.zeros(_SLOTS, np.uint32)
        self._length = np.zeros(_SLOTS, np.uint16)
        self._ids, self._used = np.zeros(1 << 20, np.uint32), 0

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or the one it may take."""
        one = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        held = self._hashes[one]
        other = np.flatnonzero((held != hashes) & (held != 0))
        one[other] = (hashes[other] >> np.uint64(40)).astype(np.int64) & (_SLOTS - 1)
        return one

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        found = self._tokenizer.encode_batch([x.decode() for x in pieces], add_special_tokens=False)
        ids = [e.ids for e in found]
        flat = np.fromiter((i for x in ids for i in x), np.uint32)
        if self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), len(flat)), np.uint32)])
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self._ids[self._used : self._used + len(flat)] = flat
        slots = self._slots(hashes)
        self._hashes[slots], self._length[slots] = hashes, lengths
        self._at[slots] = self._used + np.cumsum(lengths) - lengths
        self._used += len(flat)

    def _plain(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        if len(data) == 0:
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        starts = piece_starts(data, offsets)
        power, inverse = tx.powers(len(data) + 1)
        ends = np.r_[starts[1:], len(data)]
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(tx.BYTE_VALUES[data] * power[:-1], out=sums[1:])
            hashes = tx.mix((sums[ends] - sums[starts]) * inverse[starts]) | np.uint64(1)
        if self._used > 2 * _SLOTS:
            self._forget()
        slots = self._slots(hashes)
        missing = np.flatnonzero((self._hashes[slots] != hashes) & (ends - starts <= _LONGEST))
        if len(missing):
            _, first = np.unique(hashes[missing], return_index=True)
            new = missing[first]
            for i in range(0, len(new), 2000):  # the library's results are much larger than the ids
                part = new[i : i + 2000]
                self._learn(hashes[part], [data[starts[k] : ends[k]].tobytes() for k in part])
            slots = self._slots(hashes)
        lost = np.flatnonzero(self._hashes[slots] != hashes)
        lengths, at = self._length[slots].astype(np.int64), self._at[slots].astype(np.int64)
        pool = self._ids
        if len(lost):  # their slots went to others
            again = self._whole([data[starts[i] : ends[i]].tobytes().decode() for i in lost])
            lengths[lost] = [len(x) for x in again]
            at[lost] = len(pool) + np.cumsum(lengths[lost]) - lengths[lost]
            pool = np.concatenate([pool, *again])
        total = np.cumsum(lengths)
        ids = pool[np.repeat(at - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)]
        cuts = np.r_[0, total][np.searchsorted(starts, offsets)].tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null has none."""
        data, offsets = tx.flat_bytes(column)
        found: list[np.ndarray] = []
        for i, j in tx.row_blocks(offsets):
            own, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            odd = _kind[own] == _UNUSUAL
            # The signs for times and division lie among the Latin letters.
            odd[1:] |= (own[:-1] == 0xC3) & ((own[1:] == 0x97) | (own[1:] == 0xB7))
            unusual = np.diff(np.r_[0, np.cumsum(odd)][at]) > 0
            flat = own.tobytes()
            for special in self._special:
                place = flat.find(special)
                while place >= 0:
                    unusual[np.searchsorted(at, place, "right") - 1] = True
                    place = flat.find(special, place + 1)
            if not self._by_piece:
                unusual[:] = True
            if unusual.any():
                lengths = np.diff(at)
                plain = own[np.repeat(~unusual, lengths)]
                known = iter(self._plain(plain, np.r_[0, np.cumsum(lengths[~unusual])]))
                whole = iter(self._whole([flat[at[k] : at[k + 1]].decode() for k in np.flatnonzero(unusual)]))
                found += [next(whole if x else known) for x in unusual]
            else:
                found += self._plain(own, at)
        return found


_encoders: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a file, made once in each Python process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def scaled_frequencies(counts: np.ndarray, scale_bits: int) -> np.ndarray:
    """Counts in proportion, each at least 1, that sum to ``2 ** scale_bits``."""
    total = 1 << scale_bits
    scaled = np.maximum(1, (counts * (total / counts.sum())).astype(np.int64))
    largest = np.argsort(-scaled, kind="stable")
    over = int(scaled.sum()) - total
    if over <= 0:
        scaled[largest[0]] -= over
        return scaled
    spare = scaled[largest] - 1
    before = np.cumsum(spare) - spare
    scaled[largest] -= np.clip(over - before, 0, spare)
    return scaled


def encode_block(places: np.ndarray, frequencies: np.ndarray, scale_bits: int) -> tuple[bytes, bytes]:
    """States and code words of a run of symbols, given by their places in the table.

    Symbol ``i`` belongs to lane ``i % LANES``; each numpy step codes one
    symbol of every lane.
    """
    frequencies = frequencies.astype(np.uint64)
    below = np.cumsum(frequencies) - frequencies
    bits, factor = np.uint64(scale_bits), np.uint64((1 << (31 - scale_bits)) << 32)
    states = np.full(min(LANES, len(places)), _LOW, np.uint64)
    words = []
    for i in reversed(range(0, len(places), LANES)):
        row = places[i : i + LANES]
        f, x = frequencies[row], states[: len(row)]
        full = x >= factor * f
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        q = x // f
        states[: len(row)] = (q << bits) + (x - q * f) + below[row]
    return states.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


class Table:
    """A segment's frequency table, ready for decoding."""

    def __init__(self, symbols: bytes, frequencies: bytes, scale_bits: int):
        self.symbols = np.frombuffer(symbols, "<u4")
        frequency = np.frombuffer(frequencies, "<u4")
        self.bits = scale_bits
        self.frequencies = frequency.astype(np.uint64)
        self.below = np.cumsum(self.frequencies) - self.frequencies
        self.places = np.repeat(np.arange(len(frequency), dtype=np.int32), frequency)

    def decode(self, block: dict) -> np.ndarray:
        """The ids of one block; raises ValueError where its checksum differs."""
        states = np.frombuffer(block["states"], "<u8").astype(np.uint64)
        words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
        n, at = block["n"], 0
        places = np.empty(n, np.int32)
        mask, bits = np.uint64((1 << self.bits) - 1), np.uint64(self.bits)
        try:
            for i in range(0, n, LANES):
                x = states[: min(LANES, n - i)]
                slot = x & mask
                row = self.places[slot]
                places[i : i + LANES] = row
                x = self.frequencies[row] * (x >> bits) + slot - self.below[row]
                low = np.flatnonzero(x < _LOW)
                x[low] = (x[low] << _WORD) | words[at : at + len(low)]
                at += len(low)
                states[: len(x)] = x
        except ValueError as e:
            raise ValueError(f"damaged block of token ids at {block['first']}") from e
        ids = self.symbols[places]
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"damaged block of token ids at {block['first']}")
        return ids


def encode_segment(ids: np.ndarray) -> dict:
    """Table and blocks of a segment's ids."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place_of = np.zeros(len(counts), np.int32)
    place_of[symbols] = np.arange(len(symbols))
    counts = counts[symbols]
    scale_bits = min(24, max(12, int(len(symbols)).bit_length() + 2))
    frequencies = scaled_frequencies(counts, scale_bits)
    blocks = []
    for i in range(0, len(ids), BLOCK_IDS):
        states, words = encode_block(place_of[ids[i : i + BLOCK_IDS]], frequencies, scale_bits)
        part = ids[i : i + BLOCK_IDS]
        blocks.append({"first": i, "n": len(part), "states": states, "words": words, "crc32": zlib.crc32(part.tobytes())})
    return {
        "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(),
        "scale_bits": scale_bits, "blocks": blocks,
    }


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids to ``path``.

    Documents follow ascending ``doc_id`` (null first; rows that share an id
    keep all their texts, in the order of the texts). Each ends with
    ``end_id``; a null or empty text has that id alone. Other columns are not
    used. An empty table gives a folder without segments.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        end = np.array([end_id], np.uint32)
        part, seq, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []  # ids of each document, and the end id after each
        size = 0

        def segment() -> pa.RecordBatch:
            nonlocal seq, start, size
            ids = np.concatenate(held).astype("<u4")
            row = {"part": part, "seq": seq, "start": start, "doc_ids": list(doc_ids), "lengths": [len(x) + 1 for x in held[::2]]}
            out = pa.RecordBatch.from_pylist([row | encode_segment(ids)], schema=_ARROW)
            seq, start, size = seq + 1, start + len(ids), 0
            doc_ids.clear()
            held.clear()
            return out

        for batch in tx.slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                doc_ids.append(doc_id)
                held += [ids, end]
                size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    yield segment()
        if held:
            yield segment()

    tx.small_batches(docs.sparkSession)
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: doc_id, start, n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the
    ids of all documents before this one.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                table = Table(row["symbols"], row["frequencies"], row["scale_bits"])
                ids = np.concatenate([table.decode(b) for b in row["blocks"]])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["part", "doc_id", "in_part", "n_tokens", "ids"],
                )

    segments = spark.read.schema(SCHEMA).parquet(path)
    # One row for each task of the writing job; the running sum goes over those.
    sizes = segments.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n"))
    before = sizes.select(
        "part", (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("before")
    )
    found = segments.mapInArrow(decode, "part int, doc_id long, in_part long, n_tokens long, ids binary")
    return found.join(F.broadcast(before), "part").select(
        "doc_id", (F.coalesce("before", F.lit(0)) + F.col("in_part")).alias("start"), "n_tokens", "ids"
    )
