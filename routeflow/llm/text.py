"""Texts of an Arrow column as flat bytes, and 64-bit hashes of their words.

Everything here works on a whole batch of texts at once with numpy, reading
Arrow's buffers in place; no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text hashed at a time; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers can be inverted modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _table(allowed: np.ndarray) -> np.ndarray:
    """Value of each byte in a word, A-Z as a-z; 0 for bytes outside words."""
    values = BYTE_VALUES.copy()
    values[65:91] = BYTE_VALUES[97:123]
    values[~allowed] = 0
    return values


_bytes = np.arange(256)
# Words of any characters but space and the ASCII controls tab to carriage return.
SPACED_WORDS = _table(~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))))
# Words of ASCII letters, digits and any characters beyond ASCII.
PLAIN_WORDS = _table(
    (_bytes >= 0x80)
    | ((_bytes >= 48) & (_bytes <= 57))
    | ((_bytes >= 65) & (_bytes <= 90))
    | ((_bytes >= 97) & (_bytes <= 122))
)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES)
        with np.errstate(over="ignore"):
            _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
            inverse = np.uint64(pow(_BASE, -1, 1 << 64))
            _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)])
    return _powers[:n], _inverses[:n]


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset where each begins (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python workers 2000 at a time, since texts make long rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def slices(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches cut into parts of about ``size`` bytes, which bounds what a worker holds beside them."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
    pa.default_memory_pool().release_unused()


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold about ``size`` bytes, or one longer row."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


def word_spans(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the number of the first word of each text.

    ``values`` has 0 for bytes outside words; no word goes over the border of
    two texts. The third array has one entry more than there are texts.
    """
    inside = values != 0
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    start[full] = inside[full]
    last = full[1:] - 1
    end[last] = inside[last]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, with what :func:`word_spans` returns."""
    values = table[data]
    starts, ends, first = word_spans(values, offsets)
    power, inverse = powers(len(values) + 1)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, starts, ends, first


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values, one for each place where a run can start."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = np.zeros(n, np.uint64)
        for i in range(length):
            total = total * np.uint64(_BASE) + hashes[i : i + n]
        return mix(total)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, in about log2(width) passes."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
