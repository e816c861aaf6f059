"""Distinct word runs (shingles) of each text, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from routeflow.llm import text as tx

_NO_WORD = np.uint64(0xA5A5A5A5A5A5A5A5)


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its distinct runs of ``length`` words.

    Words are those between white space, A-Z as a-z. A text of fewer words
    has one run, all its words; a text without words has none.
    """
    data, offsets = tx.flat_bytes(column)
    for i, j in tx.row_blocks(offsets):
        hashes, _, _, first = tx.hash_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], tx.SPACED_WORDS)
        runs = tx.hash_runs(hashes, length)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= length:
                own = np.sort(runs[a : b - length + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            elif b > a:
                yield tx.hash_runs(np.r_[hashes[a:b], np.full(length - b + a, _NO_WORD)], length)
            else:
                yield np.zeros(0, np.uint64)
