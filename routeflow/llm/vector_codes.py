"""Vectors compressed to one byte per part, with codebooks learned by exact rounds.

Each vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in the codebook of its position. Components are whole
numbers with few distinct values, so blocks of vectors are stored by
dimension, as a dictionary of distinct values and a code for each vector. For
each value of a dictionary the squared differences to all codebook entries
are tabulated once; the distances of a part are then rows gathered from these
tables by code, and added up. Nothing is multiplied for each vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.graph import stored
from routeflow.llm.whole_vectors import floor_mean, matrix, whole_vectors

ENTRIES = 256  # of each codebook, so that a part takes one byte
BLOCK_ROWS = 2000  # vectors that share their dictionaries; a code has 16 bits


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with a dictionary for each dimension: its size, all distinct values, and the codes."""
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(i, BLOCK_ROWS)
            found = [np.unique(x, return_inverse=True) for x in matrix(part.column("values")).T]
            arrays = [
                np.array([len(values) for values, _ in found], np.int32),
                np.concatenate([values for values, _ in found]).astype(np.int32),
                np.concatenate([codes for _, codes in found]).astype(np.uint16),
            ]
            whole = pa.array([0, part.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(whole, part.column(c)) for c in ("vec_id", "label")), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                ["vec_ids", "labels", "sizes", "values", "codes"],
            )


def _dictionaries(batch: pa.RecordBatch, row: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct values and codes of each dimension."""
    sizes, values, codes = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in (("sizes", np.int32), ("values", np.int32), ("codes", np.uint16)))
    return list(zip(np.split(values.astype(np.int64), np.cumsum(sizes)[:-1]), codes.reshape(len(sizes), -1)))


def nearest_entries(part: list[tuple[np.ndarray, np.ndarray]], book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` and its squared distance, for the vectors behind the dictionaries of a part."""
    tables = [(values[:, None] - entries) ** 2 for (values, _), entries in zip(part, book.T)]
    small = sum(int(t.max()) for t in tables) < 1 << 31
    distance = np.zeros((len(part[0][1]), len(book)), np.int32 if small else np.int64)
    for table, (_, codes) in zip(tables, part):
        distance += table.astype(distance.dtype)[codes]
    return distance.argmin(axis=1), distance.min(axis=1).astype(np.int64)


def _entry_sums(books: np.ndarray):
    """What a task's vectors add to each entry of the codebooks, by part, entry and component."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                found = _dictionaries(batch, row)
                for p, book in enumerate(books):
                    part = found[p * width : (p + 1) * width]
                    entry, _ = nearest_entries(part, book)
                    n[p] += np.bincount(entry, minlength=entries)
                    for c, (values, codes) in enumerate(part):  # sums of whole numbers below 2**53 are exact
                        total[p, :, c] += np.bincount(entry, values[codes], entries).astype(np.int64)
        p, e = np.nonzero(n)
        at = np.repeat(np.arange(len(p)), width), np.tile(np.arange(width), len(p))
        columns = [p[at[0]].astype(np.int32), e[at[0]].astype(np.int32), at[1].astype(np.int32), total[p, e].ravel(), n[p, e][at[0]]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "entry", "component", "total", "n"])

    return run


def _codes(books: np.ndarray):
    """Code and squared error of each vector."""
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = _dictionaries(batch, row)
                nearest = [nearest_entries(found[p * width : (p + 1) * width], book) for p, book in enumerate(books)]
                codes = np.stack([entry for entry, _ in nearest], axis=1).astype(np.uint8)
                error = sum(distance for _, distance in nearest)
                columns = [batch.column("vec_ids")[row].values, batch.column("labels")[row].values]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error)], ["vec_id", "label", "code", "error"]
                )

    return run


def compress_vectors(vectors: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Compress vectors (vec_id, embedding, label) to ``parts`` bytes each.

    Returns a stored table of vec_id, label, code (a byte for each part) and
    error (squared, in units of 1 / ``scale``), and the codebooks (part,
    entry, component). Codebooks start as the parts of the vectors with the
    smallest ids; ties between entries go to the smaller number, and unused
    entries stay as they are.

    Vectors that are null or hold null or non-finite components are left out,
    and so are those of another length than most; that length must be a
    multiple of ``parts``. Repeated rows and ids count each time, and null ids
    come last among the starting entries. With fewer vectors than entries the
    codebooks are that much smaller; without any the result is empty. Other
    columns are ignored.
    """
    usable = whole_vectors(vectors, scale, ("vec_id", "label"))
    kind = vectors.schema["label"].dataType.simpleString()
    result = f"vec_id long, label {kind}, code binary, error long"
    most = usable.where(F.size("values") > 0).groupBy(F.size("values").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], result), np.zeros((parts, 0, 0), np.int64)
    if most["width"] % parts:
        raise ValueError(f"vectors of {most['width']} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("values") == most["width"]).withColumn("vec_id", F.col("vec_id").cast("long"))
    starts = usable.orderBy(F.col("vec_id").asc_nulls_last(), "values").limit(ENTRIES).collect()
    books = np.array([row["values"] for row in starts], np.int64).reshape(len(starts), parts, -1).transpose(1, 0, 2).copy()
    blocks = stored(
        usable.mapInArrow(_encode, f"vec_ids array<long>, labels array<{kind}>, sizes binary, values binary, codes binary"), "vector_dictionaries"
    )
    for _ in range(rounds):
        sums = (
            blocks.mapInArrow(_entry_sums(books), "part int, entry int, component int, total long, n long")
            .groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        )
        means = sums.select("part", "entry", "component", floor_mean("total", "n").alias("value")).toArrow()  # one codebook's size at most
        part, entry, component, value = (means.column(i).to_numpy() for i in range(4))
        books[part, entry, component] = value
    return stored(blocks.mapInArrow(_codes(books), result), "vector_codes"), books
