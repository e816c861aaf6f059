"""Clusters of vectors around centroids, found by Lloyd's rounds that are sharded by dimension.

The vectors are cut into blocks of rows, and each block into shards of
columns. A task that holds one shard of a block needs only that slice of the
centroids, for which it computes exact partial distances. The shards of a
block meet by its number; their partial distances are added up and the nearest
centroid of each vector follows. Then each shard adds up its own columns by
cluster, and these sums give its new slice of the centroids.

Components are whole numbers, so that the result does not depend on how the
rows are spread or on the order in which they are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.graph import stored
from routeflow.llm.whole_vectors import floor_mean, matrix, whole_vectors

# Distances that a task holds at once for a block: vectors times centroids.
BLOCK_DISTANCES = 1 << 18

_BLOCKS = "block long, shard int, vec_ids array<long>, vectors binary"


def _cut(shards: int, rows: int):
    """A row for each block of at most ``rows`` vectors and each shard of its columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                ids = part.column("vec_id").to_pylist()
                columns = np.array_split(matrix(part.column("values")).astype(np.int32), shards, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * shards, pa.int64()),
                        pa.array(range(shards), pa.int32()),
                        pa.array([ids] + [None] * (shards - 1), pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in columns], pa.binary()),
                    ],
                    ["block", "shard", "vec_ids", "vectors"],
                )
                block += 1

    return run


def _partial_distances(slices: list[np.ndarray]):
    """Squared distances of each shard's columns to its slice of the centroids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                own = slices[row.column("shard")[0].as_py()]
                x = np.frombuffer(row.column("vectors")[0].as_py(), np.int32).reshape(-1, own.shape[1]).astype(np.int64)
                squares = (x * x).sum(axis=1)[:, None] - 2 * (x @ own.T) + (own * own).sum(axis=1)
                if squares.max() < 1 << 31:  # half as much to shuffle
                    squares = squares.astype(np.int32)
                yield pa.RecordBatch.from_arrays([*row.columns, pa.array([squares.tobytes()], pa.binary())], [*row.schema.names, "distances"])

    return run


def _nearest(block: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and distance of the nearest centroid for each vector of a block, from all its shards."""
    width = sum(len(ids) for ids in block["vec_ids"].to_pylist() if ids is not None) * k
    total = np.zeros(width, np.int64)
    for part in block["distances"].to_pylist():
        total += np.frombuffer(part, np.dtype(f"i{len(part) // width}"))
    total = total.reshape(-1, k)
    return total.argmin(axis=1), total.min(axis=1)


def _slice_sums(slices: list[np.ndarray]):
    """Sums of a block's columns by cluster, each shard for itself."""
    k = len(slices[0])
    first = np.cumsum([0, *(x.shape[1] for x in slices)])

    def run(block: pa.Table) -> pa.Table:
        cluster, _ = _nearest(block, k)
        n = np.bincount(cluster, minlength=k)
        used = np.flatnonzero(n)
        out = []
        for shard, vectors in zip(block["shard"].to_pylist(), block["vectors"].to_pylist()):
            total = np.zeros(slices[shard].shape, np.int64)
            np.add.at(total, cluster, np.frombuffer(vectors, np.int32).reshape(len(cluster), -1))
            component, of = np.meshgrid(first[shard] + np.arange(total.shape[1]), used)
            out.append(np.stack([component, of, total[used], np.broadcast_to(n[used, None], component.shape)]).reshape(4, -1))
        component, of, total, n = np.concatenate(out, axis=1)
        return pa.table({"component": component.astype(np.int32), "cluster": of.astype(np.int32), "total": total, "n": n})

    return run


def _assigned(k: int):
    """Cluster and distance of each vector of a block."""

    def run(block: pa.Table) -> pa.Table:
        cluster, distance = _nearest(block, k)
        ids = next(x for x in block["vec_ids"].to_pylist() if x is not None)
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "cluster": cluster.astype(np.int32), "distance": distance})

    return run


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2, shards: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector (vec_id, embedding) to the nearest of ``k`` centroids after ``rounds`` rounds.

    Returns a stored table of vec_id, cluster and distance (squared, in units
    of 1 / ``scale``), and the final centroids as whole numbers. Centroids
    start as the vectors whose ids have the smallest hashes with ``seed``.
    Ties between centroids go to the smaller number, and a centroid without
    vectors stays where it is.

    Vectors that are null, of another length than ``width``, or with null or
    non-finite components are left out. Repeated rows and ids count each time.
    Vectors with a null id are clustered too, but are the last to be chosen as
    a start. With fewer than ``k`` vectors there are as many centroids;
    without any the result is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors, scale).where(F.size("values") == width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = usable.orderBy(order.asc_nulls_last(), "values").limit(k).collect()
    if not starts:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, width), np.int64)
    centroids = np.array([row["values"] for row in starts], np.int64)
    k, shards = len(centroids), min(shards, width)
    cut = _cut(shards, max(1, BLOCK_DISTANCES // k))
    blocks = stored(usable.select(F.col("vec_id").cast("long").alias("vec_id"), "values").mapInArrow(cut, _BLOCKS), "vector_blocks")
    for _ in range(rounds):
        slices = np.array_split(centroids, shards, axis=1)
        sums = (
            blocks.mapInArrow(_partial_distances(slices), f"{_BLOCKS}, distances binary")
            .groupBy("block").applyInArrow(_slice_sums(slices), "component int, cluster int, total long, n long")
            .groupBy("component", "cluster").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        )
        for row in sums.select("component", "cluster", floor_mean("total", "n").alias("value")).collect():  # k * width at most
            centroids[row["cluster"], row["component"]] = row["value"]
    slices = np.array_split(centroids, shards, axis=1)
    parts = blocks.mapInArrow(_partial_distances(slices), f"{_BLOCKS}, distances binary")
    return stored(parts.groupBy("block").applyInArrow(_assigned(k), "vec_id long, cluster int, distance long"), "clusters"), centroids
