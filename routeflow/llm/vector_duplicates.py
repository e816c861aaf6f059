"""Near-duplicate vectors by cross-polytope hashing.

A random rotation, made of three fast Hadamard transforms with random signs,
turns a vector; the axis that it then lies closest to is its bucket. Vectors
at a small angle mostly share it. Several tables with rotations of their own,
and a second bucket in each for the next closest axis (multiprobe), leave few
links unfound. Many vectors need smaller buckets, made of the axes of several
rotations; a vector is then in the bucket of every choice among its two closest
axes of each, and there are as many more tables as keep the share of links
found the same. Vectors that meet in any bucket are compared exactly.

Equal vectors are one point from the start, with a count. A bucket of any size
is cut into blocks whose pairs are tasks of their own. Links are counted where
they are found, and only a spanning forest of them leaves a task, so a large
group of near copies does not grow into all of its pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.graph import components
from routeflow.session import scratch_path

TABLES = 6  # with one rotation each; more where buckets are made of several
BLOCK = 1500  # points of a bucket that a task compares with as many others
# Mean number of points that a bucket is meant to have; decides how many axes a bucket is made of.
BUCKET_POINTS = 4000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        x = x.reshape(len(x), n)
        step *= 2
    return x / math.sqrt(n)


def closest_axes(unit: np.ndarray, table: int, axes: int) -> np.ndarray:
    """The two closest axes of each vector under each of a table's rotations: (vector, rotation, 2)."""
    width = rotation_width(unit.shape[1])
    padded = np.zeros((len(unit), width))
    padded[:, : unit.shape[1]] = unit
    closest = np.zeros((len(unit), axes, 2), np.int32)
    rows = np.arange(len(unit))
    for i in range(axes):
        signs = np.random.default_rng([table, i, width]).choice([-1.0, 1.0], (3, width))
        x = padded
        for s in signs:
            x = hadamard(x * s)
        size = np.abs(x)
        for n in range(2):
            best = size.argmax(axis=1)
            closest[:, i, n] = 2 * best + (x[rows, best] < 0)
            size[rows, best] = -1
    return closest


def rotation_width(n: int) -> int:
    """Length that vectors of ``n`` components are padded to."""
    return 1 << max(1, (n - 1).bit_length())


def bucket_of(chosen: np.ndarray, width: int) -> np.ndarray:
    """Number of the bucket for one chosen axis of each rotation."""
    bucket = np.zeros(len(chosen), np.int64)
    for axis in chosen.T:
        bucket = bucket * 2 * width + axis
    return bucket


def shared_axes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the closest axes of ``a`` are also among those of ``b``."""
    return (a == b[..., :1]) | (a == b[..., 1:])


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    x = np.array(column.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def table_count(width: int, axes: int, cosine: float) -> int:
    """Tables with which pairs at ``cosine`` meet as surely as in ``TABLES`` tables of one rotation each."""
    if axes == 1:
        return TABLES
    x, y = np.random.default_rng(width).normal(size=(2, 4000, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = cosine * x + math.sqrt(max(0.0, 1 - cosine**2)) * y / np.linalg.norm(y, axis=1, keepdims=True)
    meet = shared_axes(closest_axes(x, 0, 1), closest_axes(y, 0, 1)).any(axis=2).mean()
    meet = min(max(meet, 0.01), 0.999)
    return math.ceil(TABLES * math.log(1 - meet) / math.log(1 - meet**axes))


def _place(axes: int, tables: int):
    """A row per point, table and bucket, with the closest axes of the point in all tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("embedding"))
            for n in lengths.unique().to_pylist():
                own = batch.filter(pa.compute.equal(lengths, n))
                unit = unit_rows(own.column("embedding"))
                closest = np.stack([closest_axes(unit, t, axes) for t in range(tables)], axis=1)
                packed = pa.array([c.tobytes() for c in closest], pa.binary())
                vectors = pa.array([u.tobytes() for u in unit], pa.binary())
                for t in range(tables):
                    for choice in itertools.product(range(2), repeat=axes):
                        buckets = bucket_of(closest[:, t, range(axes), choice], rotation_width(n))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([n * tables + t] * len(unit), pa.int64()), pa.array(buckets), own.column("point"), own.column("copies"), vectors, packed],
                            ["table", "bucket", "point", "copies", "vector", "codes"],
                        )

    return run


def _met_here(codes: np.ndarray, i: np.ndarray, j: np.ndarray, table: int, bucket: int, width: int) -> np.ndarray:
    """Places of the pairs (i, j) of points in this bucket for which it is the first that both are in."""
    new = np.arange(len(i))
    for t in range(table):
        met = shared_axes(codes[i[new], t], codes[j[new], t]).any(axis=2).all(axis=1)
        new = new[~met]
    own = codes[i[new], table]
    least = np.where(shared_axes(own, codes[j[new], table]), own, 2 * width).min(axis=2)
    return new[bucket_of(least, width) == bucket]


def _compare(cosine: float, axes: int, tables: int):
    """Links of each bucket's blocks: partial link counts, and a forest that spans the links."""

    def of_group(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float64).reshape(rows.num_rows, -1)
        codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.int32).reshape(rows.num_rows, tables, axes, 2)
        points, copies = rows.column("point").to_numpy(), rows.column("copies").to_numpy()
        own = rows.column("own").to_numpy()
        table, bucket = rows.column("table")[0].as_py() % tables, rows.column("bucket")[0].as_py()
        low = rows.column("block_a")[0].as_py()
        one_block = low == rows.column("block_b")[0].as_py()
        left = np.arange(len(own)) if one_block else np.flatnonzero(own == low)
        right = left if one_block else np.flatnonzero(own != low)
        near = vectors[left] @ vectors[right].T >= cosine
        if one_block:
            near = np.triu(near, 1)
        i, j = (side[k] for side, k in zip((left, right), np.nonzero(near)))
        new = _met_here(codes, i, j, table, bucket, rotation_width(vectors.shape[1]))
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(own)) + np.bincount(j, copies[i], len(own))
        root = np.arange(len(own))
        while True:  # each point takes the smallest root among its neighbours
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
            root = root[root]
            if (root == before).all():
                break
        linked = links > 0
        return points[linked], links[linked].astype(np.int64), points[root[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = np.stack([rows.column(c).to_numpy() for c in ("table", "bucket", "block_a", "block_b")])
            cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]).tolist()
            cuts += [rows.num_rows] if last else []
            for i, j in zip(cuts[:-1], cuts[1:]):
                if j - i > 1:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in of_group(rows.slice(i, j - i))], ["point", "links", "root"])
            held = [] if last else rows.slice(cuts[-1]).to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                yield from groups(False)
        if held:
            yield from groups(True)

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links between vectors (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns vec_id, ``n_links`` (other vectors linked directly) and
    ``component_id``, the smallest vec_id reachable by links, itself
    included; one row for each row. Cosines are computed in double precision,
    so no link found is wrong; a few of the weakest may be missed. A vector
    that is null, empty, zero or holds null or non-finite components links
    with nothing, and vectors of different lengths do not link.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(F.coalesce(usable, F.lit(False)), F.col("embedding").cast("array<double>")).alias("embedding"),
    ).withColumns({"hash_a": F.xxhash64("embedding"), "hash_b": F.xxhash64(F.lit(1), "embedding")})
    path = scratch_path(spark, "points")
    rows.where("embedding is not null").groupBy("hash_a", "hash_b").agg(
        F.min("vec_id").alias("point"), F.count("vec_id").alias("copies"), F.first("embedding").alias("embedding")
    ).write.parquet(path)
    points = spark.read.parquet(path)
    size = points.agg(F.count("point").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    buckets = 4 << max(1, ((size["width"] or 2) - 1).bit_length() - 1)
    axes = max(1, round(math.log(max(1, size["n"]) / BUCKET_POINTS) / math.log(buckets)))
    tables = table_count(max(2, size["width"] or 2), axes, cosine)

    placed = points.select("point", "copies", "embedding").mapInArrow(
        _place(axes, tables), "table long, bucket long, point long, copies long, vector binary, codes binary"
    )
    blocks = F.floor((F.col("members") - 1) / BLOCK).cast("int") + 1
    path = scratch_path(spark, "buckets")
    placed.write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = placed.groupBy("table", "bucket").agg(F.count("point").alias("members")).where("members > 1")
    found = (
        placed.join(sizes, ["table", "bucket"])
        .withColumn("own", F.pmod(F.xxhash64("point", "bucket"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")})
        .select("table", "bucket", "block_a", "block_b", "own", "point", "copies", "vector", "codes")
        .repartition("table", "bucket", "block_a", "block_b")
        .sortWithinPartitions("table", "bucket", "block_a", "block_b")
        .mapInArrow(_compare(cosine, axes, tables), "point long, links long, root long")
        .groupBy("point", "root").agg(F.sum("links").alias("links"))
        .checkpoint()
    )
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    connected = components(found.select("point", "root")).withColumnRenamed("node", "point")
    known = (
        points.select("hash_a", "hash_b", "point", "copies").join(links, "point", "left").join(connected, "point", "left")
        .select("hash_a", "hash_b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "point").alias("component"))
    )
    return rows.drop("embedding").join(known, ["hash_a", "hash_b"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
