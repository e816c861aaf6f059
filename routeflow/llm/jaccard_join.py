"""Texts that share most of their word runs, joined exactly.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join works on *nodes*, the distinct shingle sets; copies of a
set are one node from the start.

1. Each node gives the rarest shingles of its set, as many as are needed for
   any two linked nodes to have one in common. Nodes that meet at a shingle
   form a group; a group too large for a task is split into pairs of blocks.
2. Shingles are hashed into :data:`COORDINATES` counters, so a set is a point
   of counts. The points of a group lie in an R-tree. The shingles two sets
   share are at most the sum of their coordinates' minima, and boxes of
   points are bounded by their largest coordinates in the same way; pairs
   below the threshold's need are cut off, whole boxes at a time.
3. What is left is compared place by place at a finer grain, inside the search
   where the sets are not too large, and verified on the sets themselves.

A large group of near copies would have a link for every pair. The first
search therefore looks at each point's neighbours in its leaf only, and the
second at all pairs of points that the links found so far do not connect. No
link between different components can be left out that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeflow.llm.graph import components, stored
from routeflow.llm.shingles import shingle_sets
from routeflow.llm.text import mix, slices, small_batches

COORDINATES = 64
LEAF = 16  # points of a leaf, and branches of each box above
ORDERS = 10  # of the points in the leaves that the first search looks at
BLOCK = 20_000  # points of a group that one task takes from one side

# Shingles that so many documents of one batch have are counted, and at most so
# many of them, the most frequent, come last in the order of rarity. The bar is
# not a share of all documents: groups would grow with it, and pairs with their square.
REPEATED = 3
RANKED = 1 << 20

# Orders of shingles: by their value after these bits are flipped.
MARKS = tuple((i << 60) + (i << 56) for i in range(8))

# Finer points, folded, of up to so many bytes go along with each node into the
# search: those of sets below 65,536 shingles. Pairs of larger sets are told apart after it.
CARRIED = 4096

# Bits of the filter that tells which documents' sets are wanted.
_WANTED_BITS = 1 << 26


def counts_of(shingles: np.ndarray) -> np.ndarray:
    """The point of a set: how many shingles fall into each coordinate."""
    n = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % COORDINATES, minlength=COORDINATES)
    return np.minimum(n, 65535).astype("<u2")


def places_of(shingles: np.ndarray) -> np.ndarray:
    """A finer point: which places hold a shingle, of four to eight places for each shingle."""
    places = 1 << max(3, int(len(shingles)).bit_length() + 2)
    taken = np.zeros(places, bool)
    taken[(shingles >> np.uint64(32)).astype(np.int64) & (places - 1)] = True
    return np.packbits(taken, bitorder="little")


def folded(point: np.ndarray) -> bytes | None:
    """A large set's finer point with an eighth of its places, but at least 2048; None for a small set's."""
    width = max(256, len(point) // 8)
    return np.bitwise_or.reduce(point.reshape(-1, width), axis=0).tobytes() if len(point) > width else None


def may_link(of_a: pa.Array, of_b: pa.Array, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets may link by their finer points; an empty point tells nothing.

    Each place that only one of two sets has holds a shingle that they do not share.
    """
    ok = np.ones(len(of_a), bool)
    width_a, width_b = (pc.binary_length(x).to_numpy(zero_copy_only=False) for x in (of_a, of_b))
    for a, b in {(a, b) for a, b in zip(width_a.tolist(), width_b.tolist()) if a and b}:
        pairs = np.flatnonzero((width_a == a) & (width_b == b))
        step = max(1, (1 << 22) // (a + b))
        for own in np.split(pairs, range(step, len(pairs), step)):
            x, y = (np.frombuffer(b"".join(z.take(pa.array(own)).to_pylist()), np.uint8).reshape(len(own), -1, min(a, b)) for z in (of_a, of_b))
            x, y = (np.bitwise_or.reduce(z, axis=1) for z in (x, y))  # the larger point, folded to the places of the smaller
            shared = np.minimum(size_a[own] - np.bitwise_count(x & ~y).sum(axis=1), size_b[own] - np.bitwise_count(y & ~x).sum(axis=1))
            ok[own] = (100 + percent) * shared >= percent * (size_a[own] + size_b[own])
    return ok


def _summaries(length: int):
    """Per document its set's size, node and point; per batch its frequent shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, points, fine, brief, all_sets = [], [], [], [], [], []
            for own in shingle_sets(batch.column(1), length):
                sizes.append(len(own))
                nodes.append(node_of(own))
                points.append(counts_of(own).tobytes())
                places = places_of(own)
                fine.append(places.tobytes())
                brief.append(folded(places))
                all_sets.append(own)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(points, pa.binary()), pa.array(fine, pa.binary()), pa.array(brief, pa.binary()), pa.nulls(n, pa.int64())],
                ["doc_id", "size", "node", "point", "fine", "brief", "seen"],
            )
            if not n:
                continue
            flat = np.concatenate(all_sets)
            flat.sort()
            starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]]) if len(flat) else np.zeros(0, np.int64)
            seen = np.diff(np.r_[starts, len(flat)])
            often = seen >= REPEATED
            k = int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()), pa.array(flat[starts[often]].view(np.int64)), *[pa.nulls(k, pa.binary())] * 3, pa.array(seen[often])],
                ["doc_id", "size", "node", "point", "fine", "brief", "seen"],
            )

    return run


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name for a set."""
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else 0


def _rarest(shingles: np.ndarray, frequent: np.ndarray, seen: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles that a linked set must share one of, and how many suffice where the other set is larger."""
    n = len(shingles)
    rank = np.zeros(n, np.int64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        rank = np.where(frequent[place] == shingles, seen[place], 0)
    order = np.argsort(rank, kind="stable") if rank.any() else np.arange(n)
    shared, shared_by_larger = -(-percent * n // 100), -(-2 * percent * n // (100 + percent))
    return shingles[order[: n - shared + 1]], n - shared_by_larger + 1


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Sums of ``seen`` per node, those from the lowest power of two on that at most ``most`` nodes reach."""
    total = stored(counts.groupBy("node").agg(F.sum("seen").alias("seen")), "frequent")
    least, reached = 0, 0
    for bits, n in sorted(total.groupBy(F.length(F.bin("seen"))).count().collect(), reverse=True):
        reached += n
        if reached > most:
            least = 1 << bits
            break
    return total.where(F.col("seen") >= least)


def _group_keys(length: int, percent: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = shared.value
        done: set[int] = set()
        for batch in slices(batches):
            keys, nodes, early = [np.zeros(0, np.uint64)], [], []
            for own in shingle_sets(batch.column(0), length):
                node = node_of(own)
                if len(own) == 0 or node in done:
                    continue
                done.add(node)
                rare, first = _rarest(own, frequent, seen, percent)
                keys.append(rare)
                nodes.append((node, len(rare)))
                early.append(np.arange(len(rare)) < first)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(keys).view(np.int64)),
                    pa.array(np.repeat(np.array([x for x, _ in nodes], np.int64), [n for _, n in nodes])),
                    pa.array(np.concatenate(early) if early else np.zeros(0, bool)),
                ],
                ["shingle", "node", "early"],
            )

    return run


class PointTree:
    """An R-tree over count vectors: each box keeps its largest counts, smallest size and component."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, component: np.ndarray):
        same = np.ones(len(sizes), bool)
        self.levels = [(counts, sizes, sizes, component, same)]
        while len(self.levels[-1][1]) > 1:
            top, low, high, of, same = self.levels[-1]
            at = np.arange(0, len(low), LEAF)
            one = np.minimum.reduceat(of, at) == np.maximum.reduceat(of, at)
            self.levels.append(
                (np.maximum.reduceat(top, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), of[at], one & np.logical_and.reduceat(same, at))
            )

    def _near(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of boxes may hold points that link and are not yet connected."""
        top, low, high, of, same = self.levels[level]
        ok = ~(same[a] & same[b] & (of[a] == of[b]))
        ok &= (100 * high[b] >= percent * low[a]) & (100 * high[a] >= percent * low[b])
        for i in range(0, len(a), 1 << 14):
            own = np.flatnonzero(ok[i : i + (1 << 14)]) + i
            shared = np.minimum(top[a[own]], top[b[own]]).sum(axis=1)
            ok[own] = (100 + percent) * shared >= percent * (low[a[own]] + low[b[own]])
        return ok

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of points that may link and lie in different components."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            n, found = len(self.levels[level][1]), []
            step = np.arange(LEAF)
            for i in range(0, len(a), 1 << 12):
                x = (a[i : i + (1 << 12), None] * LEAF + step)[:, :, None]
                y = (b[i : i + (1 << 12), None] * LEAF + step)[:, None, :]
                x, y = (z.ravel() for z in np.broadcast_arrays(x, y))
                own = (x < n) & (y < n) & (x < y if level == 0 else x <= y)
                x, y = x[own], y[own]
                own = self._near(level, x, y, percent)
                found.append((x[own], y[own]))
            a, b = (np.concatenate(z) for z in zip(*found)) if found else (a[:0], b[:0])
        return (a, b) if len(self.levels) > 1 else (a[:0], b[:0])


def _counts(rows: pa.Table) -> np.ndarray:
    counts = np.frombuffer(b"".join(rows.column("point").to_pylist()), "<u2").reshape(-1, COORDINATES).astype(np.int32)
    counts[counts == 65535] = 1 << 24  # a full counter bounds nothing
    return counts


def _bounded(counts: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose summed minima leave room for a link."""
    keep = [np.zeros(0, bool)]
    for i in range(0, len(a), 1 << 14):
        x, y = a[i : i + (1 << 14)], b[i : i + (1 << 14)]
        shared = np.minimum(counts[x], counts[y]).sum(axis=1)
        keep.append((100 + percent) * shared >= percent * (size[x] + size[y]))
    keep = np.concatenate(keep)
    return a[keep], b[keep]


def _in_leaves(rows: pa.Table, group: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Pairs of points next to each other in the leaves of every group's tree, for all groups at once.

    The trees are packed in :data:`ORDERS` orders, first by size and then at
    random, the same in all groups: each point of a group of near copies gets
    several partners, which nearly always connect the group.
    """
    node, size = rows.column("node").to_numpy(), rows.column("size").to_numpy()
    first = np.lexsort((node, group))
    first = first[np.r_[True, (group[first][1:] != group[first][:-1]) | (node[first][1:] != node[first][:-1])]]
    rows, group, node, size = rows.take(pa.array(first)), group[first], node[first], size[first]
    counts, pairs = _counts(rows), []
    for turn in range(ORDERS):
        with np.errstate(over="ignore"):
            key = size if turn == 0 else mix(node.view(np.uint64) + np.uint64(turn))
        order = np.lexsort((node, key, group))
        near = np.flatnonzero(group[order][1:] == group[order][:-1])
        x, y = order[near], order[near + 1]
        pairs.append(np.minimum(x, y) * len(node) + np.maximum(x, y))
    a, b = np.divmod(np.unique(np.concatenate(pairs)), len(node))
    a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
    return *_bounded(counts, size, a, b, percent), rows


def _here(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a pair belongs to this group, of all that it shares.

    Each order of :data:`MARKS` marks a node with the first of its shingles that
    form groups and that it has among its first. Two nodes with an equal mark
    both are in its group, and meet there alone. The few without meet everywhere.
    """
    here, found = np.ones(len(a), bool), np.zeros(len(a), bool)
    shingle = rows.column("shingle").to_numpy()
    for i, order in enumerate(MARKS):
        mark = rows.column(f"mark_{i}").to_numpy()
        equal = ~found & (mark[a] == mark[b])
        here[equal] = (shingle[a] ^ order)[equal] == mark[a][equal]
        found |= equal
    return here


def _search(percent: int, every: bool, one_in: int):
    """Candidate pairs of each group; rows of a group follow each other."""

    def in_tree(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        _, first = np.unique(rows.column("node").to_numpy(), return_index=True)
        rows = rows.take(pa.array(first[np.argsort(rows.column("size").to_numpy()[first], kind="stable")]))
        tree = PointTree(_counts(rows), rows.column("size").to_numpy(), rows.column("component").to_numpy())
        return *tree.pairs(percent), rows

    def in_small(rows: pa.Table, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """All pairs of groups that are a single leaf or little more."""
        after = np.repeat(np.cumsum(sizes), sizes) - np.arange(rows.num_rows) - 1
        a = np.repeat(np.arange(rows.num_rows), after)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
        component, size = rows.column("component").to_numpy(), rows.column("size").to_numpy()
        own = component[a] != component[b]
        a, b = a[own], b[own]
        a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
        return *_bounded(_counts(rows), size, a, b, percent), rows

    def pairs(found: tuple[np.ndarray, np.ndarray, pa.Table]) -> np.ndarray:
        a, b, rows = found
        node, size, early = (rows.column(c).to_numpy() for c in ("node", "size", "early"))
        own = early[a] | ((size[a] == size[b]) & early[b])  # the smaller set has the shingle among its first
        if every:
            own &= _here(rows, a, b)
        a, b = a[own], b[own]
        if every:
            fine = rows.column("fine").combine_chunks()
            own = may_link(fine.take(pa.array(a)), fine.take(pa.array(b)), size[a], size[b], percent)
            a, b = a[own], b[own]
        a, b = node[a], node[b]
        found = np.stack([np.minimum(a, b), np.maximum(a, b)])
        if one_in > 1:
            with np.errstate(over="ignore"):
                drawn = mix(found[0].view(np.uint64) * np.uint64(3) + found[1].view(np.uint64))
            found = found[:, drawn % np.uint64(one_in) == 0]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = np.stack([rows.column(c).to_numpy() for c in ("shingle", "block_a", "block_b")])
            cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), last])
            whole = rows.slice(0, cuts[-1])
            held = [] if last else rows.slice(cuts[-1]).to_batches()
            if every:
                sizes = np.diff(cuts)
                large = sizes > 4 * LEAF
                found = [pairs(in_tree(rows.slice(cuts[i], sizes[i]))) for i in np.flatnonzero(large).tolist()]
                small = whole.filter(pa.array(np.repeat(~large, sizes)))
                if small.num_rows:
                    found.append(pairs(in_small(small, sizes[~large])))
            else:
                found = [pairs(_in_leaves(whole, np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), percent))] if whole.num_rows else []
            if found:
                a, b = np.unique(np.concatenate(found, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                yield from groups(False)
        if held:
            yield from groups(True)

    return run


def _candidates(met: DataFrame, nodes: DataFrame, percent: int, every: bool, one_in: int = 1) -> DataFrame:
    """Distinct pairs of nodes in one group that the tree cannot tell apart; of them, one in ``one_in``."""
    search = _search(percent, every, one_in)
    blocks = F.floor((F.col("members") - 1) / BLOCK).cast("int") + 1
    own = F.pmod(F.xxhash64("node", "shingle"), blocks).cast("int")
    more = [c for c in nodes.columns if c.startswith("mark")]
    if every:
        carried = F.coalesce("brief", "fine")
        nodes = nodes.withColumn("fine", F.when(F.length(carried) <= CARRIED, carried).otherwise(F.lit(b"")))
        more.append("fine")
    rows = met.join(nodes.select("node", "size", "point", *more), "node").withColumn("own", own)
    if every:  # each block meets each other block of its group
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    else:
        rows = rows.withColumn("other", F.col("own"))
    return (
        rows.withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")})
        .select("shingle", "block_a", "block_b", "node", "early", "size", "point", "component", *more)
        .repartition("shingle", "block_a", "block_b")
        .sortWithinPartitions("shingle", "block_a", "block_b")
        .mapInArrow(search, "a long, b long")
        .distinct()
    )


def _close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that their finer points still allow."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            yield batch.select(["a", "b"]).filter(pa.array(may_link(batch.column("of_a"), batch.column("of_b"), size_a, size_b, percent)))

    return (
        pairs.join(nodes.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("fine").alias("of_a")), "a")
        .join(nodes.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("fine").alias("of_b")), "b")
        .mapInArrow(check, "a long, b long")
    )


def shared_shingles(x: bytes, y: bytes) -> tuple[int, int]:
    """How many shingles two sorted sets share, and how many either has."""
    a, b = (np.frombuffer(z, np.uint64) for z in (x, y))
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = int((b[place] == a).sum())
    return shared, len(a) + len(b) - shared


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                shared, either = shared_shingles(x, y)
                keep.append(100 * shared >= percent * either)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", "of_a", "of_b")
        .mapInArrow(check, "a long, b long")
    )


def _sets_of(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Sets of the nodes in ``wanted`` (node, doc_id).

    Documents are picked by a bit filter of fixed size while they are read,
    so their texts are not shuffled; the join drops what passed by chance.
    """
    bits = np.zeros((_WANTED_BITS >> 15, 4096), np.uint8)
    places = wanted.select(F.pmod(F.xxhash64("doc_id"), F.lit(_WANTED_BITS)).alias("bit"))
    packed = places.groupBy(F.shiftright("bit", 15).alias("row")).agg(F.bitmap_construct_agg(F.col("bit") % (1 << 15)).alias("bits"))
    for row in packed.collect():  # the filter itself, in rows of 4096 bytes
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bit = batch.column(2).to_numpy()
            own = batch.filter(pa.array((shared.value[bit >> 3] >> (bit & 7)) & 1 == 1))
            sets = list(shingle_sets(own.column(1), length))
            yield pa.RecordBatch.from_arrays(
                [own.column(0), pa.array([node_of(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
                ["doc_id", "node", "shingles"],
            )

    with_bit = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(_WANTED_BITS)).alias("bit"))
    rows = stored(with_bit.mapInArrow(run, "doc_id long, node long, shingles binary"), "sets")
    return rows.join(wanted, ["doc_id", "node"]).select("node", "shingles").dropDuplicates(["node"])


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) whose shingle sets are linked.

    Two documents link when the shingles they share are at least ``percent``
    per cent of those that either has. Returns doc_id, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links, itself
    included; one row for each row of ``docs``. A text of fewer than
    ``length`` words has one shingle, the whole. A null or empty text has
    none and links with nothing. Rows that repeat a doc_id are compared like
    others. Sets are compared by 64-bit hashes of their shingles.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    summaries = stored(
        texts.mapInArrow(_summaries(length), "doc_id long, size long, node long, point binary, fine binary, brief binary, seen long"), "summaries"
    )
    documents = summaries.where("seen is null")
    frequent = most_frequent(summaries.where("seen is not null").select("node", "seen"), RANKED).toArrow()
    names, seen = frequent.column(0).to_numpy().view(np.uint64), frequent.column(1).to_numpy()
    order = np.argsort(names)
    shared = spark.sparkContext.broadcast((names[order], seen[order]))

    nodes = documents.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("point").alias("point"), F.first("fine").alias("fine"), F.first("brief").alias("brief")
    )
    nodes = stored(nodes, "nodes")
    group = Window.partitionBy("shingle")
    met = (
        texts.select("text").mapInArrow(_group_keys(length, percent, shared), "shingle long, node long, early boolean")
        .withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group), "members": F.count("node").over(group)})
        .where("low <> high")
        .withColumn("several", F.max((F.col("node") != F.col("low")) & (F.col("node") != F.col("high"))).over(group))
    )
    met = stored(met, "groups")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored(_close(pairs, nodes, percent), "pairs")
        named = pairs.select("a").unionAll(pairs.select("b")).distinct().withColumnRenamed("a", "node")
        sets = _sets_of(texts, nodes.join(named, "node").select("node", "doc_id"), length)
        return _verified(pairs, sets, percent)

    # Most groups have two nodes, and so one pair. Trees are built for the others.
    couples = met.where("not several and early").select(F.col("low").alias("a"), F.col("high").alias("b"))
    met = met.where("several").drop("low", "high")
    near = _candidates(met.withColumn("component", F.col("node")), nodes, percent, every=False)
    tested = stored(near.unionAll(couples).distinct(), "tested")
    connected = components(verified(tested))
    first = [F.min(F.col("shingle").bitwiseXOR(F.lit(order))).alias(f"mark_{i}") for i, order in enumerate(MARKS)]
    # A node without a mark gets its own name, which no other has.
    marked = nodes.join(met.where("early").groupBy("node").agg(*first), "node", "left").withColumns(
        {f"mark_{i}": F.coalesce(f"mark_{i}", "node") for i in range(len(MARKS))}
    )
    # One link spares a point all other pairs with the same component, so large
    # groups begin with a part of their pairs. The last search leaves out none.
    for groups, one_in in (met.where(F.col("members") > 4 * LEAF), 16), (met, 1):
        placed = (
            groups.join(connected, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group)})
            .where("low <> high").drop("low", "high")
        )
        more = stored(_candidates(placed, marked, percent, True, one_in).join(tested, ["a", "b"], "left_anti"), "tested")
        if not more.isEmpty():
            connected = components(connected.unionAll(verified(more)))
            tested = tested.unionAll(more)

    named = documents.join(connected, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
