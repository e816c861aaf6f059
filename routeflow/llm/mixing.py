"""Mixing document sources to target weights by pivotal dependent rounding.

Each source has a target number of words, so each of its documents should be
taken ``target / size of the source`` times: some whole copies and a fraction.
The fractions are rounded in pairs. Words move at random from one document of
a pair to the other until one of the two has a whole number of copies; the
other meets the next document. Chances are kept for every document and the
words of the source stay equal to its target, but for a single last document.

The pairing runs in leaves of about :data:`LEAF_ROWS` rows of a source. Each
leaf leaves at most one fraction, and :data:`FAN_IN` leaves at a time are
joined until one is left: a reduction tree, in which a source of any size is
spread over many tasks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeflow.session import scratch_path

LEAF_ROWS = 1 << 16
FAN_IN = 64

_ROUNDED = "source_no long, leaf long, doc_id long, size long, whole int, part double"


def numbered(df: DataFrame, order: F.Column, name: str) -> DataFrame:
    """``df`` with each row's number (from 0) in ``order``, which no two rows may share.

    Rows are sorted over all tasks; only one count per task is summed in one place.
    """
    row = F.monotonically_increasing_id()
    ordered = (
        df.repartitionByRange(order).sortWithinPartitions(order)
        .withColumns({"_task": F.shiftright(row, 33), "_row": row.bitwiseAND(F.lit((1 << 33) - 1))})
        .checkpoint()
    )
    before = (
        ordered.groupBy("_task").count()
        .withColumn("_before", F.sum("count").over(Window.orderBy("_task")) - F.col("count"))
        .drop("count")
    )
    return ordered.join(before, "_task").withColumn(name, F.col("_before") + F.col("_row")).drop("_task", "_row", "_before")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source (source, source_no, source_size, target).

    Sources in the order of their names, null last, weigh ``weights``, repeated
    as often as needed. They divide ``share`` times all words by weight. No
    target exceeds ``most`` times its source's size; what lies above goes to
    the others by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (
        numbered(sources, F.col("source").asc_nulls_last(), "source_no")
        .withColumn("weight", F.get(cycle, (F.col("source_no") % len(weights)).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .checkpoint()
    )
    words = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        now = weighed.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.sum(F.when(full, F.col("cap"))).alias("cap"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if now["n"] == capped or not now["weight"]:
            break
        capped, level = now["n"], (words - (now["cap"] or 0.0)) / now["weight"]
    target = F.least(F.col("cap"), F.col("weight") * F.lit(level)) if now["weight"] else F.col("cap")
    return weighed.select("source", "source_no", "source_size", target.alias("target"))


def _pair(p: float, m: float, q: float, n: float, draw: float) -> tuple[float, float]:
    """Move words between documents of ``m`` and ``n`` words, with fractions ``p`` and ``q``, until one is whole."""
    up, down = min(m * (1 - p), n * q), min(m * p, n * (1 - q))
    if draw * (up + down) < down:
        return (1.0, q - up / n) if m * (1 - p) <= n * q else (p + up / m, 0.0)
    return (0.0, q + down / n) if m * p <= n * (1 - q) else (p - down / m, 1.0)


def _round_leaves(seed: int, last: bool):
    """Pair the fractions of each run of rows with the same source and leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, rng = None, None, random.Random()

        def settled(row: list) -> list:
            if last and 0.0 < row[5] < 1.0:
                row[5] = float(rng.random() < row[5])
            return row

        for batch in batches:
            out = []
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                row = list(row)
                if row[:2] != group:
                    if held:
                        out.append(settled(held))
                    group, held = row[:2], None
                    rng.seed(f"{seed} {group}")
                if not 0.0 < row[5] < 1.0:
                    out.append(row)
                elif held is None:
                    held = row
                else:
                    held[5], row[5] = _pair(held[5], max(held[3], 1), row[5], max(row[3], 1), rng.random())
                    if 0.0 < held[5] < 1.0:
                        out.append(row)
                    else:
                        out.append(held)
                        held = row if 0.0 < row[5] < 1.0 else None
                        if held is None:
                            out.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(batch.schema.types)], batch.schema.names)
        if held:
            held = settled(held)
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(held, batch.schema.types)], batch.schema.names)

    return run


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """How often to take each document (doc_id, source, text) for a weighted mix.

    Returns doc_id, size (words), source_size, target (words of its source;
    see :func:`source_targets`), ``copies`` and ``taken`` (size times copies).
    The same rows and seed always give the same mix, whatever the number of
    tasks. A null or empty text has no words; it may still be taken. Rows that
    repeat a ``doc_id`` are drawn one by one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "document_sizes")
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    n_leaves = -(-sizes.count() // LEAF_ROWS)
    targets = source_targets(sizes, weights, share, most).checkpoint()
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        sizes.withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select(
            "source_no",
            F.pmod(F.xxhash64("doc_id"), F.lit(max(n_leaves, 1))).alias("leaf"),
            "doc_id", "size",
            F.floor(copies).cast("int").alias("whole"), (copies - F.floor(copies)).alias("part"),
        )
    )
    settled = []
    for level in range(64):
        done = scratch_path(spark, f"rounded-{level}")
        (
            rows.repartition("source_no", "leaf")
            # Long documents first, so that the last fraction is most likely a short one's.
            .sortWithinPartitions("source_no", "leaf", F.col("size").desc(), "doc_id")
            .mapInArrow(_round_leaves(seed + level, n_leaves <= 1), _ROUNDED)
            .write.parquet(done)
        )
        rounded = spark.read.parquet(done)
        whole = F.col("part").isin(0.0, 1.0)
        settled.append(rounded.where(whole))
        if n_leaves <= 1:
            break
        n_leaves = -(-n_leaves // FAN_IN)
        rows = rounded.where(~whole).withColumn("leaf", F.floor(F.col("leaf") / FAN_IN))
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionAll(more)
    taken = (F.col("whole") + F.col("part").cast("int")).cast("int")
    return mixed.join(targets, "source_no").select(
        "doc_id", "size", "source_size", "target", taken.alias("copies"), (F.col("size") * taken).alias("taken")
    )
