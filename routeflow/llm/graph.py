"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to shared scratch space and read from there.

    That cuts their lineage. A small table comes back in few partitions and
    with a known size, so that what follows needs few tasks and shuffles.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two node columns, in any direction and with repeats; a node
    linked only with itself is left out. Links are turned into stars around
    ever smaller nodes until nothing changes, in about log(nodes) rounds. Each
    node passes on one minimum, summed up before rows are shuffled, and each
    round is stored. An earlier result may stand for the links it came from.
    """
    a, b = links.columns
    own = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    seen, state = None, _state(own)
    while state != seen:
        both = own.unionAll(own.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # Larger neighbours of each node go to its smallest neighbour.
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # So does each node itself, with its smaller neighbours.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        own = stored(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        seen, state = state, _state(own)
    nodes = own.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionAll(own.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
