"""The network in use: its links, the fewest links between nodes, and its chains.

A network is the distinct directed links ``(a, b)`` that routes use. Zones are
nodes where trips start and end, and nobody drives through them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast, stored

# Most links, besides those into zones, that are handed whole to each task: about 100 bytes each while they are indexed.
SEARCH_LINKS = 5_000_000


def network_links(links: DataFrame) -> DataFrame:
    """Distinct links ``(a, b)``, without those that lack a ``b``."""
    return links.where(F.col("b").isNotNull()).select("a", "b").distinct()


def zone_nodes(routes: DataFrame) -> DataFrame:
    """Zones as node ids: every origin and destination in plain decimal form."""
    return routes.select(F.explode(F.array(F.col("o").cast("string"), F.col("d").cast("string"))).alias("node")).distinct()


class _Network:
    """Links between nodes by number, to search from one node at a time along or against them."""

    def __init__(self, links: pd.DataFrame, zones: pd.Series):
        codes, names = pd.factorize(pd.concat([links["a"], links["b"]], ignore_index=True))
        self.index = pd.Index(names)
        a, b = codes[: len(links)], codes[len(links) :]
        self.along, self.against = self._by_node(a, b), self._by_node(b, a)
        self.zone = self.index.isin(zones)

    def _by_node(self, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the links of each node begin in the second array, which holds their other ends."""
        return np.r_[0, np.cumsum(np.bincount(here, minlength=len(self.index)))], there[np.argsort(here, kind="stable")].astype(np.int32)

    def fewest(self, node: str, others: list[str], before: list[str] | None = None) -> np.ndarray:
        """Links on the shortest way from ``node`` to each of ``others``, -1 where there is none.

        With ``before``, the nodes that have a link to ``node``, it is the way from each of ``others`` to ``node``.
        """
        first, beside = self.along if before is None else self.against
        wanted = self.index.get_indexer(others)
        links = np.full(len(self.index) + 1, -1, np.int32)  # the last entry stands for nodes outside the network
        if before is None:
            start = self.index.get_indexer([node])[0]
            reached = np.unique(beside[first[start] : first[start + 1]]) if start >= 0 else np.array([], np.int64)
        else:
            reached = self.index.get_indexer(before)
            reached = reached[reached >= 0]
        n = 1
        links[reached] = n
        reached = reached[~self.zone[reached]]
        inside = wanted[wanted >= 0]
        while len(reached) and (links[inside] < 0).any():
            n += 1
            sizes = first[reached + 1] - first[reached]
            place = np.arange(sizes.sum()) + np.repeat(first[reached] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
            following = beside[place]
            following = np.unique(following[links[following] < 0])
            links[following] = n
            reached = following[~self.zone[following]]
        others = pd.Index(others, dtype=object)
        found = np.where(others.isin(before or []), 1, links[wanted])
        return np.where(others == node, 0, found)


def fewest_links(pairs: DataFrame, network: DataFrame, zones: DataFrame, search_links: int = SEARCH_LINKS) -> DataFrame:
    """Fewest links from ``source`` to ``target`` for each distinct pair; null where there is no way.

    A way may start and end at a zone, but not pass through one. So a link into
    a zone only matters to trips that end there. Those links can outnumber the
    roads many times over, and go with their zone, from which the search runs
    backwards. The other links, the roads of a country, fit every task: up to
    ``search_links`` of them are broadcast, and each task searches from its own
    nodes until all that are asked for are reached. A larger network is
    searched by joins, one for each link of the way (see
    :func:`fewest_links_by_joins`).
    """
    spark = pairs.sparkSession
    network, zones = stored(network, "network"), stored(zones.distinct(), "zones")
    ends = zones.select(F.col("node").alias("b"))
    roads = network.join(ends, "b", "left_anti").select("a", "b")
    if roads.count() > search_links:
        return fewest_links_by_joins(pairs, network, zones)
    known = spark.sparkContext.broadcast(_Network(roads.toPandas(), zones.toPandas()["node"]))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for node, others, before in zip(frame["node"], frame["others"], frame["before"]):
                found = known.value.fewest(node, list(others), None if before is None else list(before))
                here, there = ("source", "target") if before is None else ("target", "source")
                rows = pd.DataFrame({here: node, there: others, "fewest_links": pd.array(found, "Int32").copy()})
                yield rows.assign(fewest_links=lambda x: x["fewest_links"].where(x["fewest_links"] >= 0))[["source", "target", "fewest_links"]]

    asked = stored(pairs.distinct(), "pairs")
    to_zones = asked.join(ends, F.col("target") == F.col("b"), "left_semi").groupBy(F.col("target").alias("node")).agg(F.collect_list("source").alias("others"))
    into_zones = network.join(ends, "b", "left_semi").groupBy(F.col("b").alias("node")).agg(F.collect_list("a").alias("before"))
    backwards = to_zones.join(into_zones, "node", "left").select("node", "others", F.coalesce("before", F.array().cast("array<string>")).alias("before"))
    forwards = asked.join(ends, F.col("target") == F.col("b"), "left_anti").groupBy(F.col("source").alias("node")).agg(F.collect_list("target").alias("others"))
    searches = backwards.unionByName(forwards.withColumn("before", F.lit(None).cast("array<string>")))
    tasks = 4 * spark.sparkContext.defaultParallelism
    return searches.repartition(tasks, "node").mapInPandas(search, "source string, target string, fewest_links int")


def fewest_links_by_joins(pairs: DataFrame, network: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`fewest_links` for a network of any size.

    The nodes reached from each source grow by one join with the network at a
    time. A source whose targets are all reached is dropped, and each round is
    stored.
    """
    network, zones = stored(network, "network"), stored(zones, "zones")
    pairs = stored(pairs.distinct(), "pairs")
    reached = pairs.select("source", F.col("source").alias("node"), F.lit(0).alias("fewest_links")).distinct()
    seen = latest = stored(reached, "reached")
    n = 0
    while True:
        found = seen.withColumnRenamed("node", "target")
        open_sources = pairs.join(found, ["source", "target"], "left_anti").select("source").distinct()
        n += 1
        through = latest if n == 1 else latest.join(zones, "node", "left_anti")
        following = (
            through.join(open_sources, "source", "left_semi").join(network.withColumnRenamed("a", "node"), "node")
            .select("source", F.col("b").alias("node")).distinct().join(seen, ["source", "node"], "left_anti")
        )
        latest = stored(following.withColumn("fewest_links", F.lit(n)), "reached")
        if latest.isEmpty():
            return pairs.join(found, ["source", "target"], "left")
        seen = stored(seen.unionByName(latest), "seen")


def route_detours(paths: DataFrame, network: DataFrame, zones: DataFrame, search_links: int = SEARCH_LINKS) -> DataFrame:
    """Links of each route against the fewest that lead from its first node to its last.

    ``paths`` has ``file, line_no, nodes``; routes of one node are left out.
    ``extra_links`` is the difference, null where the network has no way that
    keeps out of zones.
    """
    ends = paths.where(F.size("nodes") >= 2).select(
        "file", "line_no", (F.size("nodes") - 1).alias("n_links"), F.get("nodes", F.lit(0)).alias("source"), F.element_at("nodes", -1).alias("target")
    )
    fewest = fewest_links(ends.select("source", "target"), network, zones, search_links)
    return ends.join(bounded_broadcast(fewest), ["source", "target"]).select(
        "file", "line_no", "n_links", "fewest_links", (F.col("n_links") - F.col("fewest_links")).alias("extra_links")
    )


def _continued_links(network: DataFrame, zones: DataFrame) -> DataFrame:
    """Links with the from-node ``before`` of the link that they continue, null where they begin a chain.

    A link goes on at a plain node: one that is no zone and not linked with
    itself, and where a driver has no choice but to turn back.
    """
    sides = network.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other"), F.lit(1).alias("out")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other"), F.lit(0).alias("out")),
    )).alias("_s")).select("_s.*")
    # Only the smallest and largest neighbour are needed, so a busy junction is no large group.
    way = lambda out, of: of(F.when(F.col("out") == out, F.col("other")))
    ends = sides.groupBy("node").agg(
        F.count(F.when(F.col("out") == 0, 1)).alias("n_in"), F.count(F.when(F.col("out") == 1, 1)).alias("n_out"),
        way(0, F.min).alias("in_1"), way(0, F.max).alias("in_2"), way(1, F.min).alias("out_1"), way(1, F.max).alias("out_2"),
        F.max(F.col("other") == F.col("node")).alias("loop"),
    )
    one_way = (F.col("n_in") == 1) & (F.col("n_out") == 1) & (F.col("in_1") != F.col("out_1"))
    two_way = (F.col("n_in") == 2) & (F.col("n_out") == 2) & (F.col("in_1") == F.col("out_1")) & (F.col("in_2") == F.col("out_2"))
    plain = ends.where(~F.col("loop") & (one_way | two_way)).join(zones, "node", "left_anti")
    before = F.when(F.col("in_1") == F.col("b"), F.col("in_2")).otherwise(F.col("in_1"))
    return network.join(plain.withColumnRenamed("node", "a"), "a", "left").select("a", "b", before.alias("before"))


def simplified_network(network: DataFrame, zones: DataFrame) -> DataFrame:
    """Every chain of links without a choice of way as one row: ``path, a, b, n_links``.

    Each link that continues another one points at it. Pointers are then
    doubled: a link takes over the pointer of the link it points at, until all
    point at the first link of their chain, after about log2(longest chain)
    joins among these links alone. Links on a closed ring never do, and stay
    single.
    """
    links = stored(_continued_links(network, zones), "links")
    # (head_a, head_b) is the link pointed at, and ``place`` how many links away it is.
    pointers = stored(
        links.where(F.col("before").isNotNull()).select(
            "a", "b", F.col("before").alias("head_a"), F.col("a").alias("head_b"), F.lit(1).alias("place"), F.lit(False).alias("done")
        ),
        "chains",
    )
    done, now = -1, 0
    while now > done:
        ahead = pointers.select(
            F.col("a").alias("head_a"), F.col("b").alias("head_b"), F.col("head_a").alias("_a"), F.col("head_b").alias("_b"), F.col("place").alias("_place")
        )
        pointers = stored(
            pointers.join(ahead, ["head_a", "head_b"], "left").select(
                "a", "b", F.coalesce("_a", "head_a").alias("head_a"), F.coalesce("_b", "head_b").alias("head_b"),
                (F.col("place") + F.coalesce("_place", F.lit(0))).alias("place"), F.col("_a").isNull().alias("done"),
            ),
            "chains",
        )
        done, now = now, pointers.where("done").count()
    following = pointers.where("done").groupBy(F.col("head_a").alias("a"), F.col("head_b").alias("b")).agg(
        F.sort_array(F.collect_list(F.struct("place", "b"))).alias("rest")
    )
    chains = links.where(F.col("before").isNull()).join(following, ["a", "b"], "left").select(
        F.concat(F.array("a", "b"), F.coalesce(F.col("rest.b"), F.array().cast("array<string>"))).alias("nodes")
    )
    rings = pointers.where("not done").select(F.array("a", "b").alias("nodes"))
    return chains.unionAll(rings).select(
        F.array_join("nodes", ",").alias("path"), F.get("nodes", F.lit(0)).alias("a"), F.element_at("nodes", -1).alias("b"), (F.size("nodes") - 1).alias("n_links")
    )
