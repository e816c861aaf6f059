"""Comparing the paths of routes: visits to an area, overlap of alternatives, diverted trips.

A *paths* frame here has one row per route with its ``nodes`` (see
:func:`~routeflow.operators.routes.node_sequence`). Node ids are compared
verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast


def countable_demand(demand: str = "abs_demand") -> Column:
    """True for a demand that can be added up and shared out: not NaN, infinite or negative."""
    return (F.col(demand) >= 0) & (F.col(demand) < float("inf"))


def area_trip_matrix(paths: DataFrame, first: str, last: str) -> DataFrame:
    """Demand by where it enters and leaves an area, per ``(entry, exit, uc)``.

    The area is all node ids of digits, as many as ``first`` has, from
    ``first`` to ``last``. A visit is a longest unbroken stretch of a route's
    nodes inside it; ``entry`` and ``exit`` are the nodes just before and just
    after, null where the route has none. A route that leaves and comes back
    counts once for each visit. Visits are found within the route's own row, so
    the only shuffle is the grouped sum, which each task pre-aggregates.
    """
    digits = rf"\A[0-9]{{{len(first)}}}\z"
    inside = lambda node: F.coalesce(node.between(first, last) & node.rlike(digits), F.lit(False))
    at = lambda i: inside(F.get("nodes", i))
    places = F.sequence(F.lit(0), F.size("nodes") - 1)
    visits = F.zip_with(
        F.filter(places, lambda i: at(i) & ~at(i - 1)),
        F.filter(places, lambda i: at(i) & ~at(i + 1)),
        lambda i, j: F.struct(F.get("nodes", i - 1).alias("entry"), F.get("nodes", j + 1).alias("exit")),
    )
    found = paths.where(F.exists("nodes", inside)).select("uc", "abs_demand", F.explode(visits).alias("_visit"))
    return found.groupBy(F.col("_visit.entry").alias("entry"), F.col("_visit.exit").alias("exit"), "uc").agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("abs_demand").alias("demand")
    )


def route_overlap(paths: DataFrame) -> DataFrame:
    """How far the alternatives of each ``(file, o, d, uc)`` run over the same links.

    Alternatives are the distinct node lists of at least two nodes, known by
    the smallest ``line_no`` that has the list. ``path_size`` is the mean, over
    an alternative's links, of 1 / (alternatives of the same pair that use the
    link): 1 where nothing is shared, and the smaller the more is. A link that
    an alternative repeats counts each time in its mean, but as one user.

    Repeated lines collapse in each task before anything is shuffled. What then
    meets in one place are the alternatives of one pair that use one link, not
    all links of a pair.
    """
    pair = ("file", "o", "d", "uc")
    alternatives = paths.where(F.size("nodes") >= 2).groupBy(*pair, "nodes").agg(
        F.min("line_no").alias("line_no"), F.sum("abs_demand").alias("demand")
    )
    counted = alternatives.withColumn("n_alternatives", F.count(F.lit(1)).over(Window.partitionBy(*pair)))
    links = F.zip_with(
        F.slice("nodes", 1, F.size("nodes") - 1), F.slice("nodes", 2, F.size("nodes") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    # A repeated line number may stand for two lists, so the list's hash is part of the key.
    listed = counted.select(*pair, "line_no", F.xxhash64("nodes").alias("_list"), "n_alternatives", "demand", links.alias("_links"))
    # Only the first time that an alternative uses a link makes it a user.
    marked = F.transform("_links", lambda x, i: F.struct(x["a"].alias("a"), x["b"].alias("b"), (F.array_position("_links", x) == i + 1).cast("int").alias("user")))
    uses = listed.withColumn("_use", F.explode(marked)).drop("_links")
    users = F.sum("_use.user").over(Window.partitionBy(*pair, "_use.a", "_use.b"))
    return (
        uses.withColumn("_users", users)
        .groupBy("file", "line_no", "o", "d", "uc", "_list", "n_alternatives", "demand")
        .agg(F.avg(1 / F.col("_users")).alias("path_size"))
        .drop("_list")
    )


def diverted_trips(paths: DataFrame, runs: DataFrame, first: tuple, second: tuple) -> DataFrame:
    """Share of each pair's trips that take another path in the second run, per ``(time_period, uc, o, d)``.

    ``runs`` gives each file's ``scenario, year, version`` and
    ``time_period``; the first three name a run. A path's share is its part of
    the pair's demand in a run, and ``diverted`` is half the sum of the
    differences of the shares: 0 where nothing moved, 1 where no path is
    shared, null where a run has no demand. Demands that cannot be shared out
    are left out (see :func:`countable_demand`). Routes collapse to one row for
    each distinct path, by a 128-bit hash, before the paths of a pair meet.
    """

    def is_run(run: tuple) -> Column:
        return (F.col("scenario") == run[0]) & (F.col("year") == run[1]) & (F.col("version") == run[2])

    files = runs.where(is_run(first) | is_run(second)).select(
        F.col("file").alias("_file"), "time_period", is_run(first).alias("_first"), is_run(second).alias("_second")
    )
    used = paths.where(countable_demand()).join(bounded_broadcast(files), F.col("file") == F.col("_file"))
    pair = ("time_period", "uc", "o", "d")
    load = lambda run: F.sum(F.when(F.col(run), F.col("abs_demand")).otherwise(F.lit(0.0)))
    by_path = used.groupBy(*pair, F.xxhash64("nodes").alias("_h1"), F.xxhash64(F.lit(1), "nodes").alias("_h2")).agg(
        load("_first").alias("_d1"), load("_second").alias("_d2")
    )
    of_pair = Window.partitionBy(*pair)
    shares = by_path.withColumn("demand_1", F.sum("_d1").over(of_pair)).withColumn("demand_2", F.sum("_d2").over(of_pair))
    part = lambda path, total: F.when(F.col(total) > 0, F.col(path) / F.col(total))
    moved = F.abs(part("_d1", "demand_1") - part("_d2", "demand_2"))
    return shares.groupBy(*pair, "demand_1", "demand_2").agg(F.round(F.sum(moved) / 2, 6).alias("diverted"))
