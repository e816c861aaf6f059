"""Network loading and demand summaries over link and route tables.

All of these are grouped sums and counts. Spark computes a partial aggregate in
each task before shuffling on the group key, so a heavily used link or a zone
that originates a large share of routes arrives at its reducer as one row per
task, not one row per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fields as fx
from ..session import BROADCAST_MAX_ROWS, bounded_broadcast, checked_broadcast


def link_flows(links: DataFrame, by: tuple[str, ...] = ("uc",)) -> DataFrame:
    """Demand on each directed link: ``n_traversals`` and ``flow`` per ``(a, b, *by)``.

    Links with a null ``b`` (the end of a cut-short route) carry no flow. A
    route that uses a link twice adds its demand twice; NaN demand makes the
    flow NaN.
    """
    complete = links.where(F.col("b").isNotNull())
    return complete.groupBy("a", "b", *by).agg(
        F.count(F.lit(1)).alias("n_traversals"), F.sum("abs_demand").alias("flow")
    )


def select_link_od(links: DataFrame, a: str, b: str, route_id: tuple[str, ...]) -> DataFrame:
    """Select-link analysis: per ``(o, d, uc)``, the routes using link ``a -> b`` and their demand.

    ``route_id`` names the columns that identify one route occurrence (for
    example ``file, line_no``). A route is counted once even if it traverses
    the link more than once. The filter on the link is pushed below the
    expansion of routes, and one small aggregate first reduces each route to
    one row.
    """
    hits = links.where((F.col("a") == F.lit(a)) & (F.col("b") == F.lit(b)))
    per_route = hits.groupBy(*route_id, "o", "d", "uc").agg(F.first("abs_demand").alias("_demand"))
    return per_route.groupBy("o", "d", "uc").agg(
        F.count(F.lit(1)).alias("n_routes"), F.sum("_demand").alias("demand")
    )


def select_link_od_of_routes(routes: DataFrame, a: str, b: str) -> DataFrame:
    """Select-link analysis straight from routes: per ``(o, d, uc)``, routes using ``a -> b``.

    ``routes`` has one row per route occurrence with ``tail`` and
    ``n_node``. Each route's link pairs (as :func:`~routeflow.functions.fields.link_pairs`
    builds them) are tested inside its own row, so a route counts once
    however often it uses the link, no link rows are generated and no
    per-route aggregate is needed: the only shuffle is the final grouped sum,
    which each task pre-aggregates.
    """
    tokenized = routes.select("o", "d", "uc", "abs_demand", "n_node", fx.all_tokens(F.col("tail")).alias("_tokens"))
    pairs = fx.link_pairs(F.col("_tokens"), F.col("n_node"))
    uses = F.exists(pairs, lambda p: (p["a"] == F.lit(a)) & (p["b"] == F.lit(b)))
    hits = tokenized.where(F.array_contains("_tokens", a) & F.array_contains("_tokens", b) & uses)
    return hits.groupBy("o", "d", "uc").agg(
        F.count(F.lit(1)).alias("n_routes"), F.sum("abs_demand").alias("demand")
    )


def od_route_summary(routes: DataFrame) -> DataFrame:
    """Per ``(file, o, d, uc)``: alternative routes and their total absolute and percentage demand."""
    return routes.groupBy("file", "o", "d", "uc").agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.sum("abs_demand").alias("abs_demand"),
        F.sum("pct_demand").alias("pct_demand"),
    )


def route_length_histogram(routes: DataFrame) -> DataFrame:
    """Per declared node count: routes, their demand and declared links ``max(n_node - 1, 0)``."""
    declared_links = F.greatest(F.col("n_node") - 1, F.lit(0)).cast("bigint")
    return routes.groupBy("n_node").agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.sum("abs_demand").alias("abs_demand"),
        F.sum(declared_links).alias("n_links"),
    )


def scenario_link_flows(
    links: DataFrame, manifest: DataFrame, broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Link loads per scenario, forecast year and time period.

    ``links`` carries ``file``; the manifest has one row per file. When the
    manifest passes its size check it is broadcast and each link row picks
    up its run map-side, so a single grouped sum (pre-aggregated in every
    task) is the only shuffle. Past the bound, each file's links are first
    summed per ``(file, a, b)`` and only those sums are joined to the
    manifest, so the shuffled join sees one row per file and link rather
    than one per traversal. ``broadcast_rows`` is the manifest's size bound.
    Files missing from the manifest are left out; user classes and versions
    are added together.
    """
    runs, broadcast = checked_broadcast(manifest.select("file", "scenario", "year", "time_period"), broadcast_rows)
    keys = ("scenario", "year", "time_period", "a", "b")
    if broadcast:
        placed = links.where(F.col("b").isNotNull()).join(runs, "file", "inner")
        return placed.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_traversals"), F.sum("abs_demand").alias("flow")
        )
    joined = link_flows(links, by=("file",)).join(runs, "file", "inner")
    return joined.groupBy(*keys).agg(F.sum("n_traversals").alias("n_traversals"), F.sum("flow").alias("flow"))


def node_throughput(nodes_long: DataFrame, by: tuple[str, ...] = ("uc",)) -> DataFrame:
    """Demand passing through each node: ``n_visits`` and ``demand`` per ``(node, *by)``.

    ``nodes_long`` has one row per node of each route (see
    :func:`~routeflow.operators.links.nodes_to_long`). A route that visits a
    node twice counts twice, as its links do.
    """
    return nodes_long.groupBy("node", *by).agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("abs_demand").alias("demand")
    )


def zone_trip_ends(routes: DataFrame) -> DataFrame:
    """Per zone and user class: routes and trips that start there and that end there.

    Each route gives two rows, one for its origin and one for its destination,
    which are summed together in one aggregate (no join).
    """
    ends = routes.select(
        F.explode(
            F.array(
                F.struct(F.col("o").alias("zone"), F.lit(1).alias("_from"), F.col("abs_demand").alias("_trips")),
                F.struct(F.col("d").alias("zone"), F.lit(0).alias("_from"), F.col("abs_demand").alias("_trips")),
            )
        ).alias("_end"),
        "uc",
    ).select("_end.*", "uc")
    origin = F.col("_from") == 1
    return ends.groupBy("zone", "uc").agg(
        F.count(F.when(origin, 1)).alias("n_routes_from"),
        F.coalesce(F.sum(F.when(origin, F.col("_trips"))), F.lit(0.0)).alias("trips_from"),
        F.count(F.when(~origin, 1)).alias("n_routes_to"),
        F.coalesce(F.sum(F.when(~origin, F.col("_trips"))), F.lit(0.0)).alias("trips_to"),
    )


def zone_connector_loads(routes: DataFrame) -> DataFrame:
    """Demand on the connectors joining each zone to the network, per user class.

    A route's first link is an access connector when its from-node is the
    origin zone (node id read as an integer), and its last declared link an
    egress connector when its to-node is the destination zone; the same
    rule as :func:`~routeflow.operators.links.connector_link`. Connectors
    ending in a missing node (a cut-short line) carry no load. Both ends are
    found inside the route's own row, so no link rows are generated. Output:
    one row per ``(zone, node, direction, uc)`` with ``node`` the network
    node the connector joins, ``direction`` 'access' or 'egress',
    ``n_routes`` and ``demand``.
    """
    tokens = fx.all_tokens(F.col("tail"))
    tokenized = routes.select("o", "d", "uc", "abs_demand", "n_node", tokens.alias("_t"))
    t, n, m = F.col("_t"), F.col("n_node"), F.size(F.col("_t"))
    access = (n >= 2) & (m >= 2) & (fx.read_integer(F.get(t, 0)) == F.col("o"))
    egress = (n >= 2) & (m >= n) & (fx.read_integer(F.get(t, n - 1)) == F.col("d"))
    ends = F.array(
        F.when(access, F.struct(F.col("o").alias("zone"), F.get(t, 1).alias("node"), F.lit("access").alias("direction"))),
        F.when(egress, F.struct(F.col("d").alias("zone"), F.get(t, n - 2).alias("node"), F.lit("egress").alias("direction"))),
    )
    found = tokenized.select("uc", "abs_demand", F.explode(F.filter(ends, lambda e: e.isNotNull())).alias("_e"))
    return found.groupBy(
        F.col("_e.zone").alias("zone"), F.col("_e.node").alias("node"), F.col("_e.direction").alias("direction"), "uc"
    ).agg(F.count(F.lit(1)).alias("n_routes"), F.sum("abs_demand").alias("demand"))


# Rounding to two decimals moves a route's share by this much at most.
SHARE_ROUNDING_PER_ROUTE = 0.005


def od_share_consistency(routes: DataFrame) -> DataFrame:
    """Origin-destination pairs whose route shares do not add up to a whole.

    Per ``(file, o, d, uc)`` the route shares ``pct_demand`` should sum to
    100, or to 1 in a file that keeps shares as fractions (none of its shares
    is above 1), up to rounding of each share to two decimals. Output the
    pairs whose sum misses by more than that, with the sum, the whole expected
    and the routes. A NaN share makes its pair's sum NaN, which is reported.
    """
    share = F.col("pct_demand")
    per_pair = routes.groupBy("file", "o", "d", "uc").agg(
        F.count(F.lit(1)).alias("n_routes"), F.sum(share).alias("pct_total"), F.max(F.when(~F.isnan(share), share)).alias("_most")
    )
    whole = F.when(F.max("_most") <= 1.0, F.lit(1.0)).otherwise(F.lit(100.0))
    per_file = per_pair.groupBy(F.col("file").alias("_file")).agg(whole.alias("pct_whole"))
    checked = per_pair.join(bounded_broadcast(per_file), F.col("file").eqNullSafe(F.col("_file")))
    off = F.abs(F.col("pct_total") - F.col("pct_whole")) > F.col("n_routes") * F.lit(SHARE_ROUNDING_PER_ROUTE) + F.lit(1e-9)
    return checked.where(off | F.col("pct_total").isNull() | F.isnan("pct_total")).select(
        "file", "o", "d", "uc", "n_routes", "pct_total", "pct_whole"
    )


def link_flow_difference(links: DataFrame, runs: DataFrame, first: tuple, second: tuple) -> DataFrame:
    """Link loads of two model runs side by side, per ``(time_period, a, b)``.

    ``links`` has ``file``; ``runs`` gives each file's ``scenario, year,
    version`` and ``time_period``, and a run is named by the first three. A
    link that only one run uses counts as 0 in the other. ``difference`` is
    the second load less the first, rounded to 6 decimals. Both runs are
    summed in one grouped aggregate.
    """
    def is_run(run: tuple) -> F.Column:
        return (F.col("scenario") == run[0]) & (F.col("year") == run[1]) & (F.col("version") == run[2])

    files = runs.where(is_run(first) | is_run(second)).select(
        F.col("file").alias("_file"), "time_period", is_run(first).alias("_first"), is_run(second).alias("_second")
    )
    used = links.where(F.col("b").isNotNull()).join(bounded_broadcast(files), F.col("file") == F.col("_file"))
    load = lambda run: F.sum(F.when(F.col(run), F.col("abs_demand")).otherwise(F.lit(0.0)))
    return (
        used.groupBy("time_period", "a", "b").agg(load("_first").alias("flow_1"), load("_second").alias("flow_2"))
        .withColumn("difference", F.round(F.col("flow_2") - F.col("flow_1"), 6))
    )


def turning_flows(routes: DataFrame) -> DataFrame:
    """Demand of each turning movement: from link ``(a, via)`` to link ``(via, b)``, per user class.

    Every three consecutive nodes of a route make one movement, among the
    nodes that its line has.
    """
    tokens = routes.select("uc", "abs_demand", "n_node", fx.all_tokens(F.col("tail")).alias("_t"))
    last = F.least(F.col("n_node"), F.size("_t")).cast("int") - 2
    moves = tokens.where(last >= 1).select("uc", "abs_demand", "_t", F.explode(F.sequence(F.lit(1), last)).alias("_i"))
    node = lambda i: F.get("_t", F.col("_i") + i)
    return moves.groupBy(node(-1).alias("a"), node(0).alias("via"), node(1).alias("b"), "uc").agg(
        F.count(F.lit(1)).alias("n_movements"), F.sum("abs_demand").alias("flow")
    )
