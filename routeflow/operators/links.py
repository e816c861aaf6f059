"""Link operators: from routes and stored node paths to ordered, directed links.

A link table has one row per directed edge of a route, in travel order:

``n_link INT, o BIGINT, d BIGINT, route BIGINT, order INT, a STRING, b STRING,
abs_demand DOUBLE, pct_demand DOUBLE, uc BIGINT``

``order`` runs from 1; ``n_link`` is the declared node count minus one; ``a``
and ``b`` are verbatim node ids (no trimming, so '007' and '7' differ); ``b``
is null on the last link of a route whose line was cut short. Each link carries
the full demand of its route.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fields as fx
from .routes import drop_linkless_routes

LINK_COLUMNS = ("n_link", "o", "d", "route", "order", "a", "b", "abs_demand", "pct_demand", "uc")
LINK_SCHEMA = (
    "n_link INT, o BIGINT, d BIGINT, route BIGINT, `order` INT, a STRING, b STRING, "
    "abs_demand DOUBLE, pct_demand DOUBLE, uc BIGINT"
)


def shape_link_table(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Put generated pairs in link-table form.

    ``pairs`` holds the route columns plus ``pos`` (0-based link position),
    ``a`` and ``b``. ``keep`` names extra columns to put first (such as
    ``file``).
    """
    return pairs.select(
        *keep,
        (F.col("n_node") - 1).cast("int").alias("n_link"),
        "o",
        "d",
        "route",
        (F.col("pos") + 1).cast("int").alias("order"),
        "a",
        "b",
        "abs_demand",
        "pct_demand",
        "uc",
    )


def routes_to_links(routes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Expand each route of ``n`` declared nodes into its ordered, directed links.

    With ``m`` tokens after the seventh field there are ``min(n - 1, m)``
    links; link ``i`` joins token ``i - 1`` to token ``i``, and ``b`` is null
    where the line stops short of it. Routes of fewer than two declared nodes
    give none. The whole expansion is one narrow stage: filter, one number per
    link, and the two nodes read by it; no shuffle and no Python.
    """
    linked = drop_linkless_routes(routes)
    if "tokens" in linked.columns:
        tokens = F.col("tokens")
    elif "nodes" in linked.columns:
        tokens = F.col("nodes")
    else:
        tokens = fx.all_tokens(F.col("tail"))
    carried = [*keep, "o", "d", "uc", "route", "abs_demand", "pct_demand", "n_node"]
    # Split once in a projection under the generator; inside it the tokens
    # would be split again for every reference.
    tokenized = linked.select(*carried, tokens.alias("_tokens"))
    n_links = F.least(F.col("n_node") - 1, F.size("_tokens")).cast("int")
    exploded = tokenized.where(n_links >= 1).select(*carried, "_tokens", F.explode(F.sequence(F.lit(0), n_links - 1)).alias("pos"))
    pairs = exploded.select(*carried, "pos", F.get("_tokens", "pos").alias("a"), F.get("_tokens", F.col("pos") + 1).alias("b"))
    return shape_link_table(pairs, keep)


def connector_link(links: DataFrame) -> F.Column:
    """True for a link that joins a zone to the network.

    A route starts at its origin zone's node and ends at its destination
    zone's node, so its first link is an access connector when ``a`` is the
    origin zone and its last declared link an egress connector when ``b`` is
    the destination zone (ids compared as integers, so padding is ignored).
    """
    a_zone = fx.read_integer(F.col("a"))
    b_zone = fx.read_integer(F.col("b"))
    access = (F.col("order") == 1) & (a_zone == F.col("o"))
    egress = (F.col("order") == F.col("n_link")) & (b_zone == F.col("d"))
    return F.coalesce(access | egress, access, egress, F.lit(False))


def drop_connector_links(links: DataFrame) -> DataFrame:
    """Links with the zone connectors at both ends of each route removed."""
    return links.where(~connector_link(links))


def nodes_to_wide(routes: DataFrame, width: int | None = None, prefix: str = "node_") -> DataFrame:
    """Spread ``nodes`` into ``width`` columns ``node_0 ..``, padded with nulls.

    Positions past ``width`` are not shown. Without a width, the longest
    list sets it: one aggregate, one number back to the driver. Prefer a
    fixed width on large data, as one very long route widens every row.
    """
    if width is None:
        width = routes.agg(F.max(F.size("nodes")).alias("w")).first()["w"] or 0
    cols = [c for c in routes.columns if c != "nodes"]
    return routes.select(*cols, *[F.get(F.col("nodes"), i).alias(f"{prefix}{i}") for i in range(width)])


def nodes_to_long(routes: DataFrame) -> DataFrame:
    """One row per node of ``nodes``: route columns, ``pos`` (from 0) and ``node``.

    Routes with no nodes give no rows; repeated nodes give separate rows.
    """
    cols = [c for c in routes.columns if c != "nodes"]
    out = routes.select(*cols, F.posexplode(F.col("nodes")).alias("pos", "node"))
    return out.withColumn("pos", F.col("pos").cast("int"))


def wide_to_long(wide: DataFrame, keys: Sequence[str], prefix: str = "node_") -> DataFrame:
    """Unpivot ``node_<i>`` columns back to ``(keys, pos, node)``, dropping nulls."""
    position_cols = sorted(
        (c for c in wide.columns if c.startswith(prefix) and c[len(prefix):].isdigit()),
        key=lambda c: int(c[len(prefix):]),
    )
    out = wide.select(*keys, F.posexplode(F.array(*position_cols)).alias("pos", "node"))
    return out.where(F.col("node").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def pair_adjacent_nodes(nodes: DataFrame, path_key: Sequence[str] = ("path_id",)) -> DataFrame:
    """Links from paths stored one node per row.

    Rows equal in every column count once and rows with a null node are
    dropped. Every row at ``pos < n_node - 1`` is paired with each row of the
    same path at ``pos + 1``, or with a null ``b`` when that position is
    missing; so a lost position gives a link with null ``b`` and no link
    starting there. This is a left equi-join on ``(path, pos)``: each key
    holds the handful of rows stored for one position, so no task receives a
    large group however long or repeated a path is. Exact repeats collapse in
    each task before the shuffle.
    """
    keys = list(path_key)
    distinct = fx.shared_rows(nodes.where(F.col("node").isNotNull()).dropDuplicates())
    starts = distinct.where(F.col("pos") < F.col("n_node") - 1)
    following = distinct.select(*keys, (F.col("pos") - 1).alias("pos"), F.col("node").alias("b"))
    paired = starts.join(following, [*keys, "pos"], "left").withColumnRenamed("node", "a")
    return shape_link_table(paired, keys)


def union_link_tables(tables: Iterable[DataFrame | None]) -> DataFrame:
    """UNION ALL of link tables, matched by column name; ``None`` entries are skipped."""
    present = [t for t in tables if t is not None]
    if not present:
        raise ValueError("union_link_tables needs at least one table")
    return functools.reduce(lambda left, right: left.unionByName(right), present)
