"""Route-level operators: typed routes, node lists and per-file facts.

A *lines* frame has a ``value`` column holding one raw line and any key columns
(``file``, ``line_no`` or the split position of a text scan); those columns are
carried through untouched. A *routes* frame is the valid lines with their
typed head fields and ``tail``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fields as fx
from .records import STATUS_REJECTED, STATUS_VALID, classify_lines

ROUTE_FIELDS = ("o", "d", "uc", "route", "abs_demand", "pct_demand", "n_node")


def parse_routes(lines: DataFrame, value: str = "value", types: dict[str, str] | str | None = None) -> DataFrame:
    """Valid lines as typed routes: key columns, seven head fields and ``tail``.

    A repeated line gives one row per occurrence. ``types`` overrides the
    head fields' types, or ``"infer"`` picks the narrowest that fits (see
    :func:`~routeflow.operators.records.resolve_types`).
    """
    keys = [c for c in lines.columns if c != value]
    classified = classify_lines(lines, value, types)
    return classified.where(F.col("status") == STATUS_VALID).select(*keys, *ROUTE_FIELDS, "tail")


def route_line_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Non-blank lines that fail validation, with the cleaned line and reason."""
    keys = [c for c in lines.columns if c != value]
    classified = classify_lines(lines, value)
    return classified.where(F.col("status") == STATUS_REJECTED).select(*keys, value, "reason")


def select_routes_by_length(routes: DataFrame, n: int) -> DataFrame:
    """Routes that declare exactly ``n`` nodes, whatever tokens are present."""
    return routes.where(F.col("n_node") == F.lit(n))


def drop_linkless_routes(routes: DataFrame) -> DataFrame:
    """Routes of two or more declared nodes; shorter ones yield no link."""
    return routes.where(F.col("n_node") >= 2)


def linkless_routes(routes: DataFrame) -> DataFrame:
    """Routes that declare fewer than two nodes, whose demand yields no link."""
    return routes.where(F.col("n_node") < 2).drop("tail")


def node_sequence(routes: DataFrame) -> DataFrame:
    """Replace ``tail`` by ``nodes``: its first ``n_node`` tokens, verbatim.

    Tokens past the declared count (such as the empty one after a trailing
    comma) are left out; a cut-short line keeps the tokens it has.
    """
    tokens = fx.all_tokens(F.col("tail"))
    nodes = F.slice(tokens, 1, F.greatest(F.col("n_node"), F.lit(0)))
    cols = [c for c in routes.columns if c != "tail"]
    return routes.select(*cols, nodes.alias("nodes"))


def distinct_route_lengths(routes: DataFrame) -> DataFrame:
    """The distinct declared node counts."""
    return routes.select("n_node").distinct()


def first_line_user_class(routes: DataFrame, order: str = "line_no", keys: tuple[str, ...] = ("file",)) -> DataFrame:
    """Per file, the user class of its first valid line by ``order``.

    ``min_by`` is algebraic, so each task reduces its share of a file to one
    row before the shuffle and a very large file costs no more than a small.
    """
    return routes.groupBy(*keys).agg(F.min_by("uc", order).alias("uc"))


def token_count_mismatch(routes: DataFrame) -> DataFrame:
    """Routes whose token count is short of the declared nodes, or over by more than one.

    ``kind`` is 'short' when ``n_tokens < n_node`` and 'surplus' when
    ``n_tokens > n_node + 1``; one trailing surplus token is normal.
    """
    m = F.size(fx.all_tokens(F.col("tail")))
    kind = F.when(m < F.col("n_node"), F.lit("short")).when(m > F.col("n_node") + 1, F.lit("surplus"))
    keys = [c for c in routes.columns if c not in ROUTE_FIELDS and c != "tail"]
    out = routes.select(*keys, "n_node", m.cast("int").alias("n_tokens"), kind.alias("kind"))
    return out.where(F.col("kind").isNotNull())
