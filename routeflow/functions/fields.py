"""Column expressions for route-file lines.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so the
work stays inside the JVM and whole-stage code generation. Nothing is collected
and no Python runs per row.

A route line is ``o,d,uc,route,abs_demand,pct_demand,n_node,node,node,...``:
seven header fields, then the node tokens in travel order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names and positions of the seven header fields of a route line.
HEADER_FIELDS = ("o", "d", "uc", "route", "abs_demand", "pct_demand", "n_node")
INTEGER_FIELDS = ("o", "d", "uc", "route")
DECIMAL_FIELDS = ("abs_demand", "pct_demand")

# A whole number with optional sign and surrounding white space.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
# A decimal number: digits with an optional point and exponent, or inf,
# infinity, nan; any case, optional sign and surrounding white space. The cast
# to double also accepts Java literals such as 1d, 1f and 0x1p3, which are
# not numbers in a route file, so every cast to double is guarded by this.
DECIMAL_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*\z"

# Type ranks, narrowest first; a column takes the widest rank of its cells.
TYPE_NAMES = ("bigint", "double", "string")
RANK_INTEGER, RANK_DECIMAL, RANK_TEXT = 0, 1, 2

BYTE_ORDER_MARK = "﻿"


def clean_line(value: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return.

    Plain prefix and suffix tests, not regular expressions: this runs on
    every line.
    """
    no_bom = F.when(value.startswith(BYTE_ORDER_MARK), F.substring(value, 2, 1 << 30)).otherwise(value)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def is_blank(line: Column) -> Column:
    """True for a line with no character other than white space."""
    return ~line.rlike(r"\S")


def head_fields(line: Column, n: int = len(HEADER_FIELDS)) -> Column:
    """Split on commas, at most ``n + 1`` parts: ``n`` fields and the rest.

    The last element, when present, is the verbatim text after the n-th comma.
    """
    return F.split(line, ",", n + 1)


def all_tokens(line: Column) -> Column:
    """Split on every comma, with no quoting rules; '' gives one empty token."""
    return F.split(line, ",", -1)


def tail_of(parts: Column, n: int = len(HEADER_FIELDS)) -> Column:
    """Text after the n-th comma of a line split by :func:`head_fields`."""
    return F.coalesce(F.get(parts, n), F.lit(""))


def read_integer(token: Column) -> Column:
    """64-bit integer value of a token, or null if it is not a whole number.

    The pattern fixes the token's form; the cast trims the white space and
    checks the range.
    """
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def read_int32(token: Column) -> Column:
    """32-bit integer value of a token, or null."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("int"))


def read_decimal(token: Column) -> Column:
    """Double value of a decimal-number token, or null.

    A signed nan ('-nan', '+NaN') is a number by the pattern but not by the
    cast, so it is read as NaN.
    """
    return F.when(
        token.rlike(DECIMAL_PATTERN),
        F.coalesce(token.try_cast("double"), F.when(F.lower(token).contains("nan"), F.lit(float("nan")))),
    )


def type_rank(token: Column) -> Column:
    """0 for an integer cell, 1 for a decimal cell, 2 for text; null stays null."""
    return (
        F.when(token.isNull(), F.lit(None).cast("int"))
        .when(read_integer(token).isNotNull(), F.lit(RANK_INTEGER))
        .when(token.rlike(DECIMAL_PATTERN), F.lit(RANK_DECIMAL))
        .otherwise(F.lit(RANK_TEXT))
    )


def rank_name(rank: Column) -> Column:
    """Type name of a rank; a column with no cells (null rank) is text."""
    return (
        F.when(rank == RANK_INTEGER, F.lit(TYPE_NAMES[0]))
        .when(rank == RANK_DECIMAL, F.lit(TYPE_NAMES[1]))
        .otherwise(F.lit(TYPE_NAMES[2]))
    )


def link_pairs(tokens: Column, n_node: Column) -> Column:
    """Array of ``struct(a, b)``, one per link of a route.

    With ``m`` tokens and ``n`` declared nodes there are ``k = min(n - 1, m)``
    links; link ``i`` (from 0) joins token ``i`` to token ``i + 1``, and ``b``
    is null when the line was cut short and token ``i + 1`` is missing. The
    pairs are built once per route, so a route of ``n`` nodes costs O(n).
    """
    k = F.greatest(F.least(n_node - 1, F.size(tokens)), F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, k),
        F.slice(tokens, 2, k),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")),
    )


def shared_rows(rows: DataFrame) -> DataFrame:
    """The same rows, passed through a generator of one row each.

    Filters that only one use of ``rows`` has stay above the generator, so
    uses in several branches of a plan keep the same input, which Spark then
    computes once.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def read_zone(token: Column) -> Column:
    """A zone as text: a number in plain decimal form, any other name as written."""
    return F.coalesce(read_integer(token).cast("string"), token)
