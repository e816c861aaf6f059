"""Line records: splitting, validation and type inference.

A route line is valid when it has seven or more comma-separated fields, fields
1-4 read as 64-bit integers, fields 5-6 as decimal numbers (exponent, nan and
inf allowed) and field 7, the declared node count, as an integer of 0 or more;
white space around these fields is ignored. Every other non-blank line, header
rows included, is rejected: ``missing_fields`` when it has fewer than seven
fields, else ``bad_value``. Lines of only white space are blank and skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fields as fx

STATUS_VALID = "valid"
STATUS_REJECTED = "rejected"
STATUS_BLANK = "blank"
REASON_MISSING_FIELDS = "missing_fields"
REASON_BAD_VALUE = "bad_value"

ROUTE_COLUMNS = ("o", "d", "uc", "route", "abs_demand", "pct_demand", "n_node")


def split_head_tail(df: DataFrame, column: str, names: Sequence[str], tail: str = "tail") -> DataFrame:
    """Split a string column on commas into named head fields and a tail.

    The first ``len(names)`` fields become string columns ``names``; the text
    after the last of them stays one string ``tail`` ('' when there is none).
    Fields missing from a short line are null. The source column is dropped
    and all other columns are kept.
    """
    n = len(names)
    parts = f"_{column}_parts"
    out = df.withColumn(parts, fx.head_fields(F.col(column), n))
    out = out.select(
        *[c for c in df.columns if c != column],
        *[F.get(F.col(parts), i).alias(name) for i, name in enumerate(names)],
        fx.tail_of(F.col(parts), n).alias(tail),
    )
    return out


# Default type of each head field; n_node is always an integer, since it
# drives the link expansion.
DEFAULT_TYPES = {
    "o": "bigint", "d": "bigint", "uc": "bigint", "route": "bigint",
    "abs_demand": "double", "pct_demand": "double", "n_node": "int",
}
_READERS = {
    "bigint": fx.read_integer,
    "int": fx.read_int32,
    "double": fx.read_decimal,
    "string": lambda token: token,
    "zone": fx.read_zone,
}


def resolve_types(lines: DataFrame, types: dict[str, str] | str | None, value: str = "value") -> dict[str, str]:
    """Head-field types: the defaults, a caller's overrides, or ``"infer"``.

    ``"infer"`` gives each field the narrowest type fitting all its cells
    over every non-blank line (one aggregate; one row of ranks reaches the
    driver). ``n_node`` stays an integer either way.
    """
    if types is None:
        return dict(DEFAULT_TYPES)
    if types == "infer":
        ranks = field_type_ranks(lines, [], value).collect()
        inferred = {r["field"]: r["type"] for r in ranks}
        resolved = {**DEFAULT_TYPES, **inferred}
    else:
        unknown = set(types) - set(DEFAULT_TYPES)
        if unknown:
            raise ValueError(f"unknown head fields: {sorted(unknown)}")
        bad = {t for t in types.values() if t not in _READERS}
        if bad:
            raise ValueError(f"unsupported types: {sorted(bad)}")
        resolved = {**DEFAULT_TYPES, **types}
    resolved["n_node"] = "int"
    return resolved


def classify_lines(lines: DataFrame, value: str = "value", types: dict[str, str] | str | None = None) -> DataFrame:
    """Parse and validate every line, keeping all input columns.

    ``value`` is replaced by the cleaned line (no byte-order mark, no trailing
    CR). Added columns: ``status`` (valid, rejected or blank), ``reason``
    (missing_fields or bad_value for rejected lines, else null), the typed
    header fields ``o, d, uc, route`` (bigint), ``abs_demand, pct_demand``
    (double), ``n_node`` (int) — null where a field does not read as its
    type — and ``tail``, the verbatim text after the seventh comma.
    ``types`` overrides field types (see :func:`resolve_types`): a field
    read as ``string`` is kept verbatim and always reads, so for example
    zones written as text become valid. ``zone`` does the same, but writes
    numbers in plain decimal form.

    The line is cleaned and split once, and the typed fields are produced by
    a one-row ``inline`` generator. A filter on ``status`` therefore stays
    above the generator: Catalyst cannot push it below and inline the whole
    parse into the filter condition, which would split every line once per
    field it tests.
    """
    field_types = resolve_types(lines, types, value)
    cleaned = lines.withColumn(value, fx.clean_line(F.col(value)))
    parts = cleaned.withColumn("_parts", fx.head_fields(F.col(value)))
    p = F.col("_parts")
    field = {name: F.get(p, i) for i, name in enumerate(fx.HEADER_FIELDS)}
    parsed = F.struct(
        fx.is_blank(F.col(value)).alias("_blank"),
        F.size(p).alias("_n_parts"),
        *[_READERS[field_types[name]](field[name]).alias(name) for name in fx.HEADER_FIELDS],
        fx.tail_of(p).alias("tail"),
    )
    typed = parts.select(*cleaned.columns, F.inline(F.array(parsed)))
    all_read = F.lit(True)
    for name in ROUTE_COLUMNS:
        all_read = all_read & F.col(name).isNotNull()
    blank = F.col("_blank")
    missing = F.col("_n_parts") < len(fx.HEADER_FIELDS)
    valid = ~blank & ~missing & all_read & (F.col("n_node") >= 0)
    status = F.when(blank, STATUS_BLANK).when(valid, STATUS_VALID).otherwise(STATUS_REJECTED)
    reason = (
        F.when(blank | valid, F.lit(None).cast("string"))
        .when(missing, REASON_MISSING_FIELDS)
        .otherwise(REASON_BAD_VALUE)
    )
    return typed.select(*cleaned.columns, status.alias("status"), reason.alias("reason"), *ROUTE_COLUMNS, "tail")


def strict_check(classified: DataFrame, value: str = "value") -> F.Column:
    """A column that raises on a rejected line, naming its file and content.

    Use it where every line is evaluated — inside a generator with no filter
    in front of it. In a filter it could be skipped: Catalyst may combine it
    with other predicates and stop at one that is already false or null.
    """
    file_hint = F.coalesce(F.col("file").cast("string"), F.lit("?")) if "file" in classified.columns else F.lit("?")
    message = F.concat(
        F.lit("invalid route line ("), F.col("reason"), F.lit(") in "), file_hint, F.lit(": "), F.col(value)
    )
    return F.raise_error(message)


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Narrowest of bigint, double and string that fits every value of each column.

    A cell is bigint if it reads as a 64-bit integer, else double if it is a
    decimal number, else string; nulls do not count and a column with no
    values is string. One aggregate computes all columns at once and only a
    single row of ranks comes back to the driver.
    """
    ranks = df.agg(*[F.max(fx.type_rank(F.col(c).cast("string"))).alias(c) for c in columns]).first()
    return {c: fx.TYPE_NAMES[ranks[c]] if ranks[c] is not None else fx.TYPE_NAMES[fx.RANK_TEXT] for c in columns}


def cast_to_inferred(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of ``columns`` to the type :func:`infer_column_types` finds."""
    types = infer_column_types(df, columns)
    casts = {
        "bigint": lambda c: fx.read_integer(F.col(c)),
        "double": lambda c: fx.read_decimal(F.col(c)),
        "string": lambda c: F.col(c).cast("string"),
    }
    return df.select(*[casts[types[c]](c).alias(c) if c in types else F.col(c) for c in df.columns])


def field_type_ranks(lines: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per group of ``keys``, the widest type rank of each of the seven head fields.

    Every non-blank line counts, valid or not. A line with fewer than ``k``
    fields gives no cell for field ``k``. The aggregate is algebraic (max), so
    each task pre-aggregates and a large group costs one row per task.
    Output: ``keys``, then ``field``, ``position`` (1-7) and ``type``.
    """
    v = fx.clean_line(F.col(value))
    head = lines.select(*keys, v.alias("_v")).where(~fx.is_blank(F.col("_v")))
    head = head.select(*keys, fx.head_fields(F.col("_v")).alias("_p"))
    n = len(fx.HEADER_FIELDS)
    aggs = [F.max(fx.type_rank(F.get(F.col("_p"), i))).alias(f"_r{i}") for i in range(n)]
    per_group = head.groupBy(*keys).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.lit(i + 1).alias("position"), F.col(f"_r{i}").alias("rank"))
                for i, name in enumerate(fx.HEADER_FIELDS)
            ]
        )
    )
    out = per_group.select(*keys, stacked.alias("_f"))
    return out.select(
        *keys,
        F.col("_f.field").alias("field"),
        F.col("_f.position").cast("int").alias("position"),
        fx.rank_name(F.col("_f.rank")).alias("type"),
    )
