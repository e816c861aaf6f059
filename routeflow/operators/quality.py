"""Data-quality checks on route lines, node tables and stored links.

Each check is a grouped aggregate with algebraic parts (count, min, max), so
Spark reduces every group inside each task before the shuffle: a line, key or
row repeated millions of times crosses the network as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fields as fx
from ..session import bounded_broadcast


def duplicate_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that occur two or more times in the same file.

    Lines are compared after dropping a byte-order mark and a trailing CR,
    exactly otherwise (case and white space matter); blank lines are left out,
    valid and rejected lines both count. Output: ``file, value, n_copies,
    first_line_no``.

    Hashes of lines are counted first, so the text is shuffled only of lines
    whose hash occurs again; these are then compared as they are.
    """
    cleaned = lines.select("file", "line_no", fx.clean_line(F.col(value)).alias("value"))
    filled = cleaned.where(~fx.is_blank(F.col("value"))).withColumn("hash", F.xxhash64("file", "value"))
    again = filled.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("hash")
    grouped = filled.join(bounded_broadcast(again), "hash", "left_semi").groupBy("file", "value")
    counted = grouped.agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
    return counted.where(F.col("n_copies") >= 2)


def route_key_conflicts(routes: DataFrame) -> DataFrame:
    """Route keys ``(file, o, d, uc, route)`` used by two or more different lines.

    Lines are compared as ``(abs_demand, pct_demand, n_node, tail)``; exact
    repeats of one line alone are not a conflict. Output adds ``n_lines`` and
    ``n_distinct``. Two 64-bit hashes stand for each line, so no text is shuffled.
    """
    key = ["file", "o", "d", "uc", "route"]
    line = ("abs_demand", "pct_demand", "n_node", "tail")
    hashes = F.xxhash64(*line).alias("_hash"), F.xxhash64(F.lit(1), *line).alias("_other_hash")
    per_line = routes.groupBy(*key, *hashes).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_line.groupBy(*key).agg(
        F.sum("_copies").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("n_distinct") >= 2)


# Salts over which one path's doubtful positions are spread when they are
# matched with the path's length.
GAP_SALTS = 32


def node_table_gaps(nodes: DataFrame, salts: int = GAP_SALTS) -> DataFrame:
    """Stored node paths whose positions are not exactly ``0 .. n_node - 1``.

    Rows equal in every column count once; rows with a null node are dropped.
    Per ``path_id``: ``n_node`` (the largest if rows disagree), ``n_positions``
    (distinct positions), ``n_missing`` (positions in range with no row) and
    ``n_extra`` (rows beyond the first at one position, plus rows outside the
    range).

    With ``N`` the path's ``n_node`` and ``k`` its distinct positions inside
    ``0 .. N - 1``: ``n_missing = max(N, 0) - k`` and ``n_extra = rows - k``.
    A position below the ``n_node`` of its own rows is surely in range, as
    ``N`` is at least that; such positions are counted per path by an
    algebraic aggregate, pre-aggregated in every task, like ``N`` and the row
    totals. Only the other, doubtful positions (at or past their own rows'
    ``n_node``, which happens only where a path's rows disagree or lie out
    of range) are matched with their path's ``N``. That join is salted: each
    doubtful position carries ``pos mod salts`` and the lengths of the paths
    that have doubtful positions are repeated once per salt, so even a path
    whose doubtful positions are a large share of all rows is spread over
    ``salts`` tasks. No size check runs ahead of the join, so nothing
    computes the de-duplication a second time just to measure a side.
    """
    distinct = nodes.where(F.col("node").isNotNull()).dropDuplicates()
    per_pos = distinct.groupBy("path_id", "pos").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("n_node").alias("_n_node")
    )
    per_pos = fx.shared_rows(per_pos)
    surely_in = (F.col("pos") >= 0) & (F.col("pos") < F.col("_n_node"))
    is_doubtful = ~surely_in & (F.col("pos") >= 0)
    per_path = per_pos.groupBy("path_id").agg(
        F.max("_n_node").alias("n_node"),
        F.count(F.lit(1)).alias("n_positions"),
        F.count(F.when(surely_in, 1)).alias("_surely_in"),
        F.count(F.when(is_doubtful, 1)).alias("_doubtful"),
        F.sum("_rows").alias("_rows"),
    )
    salt = F.pmod(F.col("pos"), F.lit(salts)).alias("_salt")
    doubtful = per_pos.where(is_doubtful).select("path_id", "pos", salt)
    every_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")
    salted = per_path.where(F.col("_doubtful") > 0).select("path_id", "n_node", every_salt)
    matched = doubtful.join(salted, ["path_id", "_salt"])
    late_in = matched.where(F.col("pos") < F.col("n_node")).groupBy("path_id").agg(
        F.count(F.lit(1)).alias("_late_in")
    )
    placed = per_path.join(late_in, "path_id", "left")
    in_range = F.col("_surely_in") + F.coalesce(F.col("_late_in"), F.lit(0))
    out = placed.select(
        "path_id",
        F.col("n_node").cast("int").alias("n_node"),
        "n_positions",
        (F.greatest(F.col("n_node"), F.lit(0)).cast("bigint") - in_range).alias("n_missing"),
        (F.col("_rows") - in_range).cast("bigint").alias("n_extra"),
    )
    return out.where((F.col("n_missing") > 0) | (F.col("n_extra") > 0))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) that occur two or more times, with ``n_copies``."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.where(F.col("n_copies") >= 2)
