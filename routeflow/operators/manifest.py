"""Checks of route files against the run manifest, and the per-file ingest audit.

The manifest (``route_files``) has one row per file a model run wrote. Its size
grows with the number of files, not with their lines, so every operator here
first reduces the lines to one row per file with algebraic aggregates (each
task pre-aggregates, so a file holding a large share of all lines costs one
row per task) and only then joins to the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from .records import STATUS_BLANK, STATUS_REJECTED, STATUS_VALID


def manifest_reconciliation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Files listed without lines (``no_lines``) and files with lines but not listed (``not_listed``)."""
    listed = manifest.select("file").distinct().withColumn("_listed", F.lit(True))
    delivered = lines.select("file").distinct().withColumn("_delivered", F.lit(True))
    both = listed.join(delivered, "file", "full_outer")
    status = (
        F.when(F.col("_delivered").isNull(), F.lit("no_lines"))
        .when(F.col("_listed").isNull(), F.lit("not_listed"))
    )
    return both.select("file", status.alias("status")).where(F.col("status").isNotNull())


def ingest_counts(classified: DataFrame) -> DataFrame:
    """Per file: lines by outcome and the link rows they produce.

    ``classified`` comes from :func:`~routeflow.operators.records.classify_lines`.
    A valid line gives ``max(min(n_node - 1, tokens), 0)`` links, so links are
    counted without being generated.
    """
    status = F.col("status")
    tokens = F.size(F.split(F.col("tail"), ",", -1))
    n_links = F.greatest(F.least(F.col("n_node") - 1, tokens), F.lit(0)).cast("bigint")
    valid = status == STATUS_VALID
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(status == STATUS_BLANK, 1)).alias("n_blank"),
        F.count(F.when(status == STATUS_REJECTED, 1)).alias("n_rejected"),
        F.count(F.when(valid, 1)).alias("n_routes"),
        F.count(F.when(valid & (F.col("n_node") < 2), 1)).alias("n_linkless"),
        F.coalesce(F.sum(F.when(valid, n_links)), F.lit(0)).cast("bigint").alias("n_links"),
    )


def file_ingest_summary(manifest: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per file in the manifest or the lines, with :func:`ingest_counts` and ``listed``."""
    counts = ingest_counts(classified)
    listed = manifest.select("file").distinct().withColumn("listed", F.lit(True))
    both = listed.join(counts, "file", "full_outer")
    zero = F.lit(0).cast("bigint")
    count_cols = ["n_lines", "n_blank", "n_rejected", "n_routes", "n_linkless", "n_links"]
    return both.select(
        "file",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in count_cols],
    )


def file_user_class_conflicts(manifest: DataFrame, routes: DataFrame, order: str = "line_no") -> DataFrame:
    """Files whose valid lines mix user classes, or whose first class differs from the name's label."""
    per_file = routes.groupBy("file").agg(
        F.min_by("uc", order).alias("first_uc"), F.count_distinct("uc").alias("n_classes")
    )
    labels = bounded_broadcast(manifest.select("file", "uc_label"))
    joined = per_file.join(labels, "file", "left")
    conflict = (F.col("n_classes") > 1) | (
        F.col("uc_label").isNotNull() & (F.col("uc_label") != F.col("first_uc"))
    )
    return joined.where(conflict).select("file", "first_uc", "n_classes", "uc_label")

