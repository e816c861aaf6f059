"""Parquet tables of a route-assignment data set.

A data folder holds one Parquet table per name: ``route_lines`` (raw lines of
route files: ``line_id, file, line_no, value``), ``route_files`` (the run
manifest), ``route_nodes`` (paths stored one node per row) and ``link_store``
(stored link tables, every write kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def route_lines(spark: SparkSession, folder: str, name: str = "route_lines") -> DataFrame:
    """Raw route lines as ``(file, line_no, value)``, from the table ``name``."""
    return read_table(spark, folder, name).select("file", "line_no", "value")


def spread_route_lines(spark: SparkSession, folder: str, name: str = "route_lines") -> DataFrame:
    """:func:`route_lines` dealt evenly over many tasks, for jobs that expand and group them.

    A Parquet file can only be split between its row groups. A table written
    as one group is otherwise parsed by one task, which also holds a sum for
    every link in the table. Adaptive execution joins small partitions.
    """
    return route_lines(spark, folder, name).repartition("file", "line_no")


def route_files(spark: SparkSession, folder: str, name: str = "route_files") -> DataFrame:
    """The run manifest: one row per route file."""
    return read_table(spark, folder, name)


def route_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored node paths, one row per node."""
    return read_table(spark, folder, "route_nodes")


def link_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored link tables, one row per link of every write."""
    return read_table(spark, folder, "link_store")
