"""Session settings, shared scratch space and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions;
# ANSI mode makes a bad cast fail instead of turning into null unnoticed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only on its measured size: the planner's static
    # guess from file sizes is switched off, and adaptive execution
    # broadcasts a side once its finished shuffle stage proves it small.
    # Explicit hints (bounded_broadcast) still apply.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Partitioned writes (outcome, store key) keep one open writer per value
    # a task meets instead of sorting the task's rows by it; past this many
    # values in one task Spark falls back to sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

# Largest row count and size a size-checked broadcast will ship to every
# executor; the size matches the adaptive broadcast threshold above.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


# Shuffle partitions per core that a shuffle starts with; adaptive execution
# then coalesces them to its advisory size (64 MB by default), so a small
# stage ends up with few partitions and a large one never holds more than a
# fraction of the data per task.
INITIAL_SHUFFLE_PARTITIONS_PER_CORE = 4
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the run-time SQL settings in :data:`RECOMMENDED_CONF`.

    Where the session names no initial shuffle width, shuffles also start
    with :data:`INITIAL_SHUFFLE_PARTITIONS_PER_CORE` partitions per core (at
    least ``spark.sql.shuffle.partitions``), which adaptive execution can
    only narrow: the width must be set wide for the data at hand, since a
    partition that is too large is never split except for skew.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if spark.conf.get(INITIAL_PARTITIONS_KEY, None) in (None, ""):
        wide = INITIAL_SHUFFLE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        current = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(INITIAL_PARTITIONS_KEY, str(max(wide, current)))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put their intermediate tables and stores there, so every executor
    sees them and they outlive the loss of any one executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/routeflow-{uuid.uuid4().hex}/{name}"


# Bytes of a value of each fixed-width type.
_FIXED_WIDTH = {
    BooleanType: 1, ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8, FloatType: 4,
    DoubleType: 8, DateType: 4, TimestampType: 8, TimestampNTZType: 8, DecimalType: 16,
}


def _row_bytes(df: DataFrame) -> F.Column:
    """Bytes of one row: fixed widths, and the measured length of text and other values."""
    sizes = []
    for field in df.schema.fields:
        width = _FIXED_WIDTH.get(type(field.dataType))
        if width is not None:
            sizes.append(F.lit(width))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            sizes.append(F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0)))
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def checked_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> tuple[DataFrame, bool]:
    """``small`` hinted for broadcast if it proves to hold at most ``max_rows`` rows and ``max_bytes``.

    The frame is checkpointed to the shared checkpoint folder first, which
    cuts its lineage and means it is computed once; one aggregate then
    counts its rows and bytes. Returns the frame and whether it was hinted,
    so a caller can plan differently for either case. Past either bound it
    is returned unhinted and a join shuffles instead, with adaptive
    execution splitting skewed partitions.
    """
    stored = small.checkpoint(eager=True)
    size = stored.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(stored)).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(stored), True
    return stored, False


def bounded_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Broadcast ``small`` only within its proven bounds (see :func:`checked_broadcast`)."""
    return checked_broadcast(small, max_rows, max_bytes)[0]


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh folder under the checkpoint root and read from there.

    That cuts their lineage: what follows, such as the next round of a loop,
    starts from the files, and an executor lost later costs nothing before them.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
