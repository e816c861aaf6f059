"""Continuous ingest: route files dropped into a folder become links as they arrive.

A file stream source watches the folder (recursively) and hands each new file,
whole, to one micro-batch. Every micro-batch runs the same one-pass ingest as
the batch job (:mod:`routeflow.plans.ingest`): valid lines become link rows,
rejected lines go to quarantine with their line numbers. Its rows go to
``out/rows/batch_id=<n>`` and its quarantine to ``out/rejects/batch_id=<n>``,
both written with overwrite. The source records which
files make up batch ``n`` before the batch runs, so a batch that is run again
after a failure or a restart holds the same files and replaces its own
earlier output: the result has every link exactly once. Progress lives in the
checkpoint folder, which must be on storage every executor and a restarted
driver can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.links import LINK_COLUMNS
from ..plans.ingest import OUTCOME_LINK, QUARANTINE_SCHEMA, ROWS_SCHEMA, write_ingest
from ..sources.route_text import literal_path, relative_name

STREAM_ROWS_SCHEMA = f"{ROWS_SCHEMA}, batch_id BIGINT"
STREAM_QUARANTINE_SCHEMA = f"{QUARANTINE_SCHEMA}, batch_id BIGINT"


# Spark's file source forgets files older than this, counted back from the newest
# one it has seen. A file that arrives late keeps its old modification time, so
# the limit is set beyond any real delay.
MAX_FILE_AGE = "36500d"

# Lines next to each other in a file that stay together, as a power of two, when a
# micro-batch is dealt out: columns that hardly change along a file still compress.
LINES_TOGETHER_BITS = 10


def watch_route_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines ``(file, split_start, value)`` of files arriving under ``folder``.

    Files whose name starts with ``_`` or ``.`` are taken for markers and unfinished copies, and ignored.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(literal_path(folder))
    return raw.select(
        relative_name(spark, folder, F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


def write_micro_batch(out: str, compression: str = "zstd"):
    """The ``foreachBatch`` function: ingest one micro-batch into ``out``.

    The batch is a plain DataFrame over whole files, so its lines are
    numbered within it: row ids are taken once, in the single scan of the
    batch that writes links, rejects and line positions together.

    The scan gives some tasks many times the lines of others: it packs small
    files by their number rather than their content, and a gzip file stays
    whole. So the lines are dealt out evenly before they are turned into
    links, which is most of the work; adaptive execution keeps a small batch
    in few tasks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("split_row", F.monotonically_increasing_id())
        lines = lines.repartition(F.shiftright("split_row", LINES_TOGETHER_BITS))
        write_ingest(lines, f"{out}/rows/batch_id={batch_id}", f"{out}/rejects/batch_id={batch_id}", compression)

    return write


def start_route_stream(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting route files that arrive under ``folder`` into ``out``.

    ``available_now`` processes what is there and stops (a scheduled run);
    otherwise the query keeps running with ``processing_time`` triggers.
    Restarting with the same ``checkpoint`` resumes after the last committed
    batch.
    """
    lines = watch_route_files(spark, folder, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(write_micro_batch(out)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_links(spark: SparkSession, out: str) -> DataFrame:
    """All links the stream has written, with ``file``."""
    rows = spark.read.schema(STREAM_ROWS_SCHEMA).parquet(f"{out}/rows")
    return rows.where(F.col("outcome") == OUTCOME_LINK).select("file", *LINK_COLUMNS)


def read_stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """All rejected lines the stream has set aside: ``file, line_no, value, reason``."""
    rejects = spark.read.schema(STREAM_QUARANTINE_SCHEMA).parquet(f"{out}/rejects")
    return rejects.select("file", "line_no", "value", "reason")
