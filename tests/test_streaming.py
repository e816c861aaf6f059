"""Continuous ingest: arrivals, stop and restart, replayed batches."""

import os

from helpers import SAMPLE_LINES, SAMPLE_LINKS, bag, write_text

from routeflow.operators.links import LINK_COLUMNS
from routeflow.streaming import route_stream


def run_once(spark, watched, out, checkpoint):
    query = route_stream.start_route_stream(spark, watched, out, checkpoint, available_now=True)
    query.awaitTermination()


def test_stream_survives_restarts_without_loss_or_duplicates(spark, tmp_path):
    watched, out, ckpt = str(tmp_path / "watched"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(watched)
    staged = str(tmp_path / "staged")
    write_text(f"{staged}/r1/a.csv", SAMPLE_LINES + ["o,d,uc,route,abs_demand,pct_demand,n_node"])
    write_text(f"{staged}/r2/b.csv.gz", SAMPLE_LINES, gz=True)
    write_text(f"{staged}/r3/empty.csv", [])

    os.makedirs(f"{watched}/r1")
    os.rename(f"{staged}/r1/a.csv", f"{watched}/r1/a.csv")
    run_once(spark, watched, out, ckpt)
    run_once(spark, watched, out, ckpt)  # restart with nothing new
    for name in ("r2/b.csv.gz", "r3/empty.csv"):
        os.makedirs(os.path.dirname(f"{watched}/{name}"), exist_ok=True)
        os.rename(f"{staged}/{name}", f"{watched}/{name}")
        run_once(spark, watched, out, ckpt)

    links = route_stream.read_stream_links(spark, out)
    assert bag(links.select(*LINK_COLUMNS).collect()) == bag(SAMPLE_LINKS + SAMPLE_LINKS)
    assert {r.file for r in links.select("file").distinct().collect()} == {"r1/a.csv", "r2/b.csv.gz"}
    rejects = route_stream.read_stream_quarantine(spark, out).collect()
    assert [(r.file, r.line_no, r.reason) for r in rejects] == [("r1/a.csv", 6, "bad_value")]


def test_replayed_batch_replaces_its_own_output(spark, tmp_path):
    write_text(str(tmp_path / "in/a.csv"), SAMPLE_LINES)
    batch = spark.read.text(str(tmp_path / "in")).selectExpr(
        "'a.csv' AS file", "_metadata.file_block_start AS split_start", "value"
    )
    write = route_stream.write_micro_batch(str(tmp_path / "out"))
    write(batch, 0)
    write(batch, 0)
    links = route_stream.read_stream_links(spark, str(tmp_path / "out"))
    assert bag(links.select(*LINK_COLUMNS).collect()) == bag(SAMPLE_LINKS)


def test_lines_of_one_packed_file_are_written_by_many_tasks(spark, tmp_path):
    n = 20_000
    write_text(str(tmp_path / "in/a.csv.gz"), [f"1,2,3,{i},1.0,100,2,{i},7," for i in range(n)] + ["no route"], gz=True)
    batch = spark.read.text(str(tmp_path / "in")).selectExpr(
        "'a.csv.gz' AS file", "_metadata.file_block_start AS split_start", "value"
    )
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    previous = spark.conf.get(least)
    spark.conf.set(least, "1KB")
    try:
        route_stream.write_micro_batch(str(tmp_path / "out"))(batch, 0)
    finally:
        spark.conf.set(least, previous)
    links = spark.read.parquet(str(tmp_path / "out/rows")).where("outcome = 'link' AND `order` = 1")
    sizes = [r["count"] for r in links.groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == n and max(sizes) <= n / 2
    rejects = route_stream.read_stream_quarantine(spark, str(tmp_path / "out")).collect()
    assert [(r.file, r.line_no, r.value) for r in rejects] == [("a.csv.gz", n + 1, "no route")]
