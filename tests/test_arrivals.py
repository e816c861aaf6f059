"""File names of every kind, late files, and route shares, on hand-made files."""

import gzip
import os
import time

import pytest

from routeflow.operators import flows
from routeflow.streaming import route_stream

LINE = "1,2,4,1,12.5,62.5,3,101,102,103,\n"


def write(path, text=LINE):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opened = gzip.open(path, "wt") if path.endswith(".gz") else open(path, "w")
    with opened as f:
        f.write(text)


def test_stream_takes_a_file_weeks_older_than_the_last(spark, tmp_path):
    folder, out, progress = (str(tmp_path / x) for x in ("in", "out", "progress"))
    write(f"{folder}/new.csv")
    route_stream.start_route_stream(spark, folder, out, progress, available_now=True).awaitTermination()
    write(f"{folder}/late.csv")
    then = time.time() - 40 * 86400
    os.utime(f"{folder}/late.csv", (then, then))
    route_stream.start_route_stream(spark, folder, out, progress, available_now=True).awaitTermination()
    links = route_stream.read_stream_links(spark, out)
    assert sorted((r.file, r.order) for r in links.collect()) == [("late.csv", 1), ("late.csv", 2), ("new.csv", 1), ("new.csv", 2)]


def test_shares_are_judged_by_the_scale_of_their_file(spark):
    shares = {
        ("fractions", 1): [0.33, 0.33, 0.33],
        ("fractions", 2): [0.5, 0.4],
        ("hundreds", 1): [33.33, 33.33, 33.33],
        ("hundreds", 2): [1.0],
        ("hundreds", 3): [float("nan"), 50.0],
    }
    rows = [(f, 1, d, 1, p) for (f, d), own in shares.items() for p in own]
    routes = spark.createDataFrame(rows, "file string, o long, d long, uc long, pct_demand double")
    found = {(r.file, r.d): r.pct_whole for r in flows.od_share_consistency(routes).collect()}
    assert found == {("fractions", 2): 1.0, ("hundreds", 2): 100.0, ("hundreds", 3): 100.0}


def test_flow_difference_counts_a_missing_link_as_zero(spark):
    links = spark.createDataFrame(
        [("f1", "a", "b", 2.0), ("f1", "a", "b", 3.0), ("f2", "a", "b", 5.0), ("f2", "b", "c", 1.5), ("f3", "x", "y", 9.0), ("f1", "b", None, 1.0)],
        "file string, a string, b string, abs_demand double",
    )
    runs = spark.createDataFrame(
        [("f1", "base", 2030, 1, "ts1"), ("f2", "scheme", 2030, 1, "ts1"), ("f3", "other", 2030, 1, "ts1")],
        "file string, scenario string, year int, version int, time_period string",
    )
    found = flows.link_flow_difference(links, runs, ("base", 2030, 1), ("scheme", 2030, 1)).collect()
    assert sorted(tuple(r) for r in found) == [("ts1", "a", "b", 5.0, 5.0, 0.0), ("ts1", "b", "c", 0.0, 1.5, 1.5)]

