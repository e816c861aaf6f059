"""Stored link tables: current content, read by key, repeats and upserts."""

import datetime as dt

import pytest

from routeflow.operators import quality
from routeflow.operators.links import routes_to_links

SCHEMA = (
    "store_key string, written_at timestamp, n_link int, o bigint, d bigint, route bigint, `order` int, "
    "a string, b string, abs_demand double, pct_demand double, uc bigint"
)
T1 = dt.datetime(2026, 1, 1, 8, 0)
T2 = dt.datetime(2026, 1, 2, 8, 0)


def link(key, t, order, a, b, demand=1.0):
    return (key, t, 2, 1, 2, 1, order, a, b, demand, 100.0, 4)


def log_frame(spark):
    rows = [
        link("k1", T1, 1, "1", "2"),
        link("k1", T1, 2, "2", "3"),
        link("k1", T2, 1, "1", "2", 5.0),
        link("k1", T2, 2, "2", None, 5.0),
        link("k1", T2, 2, "2", None, 5.0),
        link("k2", T1, 1, "1", "2"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_rows(spark):
    reps = quality.repeated_rows(log_frame(spark)).collect()
    assert [(r.store_key, r.order, r.b, r.n_copies) for r in reps] == [("k1", 2, None, 2)]
