"""Small helpers shared by the tests."""

from __future__ import annotations

import gzip
import math
import os
from collections import Counter

import duckdb

# A small route file made up for the tests: routes of 1 to 4 nodes, one of
# them revisiting nodes, and the links they give.
SAMPLE_LINES = [
    "1,2,4,1,12.5,62.5,3,101,102,103,",
    "1,2,4,2,7.5,37.5,4,101,104,105,103,",
    "1,3,4,1,20,100,2,101,106,",
    "2,2,4,1,5,100,1,103,",
    "3,1,4,1,0.25,100,4,106,107,106,107,",
]

# n_link, o, d, route, order, a, b, abs_demand, pct_demand, uc
SAMPLE_LINKS = [
    (2, 1, 2, 1, 1, "101", "102", 12.5, 62.5, 4),
    (2, 1, 2, 1, 2, "102", "103", 12.5, 62.5, 4),
    (3, 1, 2, 2, 1, "101", "104", 7.5, 37.5, 4),
    (3, 1, 2, 2, 2, "104", "105", 7.5, 37.5, 4),
    (3, 1, 2, 2, 3, "105", "103", 7.5, 37.5, 4),
    (1, 1, 3, 1, 1, "101", "106", 20.0, 100.0, 4),
    (3, 3, 1, 1, 1, "106", "107", 0.25, 100.0, 4),
    (3, 3, 1, 1, 2, "107", "106", 0.25, 100.0, 4),
    (3, 3, 1, 1, 3, "106", "107", 0.25, 100.0, 4),
]

TABLES = ("route_lines", "route_files", "route_nodes", "link_store", "run_lines", "run_files")


def write_text(path: str, lines: list[str], newline: str = "\n", bom: bool = False, gz: bool = False) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = newline.join(lines) + (newline if lines else "")
    data = (("﻿" if bom else "") + text).encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path


def lines_frame(spark, lines: list[str], file: str = "f.csv"):
    rows = [(file, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_result(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
