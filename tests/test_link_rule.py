"""The link rule on hand-derived lines: well-formed routes, edge cases, repeats."""

import pytest
from helpers import SAMPLE_LINES, SAMPLE_LINKS, bag, lines_frame
from pyspark.sql import functions as F

from routeflow.operators import routes as route_ops
from routeflow.operators.links import LINK_COLUMNS, routes_to_links


def links_of(spark, lines):
    routes = route_ops.parse_routes(lines_frame(spark, lines))
    return routes_to_links(routes, keep=("line_no",))


def test_well_formed_file(spark):
    links = links_of(spark, SAMPLE_LINES).select(*LINK_COLUMNS)
    assert bag(links.collect()) == bag(SAMPLE_LINKS)
    routes = route_ops.parse_routes(lines_frame(spark, SAMPLE_LINES))
    lengths = {r.n_node for r in route_ops.distinct_route_lengths(routes).collect()}
    assert lengths == {1, 2, 3, 4}
    first = route_ops.first_line_user_class(routes).collect()
    assert [(r.file, r.uc) for r in first] == [("f.csv", 4)]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("1,2,4,1,1,100,2,5,6", [("5", "6")]),
        ("1,2,4,1,1,100,2,5,6,7,8", [("5", "6")]),
        (" 1, 2,4,1,1,100, 2,007, 7,", [("007", " 7")]),
        ("1,2,4,1,1,100,2,5,5,", [("5", "5")]),
        ("1,2,4,1,1,100,4,5,6", [("5", "6"), ("6", None)]),
        ("1,2,4,1,1,100,4,5,6,", [("5", "6"), ("6", ""), ("", None)]),
        ("1,2,4,1,1,100,2", [("", None)]),
        ("1,2,4,1,1,100,0,", []),
        ("1,2,4,1,1,100,2,5;x,6,", [("5;x", "6")]),
        ('1,2,4,1,1,100,2,"5,6', [('"5', "6")]),
        ("1,2,4,1,1e-3,1E2,2,5,6,", [("5", "6")]),
        ("1,2,4,1,nan,-inf,2,5,6,", [("5", "6")]),
    ],
)
def test_edge_lines(spark, line, expected):
    rows = links_of(spark, [line]).orderBy("order").collect()
    assert [(r.a, r.b) for r in rows] == expected
    assert all(r.n_link == rows[0].n_link for r in rows)


@pytest.mark.parametrize(
    "line, reason",
    [
        ("o,d,uc,route,abs_demand,pct_demand,n_node", "bad_value"),
        ("1,2,4", "missing_fields"),
        ("Z1,2,4,1,1,100,2,5,6,", "bad_value"),
        ("1,2,4,1,1,100,-1,5,6,", "bad_value"),
        ("1,2,4,1,1d,100,2,5,6,", "bad_value"),
        ("1,2,4,1,0x1p3,100,2,5,6,", "bad_value"),
        ("1,2,4,1.0,1,100,2,5,6,", "bad_value"),
        ("1,2,4,1,1_000,100,2,5,6,", "bad_value"),
        ("1,2,4,1,1,100,99999999999,5,6,", "bad_value"),
        ("9223372036854775808,2,4,1,1,100,2,5,6,", "bad_value"),
    ],
)
def test_rejected_lines(spark, line, reason):
    lines = lines_frame(spark, [line])
    assert route_ops.parse_routes(lines).count() == 0
    rejects = route_ops.route_line_rejects(lines).collect()
    assert [(r.line_no, r.value, r.reason) for r in rejects] == [(1, line, reason)]


def test_blank_bom_and_cr_lines(spark):
    # A byte-order mark before the first line, CR endings and white-space lines.
    lines = ["﻿1,2,4,1,1,100,2,5,6,\r", "", "  ", "\t\r", "1,2,4,2,1,100,2,7,8\r"]
    frame = lines_frame(spark, lines)
    assert route_ops.route_line_rejects(frame).count() == 0
    pairs = sorted((r.route, r.a, r.b) for r in routes_to_links(route_ops.parse_routes(frame)).collect())
    assert pairs == [(1, "5", "6"), (2, "7", "8")]


def test_repeated_line_expands_once_per_copy(spark):
    line = "1,2,4,1,12.5,62.5,3,101,102,103,"
    links = links_of(spark, [line, line])
    assert links.count() == 4
    counts = {(r.a, r.b): r["count"] for r in links.groupBy("a", "b").count().collect()}
    assert counts == {("101", "102"): 2, ("102", "103"): 2}


def test_typed_head_fields(spark):
    routes = route_ops.parse_routes(lines_frame(spark, [" +7 ,007,4,1, 1e3 ,.5,\t3\t,a,b,c"]))
    row = routes.collect()[0]
    assert (row.o, row.d, row.uc, row.route, row.abs_demand, row.pct_demand, row.n_node) == (7, 7, 4, 1, 1000.0, 0.5, 3)
    assert row.tail == "a,b,c"
    assert dict(routes.dtypes)["n_node"] == "int"


def test_node_sequence_and_reshapes(spark):
    from routeflow.operators.links import nodes_to_long, nodes_to_wide, pair_adjacent_nodes, wide_to_long

    routes = route_ops.parse_routes(lines_frame(spark, SAMPLE_LINES + ["1,2,4,3,1,100,4,5,6,"]))
    seq = route_ops.node_sequence(routes)
    got = {r.line_no: r.nodes for r in seq.collect()}
    assert got[1] == ["101", "102", "103"]
    assert got[4] == ["103"]
    assert got[6] == ["5", "6", ""]
    wide = nodes_to_wide(seq, 4)
    back = wide_to_long(wide, ["file", "line_no"])
    assert bag(back.collect()) == bag(nodes_to_long(seq).select("file", "line_no", "pos", "node").collect())
    long = nodes_to_long(seq).withColumn("path_id", F.col("line_no"))
    chained = pair_adjacent_nodes(long, ("path_id",)).select(*LINK_COLUMNS)
    direct = routes_to_links(routes).select(*LINK_COLUMNS)
    # Only complete routes agree: a cut-short route's missing position gives no row in a node table.
    complete = [r for r in direct.collect() if not (r.o == 1 and r.d == 2 and r.route == 3)]
    chained_complete = [r for r in chained.collect() if not (r.o == 1 and r.d == 2 and r.route == 3)]
    assert bag(chained_complete) == bag(complete)


def test_linkless_routes_drop_out(spark):
    routes = route_ops.parse_routes(lines_frame(spark, SAMPLE_LINES))
    linkless = route_ops.linkless_routes(routes).collect()
    assert [(r.o, r.d, r.n_node) for r in linkless] == [(2, 2, 1)]
    assert "tail" not in route_ops.linkless_routes(routes).columns


def test_token_mismatch(spark):
    lines = ["1,2,4,1,1,100,4,5,6", "1,2,4,2,1,100,2,5,6,7,8", "1,2,4,3,1,100,2,5,6,"]
    routes = route_ops.parse_routes(lines_frame(spark, lines))
    got = sorted((r.line_no, r.n_tokens, r.kind) for r in route_ops.token_count_mismatch(routes).collect())
    assert got == [(1, 2, "short"), (2, 4, "surplus")]


def test_type_overrides_and_inference(spark):
    from routeflow.operators.records import resolve_types

    lines = ["Z1,2,4,1,1,100,2,5,6,", "1,2,4,1,1,100,2,5,6,"]
    frame = lines_frame(spark, lines)
    assert route_ops.parse_routes(frame).count() == 1
    text_zones = route_ops.parse_routes(frame, types={"o": "string"})
    assert sorted(r.o for r in text_zones.collect()) == ["1", "Z1"]
    assert dict(text_zones.dtypes)["o"] == "string"
    inferred = resolve_types(frame, "infer")
    assert inferred["o"] == "string" and inferred["d"] == "bigint" and inferred["n_node"] == "int"
    assert route_ops.parse_routes(frame, types="infer").count() == 2
    with pytest.raises(ValueError):
        resolve_types(frame, {"zone": "string"})


def test_wide_width_defaults_to_longest(spark):
    from routeflow.operators.links import nodes_to_wide

    seq = route_ops.node_sequence(route_ops.parse_routes(lines_frame(spark, SAMPLE_LINES)))
    wide = nodes_to_wide(seq)
    assert [c for c in wide.columns if c.startswith("node_")] == ["node_0", "node_1", "node_2", "node_3"]


def test_select_link_from_routes_equals_the_link_table_count(spark):
    # Routes that use 5 -> 6 once, twice, only past their declared length,
    # only as the cut-short last link (b is null), and in the other direction.
    lines = [
        "1,2,4,1,10,100,3,5,6,7,",
        "1,2,4,2,20,100,5,5,6,5,6,7,",
        "1,2,4,3,40,100,2,7,5,6,",
        "1,2,4,4,80,100,3,7,5",
        "3,4,4,1,160,100,3,6,5,7,",
        "3,4,2,1,320,100,2,5,6,",
        "3,4,2,1,320,100,2,5,6,",
        " 3,4,2,2,640,100,2, 5,6,",
    ]
    from routeflow.operators import flows

    routes = route_ops.parse_routes(lines_frame(spark, lines))
    got = {(r.o, r.d, r.uc): (r.n_routes, r.demand) for r in flows.select_link_od_of_routes(routes, "5", "6").collect()}
    via_links = flows.select_link_od(routes_to_links(routes, keep=("file", "line_no")), "5", "6", ("file", "line_no"))
    assert got == {(r.o, r.d, r.uc): (r.n_routes, r.demand) for r in via_links.collect()}
    assert got == {(1, 2, 4): (2, 30.0), (3, 4, 2): (2, 640.0)}


def test_zone_connector_loads_match_connector_links(spark):
    # Access and egress connectors, a zone id written with padding, a
    # cut-short line whose egress node is missing, a two-node route that is
    # both, and a route whose ends are not its zones.
    lines = [
        "7,9,1,1,10,100,4,7,100001,100002,9,",
        "7,9,1,2,20,100,4,007,100001,100003,9",
        "7,9,1,3,40,100,4,7,100004,100002",
        "7,9,2,1,80,100,2,7,9,",
        "7,9,2,2,160,100,3,100005,100001,100002,",
        "8,9,1,1,320,100,3, 8,100001,9,",
    ]
    from routeflow.operators import flows
    from routeflow.operators.links import connector_link

    routes = route_ops.parse_routes(lines_frame(spark, lines))
    got = {
        (r.zone, r.node, r.direction, r.uc): (r.n_routes, r.demand)
        for r in flows.zone_connector_loads(routes).collect()
    }
    links = routes_to_links(routes)
    connectors = links.where(connector_link(links) & F.col("b").isNotNull()).collect()
    brute = {}
    for r in connectors:
        ends = []
        if r.order == 1 and r.a.strip().lstrip("+-").isdigit() and int(r.a) == r.o:
            ends.append((r.o, r.b, "access"))
        if r.order == r.n_link and r.b.strip().lstrip("+-").isdigit() and int(r.b) == r.d:
            ends.append((r.d, r.a, "egress"))
        for zone, node, direction in ends:
            n, demand = brute.get((zone, node, direction, r.uc), (0, 0.0))
            brute[(zone, node, direction, r.uc)] = (n + 1, demand + r.abs_demand)
    assert got == brute
    assert got[(7, "100001", "access", 1)] == (2, 30.0)
    assert got[(9, "100002", "egress", 1)] == (1, 10.0)
    assert got[(7, "9", "access", 2)] == (1, 80.0) and got[(9, "7", "egress", 2)] == (1, 80.0)
    assert got[(8, "100001", "access", 1)] == (1, 320.0)
