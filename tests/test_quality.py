"""Checks on node tables, lines and manifests, against small frames built here."""

from collections import defaultdict

from helpers import bag, lines_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from routeflow.operators import flows, manifest, quality
from routeflow.operators import routes as route_ops
from routeflow.operators.links import pair_adjacent_nodes
from routeflow.operators.records import classify_lines

NODE_SCHEMA = (
    "path_id bigint, file string, o bigint, d bigint, uc bigint, route bigint, abs_demand double, "
    "pct_demand double, n_node int, pos int, node string"
)


def node_rows():
    base = ("t", 1, 2, 4, 1, 1.0, 100.0)
    rows = []
    rows += [(1, *base, 3, p, n) for p, n in enumerate(["a", "b", "c"])]  # complete
    rows += [(2, *base, 4, p, n) for p, n in [(0, "a"), (1, "b"), (3, "d")]]  # lost position 2
    rows += [(3, *base, 2, 0, "a"), (3, *base, 2, 0, "a"), (3, *base, 2, 1, "b")]  # re-sent row
    rows += [(4, *base, 2, 0, "a"), (4, *base, 2, 0, "x"), (4, *base, 2, 1, "b")]  # two nodes at one position
    rows += [(5, *base, 2, 0, "a"), (5, *base, 2, 1, None), (5, *base, 2, 5, "z")]  # null node, out of range
    return rows


def brute_force_pairs(rows):
    distinct = {r for r in rows if r[-1] is not None}
    by_pos = defaultdict(list)
    for r in distinct:
        by_pos[(r[0], r[-2])].append(r)
    out = []
    for r in distinct:
        path, n_node, pos, node = r[0], r[-3], r[-2], r[-1]
        if pos >= n_node - 1:
            continue
        nxt = by_pos.get((path, pos + 1), [])
        for b in ([s[-1] for s in nxt] or [None]):
            out.append((path, n_node - 1, pos + 1, node, b))
    return out


def test_pair_adjacent_nodes_matches_brute_force(spark):
    rows = node_rows()
    df = spark.createDataFrame(rows, NODE_SCHEMA)
    got = [(r.path_id, r.n_link, r.order, r.a, r.b) for r in pair_adjacent_nodes(df).collect()]
    assert bag(got) == bag(brute_force_pairs(rows))


def test_node_table_gaps(spark):
    df = spark.createDataFrame(node_rows(), NODE_SCHEMA)
    got = {r.path_id: (r.n_node, r.n_positions, r.n_missing, r.n_extra) for r in quality.node_table_gaps(df).collect()}
    assert got == {2: (4, 3, 1, 0), 4: (2, 2, 0, 1), 5: (2, 2, 1, 1)}



def brute_force_gaps(rows):
    distinct = {r for r in rows if r[-1] is not None}
    out = {}
    for path in {r[0] for r in distinct}:
        mine = [r for r in distinct if r[0] == path]
        n = max(r[-3] for r in mine)
        positions = {r[-2] for r in mine}
        in_range = {p for p in positions if 0 <= p < n}
        missing = max(n, 0) - len(in_range)
        extra = len(mine) - len(in_range)
        if missing or extra:
            out[path] = (n, len(positions), missing, extra)
    return out


def test_node_table_gaps_when_rows_disagree_on_length(spark):
    base = ("t", 1, 2, 4, 1, 1.0, 100.0)
    rows = node_rows()
    # Path 6 is complete under its largest count (3) though one row declares 2.
    rows += [(6, *base, 3, 0, "a"), (6, *base, 3, 1, "b"), (6, *base, 2, 2, "c")]
    # Path 7: the row at position 1 declares 4, so position 2 is in range and 3 is missing.
    rows += [(7, *base, 2, 0, "a"), (7, *base, 4, 1, "b"), (7, *base, 2, 2, "c")]
    # Path 8 declares no nodes: every row is extra.
    rows += [(8, *base, 0, 0, "a"), (8, *base, 0, 1, "b")]
    # Path 9 has a negative position, and a late row that brings position 2 into range.
    rows += [(9, *base, 2, -1, "z"), (9, *base, 2, 0, "a"), (9, *base, 2, 2, "c"), (9, *base, 3, 1, "b")]
    df = spark.createDataFrame(rows, NODE_SCHEMA)
    # One salt, a few, and the default number.
    for salts in (1, 3, quality.GAP_SALTS):
        gaps = quality.node_table_gaps(df, salts=salts).collect()
        got = {r.path_id: (r.n_node, r.n_positions, r.n_missing, r.n_extra) for r in gaps}
        assert got == brute_force_gaps(rows)
        assert 6 not in got and got[7] == (4, 3, 1, 0) and got[8] == (0, 2, 0, 2) and got[9] == (3, 4, 0, 1)

def test_duplicate_lines_and_key_conflicts(spark):
    lines = [
        "1,2,4,1,1,100,2,5,6,",
        "1,2,4,1,1,100,2,5,6,\r",
        "1,2,4,1,2,100,2,5,6,",
        "bad",
        "bad",
        "  ",
        "  ",
    ]
    frame = lines_frame(spark, lines)
    dups = sorted((r.value, r.n_copies, r.first_line_no) for r in quality.duplicate_lines(frame).collect())
    assert dups == [("1,2,4,1,1,100,2,5,6,", 2, 1), ("bad", 2, 4)]
    conflicts = quality.route_key_conflicts(route_ops.parse_routes(frame)).collect()
    assert [(r.route, r.n_lines, r.n_distinct) for r in conflicts] == [(1, 3, 2)]


def test_ingest_counts_and_manifest(spark):
    lines = ["h,e,a,d,e,r,s", "1,2,4,1,1,100,3,5,6,7,", "1,2,4,2,1,100,1,5,", "", "1,2,4,3,1,100,4,5,6"]
    frame = lines_frame(spark, lines, file="a.csv")
    runs = spark.createDataFrame([("a.csv", 4), ("b.csv", 3)], "file string, uc_label bigint")
    summary = {r.file: tuple(r)[1:] for r in manifest.file_ingest_summary(runs, classify_lines(frame)).collect()}
    assert summary == {"a.csv": (True, 5, 1, 1, 3, 1, 4), "b.csv": (True, 0, 0, 0, 0, 0, 0)}
    recon = manifest.manifest_reconciliation(runs, frame).collect()
    assert [(r.file, r.status) for r in recon] == [("b.csv", "no_lines")]


def test_flows_and_select_link(spark):
    lines = ["1,2,4,1,2.0,50,4,a,b,a,b,", "1,2,4,2,3.0,50,3,a,b,c,", "3,2,5,1,1.0,100,2,b,a,"]
    frame = lines_frame(spark, lines)
    from routeflow.operators.links import routes_to_links

    links = routes_to_links(route_ops.parse_routes(frame), keep=("file", "line_no"))
    got = {(r.a, r.b, r.uc): (r.n_traversals, r.flow) for r in flows.link_flows(links).collect()}
    assert got[("a", "b", 4)] == (3, 7.0)
    assert got[("b", "a", 4)] == (1, 2.0)
    assert got[("b", "a", 5)] == (1, 1.0)
    od = flows.select_link_od(links, "a", "b", route_id=("file", "line_no")).collect()
    assert [(r.o, r.d, r.uc, r.n_routes, r.demand) for r in od] == [(1, 2, 4, 2, 5.0)]


def test_scenario_flows_agree_with_and_without_a_broadcast_manifest(spark, odd_dir):
    from routeflow.operators.links import routes_to_links
    from routeflow.sources import tables

    links = routes_to_links(route_ops.parse_routes(tables.route_lines(spark, odd_dir)), keep=("file",))
    manifest = tables.route_files(spark, odd_dir)
    small = flows.scenario_link_flows(links, manifest)
    large = flows.scenario_link_flows(links, manifest, broadcast_rows=0)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert bag(small.collect()) == bag(large.collect())
    assert small.count() > 0


node_row = st.tuples(
    st.integers(1, 4),
    st.integers(0, 6),
    st.integers(-1, 7),
    st.sampled_from(["a", "b", "c", None]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(node_row, min_size=1, max_size=40), st.sampled_from([1, 3, quality.GAP_SALTS]))
def test_node_table_gaps_match_brute_force_on_generated_paths(spark, rows, salts):
    base = ("t", 1, 2, 4, 1, 1.0, 100.0)
    full = [(path, *base, n_node, pos, node) for path, n_node, pos, node in rows]
    df = spark.createDataFrame(full, NODE_SCHEMA)
    gaps = quality.node_table_gaps(df, salts=salts).collect()
    got = {r.path_id: (r.n_node, r.n_positions, r.n_missing, r.n_extra) for r in gaps}
    assert got == brute_force_gaps(full)
