"""Summaries of a small made-up route file, worked out by hand."""

import pytest
from helpers import SAMPLE_LINES, SAMPLE_LINKS, bag, lines_frame

from routeflow.operators import flows, links, manifest, records, routes


@pytest.fixture(scope="module")
def sample(spark):
    return routes.parse_routes(lines_frame(spark, SAMPLE_LINES))


def test_turning_movements(sample):
    assert bag(flows.turning_flows(sample).collect()) == bag([
        ("101", "102", "103", 4, 1, 12.5), ("101", "104", "105", 4, 1, 7.5), ("104", "105", "103", 4, 1, 7.5),
        ("106", "107", "106", 4, 1, 0.25), ("107", "106", "107", 4, 1, 0.25),
    ])


def test_pairs_of_a_file(sample):
    assert bag(flows.od_route_summary(sample).collect()) == bag([
        ("f.csv", 1, 2, 4, 2, 20.0, 100.0), ("f.csv", 1, 3, 4, 1, 20.0, 100.0), ("f.csv", 2, 2, 4, 1, 5.0, 100.0), ("f.csv", 3, 1, 4, 1, 0.25, 100.0),
    ])


def test_route_lengths(sample):
    assert bag(flows.route_length_histogram(sample).collect()) == bag([(1, 1, 5.0, 0), (2, 1, 20.0, 1), (3, 1, 12.5, 2), (4, 2, 7.75, 6)])
    assert {r.line_no for r in routes.select_routes_by_length(sample, 4).collect()} == {2, 5}


def test_demand_through_nodes(sample):
    found = flows.node_throughput(links.nodes_to_long(routes.node_sequence(sample)))
    assert bag(found.collect()) == bag([
        ("101", 4, 3, 40.0), ("102", 4, 1, 12.5), ("103", 4, 3, 25.0), ("104", 4, 1, 7.5), ("105", 4, 1, 7.5), ("106", 4, 3, 20.5), ("107", 4, 2, 0.5),
    ])


def test_trip_ends_of_zones(sample):
    assert bag(flows.zone_trip_ends(sample).collect()) == bag([(1, 4, 3, 40.0, 1, 0.25), (2, 4, 1, 5.0, 3, 25.0), (3, 4, 1, 0.25, 1, 20.0)])


def test_union_keeps_every_row(sample):
    own = links.routes_to_links(sample)
    reordered = own.select(*reversed(own.columns))
    assert bag(links.union_link_tables([own, None, reordered]).collect()) == bag(SAMPLE_LINKS * 2)
    with pytest.raises(ValueError):
        links.union_link_tables([None])


def test_files_whose_classes_disagree(spark):
    data = [("mixed", 1, 1), ("mixed", 2, 2), ("mislabelled", 1, 3), ("unlabelled", 1, 3), ("right", 1, 3)]
    lines = spark.createDataFrame([(f, n, f"1,2,{uc},1,1,100,0,") for f, n, uc in data], "file string, line_no long, value string")
    listed = spark.createDataFrame([("mixed", 1), ("mislabelled", 4), ("unlabelled", None), ("right", 3)], "file string, uc_label long")
    found = manifest.file_user_class_conflicts(listed, routes.parse_routes(lines))
    assert bag(found.collect()) == bag([("mixed", 1, 2, 1), ("mislabelled", 3, 1, 4)])


def test_head_and_tail_of_a_column(spark):
    rows = spark.createDataFrame([(1, "a,b,c,,d"), (2, "a"), (3, "a,b"), (4, "")], "id long, line string")
    found = records.split_head_tail(rows, "line", ["x", "y"], tail="rest")
    assert bag(found.select("id", "x", "y", "rest").collect()) == bag([(1, "a", "b", "c,,d"), (2, "a", None, ""), (3, "a", "b", ""), (4, "", None, "")])


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\n\u2029"])
def test_numbers_with_a_line_separator_behind_are_text(spark, end):
    found = routes.parse_routes(lines_frame(spark, [f"1,2,3,4,1.5{end},100,0,", "1,2,3,4,-NaN ,1.5\t,0,", f"1{end},2,3,4,1,1,0,"]))
    assert [(r.line_no, str(r.abs_demand), r.pct_demand) for r in found.collect()] == [(2, "nan", 1.5)]
