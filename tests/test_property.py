"""Random route lines against a plain-Python statement of the link rule."""

import re

from helpers import bag, lines_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from routeflow.operators import routes as route_ops
from routeflow.operators.links import LINK_COLUMNS, routes_to_links

INT = re.compile(r"^\s*[+-]?\d+\s*$")
DEC = re.compile(r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$")


def brute_force_links(line: str):
    """The link rule, one line at a time."""
    fields = line.split(",")
    if len(fields) < 7:
        return []
    head, tokens = fields[:7], fields[7:] or [""]
    if not all(INT.match(f) for f in head[:4] + head[6:7]) or not all(DEC.match(f) for f in head[4:6]):
        return []
    o, d, uc, route = (int(f) for f in head[:4])
    n = int(head[6])
    if any(abs(v) >= 2**63 for v in (o, d, uc, route)) or not 0 <= n < 2**31:
        return []
    abs_demand, pct_demand = float(head[4]), float(head[5])
    m = len(tokens)
    k = max(min(n - 1, m), 0)
    return [
        (n - 1, o, d, route, i + 1, tokens[i], tokens[i + 1] if i + 1 < min(n, m) else None, abs_demand, pct_demand, uc)
        for i in range(k)
    ]


node = st.sampled_from(["101", "102", "007", " 7", "", "1x"])
head_value = st.one_of(st.integers(-3, 20).map(str), st.sampled_from(["Z1", " 4 ", "1.5", "", "x"]))


@st.composite
def route_line(draw):
    o, d, uc, route = (draw(head_value) for _ in range(4))
    demand = draw(st.sampled_from(["1", "0.25", "1e-4", "nan", "abc"]))
    n = draw(st.one_of(st.integers(0, 6).map(str), st.sampled_from(["-1", "x"])))
    nodes = draw(st.lists(node, max_size=8))
    tail = ",".join(nodes)
    cut = draw(st.integers(0, 9))
    line = ",".join([o, d, uc, route, demand, "100", n]) + ("," + tail if nodes or draw(st.booleans()) else "")
    return line if cut else line[: max(len(line) // 2, 1)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(route_line(), min_size=1, max_size=60))
def test_links_match_brute_force(spark, lines):
    routes = route_ops.parse_routes(lines_frame(spark, lines))
    got = routes_to_links(routes).select(*LINK_COLUMNS).collect()
    expected = [link for line in lines for link in brute_force_links(line)]
    assert bag(got) == bag(expected)
    assert len(got) == sum(len(brute_force_links(line)) for line in lines)


def brute_force_select_link(lines, a, b):
    """Per (o, d, uc): lines with some link a -> b, and their demand, each line once."""
    out = {}
    for line in lines:
        links = brute_force_links(line)
        if any(link[5] == a and link[6] == b for link in links):
            _, o, d, _, _, _, _, demand, _, uc = links[0]
            n, total = out.get((o, d, uc), (0, 0.0))
            out[(o, d, uc)] = (n + 1, total + demand)
    return out


def brute_force_connectors(lines):
    """Per (zone, node, direction, uc): the route's first and last declared links that touch its zones."""
    out = {}
    for line in lines:
        for n_link, o, d, _, order, a, b, demand, _, uc in brute_force_links(line):
            ends = []
            if order == 1 and b is not None and INT.match(a) and int(a) == o:
                ends.append((o, b, "access"))
            if order == n_link and b is not None and INT.match(b) and int(b) == d:
                ends.append((d, a, "egress"))
            for key in ends:
                n, total = out.get((*key, uc), (0, 0.0))
                out[(*key, uc)] = (n + 1, total + demand)
    return out


def close(got, expected):
    assert got.keys() == expected.keys()
    for key, (n, total) in expected.items():
        assert got[key][0] == n
        assert got[key][1] == total or abs(got[key][1] - total) < 1e-9 or (total != total and got[key][1] != got[key][1])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(route_line(), min_size=1, max_size=60))
def test_route_level_analyses_match_brute_force(spark, lines):
    from routeflow.operators import flows

    # Two lines that always use the selected link and have zone-end connectors.
    lines = lines + ["7,9,1,1,1,100,3,7,101,102,", "7,102,2,1,2,100,3,007,101,102"]
    routes = route_ops.parse_routes(lines_frame(spark, lines))
    selected = flows.select_link_od_of_routes(routes, "101", "102").collect()
    close({(r.o, r.d, r.uc): (r.n_routes, r.demand) for r in selected}, brute_force_select_link(lines, "101", "102"))
    connectors = flows.zone_connector_loads(routes).collect()
    close(
        {(r.zone, r.node, r.direction, r.uc): (r.n_routes, r.demand) for r in connectors},
        brute_force_connectors(lines),
    )
