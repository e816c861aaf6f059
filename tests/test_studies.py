"""Studies of routes and networks: worked by hand, and against brute force on made-up routes."""

import math
import random
from collections import Counter, defaultdict, deque

import pytest
from helpers import bag, lines_frame

from routeflow.operators import matrices, network, paths, routes
from routeflow.operators.links import routes_to_links


def route_line(nodes, demand=1.0, o=None, d=None, uc=1, route=1):
    return f"{o or nodes[0]},{d or nodes[-1]},{uc},{route},{demand},100,{len(nodes)},{','.join(map(str, nodes))},"


def parsed(spark, lines, file="f.csv"):
    return routes.parse_routes(lines_frame(spark, lines, file))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_visits_to_an_area(spark):
    found = parsed(spark, [
        route_line([1, 140000, 140001, 2, 159999, 3], 2.0),  # two visits
        route_line([1, 140007, 3], 0.5),
        route_line([150000, 150001], 4.0, o=1, d=2),  # never outside
        route_line([1, 2, "0140000", "14000x", 160000], 8.0),  # never inside
        route_line([1, 140007, 3], "nan", uc=2),
        "1,2,1,1,1,100,0,",
    ])
    got = paths.area_trip_matrix(routes.node_sequence(found), "140000", "159999")
    assert bag(got.collect()) == bag([("1", "2", 1, 1, 2.0), ("2", "3", 1, 1, 2.0), ("1", "3", 1, 1, 0.5), (None, None, 1, 1, 4.0), ("1", "3", 2, 1, math.nan)])


def test_overlap_of_alternatives(spark):
    found = parsed(spark, [
        route_line([1, 5, 6, 2], 3.0),
        route_line([1, 5, 7, 2], 1.0, route=2),
        route_line([1, 5, 6, 2], 3.0, route=3),  # the same way again
        route_line([1, 8, 2], 1.0, route=4),
        route_line([1, 5, 1, 5, 1, 2], 1.0, route=5),
    ])
    got = rows(paths.route_overlap(routes.node_sequence(found)))
    expected = [(1, 6.0, (1 / 3 + 1 + 1) / 3), (2, 1.0, (1 / 3 + 1 + 1) / 3), (4, 1.0, 1.0), (5, 1.0, (2 / 3 + 3) / 5)]
    assert [(r[1], r[5], r[6], pytest.approx(r[7])) for r in got] == [(n, 4, demand, size) for n, demand, size in expected]


def runs_frame(spark, runs):
    data = [(f"{i}.csv", *run, "ts1") for i, run in enumerate(runs)]
    return spark.createDataFrame(data, "file string, scenario string, year int, version int, time_period string")


RUNS = [("base", 2030, 1), ("new", 2030, 1)]


def two_runs(spark, first, second):
    return parsed(spark, first, "0.csv").unionAll(parsed(spark, second, "1.csv"))


def test_trips_that_take_another_path(spark):
    found = two_runs(
        spark,
        [route_line([1, 5, 2], 30.0), route_line([1, 6, 2], 10.0, route=2), route_line([3, 2], 5.0), route_line([4, 2], 5.0), route_line([4, 9, 2], "inf")],
        [route_line([1, 5, 2], 5.0, route=7), route_line([1, 7, 2], 5.0), route_line([4, 2], 50.0), route_line([8, 2], 0.0)],
    )
    got = paths.diverted_trips(routes.node_sequence(found), runs_frame(spark, RUNS), *RUNS)
    assert rows(got) == [
        ("ts1", 1, 1, 2, 40.0, 10.0, 0.5), ("ts1", 1, 3, 2, 5.0, 0.0, None), ("ts1", 1, 4, 2, 5.0, 50.0, 0.0), ("ts1", 1, 8, 2, 0.0, 0.0, None)
    ]


def test_carbon_adds_up_over_links(spark):
    found = two_runs(spark, [route_line([1, 5, 2], 100.0), route_line([3, 5, 2], 50.0), route_line([3, 5, 2], -1.0)], [route_line([1, 5, 2], 10.0)])
    got = {(r.scenario, r.o): r.carbon_kg for r in matrices.od_link_carbon(routes_to_links(found, keep=("file",)), runs_frame(spark, RUNS)).collect()}
    assert got == {
        ("base", 1): pytest.approx(100 * (0.2 + 0.1) + 100 * (0.2 + 0.15)),
        ("base", 3): pytest.approx(50 * (0.2 + 0.05) + 50 * (0.2 + 0.15)),
        ("new", 1): pytest.approx(2 * 10 * 0.21),
    }


def plainly_fitted(base, forecast, rounds):
    cells = dict(base)
    for _ in range(rounds):
        for end in (0, 1):
            total, wanted = Counter(), Counter()
            for pair, trips in cells.items():
                total[pair[end]] += trips
            for pair, trips in forecast.items():
                wanted[pair[end]] += trips
            cells = {pair: trips * wanted[pair[end]] / total[pair[end]] if total[pair[end]] else 0.0 for pair, trips in cells.items()}
    return cells


def test_fitted_matrix_equals_plain_rounds(spark):
    rng = random.Random(1)
    base = {(o, d): rng.choice([0.0, 1.0, 2.5, 40.0]) for o in range(8) for d in range(9) if rng.random() < 0.6}
    base |= {(20, 1): 3.0, (21, 30): 4.0, (22, 30): 0.0}  # origins and a destination that the forecast lacks
    forecast = {(o, d): rng.random() * 10 for o in range(8) for d in range(12) if rng.random() < 0.5}
    frame = lambda m: spark.createDataFrame([("ts1", o, d, t) for (o, d), t in m.items()], "time_period string, o long, d long, trips double")
    got = {(r.o, r.d): (r.base_trips, r.fitted_trips) for r in matrices.fit_matrix(frame(base), frame(forecast), rounds=4).collect()}
    expected = plainly_fitted(base, forecast, 4)
    assert got == {pair: (base[pair], pytest.approx(expected[pair])) for pair in base}


def made_up_network(seed):
    """Routes made up on a small network: rows of plain nodes, crossings, a ring, loops and zones 1 to 4."""
    rng = random.Random(seed)
    nodes = [1, 2, 3, 4, *range(100, 130)]
    ways = [(a, a + 1) for a in range(100, 112)] + [(a + 1, a) for a in range(100, 107)]
    ways += [(1, 100), (100, 1), (112, 2), (2, 108), (3, 104), (104, 3), (120, 121), (121, 122), (122, 120), (125, 125), (125, 126), (4, 125), (126, 1)]
    ways += [tuple(rng.sample(nodes, 2)) for _ in range(seed % 5)]
    return ways


def neighbours(ways):
    out, into = defaultdict(set), defaultdict(set)
    for a, b in ways:
        out[a].add(b)
        into[b].add(a)
    return out, into


ZONES = {1, 2, 3, 4}


def fewest(ways, source, target):
    out, _ = neighbours(ways)
    seen, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for other in out[node] if node == source or node not in ZONES else ():
            if other not in seen:
                seen[other] = seen[node] + 1
                queue.append(other)
    return seen.get(target)


@pytest.mark.parametrize("search_links", [0, 1000])
def test_fewest_links_equal_plain_search(spark, search_links):
    ways = made_up_network(3)
    nodes = sorted({n for way in ways for n in way})
    pairs = [(str(a), str(b)) for a in nodes for b in nodes if (a * b) % 3 == 0 or a in ZONES]
    links = spark.createDataFrame([(str(a), str(b)) for a, b in set(ways)], "a string, b string")
    zones = spark.createDataFrame([(str(z),) for z in ZONES | {77}], "node string")
    got = network.fewest_links(spark.createDataFrame(pairs, "source string, target string"), links, zones, search_links)
    assert {(r.source, r.target): r.fewest_links for r in got.collect()} == {(a, b): fewest(ways, int(a), int(b)) for a, b in pairs}


def test_links_into_zones_do_not_count_as_roads(spark, monkeypatch):
    monkeypatch.setattr(network, "fewest_links_by_joins", None)
    ways = [(a, a + 1) for a in range(100, 110)] + [(a, z) for a in range(100, 111) for z in ZONES] + [(1, 100), (1, 2)]
    links = spark.createDataFrame([(str(a), str(b)) for a, b in ways], "a string, b string")
    zones = spark.createDataFrame([(str(z),) for z in ZONES], "node string")
    pairs = [(a, b) for a in (1, 2, 104) for b in (1, 2, 3, 100, 110)]
    got = network.fewest_links(spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "source string, target string"), links, zones, 11)
    assert {(int(r.source), int(r.target)): r.fewest_links for r in got.collect()} == {pair: fewest(ways, *pair) for pair in pairs}


def test_detours_of_routes(spark):
    found = parsed(spark, [
        route_line([1, 100, 101, 102, 2]), route_line([1, 100, 102, 2]), route_line([1, 100, 1]), route_line([1, 3, 2]),
        route_line([1], o=3, d=2), "1,2,1,1,1,100,5,1,100,", "1,2,1,1,1,100,3,102,2,3,",
    ])
    got = network.route_detours(routes.node_sequence(found), network.network_links(routes_to_links(found)), network.zone_nodes(found))
    # The fourth route drives through a zone, so it is shorter than any proper way; the last has no other way at all.
    assert rows(got.drop("file")) == [(1, 4, 3, 1), (2, 3, 3, 0), (3, 2, 0, 2), (4, 2, 3, -1), (6, 2, 2, 0), (7, 2, None, None)]


def plain_chains(ways):
    """Chains found by walking on from each link."""
    ways, (out, into) = set(ways), neighbours(ways)

    def following(a, b):
        if b in ZONES or (b, b) in ways:
            return None
        one = len(into[b]) == len(out[b]) == 1 and into[b] != out[b]
        two = len(out[b]) == 2 and into[b] == out[b]
        return (b, next(iter(out[b] - {a}))) if one or two else None

    after = {link: following(*link) for link in ways}
    chains = []
    for link in ways - set(after.values()):
        chain = [link]
        while after[chain[-1]]:
            chain.append(after[chain[-1]])
        chains.append([chain[0][0], *(b for _, b in chain)])
    covered = {pair for c in chains for pair in zip(c, c[1:])}
    return chains + [list(link) for link in ways - covered]


@pytest.mark.parametrize("seed", range(4))
def test_simplified_network_equals_walked_chains(spark, seed):
    ways = made_up_network(seed)
    links = spark.createDataFrame([(str(a), str(b)) for a, b in set(ways)], "a string, b string")
    zones = spark.createDataFrame([(str(z),) for z in ZONES], "node string")
    got = rows(network.simplified_network(links, zones))
    assert got == sorted((",".join(map(str, c)), str(c[0]), str(c[-1]), len(c) - 1) for c in plain_chains(ways))


def plain_corridors(found, least):
    having = defaultdict(set)
    for r, (nodes, _) in enumerate(found):
        for i in range(len(nodes)):
            for j in range(i + 3, len(nodes) + 1):
                having[tuple(nodes[i:j])].add(r)
    shared = {s: own for s, own in having.items() if len(own) >= least}
    inner = {part for s in shared for part in (s[1:], s[:-1])}
    return {(",".join(map(str, s)), len(s) - 1, len(own), sum(found[r][1] for r in own)) for s, own in shared.items() if s not in inner}
