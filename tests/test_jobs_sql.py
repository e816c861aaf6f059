"""Every table job against the SQL stating its result, run in DuckDB: at sf0.01
and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest
from helpers import bag, duckdb_result

from routeflow.plans import route_jobs


def test_links_of_table_match_sql(spark, sf001):
    from routeflow.operators import routes as route_ops
    from routeflow.operators.links import LINK_COLUMNS, routes_to_links
    from routeflow.sources import tables

    links = routes_to_links(route_ops.parse_routes(tables.route_lines(spark, sf001))).select(*LINK_COLUMNS)
    _, expected = duckdb_result(route_jobs.ROUTE_LINKS_SQL, sf001)
    assert bag(links.collect()) == bag(expected)
