"""Jobs over the raw lines of route files, as kept in a ``route_lines`` table.

Each job takes a Spark session and the folder holding the data set's Parquet
tables (see :mod:`routeflow.sources.tables`) and returns a DataFrame. A route
line is identified by ``(file, line_no)``. Beside several jobs is a SQL text
stating the same result over the same tables, used to test the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import flows, manifest, quality, records, routes
from ..operators.links import nodes_to_long, nodes_to_wide, routes_to_links
from ..session import scratch_path
from ..sources import tables

# Fixed width of the wide node table: positions 0 to 11.
WIDE_NODE_WIDTH = 12
# Declared length picked out by routes_of_length.
SELECTED_ROUTE_LENGTH = 15
# The link studied by select_link_od: from zone 137's node to node 149304.
SELECTED_LINK = ("137", "149304")


def _routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.parse_routes(tables.route_lines(spark, folder))


def _spread_routes(spark: SparkSession, folder: str, name: str = "route_lines") -> DataFrame:
    """Valid routes dealt over many tasks, for jobs that group their links or nodes."""
    return routes.parse_routes(tables.spread_route_lines(spark, folder, name))


def _links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every valid line, keyed by file and line number."""
    return routes_to_links(_spread_routes(spark, folder), keep=("file", "line_no"))


def parse_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as typed routes: seven head fields and the node text ``tail``."""
    return _routes(spark, folder)


def routes_of_length(spark: SparkSession, folder: str) -> DataFrame:
    """Valid routes declaring exactly :data:`SELECTED_ROUTE_LENGTH` nodes."""
    return routes.select_routes_by_length(_routes(spark, folder), SELECTED_ROUTE_LENGTH)


def linkless_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid routes of 0 or 1 declared nodes, with the demand that yields no link."""
    return routes.linkless_routes(_routes(spark, folder))


def node_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid route with its ordered node list, cut to the declared count."""
    return routes.node_sequence(_routes(spark, folder))


def nodes_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Node lists spread over columns ``node_0 .. node_11``, padded with nulls."""
    return nodes_to_wide(routes.node_sequence(_routes(spark, folder)), WIDE_NODE_WIDTH)


def nodes_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per route and node position, positions from 0."""
    return nodes_to_long(routes.node_sequence(_routes(spark, folder)))


def distinct_route_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct declared node counts over all files."""
    return routes.distinct_route_lengths(_routes(spark, folder))


def file_user_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the user class of its first valid line."""
    return routes.first_line_user_class(_routes(spark, folder))


def file_user_class_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Files mixing user classes, or whose first class differs from the label in the file name."""
    return manifest.file_user_class_conflicts(tables.route_files(spark, folder), _routes(spark, folder))


def infer_route_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and head field, the narrowest of bigint, double and string fitting every cell."""
    return records.field_type_ranks(tables.route_lines(spark, folder), ["file"])


def route_token_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid routes with fewer node tokens than declared, or more than one surplus token."""
    return routes.token_count_mismatch(_routes(spark, folder))


def route_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Route keys used by two or more different lines of a file."""
    return quality.route_key_conflicts(_routes(spark, folder))


def duplicate_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once in the same file."""
    return quality.duplicate_lines(tables.route_lines(spark, folder))


def od_route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, origin, destination and class: route count and summed demand."""
    return flows.od_route_summary(_routes(spark, folder))


def route_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared node count: routes, demand and declared links."""
    return flows.route_length_histogram(_routes(spark, folder))


def route_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid non-blank lines with the reason, written to a quarantine table and read back."""
    rejects = routes.route_line_rejects(tables.route_lines(spark, folder))
    quarantine = scratch_path(spark, "quarantine")
    rejects.write.option("compression", "zstd").parquet(quarantine)
    return spark.read.parquet(quarantine)


def link_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Network load: traversals and demand per directed link and user class."""
    return flows.link_flows(_links(spark, folder))


# The runs that link_flow_difference compares: scenario, year and version.
COMPARED_RUNS = (("quenmoor_base", 2036, 41), ("quenmoor_ds1", 2036, 41))


def link_flow_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Link loads of the two :data:`COMPARED_RUNS` with their difference, per time period."""
    links = routes_to_links(_spread_routes(spark, folder, "run_lines"), keep=("file",))
    return flows.link_flow_difference(links, tables.route_files(spark, folder, "run_files"), *COMPARED_RUNS)


def turning_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Turning movements at every junction: traversals and demand per user class."""
    return flows.turning_flows(_spread_routes(spark, folder))


def select_link_od(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination pairs whose routes use the link :data:`SELECTED_LINK`.

    Each route is tested for the link within its own row, so no link rows
    are generated and the only shuffle is the grouped sum per pair and class.
    """
    a, b = SELECTED_LINK
    return flows.select_link_od_of_routes(_routes(spark, folder), a, b)


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Files listed without lines, and files with lines that are not listed."""
    delivered = tables.route_lines(spark, folder)
    return manifest.manifest_reconciliation(tables.route_files(spark, folder), delivered)


def file_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines by outcome and links produced, for files listed or delivered."""
    classified = records.classify_lines(tables.route_lines(spark, folder))
    return manifest.file_ingest_summary(tables.route_files(spark, folder), classified)


def scenario_link_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Link loads per scenario, forecast year and time period of the manifest."""
    links = routes_to_links(_spread_routes(spark, folder), keep=("file",))
    return flows.scenario_link_flows(links, tables.route_files(spark, folder))



def node_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Demand through each network node per user class, over every valid route."""
    return flows.node_throughput(nodes_to_long(routes.node_sequence(_spread_routes(spark, folder))))


def zone_trip_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and user class: routes and trips starting and ending there."""
    return flows.zone_trip_ends(_routes(spark, folder))


def zone_connector_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Demand on each zone's access and egress connectors, per attached node and user class."""
    return flows.zone_connector_loads(_routes(spark, folder))


def od_share_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination pairs of a file whose route shares do not add up to a whole."""
    return flows.od_share_consistency(_routes(spark, folder))

# SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their names. The shared part classifies every
# line of route_lines as the library does.
CLASSIFIED_LINES_SQL = r"""
cleaned AS (
  SELECT file, line_no,
         regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS value
  FROM route_lines
),
split_lines AS (
  SELECT file, line_no, value, string_split(value, ',') AS p,
         NOT regexp_matches(value, '\S') AS blank
  FROM cleaned
),
typed AS (
  SELECT file, line_no, value, blank, len(p) AS n_fields, p,
    CASE WHEN regexp_matches(p[1], '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS o,
    CASE WHEN regexp_matches(p[2], '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS d,
    CASE WHEN regexp_matches(p[3], '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS BIGINT) END AS uc,
    CASE WHEN regexp_matches(p[4], '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS route,
    CASE WHEN regexp_matches(p[5], '(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$')
         THEN coalesce(TRY_CAST(regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS DOUBLE), 'NaN'::DOUBLE) END AS abs_demand,
    CASE WHEN regexp_matches(p[6], '(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$')
         THEN coalesce(TRY_CAST(regexp_replace(p[6], '^\s+|\s+$', '', 'g') AS DOUBLE), 'NaN'::DOUBLE) END AS pct_demand,
    CASE WHEN regexp_matches(p[7], '^\s*[+-]?\d+\s*$')
         THEN TRY_CAST(regexp_replace(p[7], '^\s+|\s+$', '', 'g') AS INTEGER) END AS n_node,
    array_to_string(p[8:], ',') AS tail
  FROM split_lines
),
classified AS (
  SELECT *,
    CASE WHEN blank THEN 'blank'
         WHEN n_fields >= 7 AND o IS NOT NULL AND d IS NOT NULL AND uc IS NOT NULL AND route IS NOT NULL
              AND abs_demand IS NOT NULL AND pct_demand IS NOT NULL AND n_node IS NOT NULL AND n_node >= 0
         THEN 'valid' ELSE 'rejected' END AS status
  FROM typed
),
routes AS (
  SELECT file, line_no, o, d, uc, route, abs_demand, pct_demand, n_node, tail
  FROM classified WHERE status = 'valid'
),
links AS (
  SELECT file, line_no, CAST(n_node - 1 AS INTEGER) AS n_link, o, d, route,
         CAST(i AS INTEGER) AS "order", t[i] AS a, t[i + 1] AS b, abs_demand, pct_demand, uc
  FROM (SELECT *, string_split(tail, ',') AS t FROM routes) r,
       unnest(generate_series(1, least(n_node - 1, len(t)))) AS g(i)
)
"""

PARSE_ROUTES_SQL = "WITH " + CLASSIFIED_LINES_SQL + "SELECT * FROM routes"

ROUTE_LINKS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + 'SELECT n_link, o, d, route, "order", a, b, abs_demand, pct_demand, uc FROM links'
)

ROUTES_OF_LENGTH_SQL = "WITH " + CLASSIFIED_LINES_SQL + f"SELECT * FROM routes WHERE n_node = {SELECTED_ROUTE_LENGTH}"

LINKLESS_ROUTES_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + "SELECT file, line_no, o, d, uc, route, abs_demand, pct_demand, n_node FROM routes WHERE n_node < 2"
)

NODE_SEQUENCES_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + "SELECT file, line_no, o, d, uc, route, abs_demand, pct_demand, n_node,"
    " string_split(tail, ',')[1:n_node] AS nodes FROM routes"
)

NODES_WIDE_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + "SELECT file, line_no, o, d, uc, route, abs_demand, pct_demand, n_node, "
    + ", ".join(
        f"CASE WHEN {i + 1} <= n_node THEN string_split(tail, ',')[{i + 1}] END AS node_{i}"
        for i in range(WIDE_NODE_WIDTH)
    )
    + " FROM routes"
)

NODES_LONG_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + "SELECT file, line_no, o, d, uc, route, abs_demand, pct_demand, n_node,"
    " CAST(i - 1 AS INTEGER) AS pos, t[i] AS node"
    " FROM (SELECT *, string_split(tail, ',') AS t FROM routes) r,"
    " unnest(generate_series(1, least(n_node, len(t)))) AS g(i)"
)

DISTINCT_ROUTE_LENGTHS_SQL = "WITH " + CLASSIFIED_LINES_SQL + "SELECT DISTINCT n_node FROM routes"

FILE_USER_CLASS_SQL = "WITH " + CLASSIFIED_LINES_SQL + "SELECT file, arg_min(uc, line_no) AS uc FROM routes GROUP BY file"

FILE_USER_CLASS_CONFLICTS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """, per_file AS (
  SELECT file, arg_min(uc, line_no) AS first_uc, count(DISTINCT uc) AS n_classes FROM routes GROUP BY file
)
SELECT p.file, p.first_uc, p.n_classes, f.uc_label
FROM per_file p LEFT JOIN route_files f ON p.file = f.file
WHERE p.n_classes > 1 OR (f.uc_label IS NOT NULL AND f.uc_label <> p.first_uc)"""
)

INFER_ROUTE_FIELD_TYPES_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + r""", fields AS (
  SELECT * FROM (VALUES ('o', 1), ('d', 2), ('uc', 3), ('route', 4), ('abs_demand', 5), ('pct_demand', 6),
                        ('n_node', 7)) v(field, position)
), cells AS (
  SELECT file, position, p[position] AS cell
  FROM split_lines, fields WHERE NOT blank AND len(p) >= position
), ranked AS (
  SELECT file, position,
    CASE WHEN regexp_matches(cell, '^\s*[+-]?\d+\s*$')
              AND TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL THEN 0
         WHEN regexp_matches(cell, '(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$') THEN 1
         ELSE 2 END AS rank
  FROM cells
), files AS (SELECT DISTINCT file FROM split_lines WHERE NOT blank)
SELECT f.file, fields.field, CAST(fields.position AS INTEGER) AS position,
       CASE max(r.rank) WHEN 0 THEN 'bigint' WHEN 1 THEN 'double' ELSE 'string' END AS type
FROM files f CROSS JOIN fields
LEFT JOIN ranked r ON r.file = f.file AND r.position = fields.position
GROUP BY f.file, fields.field, fields.position"""
)

ROUTE_TOKEN_MISMATCH_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT file, line_no, n_node, CAST(m AS INTEGER) AS n_tokens,
       CASE WHEN m < n_node THEN 'short' ELSE 'surplus' END AS kind
FROM (SELECT *, len(string_split(tail, ',')) AS m FROM routes) r
WHERE m < n_node OR m > n_node + 1"""
)

ROUTE_KEY_CONFLICTS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT file, o, d, uc, route, count(*) AS n_lines,
       count(DISTINCT (abs_demand, pct_demand, n_node, tail)) AS n_distinct
FROM routes GROUP BY file, o, d, uc, route
HAVING count(DISTINCT (abs_demand, pct_demand, n_node, tail)) >= 2"""
)

DUPLICATE_ROUTE_LINES_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT file, value, count(*) AS n_copies, min(line_no) AS first_line_no
FROM split_lines WHERE NOT blank GROUP BY file, value HAVING count(*) >= 2"""
)

OD_ROUTE_SUMMARY_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT file, o, d, uc, count(*) AS n_routes, sum(abs_demand) AS abs_demand, sum(pct_demand) AS pct_demand
FROM routes GROUP BY file, o, d, uc"""
)

ROUTE_LENGTH_HISTOGRAM_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT n_node, count(*) AS n_routes, sum(abs_demand) AS abs_demand,
       CAST(sum(greatest(n_node - 1, 0)) AS BIGINT) AS n_links
FROM routes GROUP BY n_node"""
)

ROUTE_LINE_REJECTS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT file, line_no, value,
       CASE WHEN n_fields < 7 THEN 'missing_fields' ELSE 'bad_value' END AS reason
FROM classified WHERE status = 'rejected'"""
)

LINK_FLOWS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT a, b, uc, count(*) AS n_traversals, sum(abs_demand) AS flow
FROM links WHERE b IS NOT NULL GROUP BY a, b, uc"""
)

SELECT_LINK_OD_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + f"""SELECT o, d, uc, count(*) AS n_routes, sum(abs_demand) AS demand
FROM (SELECT DISTINCT file, line_no, o, d, uc, abs_demand FROM links
      WHERE a = '{SELECTED_LINK[0]}' AND b = '{SELECTED_LINK[1]}') r
GROUP BY o, d, uc"""
)

MANIFEST_RECONCILIATION_SQL = """
SELECT file, 'no_lines' AS status FROM route_files WHERE file NOT IN (SELECT file FROM route_lines)
UNION ALL
SELECT DISTINCT file, 'not_listed' AS status FROM route_lines WHERE file NOT IN (SELECT file FROM route_files)
"""

FILE_INGEST_SUMMARY_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """, counts AS (
  SELECT file, count(*) AS n_lines,
         count(*) FILTER (WHERE status = 'blank') AS n_blank,
         count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
         count(*) FILTER (WHERE status = 'valid') AS n_routes,
         count(*) FILTER (WHERE status = 'valid' AND n_node < 2) AS n_linkless
  FROM classified GROUP BY file
), link_counts AS (SELECT file, count(*) AS n_links FROM links GROUP BY file),
names AS (SELECT file FROM route_files UNION SELECT file FROM route_lines)
SELECT n.file, n.file IN (SELECT file FROM route_files) AS listed,
       coalesce(c.n_lines, 0) AS n_lines, coalesce(c.n_blank, 0) AS n_blank,
       coalesce(c.n_rejected, 0) AS n_rejected, coalesce(c.n_routes, 0) AS n_routes,
       coalesce(c.n_linkless, 0) AS n_linkless, coalesce(l.n_links, 0) AS n_links
FROM names n LEFT JOIN counts c ON n.file = c.file LEFT JOIN link_counts l ON n.file = l.file"""
)

SCENARIO_LINK_FLOWS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT f.scenario, f.year, f.time_period, l.a, l.b, count(*) AS n_traversals, sum(l.abs_demand) AS flow
FROM links l JOIN route_files f ON l.file = f.file
WHERE l.b IS NOT NULL
GROUP BY f.scenario, f.year, f.time_period, l.a, l.b"""
)

NODE_THROUGHPUT_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT node, uc, count(*) AS n_visits, sum(abs_demand) AS demand
FROM (SELECT uc, abs_demand, t[i] AS node
      FROM (SELECT *, string_split(tail, ',') AS t FROM routes) r,
           unnest(generate_series(1, least(n_node, len(t)))) AS g(i)) v
GROUP BY node, uc"""
)

ZONE_TRIP_ENDS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """, ends AS (
  SELECT o AS zone, uc, 1 AS from_here, abs_demand FROM routes
  UNION ALL
  SELECT d AS zone, uc, 0 AS from_here, abs_demand FROM routes
)
SELECT zone, uc,
       count(*) FILTER (WHERE from_here = 1) AS n_routes_from,
       coalesce(sum(abs_demand) FILTER (WHERE from_here = 1), 0.0) AS trips_from,
       count(*) FILTER (WHERE from_here = 0) AS n_routes_to,
       coalesce(sum(abs_demand) FILTER (WHERE from_here = 0), 0.0) AS trips_to
FROM ends GROUP BY zone, uc"""
)

ZONE_CONNECTOR_LOADS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + r""", tokenized AS (SELECT *, string_split(tail, ',') AS t FROM routes),
ends AS (
  SELECT o AS zone, t[2] AS node, 'access' AS direction, uc, abs_demand FROM tokenized
  WHERE n_node >= 2 AND len(t) >= 2 AND regexp_matches(t[1], '^\s*[+-]?\d+\s*$')
    AND TRY_CAST(regexp_replace(t[1], '^\s+|\s+$', '', 'g') AS BIGINT) = o
  UNION ALL
  SELECT d AS zone, t[n_node - 1] AS node, 'egress' AS direction, uc, abs_demand FROM tokenized
  WHERE n_node >= 2 AND len(t) >= n_node AND regexp_matches(t[n_node], '^\s*[+-]?\d+\s*$')
    AND TRY_CAST(regexp_replace(t[n_node], '^\s+|\s+$', '', 'g') AS BIGINT) = d
)
SELECT zone, node, direction, uc, count(*) AS n_routes, sum(abs_demand) AS demand
FROM ends GROUP BY zone, node, direction, uc"""
)

OD_SHARE_CONSISTENCY_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """, pairs AS (
  SELECT file, o, d, uc, count(*) AS n_routes, sum(pct_demand) AS pct_total,
         max(pct_demand) FILTER (NOT isnan(pct_demand)) AS most
  FROM routes GROUP BY file, o, d, uc
), wholes AS (
  SELECT file, CASE WHEN max(most) <= 1.0 THEN 1.0 ELSE 100.0 END AS pct_whole FROM pairs GROUP BY file
)
SELECT file, o, d, uc, n_routes, pct_total, pct_whole FROM pairs JOIN wholes USING (file)
WHERE abs(pct_total - pct_whole) > n_routes * 0.005 + 1e-9
   OR pct_total IS NULL OR isnan(pct_total)"""
)

LINK_FLOW_DIFFERENCE_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL.replace("FROM route_lines", "FROM run_lines")
    + """, used AS (
  SELECT f.time_period, l.a, l.b, l.abs_demand, f.scenario = 'quenmoor_base' AS is_first
  FROM links l JOIN run_files f ON l.file = f.file
  WHERE l.b IS NOT NULL AND f.year = 2036 AND f.version = 41 AND f.scenario IN ('quenmoor_base', 'quenmoor_ds1')
), loads AS (
  SELECT time_period, a, b, sum(CASE WHEN is_first THEN abs_demand ELSE 0 END) AS flow_1,
         sum(CASE WHEN is_first THEN 0 ELSE abs_demand END) AS flow_2
  FROM used GROUP BY time_period, a, b
)
SELECT *, round(flow_2 - flow_1, 6) AS difference FROM loads"""
)

TURNING_FLOWS_SQL = (
    "WITH " + CLASSIFIED_LINES_SQL
    + """SELECT t[i] AS a, t[i + 1] AS via, t[i + 2] AS b, uc, count(*) AS n_movements, sum(abs_demand) AS flow
FROM (SELECT *, string_split(tail, ',') AS t FROM routes) r,
     unnest(generate_series(1, least(n_node, len(t)) - 2)) AS g(i)
GROUP BY ALL"""
)
