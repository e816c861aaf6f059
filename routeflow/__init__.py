"""routeflow: transport-model route files to analysis-ready link tables, on Spark.

Route files (one route per line: origin, destination, user class, route
number, demand, share, declared node count, then the path's node ids) are read
as text, validated, expanded into ordered, directed links and stored as
Parquet. Every step is a DataFrame transformation built from Spark's own
functions, so one file on a laptop and a cluster's worth of files run the same
plan.

Layout:

- ``sources``: text scans of route files and the data set's Parquet tables.
- ``functions``: column expressions for parsing and validating lines.
- ``operators``: DataFrame operators (routes, links, quality checks, flows,
  manifest checks, the link store).
- ``plans``: whole jobs built from the operators.
- ``streaming``: continuous ingest of route files as they arrive.
- ``session``: recommended settings, scratch folders under the shared
  checkpoint folder, and size-checked broadcasts.
"""

__version__ = "0.1.0"
