"""tillcast: sales and inventory analytics for pharmacy sales data on Apache Spark.

The package turns a table of daily product sales lines (prices, stock levels,
units sold, reservations, revenue) into the tables behind sales dashboards,
feature tables for models, and per-product revenue, stock and reservation
forecasts, all as DataFrame-in, DataFrame-out operators.

Layout:

- ``sources``: readers for the sales lines, the upload log and the result
  stores, and the writers that keep those stores idempotent.
- ``functions``: column expressions shared by every operator (finite sums,
  divide-or-one, calendar fields, display formats).
- ``operators``: the operators themselves, each taking and returning a
  DataFrame.
- ``plans``: named jobs that read the tables from a folder and chain operators.
- ``streaming``: Structured Streaming jobs for live totals and file ingest.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
