"""darkstore: retail and stock-allocation analytics for a quick-commerce business, on Spark.

Subpackages:

* ``sources``   raw extract tables, CSV ingestion, catalog tables, JDBC;
* ``functions`` shared column rules (local business time, revenue, blank text, drop flag);
* ``operators`` reusable DataFrame operators (dedup, key audits, running sums, sketches);
* ``plans``     the jobs: star schema, reports, analytics, allocation, forecasting, loads;
* ``streaming`` Structured Streaming jobs over landed feed and snapshot files.
"""
