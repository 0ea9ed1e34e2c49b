"""shopsight: customer analytics for an online shop, written as Spark DataFrame jobs.

The package turns raw shop tables (catalogue, stock units, accounts, orders, sold
units, clickstream and raw CSV deliveries) into an item mart and a customer mart,
segments customers with distributed clustering, flags churn against each
customer's own buying rhythm, and profiles and exports the results.

Sub-packages:

* ``sources``   -- table schemas and readers, CSV delivery loading, JDBC, model storage, exports
* ``functions`` -- column expressions and reusable statistics (day arithmetic, quantiles, histograms)
* ``operators`` -- DataFrame -> DataFrame building blocks (marts, churn, segmentation, profiling)
* ``plans``     -- whole jobs: mart refresh, scoring, incremental upsert, safe publishing
* ``streaming`` -- Structured Streaming versions of the ingest and mart jobs
"""

__version__ = "0.1.0"
