"""starloom: a Spark-native sales warehouse.

The package stages raw CRM and ERP extracts, integrates them into a star
schema (two dimensions and one fact), publishes aggregate views and computes
the report data a sales dashboard needs.  Every step is a DataFrame
transformation built from Spark's own operators, so the same code runs on a
laptop or on a cluster.

Layout:

- ``functions``  column expressions (null tokens, dates, keys, money, labels)
- ``sources``    extract readers, the table store and the JDBC export
- ``operators``  DataFrame -> DataFrame steps: staging, dimensions, reports,
                 data-quality reports, product versions, order counts
- ``plans``      jobs that write tables (staging, warehouse build, refresh),
                 the dashboard bundle, and one entry point per report that
                 starts from the raw extracts
- ``streaming``  the same staging and aggregates over a stream of sales lines
"""

__version__ = "0.1.0"
