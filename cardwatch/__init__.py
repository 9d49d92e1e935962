"""cardwatch: card-payment cleaning, fact loading and fraud reporting on Apache Spark.

The package is a set of composable ``DataFrame -> DataFrame`` functions built on
Spark's own column expressions, plus a few jobs that write tables:

* ``cardwatch.functions``  column expressions (amount parsing, cents, rates, months)
* ``cardwatch.sources``    readers: Parquet tables, CSV drop files, the authorisation feed
* ``cardwatch.operators``  cleaning, fact conformance and checks, ordered windows, quantiles,
                           upserts, identity enrichment
* ``cardwatch.plans``      fraud reports, batch jobs and the fraud model
* ``cardwatch.streaming``  Structured Streaming ingestion and live aggregates
* ``cardwatch.sinks``      landing tables, the month-partitioned fact table, JDBC
"""

__version__ = "0.1.0"
