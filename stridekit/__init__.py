"""stridekit: running and training analytics for many athletes on Apache Spark.

The package turns landed activity, lap, heart-rate-zone and geocoding payloads into
clean tables, loads them incrementally (batch or Structured Streaming) and reports on
them: gap-filled weekly and monthly trends, weighted moving averages, rolling zone
shares, training load, personal-best progression, best efforts, race split profiles and
pace densities.

Layout:

- ``functions``  column expressions (title rules, calendar periods, rounding, bands)
- ``operators``  DataFrame -> DataFrame transforms, composable with ``DataFrame.transform``
- ``sources``    typed readers and writers (Parquet tables, JSON lines, CSV, JDBC)
- ``plans``      runnable reports and load jobs over a folder of tables
- ``streaming``  the same load and a weekly rollup as a stateful Structured Streaming query
"""

__version__ = "0.1.0"
