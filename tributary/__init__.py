"""tributary: a PySpark ingestion hub.

Reads operational sources (databases over JDBC, paged and plain JSON REST
APIs, remote files, CSV drop folders and change-data landing files),
standardises column names, stamps every row with where and when it was
loaded, and writes analytics-ready Parquet datasets or catalog tables.
On top of the raw loads it offers the checks a data team runs daily:
change-log replay (current state, history, point-in-time), landing
diagnostics, CSV and API quality reports, profiling and lineage.

Every operator is a plain function over ``DataFrame`` objects, so the work
runs on Spark executors and composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
