"""Database tables and queries over JDBC.

A table is read through ``dbtable``; SQL text through ``query`` and run by
the database itself.  A non-empty query wins over the table; an empty one
falls back to it.  Parallel reads split a numeric column into
``num_partitions`` strides between ``lower_bound`` and ``upper_bound``: the
bounds only set the stride, so rows outside them (and nulls) are still read
by the first and last slices.  A query is read in parallel by wrapping it
as a derived table, since Spark does not allow ``query`` together with a
partition column.  Credentials are passed as arguments, never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    dbtable: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a database table or query result as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    use_query = bool(query and query.strip())
    if not use_query and not (dbtable and dbtable.strip()):
        raise ValueError("give a table name or a non-empty query")
    if partition_column:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a parallel read needs lower_bound, upper_bound and num_partitions")
        relation = f"({query}) q" if use_query else dbtable
        return (
            reader.option("dbtable", relation)
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
            .load()
        )
    if use_query:
        return reader.option("query", query).load()
    return reader.option("dbtable", dbtable).load()
