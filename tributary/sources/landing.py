"""Change files landed by a replication tool, read as plain rows.

The rows are the raw change log: nothing is applied, ordered or
deduplicated here (see ``tributary.operators.cdc`` for that).  Landing
folders nest by day, so files are found recursively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tributary.workspace import share_reading_tasks

FILE_TYPES = ("parquet", "csv")


def check_file_type(file_type: str) -> str:
    """Accept exactly 'parquet' or 'csv'; anything else fails before reading."""
    if file_type not in FILE_TYPES:
        raise ValueError(f"file_type must be 'parquet' or 'csv', not {file_type!r}")
    return file_type


def landing_scan(
    spark: SparkSession,
    path: str,
    file_type: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read every change file under ``path``.

    Parquet files keep their types; the schemas of all files are merged, so
    a file lacking a column yields nulls for it.  CSV files are headed,
    comma-separated and RFC 4180-quoted (quoted fields may span lines); every
    column is a string and an empty field is null.
    """
    check_file_type(file_type)
    share_reading_tasks(spark)
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if file_type == "parquet":
        return reader.option("mergeSchema", "true").option("pathGlobFilter", "*.parquet").parquet(path)
    return (
        reader.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
