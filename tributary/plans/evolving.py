"""Load change files into one catalog table whose schema grows with them.

The table is an external one over a folder of Parquet files.  When a load brings
new columns or wider types, only the table's entry in the catalog is made anew:
Spark reads older files with the newer schema, so no stored row is rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.metadata import add_ingestion_metadata
from tributary.functions.naming import normalized_names
from tributary.operators.cdc import utc_date
from tributary.sinks.tables import write_table
from tributary.sources.change_files import file_rows, file_schemas
from tributary.workspace import checkpointed

PROVENANCE = ("landed_file", "ingestion_timestamp", "source_system")
WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]


class IncompatibleType(ValueError):
    """A column changed to a type that cannot hold its earlier values, or the other way round."""


def wider(name: str, one: T.DataType, other: T.DataType) -> T.DataType:
    """The smallest type that holds all values of both."""
    if one == other:
        return one
    if one in WHOLE and other in WHOLE:
        return max(one, other, key=WHOLE.index)
    if {one, other} == {T.FloatType(), T.DoubleType()}:
        return T.DoubleType()
    if isinstance(one, T.DecimalType) and isinstance(other, T.DecimalType):
        scale = max(one.scale, other.scale)
        precision = max(one.precision - one.scale, other.precision - other.scale) + scale
        if precision <= 38:
            return T.DecimalType(precision, scale)
    raise IncompatibleType(f"column {name} is {one.simpleString()} and {other.simpleString()}")


def united(one: T.StructType, other: T.StructType) -> T.StructType:
    """All columns of both, each wide enough for both; new ones come last."""
    fields = {field.name: field.dataType for field in one}
    for field in other:
        fields[field.name] = wider(field.name, fields.get(field.name, field.dataType), field.dataType)
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def _grow(df: DataFrame, table: str, location: str) -> T.StructType:
    """Make the table able to hold ``df`` and return its schema."""
    catalog = df.sparkSession.catalog
    data = T.StructType([field for field in df.schema if field.name not in PROVENANCE])
    current = None
    if catalog.tableExists(table):
        current = df.sparkSession.table(table).schema
        data = united(T.StructType([field for field in current if field.name not in PROVENANCE]), data)
    schema = T.StructType([*data.fields, *(T.StructField(name, df.schema[name].dataType) for name in PROVENANCE)])
    kinds = lambda fields: [(field.name, field.dataType) for field in fields]
    if current is None or kinds(current) != kinds(schema):
        if current is not None:
            df.sparkSession.sql(f"DROP TABLE {table}")  # the entry only: the files stay where they are
        catalog.createTable(table, path=location, source="parquet", schema=schema)
    return schema


def load_landing_days(
    files: DataFrame, table: str, location: str, tag: str = "qlik_replicate", ingested_at: dt.datetime | None = None
) -> DataFrame:
    """Append change files to ``table``, one load per UTC landing day, and return the table.

    ``files`` has ``file_path``, ``landed_at`` and ``content``.  Files that the
    table holds already are skipped, so a load that stopped can be started
    again.  Unreadable files add no rows and are listed in
    ``<table>_unreadable_files``.
    """
    spark = files.sparkSession
    schemas = checkpointed(file_schemas(files).withColumn("day", utc_date(F.col("landed_at"))))
    write_table(
        schemas.where("columns IS NULL").select("file_path", "landed_at").withColumn("found_at", F.current_timestamp()),
        f"{table}_unreadable_files", mode="append",
    )
    # As many rows as the days have variants of the schema.
    variants = schemas.where("columns IS NOT NULL").groupBy("day", "columns").agg(
        F.min(F.struct("landed_at", "file_path")).alias("first")
    ).orderBy("day", "first").collect()
    for day in sorted({variant.day for variant in variants}):
        schema = T.StructType([])
        for variant in variants:
            if variant.day == day:
                ddl = ", ".join(f"`{name}` {kind}" for name, kind in variant.columns)
                schema = united(schema, T.StructType.fromDDL(ddl))
        new = files.where(utc_date(F.col("landed_at")) == F.lit(day))
        if spark.catalog.tableExists(table):
            new = new.join(spark.table(table).select("landed_file").distinct(), F.col("file_path") == F.col("landed_file"), "left_anti")
        rows = file_rows(new, schema)
        rows = rows.toDF(*normalized_names(schema.names), "landed_file")
        rows = add_ingestion_metadata(rows, tag, ingested_at or dt.datetime.now(dt.timezone.utc))
        columns = [
            (F.col(f"`{field.name}`") if field.name in rows.columns else F.lit(None)).cast(field.dataType).alias(field.name)
            for field in _grow(rows, table, location)
        ]
        rows.select(*columns).write.insertInto(table)
    return spark.table(table)
