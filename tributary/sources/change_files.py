"""Landed Parquet change files held as bytes: their schemas and their rows.

Files of one folder differ over time: columns are added, dropped, reordered and
widened, and some files arrive empty or cut off.  Tasks read each file from its
bytes, so a bad file is a row to report and never a failed job.  ``files`` has
``file_path``, ``landed_at`` and ``content``; Spark's ``binaryFile`` source
gives such a table for a folder.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema


def _type(kind: pa.DataType) -> str:
    return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()


def file_schemas(files: DataFrame) -> DataFrame:
    """``file_path``, ``landed_at`` and ``columns`` (name and type) of each file; null where it cannot be read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content in batch.column(2):
                try:
                    schema = pq.read_schema(pa.BufferReader(content.as_buffer()))
                    found.append([{"name": field.name, "type": _type(field.type)} for field in schema])
                except (pa.ArrowInvalid, OSError):
                    found.append(None)
            kind = pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, kind)], ["file_path", "landed_at", "columns"])

    schema = "file_path string, landed_at timestamp, columns array<struct<name: string, type: string>>"
    return files.select("file_path", "landed_at", "content").mapInArrow(run, schema)


def file_rows(files: DataFrame, schema: T.StructType) -> DataFrame:
    """All rows of the readable files with the columns of ``schema`` and their ``landed_file``.

    Columns bind by name; those that a file lacks are null, and narrower types
    are widened.  A value that does not fit its column fails the read.
    """
    wanted = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                try:
                    table = pq.read_table(io.BytesIO(content.as_py()))
                except (pa.ArrowInvalid, OSError):
                    continue
                columns = [
                    table.column(field.name).cast(field.type) if field.name in table.column_names
                    else pa.nulls(table.num_rows, field.type)
                    for field in wanted
                ]
                columns.append(pa.array([path.as_py()] * table.num_rows, pa.string()))
                yield from pa.table(columns, [*wanted.names, "landed_file"]).to_batches()

    rows = T.StructType([*schema.fields, T.StructField("landed_file", T.StringType())])
    return files.select("file_path", "content").mapInArrow(run, rows)
