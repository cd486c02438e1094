"""Lineage and schema records for completed loads.

Each completed load appends one row to a lineage table: the job's tag,
what was read, what was written, the load time, the rows it added (counted
during the write) and the mapping from source to target column names.  A
load that fails raises before its row is appended.  The schema records
describe each written dataset as it reads back, for catalogue discovery.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.ingest import LoadResult

LINEAGE_SCHEMA = (
    "source_system string, source string, target string, ingestion_timestamp timestamp, "
    "row_count bigint, column_map array<struct<source_name:string,target_name:string>>"
)

SCHEMA_RECORD = "job_name string, position int, column_name string, data_type string, source_name string"


def lineage_rows(spark: SparkSession, loads: Iterable[LoadResult]) -> DataFrame:
    """Lineage rows for completed loads (a handful per job run)."""
    rows = [
        (r.source_system, r.source, r.target, r.ingested_at, r.row_count,
         [(s, t) for s, t in r.column_map])
        for r in loads
    ]
    return spark.createDataFrame(rows, LINEAGE_SCHEMA)


def record_lineage(spark: SparkSession, loads: Iterable[LoadResult], table: str) -> None:
    """Append lineage rows for ``loads`` to catalog table ``table``."""
    lineage_rows(spark, loads).write.mode("append").format("parquet").saveAsTable(table)


def schema_records(spark: SparkSession, job_name: str, dataset: DataFrame,
                   load: LoadResult) -> DataFrame:
    """One row per column of a written dataset as it reads back."""
    source_of = {t: s for s, t in load.column_map}
    rows = [
        (job_name, i + 1, f.name, f.dataType.simpleString(), source_of.get(f.name))
        for i, f in enumerate(dataset.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_RECORD)


def publish_schemas(records: Iterable[DataFrame], table: str) -> None:
    """Replace the catalogue's schema table with the given records."""
    records = list(records)
    out = records[0]
    for r in records[1:]:
        out = out.unionByName(r)
    out.write.mode("overwrite").format("parquet").saveAsTable(table)


