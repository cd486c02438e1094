"""Catalog table writer.

Two modes exist.  ``overwrite`` creates the table or replaces its schema and
data entirely; ``append`` creates a missing table and otherwise adds rows,
matching columns by name and keeping every earlier load.  Any other mode is
rejected before anything is written.

With a V2 catalog (for example Iceberg) the ``DataFrameWriterV2`` path is
used: ``createOrReplace`` / ``create`` / ``append``.  The built-in session
catalog does not support those for file tables, so there ``saveAsTable`` is
used.  Which path runs depends only on the catalog named, never on a
fallback after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TABLE_MODES = ("overwrite", "append")


def _catalog_of(spark, table: str) -> str | None:
    parts = table.split(".")
    if len(parts) >= 3:
        return parts[0]
    if len(parts) == 2 and parts[0] in _v2_catalogs(spark):
        return parts[0]
    return None


def _v2_catalogs(spark) -> set[str]:
    conf = spark.sparkContext.getConf().getAll()
    return {
        k.split(".")[2]
        for k, _ in conf
        if k.startswith("spark.sql.catalog.") and k.count(".") == 3
        and k.split(".")[2] != "spark_catalog"
    }


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "append",
    provider: str | None = None,
) -> None:
    """Write ``df`` to catalog table ``table`` with ``mode``.

    ``provider`` names the table format on creation (``"iceberg"`` for an
    Iceberg catalog); the session catalog defaults to Parquet.
    """
    mode = (mode or "").lower()
    if mode not in TABLE_MODES:
        raise ValueError(f"unknown table write mode {mode!r}; use overwrite or append")
    spark = df.sparkSession
    if _catalog_of(spark, table) is not None:
        writer = df.writeTo(table)
        if provider:
            writer = writer.using(provider)
        if mode == "overwrite":
            writer.createOrReplace()
        elif spark.catalog.tableExists(table):
            writer.append()
        else:
            writer.create()
        return
    # Session catalog: append creates a missing table and otherwise binds
    # columns by name, failing on a column the table lacks; overwrite
    # replaces schema and data.
    df.write.mode(mode).format(provider or "parquet").saveAsTable(table)
