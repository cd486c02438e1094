"""CSV files on a document site: fetched, checked and read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.remote_files import accepted_text, detect_kind
from tributary.sinks.tables import write_table
from tributary.sources.csv_files import directory_scan
from tributary.sources.rest import Transport, download_files


def remote_csv_scan(files: DataFrame, transport: Transport, rejected_table: str, delimiter: str = ",") -> DataFrame:
    """Download the files behind ``url`` and return their records as string columns, bound by position.

    ``files`` has ``url`` and ``modified_at``.  What a site says of a file's type
    is often wrong, so its bytes decide: files that are not UTF-8 text add no
    rows and are appended to ``rejected_table`` (file_path, modified_at,
    detected, size_bytes).
    """
    fetched = download_files(files, transport)
    kind = detect_kind(F.col("content"))
    rejected = fetched.where(~kind.isin("utf8", "utf8_bom"))
    write_table(
        rejected.select("file_path", "modified_at", kind.alias("detected"), F.length("content").alias("size_bytes")),
        rejected_table, mode="append",
    )
    return directory_scan(accepted_text(fetched, "file_path"), delimiter)
