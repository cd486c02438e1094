"""Pre-load checks of CSV drop folders: inventory, bad records, header drift.

All three work on the table of files (path, time, text) and the records
split from it (see ``tributary.sources.csv_files``), so they can run before
anything is loaded and flag what a load would silently bind wrongly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.csv_files import (
    BOM,
    delimiter_for,
    folder_of,
    headers,
    records,
)


def _split(files: DataFrame, delimiters: Mapping[str, str] | None) -> DataFrame:
    return records(files, delimiter_for(F.col("file_path"), delimiters))


def _clean_header():
    return F.transform(F.col("header"), lambda x: F.regexp_replace(x, f"^{BOM}", ""))


def bad_records(files: DataFrame, delimiters: Mapping[str, str] | None = None) -> DataFrame:
    """Data records whose field count differs from their file's header.

    Returns (file_path, record_no, fields, expected, raw); ``raw`` is the
    record as written without its line ending.  Well-formed records, even
    with empty fields, are not returned.
    """
    data = _split(files, delimiters).where((F.col("record_no") > 0) & (F.size("fields") != F.col("width")))
    return data.select("file_path", "record_no", F.size("fields").alias("fields"), F.col("width").alias("expected"), "raw")


def good_records(files: DataFrame, delimiters: Mapping[str, str] | None = None) -> DataFrame:
    """Data records with as many fields as their file's header: (file_path, record_no, fields)."""
    data = _split(files, delimiters).where((F.col("record_no") > 0) & (F.size("fields") == F.col("width")))
    return data.select("file_path", "record_no", "fields")


def file_inventory(files: DataFrame, delimiters: Mapping[str, str] | None = None) -> DataFrame:
    """One row per file: folder, delimiter, header, record counts, quirks.

    ``has_bom``: the text starts with a byte-order mark; ``crlf``: its first
    line ends with CRLF.  Counts come from one aggregate per file.
    """
    recs = _split(files, delimiters)
    h = headers(recs).select("file_path", _clean_header().alias("header"))
    counts = (
        recs.where(F.col("record_no") > 0)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.size("fields") != F.col("width"), 1)).alias("bad_records"),
        )
    )
    first_nl = F.instr(F.col("content"), "\n")
    meta = files.select(
        "file_path",
        folder_of(F.col("file_path")).alias("folder"),
        delimiter_for(F.col("file_path"), delimiters).alias("delimiter"),
        F.col("content").startswith(BOM).alias("has_bom"),
        ((first_nl > 1) & (F.substring(F.col("content"), first_nl - 1, 1) == "\r")).alias("crlf"),
    )
    return (
        meta.join(h, "file_path", "left")
        .join(counts, "file_path", "left")
        .select(
            "file_path", "folder", "delimiter", "header",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
            "has_bom", "crlf",
        )
    )


def header_drift(files: DataFrame, delimiters: Mapping[str, str] | None = None) -> DataFrame:
    """Files whose header differs from their folder's baseline header.

    The baseline is the header of the folder's earliest file (by
    ``modified_at``, then path), found with one aggregate per folder.
    ``added`` lists names the baseline lacks, in file order; ``missing``
    lists baseline names the file lacks; ``reordered`` tells whether the
    shared names appear in a different relative order.
    """
    recs = _split(files, delimiters)
    h = (
        headers(recs)
        .select("file_path", _clean_header().alias("header"))
        .join(files.select("file_path", "modified_at"), "file_path")
        .withColumn("folder", folder_of(F.col("file_path")))
    )
    base = h.groupBy("folder").agg(
        F.min(F.struct("modified_at", "file_path", "header")).getField("header").alias("base")
    )
    j = h.join(base, "folder").where(F.col("header") != F.col("base"))
    shared_here = F.filter("header", lambda x: F.array_contains(F.col("base"), x))
    shared_base = F.filter("base", lambda x: F.array_contains(F.col("header"), x))
    return j.select(
        "file_path",
        "folder",
        F.filter("header", lambda x: ~F.array_contains(F.col("base"), x)).alias("added"),
        F.filter("base", lambda x: ~F.array_contains(F.col("header"), x)).alias("missing"),
        (shared_here != shared_base).alias("reordered"),
    )
