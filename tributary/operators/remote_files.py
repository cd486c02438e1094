"""Checks of remote files before a text CSV load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def detect_kind(content: Column) -> Column:
    """Classify file bytes: empty, zip, utf16, utf8_bom, utf8 or binary.

    Looks only at leading bytes and UTF-8 validity, with built-in functions.
    """
    head4 = F.hex(F.substring(content, 1, 4))
    head3 = F.hex(F.substring(content, 1, 3))
    head2 = F.hex(F.substring(content, 1, 2))
    valid = F.is_valid_utf8(content.cast("string"))
    return (
        F.when(F.length(content) == 0, "empty")
        .when(head4 == "504B0304", "zip")
        .when(head2.isin("FFFE", "FEFF"), "utf16")
        .when((head3 == "EFBBBF") & valid, "utf8_bom")
        .when(valid, "utf8")
        .otherwise("binary")
    )


def file_type_check(files: DataFrame) -> DataFrame:
    """Per file: detected kind, whether it loads as text CSV, type mismatch."""
    kind = detect_kind(F.col("content"))
    accepted = kind.isin("utf8", "utf8_bom")
    return files.select(
        "item_id",
        "file_name",
        "content_type",
        kind.alias("detected"),
        accepted.alias("accepted"),
        (accepted != (F.coalesce(F.col("content_type"), F.lit("")) == "text/csv")).alias("type_mismatch"),
    )


def accepted_text(files: DataFrame, path_col: str = "web_url") -> DataFrame:
    """Accepted files as a table of texts (file_path, modified_at, content)."""
    kind = detect_kind(F.col("content"))
    return files.where(kind.isin("utf8", "utf8_bom")).select(
        F.col(path_col).alias("file_path"),
        "modified_at",
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )
