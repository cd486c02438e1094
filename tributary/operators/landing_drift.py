"""Landed files whose schema differs from their folder's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.change_files import file_schemas


def schema_drift(files: DataFrame) -> DataFrame:
    """One row per file that differs from its folder's schema or cannot be read.

    A folder is the first two segments of a path, and its schema that of its
    earliest readable file.  ``added`` columns are in the file's order,
    ``missing`` and ``retyped`` ones in the folder's.
    """
    found = file_schemas(files).withColumn("folder", F.substring_index("file_path", "/", 2))
    base = found.where("columns IS NOT NULL").groupBy("folder").agg(
        F.min_by("columns", F.struct("landed_at", "file_path")).alias("base")
    )
    names, base_names = F.col("columns.name"), F.col("base.name")
    own_type = lambda column: F.get(F.filter("columns", lambda own: own["name"] == column["name"]), F.lit(0))["type"]
    both = F.filter("base", lambda column: F.array_contains(names, column["name"]) & (own_type(column) != column["type"]))
    compared = found.join(base, "folder", "left").select(
        "file_path", "folder", F.col("columns").isNotNull().alias("readable"),
        F.array_except(names, base_names).alias("added"),
        F.array_except(base_names, names).alias("missing"),
        F.when(F.col("columns").isNotNull(), F.transform(both, lambda column: F.struct(
            column["name"].alias("name"), column["type"].alias("folder_type"), own_type(column).alias("file_type")
        ))).alias("retyped"),
    )
    return compared.where("NOT readable OR size(added) + size(missing) + size(retyped) > 0")
