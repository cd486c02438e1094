"""Rewrite the many small files of a partitioned dataset as few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks.snapshots import Version, commit_version, latest_version, read_version, stored_files, write_version
from tributary.sinks.tables import write_table


def compact_partitions(
    spark: SparkSession, path: str, column: str, report_table: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Give each partition of the dataset at ``path`` as few files as ``target_bytes`` allows, and return the dataset.

    ``column`` is the one that the dataset's directories are named by.
    Partitions with no more files than they need are left alone.  The new files
    become visible together, by one commit (``tributary.sinks.snapshots``); a
    run that stops before it changes nothing.  ``report_table`` gains a row per
    rewritten partition with its files before and after.
    """
    version = latest_version(spark, path)
    if version.number < 0:  # a plain dataset: its own directories are the first version
        names = {file.split("/")[0] for file in stored_files(spark, path)}
        version = Version(0, {name: name for name in names if name.startswith(f"{column}=")})
    folders = [f"{path}/{folder}" for folder in version.folders.values()]
    if not folders:
        return spark.read.parquet(path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)
    sizes = files.select(F.element_at(F.split("path", "/"), -2).alias("name"), "length").groupBy("name").agg(
        F.count(F.lit(1)).alias("files_before"), F.ceil(F.sum("length") / target_bytes).cast("int").alias("needed")
    )
    # One row per partition that is to be rewritten.
    crowded = {row.name: row for row in sizes.where("files_before > needed").collect()}
    if crowded:
        chosen = Version(version.number, {name: folder for name, folder in version.folders.items() if name in crowded})
        rows = read_version(spark, path, chosen)
        parts = F.lit(1)
        for needed in {row.needed for row in crowded.values()} - {1}:
            names = [name.split("=", 1)[1] for name, row in crowded.items() if row.needed == needed]
            parts = F.when(F.col(column).cast("string").isin(names), needed).otherwise(parts)
        # Equal rows may share a file; a hash of whole rows deals the others evenly.
        place = F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in rows.columns]), parts)
        tasks = sum(row.needed for row in crowded.values())
        version = write_version(rows.repartition(tasks, column, place), path, column, version)
        commit_version(spark, path, version)
        after = [file.split("/")[0] for file in stored_files(spark, f"{path}/_versions/v={version.number}")]
        report = [(name, row.files_before, after.count(name)) for name, row in crowded.items()]
        report = spark.createDataFrame(report, "partition string, files_before long, files_after long")
        write_table(report.withColumn("compacted_at", F.current_timestamp()), report_table, mode="append")
    return read_version(spark, path, version)
