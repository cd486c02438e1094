"""Erase customers from stored datasets, rewriting only the partitions that hold them."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks.snapshots import BUCKET, BUCKETS, Version, commit_version, latest_version, read_version, write_version


class Erased(NamedTuple):
    """Rows of a dataset before and after an erasure."""

    rows_before: int
    rows_after: int


def store_by_key(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Store a dataset at a new ``path`` in partitions by a hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(buckets)).cast("int")
    stored = write_version(df.withColumn(BUCKET, bucket).hint("rebalance", F.col(BUCKET)), path, BUCKET, Version(-1, {}))
    commit_version(df.sparkSession, path, stored)


def erase_customers(
    spark: SparkSession, path: str, customer_ids: Iterable[int], customer_column: str = "CustomerID", group_column: str | None = None
) -> Erased:
    """Remove the rows of some customers from the dataset that ``store_by_key`` wrote at ``path``.

    With ``group_column``, such as an order's id, all rows of each group with a
    row of these customers go, also those that do not name the customer.  Rows
    without a group go only if they name one of them.  All others stay as they
    are, repeats included.  The new version becomes visible by one commit, so a
    run that stops midway changes nothing.  The files of earlier versions still
    hold the erased rows until a retention job removes them.
    """
    version = latest_version(spark, path)
    stored = read_version(spark, path, version)
    if stored is None:
        return Erased(0, 0)
    before = stored.count()
    named = F.coalesce(F.col(f"`{customer_column}`").isin(list(customer_ids)), F.lit(False))
    leaving = stored.where(named)
    if group_column:
        groups = leaving.select(F.col(f"`{group_column}`").alias("erased_group")).distinct()
        same = F.col(f"`{group_column}`") == F.col("erased_group")
        leaving = leaving.select(BUCKET).unionAll(stored.join(groups, same, "left_semi").select(BUCKET))
    # At most one row per partition.
    touched = {f"{BUCKET}={row[0]}" for row in leaving.select(BUCKET).distinct().collect()}
    if not touched:
        return Erased(before, before)
    staying = read_version(spark, path, Version(version.number, {name: version.folders[name] for name in touched})).where(~named)
    if group_column:
        staying = staying.join(groups, same, "left_anti")
    # A partition that loses all its rows has no new folder, and must not keep its old one.
    others = {name: folder for name, folder in version.folders.items() if name not in touched}
    written = write_version(staying.hint("rebalance", F.col(BUCKET)), path, BUCKET, Version(version.number, others))
    commit_version(spark, path, written)
    kept = read_version(spark, path, written)
    return Erased(before, kept.count() if kept is not None else 0)
