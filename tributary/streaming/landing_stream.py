"""Streaming jobs that follow a landing folder as files arrive.

All three read the folder with Spark's file source, which records in its
checkpoint which files each micro-batch took, so a stopped job resumes with
the next unseen file and never loses or repeats one.  Files are taken in
modification-time order, which is their landing order.

* ``start_incremental_load`` appends each new file's rows, names normalized
  and provenance added, to a table (the file sink's own log makes each
  batch's write exactly-once).
* ``start_current_state`` merges each micro-batch into a snapshot table with
  the newer-change-wins rule, which makes a replayed batch harmless.
* ``start_changes_per_hour`` drops rows more than an hour older than the
  latest commit that an earlier landing held, and counts what is left by hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.metadata import add_ingestion_metadata
from tributary.functions.naming import normalize_column_names
from tributary.operators import cdc
from tributary.workspace import share_listing_tasks


def landing_stream(
    spark: SparkSession,
    path_glob: str,
    schema: T.StructType,
    bytes_per_batch: int = 256 << 20,
) -> DataFrame:
    """Stream the Parquet change files matching ``path_glob`` or in folders that match it, oldest first.

    Landing files are small and many, and each micro-batch has a fixed cost,
    so a batch takes files up to a size, however many they are.  Spark looks up
    every file of a batch before it reads them, for which they share tasks.
    """
    share_listing_tasks(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        # Landing folders keep months of files; never skip old ones.
        .option("maxFileAge", "36500d")
        .parquet(path_glob)
    )


def start_incremental_load(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    tag: str = "qlik_replicate",
    available_now: bool = True,
    ingested_at: dt.datetime | None = None,
) -> StreamingQuery:
    """Append every newly landed file's rows to ``table`` exactly once.

    All rows of one run carry the same load time, by default its start.
    """
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    out = add_ingestion_metadata(normalize_column_names(stream), tag, ingested_at)
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.toTable(table)


def start_current_state(
    stream: DataFrame,
    target_path: str,
    checkpoint: str,
    key: str = cdc.DEFAULT_KEY,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a current-state snapshot table at ``target_path`` up to date."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cdc.merge_into_snapshots(batch, target_path, key)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_commits(rows: DataFrame) -> DataFrame:
    """The latest commit time that each landing held, operations of all kinds included."""
    return rows.groupBy(cdc.LANDED_AT).agg(F.max(cdc.COMMIT_TS).alias("latest"))


def timely_changes(rows: DataFrame, landings: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Sequence and commit time of the changes in ``rows`` that did not land too late.

    ``landings`` has the latest commit of each landing so far, those of
    ``rows`` included.  A change is too late when its commit is more than
    ``delay`` older than the latest that any strictly earlier landing held.
    """
    earlier = Window.orderBy(cdc.LANDED_AT).rowsBetween(Window.unboundedPreceding, -1)
    seen = landings.groupBy(cdc.LANDED_AT).agg(F.max("latest").alias("latest"))
    seen = seen.select(cdc.LANDED_AT, F.max("latest").over(earlier).alias("seen"))
    timely = F.col("seen").isNull() | (F.col(cdc.COMMIT_TS) >= F.col("seen") - F.expr(f"INTERVAL {delay}"))
    return (
        rows.where(F.col(cdc.OPER).isin(*cdc.CHANGE_OPS)).join(seen, cdc.LANDED_AT)
        .where(timely).select(cdc.SEQ, cdc.COMMIT_TS).distinct()
    )


def start_changes_per_hour(
    stream: DataFrame,
    target_path: str,
    checkpoint: str,
    delay: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the changes that ``read_changes_per_hour`` counts.

    Each micro-batch may hold many files.  It writes its landings' latest
    commits and its timely changes to folders of its own, which a replay of
    the batch replaces, and reads the landings of the batches before it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Kept for both writes, as opening many small files takes longer than reading them.
        rows = batch.select(cdc.LANDED_AT, cdc.COMMIT_TS, cdc.OPER, cdc.SEQ).persist()
        latest_commits(rows).write.mode("overwrite").parquet(f"{target_path}/landings/batch={batch_id}")
        landings = spark.read.parquet(f"{target_path}/landings").where(F.col("batch") <= batch_id)
        timely_changes(rows, landings, delay).write.mode("overwrite").parquet(f"{target_path}/changes/batch={batch_id}")
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_changes_per_hour(spark: SparkSession, target_path: str) -> DataFrame:
    """Distinct changes per commit hour, as kept by ``start_changes_per_hour``."""
    changes = spark.read.parquet(f"{target_path}/changes").select(cdc.SEQ, cdc.COMMIT_TS).distinct()
    return changes.groupBy(F.window(cdc.COMMIT_TS, "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("changes")).select(
        F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "changes"
    )
