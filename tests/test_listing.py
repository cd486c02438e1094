import os

import pytest
from pyspark.sql import functions as F
from tributary.sources.landing import landing_scan
from tributary.streaming.landing_stream import landing_stream
from tributary.workspace import LISTING_TASKS, OPEN_COST

FOLDERS = 300


def most_tasks(spark, group):
    """The number of tasks of the largest stage among a job group's jobs."""
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return max(stage.numTasks for stage in stages if stage)


def test_files_of_a_stream_batch_are_listed_in_few_tasks(spark, tmp_path):
    rows = spark.range(FOLDERS).withColumn("day", F.col("id"))
    rows.repartition(8).write.partitionBy("day").parquet(str(tmp_path / "landing"))
    stream = landing_stream(spark, str(tmp_path / "landing/*"), spark.range(1).schema)
    query = (
        stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True).start(str(tmp_path / "out"))
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == FOLDERS
    assert most_tasks(spark, str(query.runId)) < FOLDERS / 2


def test_a_number_of_listing_tasks_that_the_user_set_stays(spark, tmp_path):
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, "77")
    try:
        landing_stream(spark, str(tmp_path), spark.range(1).schema)
        assert spark.conf.get(LISTING_TASKS) == "77"
    finally:
        spark.conf.unset(LISTING_TASKS) if before is None else spark.conf.set(LISTING_TASKS, before)


@pytest.mark.parametrize("scan", [
    lambda spark, path: landing_scan(spark, path, "csv"),
])
def test_small_files_share_reading_tasks(spark, tmp_path, scan):
    for i in range(1000):
        (tmp_path / f"{i}.csv").write_text(f"a,b\n{i},x\n")
    before = spark.conf.get(OPEN_COST, None)
    spark.conf.unset(OPEN_COST)
    try:
        rows = scan(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() < max(1000 / 32, spark.sparkContext.defaultParallelism + 2)
        assert rows.distinct().count() == 1000
        spark.conf.set(OPEN_COST, "7777")
        scan(spark, str(tmp_path))
        assert spark.conf.get(OPEN_COST) == "7777"
    finally:
        spark.conf.unset(OPEN_COST) if before is None else spark.conf.set(OPEN_COST, before)
