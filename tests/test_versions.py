import datetime as dt

from pyspark.sql import functions as F

from tributary.operators import cdc, compaction
from tributary.workspace import fresh_table_name


def changes(spark, orders, landed):
    # Made-up changes, one per order.
    rows = [("f", landed, f"{landed:05d}{order:030d}", "U", order, f"note {landed}") for order in orders]
    schema = "landed_file string, landed int, header__change_seq string, header__change_oper string, OrderID long, Note string"
    log = spark.createDataFrame(rows, schema).withColumn("landed_at", F.timestamp_seconds("landed")).drop("landed")
    return log.withColumn("header__timestamp", F.col("landed_at"))


def test_daily_merges_write_only_the_orders_of_the_day(spark, tmp_path):
    path = str(tmp_path / "orders")
    log = changes(spark, range(5000), 0)
    for n in range(1, 6):
        log = log.unionAll(changes(spark, [n, n + 1], n))
    log = log.withColumn("landed_at", F.timestamp_seconds(F.unix_seconds("landed_at") * 86_400))
    found = {r.order_id: r.note for r in cdc.merge_by_landing_day(log, path).collect()}
    newest = {n: f"note {min(n, 5)}" for n in range(1, 7)}
    assert found == {i: newest.get(i, "note 0") for i in range(5000)}
    written = sum(spark.read.parquet(str(folder)).count() for folder in (tmp_path / "orders" / "_versions").iterdir())
    assert written == 5000 + 5 * 2 + 5000  # the first day, five small ones, and the version made visible


def test_compaction_keeps_rows_and_reports_files(spark, tmp_path):
    path, report = str(tmp_path / "days"), fresh_table_name("report")
    for part in range(5):
        rows = spark.range(part * 100, part * 100 + 100).select(F.col("id") % 50, F.lit("é").alias("text"), F.lit(None).cast("int").alias("none"))
        for day in ("2026-01-01", "2026-01-02")[: 1 + part // 4]:
            rows.coalesce(1).write.mode("append").parquet(f"{path}/day={day}")
    before = sorted(map(str, spark.read.parquet(path).collect()))
    for _ in range(2):  # again, there is nothing left to do
        found = compaction.compact_partitions(spark, path, "day", report)
        assert found.schema["day"].dataType.simpleString() == "date"
        assert sorted(map(str, found.collect())) == before
        assert len(found.inputFiles()) == 2
    assert [(r.partition, r.files_before, r.files_after) for r in spark.table(report).collect()] == [("day=2026-01-01", 5, 1)]
    # Whoever reads the folder without the commit log still finds every row once.
    assert sorted(map(str, spark.read.parquet(path).collect())) == before


def test_a_large_partition_gets_several_files(spark, tmp_path):
    path, report = str(tmp_path / "days"), fresh_table_name("report")
    spark.range(0, 50_000, 1, 20).select("id", F.lit(dt.date(2026, 1, 1)).alias("day")).write.partitionBy("day").parquet(path)
    found = compaction.compact_partitions(spark, path, "day", report, target_bytes=60_000)
    assert 2 <= spark.table(report).first().files_after <= 8
    assert found.count() == 50_000 and found.distinct().count() == 50_000
