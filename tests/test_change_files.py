import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.operators import landing_drift
from tributary.plans import evolving
from tributary.workspace import fresh_path, fresh_table_name


def parquet(**columns):
    """A made-up change file's bytes from (values, type) per column."""
    out = io.BytesIO()
    pq.write_table(pa.table({name: pa.array(values, kind) for name, (values, kind) in columns.items()}), out)
    return out.getvalue()


@pytest.fixture()
def files(spark):
    ship_to_executors(spark)
    money = lambda *digits: pa.decimal128(*digits)
    contents = [
        parquet(ItemID=([1, 2], pa.int32()), Cost=([None, 1], money(5, 2)), Note=(["a", " é "], pa.string())),
        parquet(Note=(["b"], pa.string()), ItemID=([3], pa.int32())),
        parquet(ItemID=([1 << 40], pa.int64()), Cost=([2], money(9, 3)), Tag=(["t"], pa.string())),
        b"",
        parquet(ItemID=([4], pa.int32()))[:-20],
        parquet(ItemID=([], pa.int32()), Cost=([], money(5, 2)), Note=([], pa.string())),
    ]
    rows = [(f"landing/items/{i}.parquet", dt.datetime(2026, 1, 1 + i // 2, tzinfo=dt.timezone.utc), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, content binary")


def test_table_takes_on_new_columns_and_wider_types(spark, files):
    table, folder = fresh_table_name("items"), fresh_path(spark, "items")
    first = evolving.load_landing_days(files.where("landed_at < '2026-01-02'"), table, folder)
    assert [kind for _, kind in first.dtypes][:3] == ["int", "decimal(5,2)", "string"] and first.count() == 3
    for _ in range(2):  # loading the same files again adds nothing
        loaded = evolving.load_landing_days(files, table, folder)
        assert loaded.dtypes[:4] == [("item_id", "bigint"), ("cost", "decimal(9,3)"), ("note", "string"), ("tag", "string")]
        assert loaded.columns[4:] == ["landed_file", "ingestion_timestamp", "source_system"]
        found = loaded.select("item_id", F.col("cost").cast("double"), "note", "tag", F.substring("landed_file", 15, 1)).collect()
        assert sorted(map(tuple, found)) == [
            (1, None, "a", None, "0"), (2, 1.0, " é ", None, "0"), (3, None, "b", None, "1"), (1 << 40, 2.0, None, "t", "2"),
        ]
    bad = spark.table(f"{table}_unreadable_files").select("file_path").distinct().collect()
    assert sorted(r.file_path[14:15] for r in bad) == ["3", "4"]


def test_a_type_that_cannot_be_widened_is_an_error(spark, files):
    other = files.limit(1).withColumn("content", F.lit(parquet(ItemID=(["x"], pa.string())))).withColumn("file_path", F.lit("x"))
    with pytest.raises(evolving.IncompatibleType, match="ItemID is int and string"):
        evolving.load_landing_days(files.limit(1).unionByName(other), fresh_table_name("items"), fresh_path(spark, "items"))


def test_drift_lists_changed_and_unreadable_files(files):
    found = {r.file_path[14:15]: r for r in landing_drift.schema_drift(files).collect()}
    assert sorted(found) == ["1", "2", "3", "4"]
    assert (found["1"].added, found["1"].missing, found["1"].retyped) == ([], ["Cost"], [])
    assert (found["2"].added, found["2"].missing) == (["Tag"], ["Note"])
    assert list(map(tuple, found["2"].retyped)) == [("ItemID", "int", "bigint"), ("Cost", "decimal(5,2)", "decimal(9,3)")]
    assert (found["3"].readable, found["3"].added, found["3"].missing, found["3"].retyped) == (False, None, None, None)
