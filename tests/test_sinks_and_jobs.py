import json

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tributary import hub
from tributary.plans import requests as jr
from tributary.sinks.tables import write_table
from tributary.workspace import fresh_table_name, stored


@pytest.fixture()
def invoices(spark):
    return spark.read.parquet(f"{data_dir('0.001')}/erp_invoices.parquet")


def test_tables(spark, invoices):
    t = fresh_table_name("t")
    write_table(invoices, t, "overwrite")
    write_table(invoices.select("InvoiceID", "Amount"), t, "overwrite")
    assert spark.table(t).columns == ["InvoiceID", "Amount"]
    a = fresh_table_name("a")
    write_table(invoices, a, "append")
    write_table(invoices, a, "append")
    assert spark.table(a).count() == 2 * invoices.count()
    with pytest.raises(Exception):
        write_table(invoices.withColumn("Extra", F.lit(1)), a, "append")
    with pytest.raises(ValueError):
        write_table(invoices, a, "merge")


def test_resolve_requests(spark):
    rows = {r.request_id: r for r in hub.resolved_requests(spark, data_dir("0.01")).collect()}
    assert all(r.valid == (r.error is None) for r in rows.values())
    by_args = [r for r in rows.values() if r.job_name == "db_to_parquet" and r.partition_cols]
    assert any(r.partition_cols == ["region", "fiscal_year"] for r in by_args)
    assert any(r.write_mode == "merge" and not r.valid for r in rows.values())


def test_lineage_closure_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "c"), ("d", "b")]
    df = spark.createDataFrame(edges, "source string, target string")
    got = {(r.dataset, r.upstream): r.hops for r in jr.lineage_closure(df).collect()}
    nodes = {n for e in edges for n in e}
    want = {}
    for s in nodes:
        frontier, seen, hops = {s}, {s}, 0
        while frontier:
            hops += 1
            frontier = {t for f in frontier for (u, t) in edges if u == f} - seen
            for t in frontier:
                want[(t, s)] = hops
            seen |= frontier
    assert got == want


def test_lineage_of_a_long_chain_is_complete(spark):
    edges = spark.createDataFrame([(f"d{i}", f"d{i + 1}") for i in range(15)], "source string, target string")
    hops = {(r.dataset, r.upstream): r.hops for r in jr.lineage_closure(edges).collect()}
    assert hops == {(f"d{j}", f"d{i}"): j - i for i in range(16) for j in range(i + 1, 16)}


def test_requested_partition_names_are_trimmed(spark):
    args = [json.dumps({"partition_cols": text}) for text in ("Region, FiscalYear,", " Line1", "Region, ")]
    rows = [(i, "csv_to_parquet", text) for i, text in enumerate(args)]
    found = jr.resolve(spark.createDataFrame(rows, "request_id long, job_name string, args string"))
    assert [r.partition_cols for r in found.orderBy("request_id").collect()] == [["region", "fiscal_year"], ["line1"], ["region"]]


def test_stored_rows_are_read_in_few_tasks(spark):
    rows = stored(spark.range(0, 200, 1, 100), "numbers")
    assert rows.rdd.getNumPartitions() < 50 and sorted(row.id for row in rows.collect()) == list(range(200))
