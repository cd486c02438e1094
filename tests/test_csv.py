import csv
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from tributary import hub
from tributary.deploy import ship_to_executors
from tributary.operators import csv_checks
from tributary.workspace import fresh_table_name


def test_bad_records_are_quarantined_and_the_others_loaded(spark):
    bad, good = fresh_table_name("bad"), fresh_table_name("good")
    hub.csv_quarantine(spark, data_dir("0.01"), bad, good)
    files = spark.read.parquet(f"{data_dir('0.01')}/csv_files.parquet")
    records = sum(r.records for r in csv_checks.file_inventory(files).collect())
    assert spark.table(bad).where("fields = expected").isEmpty() and not spark.table(bad).isEmpty()
    assert spark.table(bad).count() + spark.table(good).count() == records


def _files(spark, contents):
    rows = [(f"drops/budgets/d/f{i}.csv", i, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_path string, n int, content string").select(
        "file_path", F.timestamp_seconds("n").alias("modified_at"), "content"
    )


def _python_records(content, sep):
    text = content[1:] if content.startswith("﻿") else content
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=sep))


def test_bad_records_and_inventory_match_python_csv(spark):
    ship_to_executors(spark)
    src = spark.read.parquet(f"{data_dir('0.01')}/csv_files.parquet")
    bad = {(r.file_path, r.record_no): r for r in csv_checks.bad_records(src).collect()}
    inv = {r.file_path: r for r in csv_checks.file_inventory(src).collect()}
    expected_bad = {}
    for r in src.collect():
        sep = ";" if "/pricelists/" in r.file_path else ","
        recs = _python_records(r.content, sep)
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            if len(rec) != len(header):
                expected_bad[(r.file_path, i)] = (len(rec), len(header))
        assert inv[r.file_path].records == len(recs) - 1
        assert list(inv[r.file_path].header) == header
        assert inv[r.file_path].has_bom == r.content.startswith("﻿")
    assert {k: (v.fields, v.expected) for k, v in bad.items()} == expected_bad


def test_header_drift(spark):
    ship_to_executors(spark)
    files = _files(spark, ["A,B,C\n", "A,C,B,D\n", "A,B,C\n", "A,B\n"])
    got = {r.file_path: (list(r.added), list(r.missing), r.reordered)
           for r in csv_checks.header_drift(files).collect()}
    assert got == {
        "drops/budgets/d/f1.csv": (["D"], [], True),
        "drops/budgets/d/f3.csv": ([], ["C"], False),
    }
