import json

import pytest

from conftest import data_dir
from tributary import hub
from tributary.workspace import fresh_table_name

BASE = "https://api.example.test"


def _page(total, done, nxt, records):
    body = {"totalSize": total, "done": done, "records": records}
    if nxt:
        body["nextRecordsUrl"] = nxt
    return json.dumps(body).encode()


def test_failed_responses_are_quarantined(spark):
    table = fresh_table_name("failed")
    found = hub.api_error_pages(spark, data_dir("0.01"), table)
    assert sorted(r.page_id for r in spark.table(table).collect()) == sorted(r.page_id for r in found.collect())
    assert "body" in spark.table(table).columns
