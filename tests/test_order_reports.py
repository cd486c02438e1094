import datetime as dt
import io
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import data_dir
from tributary import hub
from tributary.operators import finance, order_reports


def change_file(rows):
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows), buffer)
    return buffer.getvalue()


def test_only_what_stands_counts_as_shipped_or_returned(spark):
    def shipment(seq, op, key, order, **more):
        return {"header__change_seq": seq, "header__change_oper": op, "ShipmentID": key, "OrderID": order, **more}

    day = dt.date(2026, 1, 5)
    late = change_file([
        shipment("05", "U", 1, 10, PackageCount=3, WeightKg=Decimal("1.250"), ShippedOn=day),
        shipment("06", "D", 2, 10, PackageCount=9, WeightKg=None, ShippedOn=None),
        shipment("07", "I", 3, None, PackageCount=1, WeightKg=None, ShippedOn=None),
    ])
    early = change_file([shipment("01", "I", 1, 11, PackageCount=8), shipment("02", "I", 2, 10, PackageCount=9),
                         shipment("09", "B", 1, 11, PackageCount=8)])
    back = change_file([{"ReturnID": 1, "OrderID": 11, "RefundAmount": Decimal("2.5000"), "header__change_oper": "I",
                         "header__change_seq": "1"}])
    files = lambda *contents: spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "file_path string, content binary")
    orders = spark.createDataFrame([(10, "OPEN"), (11, None), (12, "NEW")], "order_id bigint, order_status string")
    found = order_reports.fulfilment_status(orders, files(late, b"", early, b"cut off"), files(back)).orderBy("order_id").collect()
    assert [tuple(row) for row in found] == [
        (10, "OPEN", 1, 3, Decimal("1.250"), day, day, 0, 0),
        (11, None, 0, 0, 0, None, None, 1, Decimal("2.5")),
        (12, "NEW", 0, 0, 0, None, None, 0, 0),
    ]


def test_every_current_order_has_one_fulfilment_row_and_unreadable_files_are_listed(spark):
    found = hub.order_fulfilment(spark, data_dir("0.01"), "unreadable_change_files")
    assert found.count() == hub.orders_current_state(spark, data_dir("0.01")).count()
    assert found.where("shipments > 0").count() > 0
    assert spark.table("unreadable_change_files").count() > 0


def test_newest_report_replaces_older_ones(spark):
    lines = spark.createDataFrame(
        [
            ("b1", 1, "E", "0042", "Actual", "P1", 10.0, "EUR"),
            ("b2", 2, "E", "0042", "ACTUAL", "P1", 1.1, "EUR"),
            ("b2", 2, "E", "0042", "ACTUAL", "P1", 2.2, "EUR"),
            ("b1", 2, "E", "0042", "Actual", "P1", 50.0, "EUR"),  # same time, smaller id
            ("b3", 1, "E", "0042", "Budget", "P1", 3.0, "EUR"),
            ("b3", 1, "E", "0042", "Budget", "P1", 4.0, "USD"),
            ("b4", 1, None, None, "budget", "P1", None, None),
            ("b5", 9, "E", "0042", "Forecast", "P1", 7.0, "EUR"),
        ],
        "body_id string, fetched_at int, entity string, account string, scenario string, period string, amount double, currency string",
    )
    found = {tuple(row) for row in finance.actual_vs_budget(lines).collect()}
    assert found == {
        ("E", "0042", "P1", "EUR", Decimal("3.30"), Decimal("3.00"), Decimal("0.30")),
        ("E", "0042", "P1", "USD", None, Decimal("4.00"), None),
        (None, None, "P1", None, None, None, None),
    }
