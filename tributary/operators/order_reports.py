"""What was invoiced, paid, shipped and returned for the replicated orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.cdc import CHANGE_OPS, utc_date
from tributary.sources.change_files import file_rows

SHIPMENT = (
    "header__change_seq string, header__change_oper string, ShipmentID bigint, OrderID bigint, "
    "PackageCount bigint, WeightKg decimal(12,3), ShippedOn date"
)
RETURN = "header__change_seq string, header__change_oper string, ReturnID bigint, OrderID bigint, RefundAmount decimal(19,4)"


def _currency(code: Column) -> Column:
    return F.upper(F.trim(code))


def billing_status(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per order of ``orders``: what was invoiced and paid in its own currency.

    Invoices in another currency are only counted, as are all invoices of an
    order without a currency.  They are summed per order and currency before
    they meet the orders, so an order with very many invoices is no hot key.
    """
    sums = invoices.where("OrderID IS NOT NULL").groupBy(
        F.col("OrderID").alias("billed_id"), _currency(F.col("CurrencyCode")).alias("billed_in")
    ).agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"),
        F.sum(F.when(F.col("IsPaid"), F.col("Amount"))).alias("paid"),
    )
    orders = orders.select("order_id", "customer_id", _currency(F.col("currency_code")).alias("currency"), "order_total")
    same = F.coalesce(F.col("currency") == F.col("billed_in"), F.lit(False))

    def total(value: str, counted: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col(value))), F.lit(0)).cast(kind)

    billed = orders.join(sums, F.col("order_id") == F.col("billed_id"), "left").groupBy(*orders.columns).agg(
        total("n", same, "bigint").alias("invoices"),
        total("amount", same, "decimal(29,4)").alias("invoiced_amount"),
        total("paid", same, "decimal(29,4)").alias("paid_amount"),
        total("n", ~same, "bigint").alias("other_currency_invoices"),
    )
    unbilled = (F.col("order_total") - F.col("invoiced_amount")).cast("decimal(30,4)")
    return billed.select(
        *orders.columns, "invoices", "invoiced_amount", "paid_amount", unbilled.alias("unbilled_amount"), "other_currency_invoices"
    )


def order_at_issue(invoices: DataFrame, log: DataFrame) -> DataFrame:
    """Every invoice with its order as the changes committed up to the end of its date (UTC) left it.

    Changes shrink to the latest one per order and day before a running
    maximum over the days, so a window holds days and never all changes or
    invoices of an order.
    """
    change = F.struct(
        F.col("header__change_seq").alias("seq"), (-F.unix_micros("landed_at")).alias("landed"),
        F.col("header__change_oper").alias("op"), F.col("OrderStatus").alias("status"), F.col("OrderTotal").alias("total"),
    )
    changes = log.where(F.col("header__change_oper").isin(*CHANGE_OPS)).select(
        F.col("OrderID").alias("at_order"), utc_date(F.col("header__timestamp")).alias("at_date"), change.alias("change")
    )
    asked = invoices.where("OrderID IS NOT NULL").select("OrderID", "InvoiceDate").distinct()
    days = changes.unionAll(asked.select("*", F.lit(None).cast(changes.schema["change"].dataType)))
    days = days.groupBy("at_order", "at_date").agg(F.max("change").alias("change"))
    so_far = Window.partitionBy("at_order").orderBy("at_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = days.withColumn("last", F.max("change").over(so_far)).drop("change")
    here = (F.col("OrderID") == F.col("at_order")) & (F.col("InvoiceDate") == F.col("at_date"))
    state = F.when(F.col("OrderID").isNull(), None).when(F.col("last").isNull(), "not_seen").when(
        F.col("last.op") == "D", "deleted"
    ).otherwise("current")
    found = invoices.join(states, here, "left").withColumn("order_state", state)

    def current(field: str) -> Column:
        return F.when(F.col("order_state") == "current", F.col(f"last.{field}"))

    return found.select(
        F.col("InvoiceID").alias("invoice_id"), F.col("OrderID").alias("order_id"), F.col("InvoiceDate").alias("invoice_date"),
        F.col("Amount").alias("amount"), "order_state", current("seq").alias("change_seq"),
        current("status").alias("order_status"), current("total").alias("order_total"),
    )


def _standing(rows: DataFrame, key: str) -> DataFrame:
    """Rows by ``key`` as their latest change left them, without deleted ones."""
    fields = ["header__change_seq", "header__change_oper", *(c for c in rows.columns if not c.startswith("header__") and c != key)]
    changes = rows.where(F.col("header__change_oper").isin(*CHANGE_OPS))
    latest = changes.groupBy(key).agg(F.max(F.struct(*fields)).alias("last"))
    return latest.where("last.header__change_oper != 'D' AND last.OrderID IS NOT NULL").select("last.*")


def fulfilment_status(orders: DataFrame, shipment_files: DataFrame, return_files: DataFrame) -> DataFrame:
    """One row per order of ``orders``: what was shipped and what came back.

    The change files are held as bytes (see ``tributary.sources.change_files``).
    Those that cannot be read add nothing.  A shipment or return belongs to the
    order that its latest change names.
    """
    shipments = _standing(file_rows(shipment_files, T.StructType.fromDDL(SHIPMENT)), "ShipmentID")
    returns = _standing(file_rows(return_files, T.StructType.fromDDL(RETURN)), "ReturnID")
    shipped = shipments.groupBy(F.col("OrderID").alias("shipped_id")).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("PackageCount").alias("packages"), F.sum("WeightKg").alias("weight_kg"),
        F.min("ShippedOn").alias("first_shipped_on"), F.max("ShippedOn").alias("last_shipped_on"),
    )
    returned = returns.groupBy(F.col("OrderID").alias("returned_id")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum("RefundAmount").alias("refund_amount")
    )
    joined = orders.join(shipped, F.col("order_id") == F.col("shipped_id"), "left").join(
        returned, F.col("order_id") == F.col("returned_id"), "left"
    )

    def or_none(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return joined.select(
        "order_id", "order_status", or_none("shipments", "bigint"), or_none("packages", "bigint"),
        or_none("weight_kg", "decimal(22,3)"), "first_shipped_on", "last_shipped_on",
        or_none("returns", "bigint"), or_none("refund_amount", "decimal(29,4)"),
    )
