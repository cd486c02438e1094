"""Data-quality reports over raw sources: profiles, keys, freshness, links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import cdc


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Exact per-column profile: rows, nulls and distinct non-null values.

    Columns are unpivoted to (column, value as text) and counted with one
    aggregate per column name; Spark plans the distinct count as a two-level
    aggregate that removes duplicate values map-side, so no column's values
    are gathered in one place.  Text compares exactly; decimals and dates
    compare by value (their text form is canonical per type).
    """
    fields = df.schema.fields
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("i"), _as_text(F.col(f"`{f.name}`"), f.dataType).alias("v"))
                for i, f in enumerate(fields)
            ]
        )
    )
    stats = df.select(pairs.alias("p")).groupBy(F.col("p.i").alias("i")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("p.v")).alias("filled"),
        F.count_distinct(F.col("p.v")).alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "i int, column_name string, data_type string",
    )
    return names.join(stats, "i").select(
        "column_name",
        "data_type",
        F.col("rows"),
        (F.col("rows") - F.col("filled")).alias("nulls"),
        "distinct_values",
    )


def column_profile_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cheap per-column profile: exact rows and nulls, approximate distincts.

    Columns are unpivoted to (column, value as text) and each column gets
    one HyperLogLog++ sketch (relative standard deviation ``rsd``), grouped
    by column so the sketches merge map-side and spread over tasks.  One
    aggregate holding every column's sketch in a single buffer row is far
    slower at this precision.
    """
    fields = df.schema.fields
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("i"), _as_text(F.col(f"`{f.name}`"), f.dataType).alias("v"))
                for i, f in enumerate(fields)
            ]
        )
    )
    stats = df.select(pairs.alias("p")).groupBy(F.col("p.i").alias("i")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("p.v")).alias("filled"),
        F.approx_count_distinct(F.col("p.v"), rsd).alias("approx_distinct"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "i int, column_name string, data_type string",
    )
    return names.join(stats, "i").select(
        "column_name",
        "data_type",
        F.col("rows"),
        (F.col("rows") - F.col("filled")).alias("nulls"),
        F.col("approx_distinct").cast("bigint").alias("approx_distinct"),
    )


def duplicate_keys(df: DataFrame, check_name: str, key: Sequence[str]) -> DataFrame:
    """Key values occurring in more than one row, with their count.

    ``key_value`` is the key's columns as text joined by ``|`` (a null part
    is empty text; a single null key stays null).  One aggregate that
    combines map-side, so a very frequent key value costs one row per task.
    """
    parts = [F.col(f"`{k}`").cast("string") for k in key]
    text = parts[0] if len(parts) == 1 else F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])
    return (
        df.groupBy(text.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(check_name).alias("check_name"), "key_value", "occurrences")
    )


def wall_clock_as_utc(c: Column) -> Column:
    """Read a local wall-clock timestamp (timestamp_ntz) as a UTC instant."""
    return F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone())


def freshness(df: DataFrame, table_name: str, latest: Column,
              landed: Column | None = None) -> DataFrame:
    """One row: table name, row count, latest change time, latest landing."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.max(latest).alias("latest_at"),
        (F.max(landed) if landed is not None else F.lit(None).cast("timestamp")).alias(
            "latest_landed_at"
        ),
    )


def invoice_order_links(invoices: DataFrame, changes: DataFrame,
                        order_col: str = "OrderID", invoice_col: str = "InvoiceID") -> DataFrame:
    """Invoices whose order is not a live row of the replicated orders.

    ``reason`` is 'deleted' when the order's latest change is a delete and
    'unknown' when the change log never saw the order.  The latest change
    per order is one aggregate; the join is on a unique order key.
    """
    latest = cdc.change_state(changes).select(
        F.col("order_id").alias("__order"), F.col(cdc.STATE_OPER).alias("__op")
    )
    inv = invoices.where(F.col(order_col).isNotNull()).select(
        F.col(invoice_col).alias("invoice_id"), F.col(order_col).alias("order_id")
    )
    joined = inv.join(latest, inv["order_id"] == latest["__order"], "left")
    return joined.where(F.col("__op").isNull() | (F.col("__op") == "D")).select(
        "invoice_id",
        "order_id",
        F.when(F.col("__op").isNull(), "unknown").otherwise("deleted").alias("reason"),
    )


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[tuple[str, str]],
              amount: tuple[str, str]) -> DataFrame:
    """Per-partition row counts and amount totals on both sides.

    ``keys`` pairs each source key column with its target name, ``amount``
    the source and target money column.  Both sides aggregate first (map-
    side), then a full outer join on the keys, null-safe so a null key is
    its own group.
    """
    src = source.groupBy(*[F.col(s).alias(t) for s, t in keys]).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum(F.col(amount[0]).cast("decimal(29,4)")).alias("source_amount"),
    )
    tgt = target.groupBy(*[F.col(t).alias(t) for _, t in keys]).agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.sum(F.col(amount[1]).cast("decimal(29,4)")).alias("target_amount"),
    )
    cond = None
    for _, t in keys:
        c = src[t].eqNullSafe(tgt[t])
        cond = c if cond is None else cond & c
    j = src.join(tgt, cond, "full_outer")
    out = [F.coalesce(src[t], tgt[t]).alias(t) for _, t in keys]
    return j.select(
        *out,
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        F.col("source_amount").cast("decimal(29,4)").alias("source_amount"),
        F.col("target_amount").cast("decimal(29,4)").alias("target_amount"),
        (
            F.coalesce(F.col("source_rows"), F.lit(0)).eqNullSafe(F.coalesce(F.col("target_rows"), F.lit(0)))
            & F.col("source_amount").eqNullSafe(F.col("target_amount"))
        ).alias("matched"),
    )
