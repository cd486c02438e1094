"""How many rows of a replicated table stood in each status at the end of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators import cdc


def daily_status_counts(log: DataFrame, key: str = cdc.DEFAULT_KEY, status: str = "OrderStatus") -> DataFrame:
    """``day``, ``status`` and ``orders`` for each UTC day of the log, days without changes included.

    Each order gives one row per day on which it changed, and of these only
    those count that change its status: it leaves one and enters another.
    Summed over time, these steps give the counts of all days, so no row per
    order and day is ever made.  A change counts by its commit time; an order
    exists from its first change until it is deleted.
    """
    clean = F.lower(F.btrim(F.col(f"`{status}`")))
    state = F.struct(
        F.col(cdc.SEQ).alias("seq"), (-F.unix_micros(cdc.LANDED_AT)).alias("landed"),
        F.col(cdc.OPER).alias("oper"), clean.alias("status"),
    )
    by_day = log.where(F.col(cdc.OPER).isin(*cdc.CHANGE_OPS)).groupBy(
        F.col(f"`{key}`").alias("key"), cdc.utc_date(F.col(cdc.COMMIT_TS)).alias("day")
    ).agg(F.max(state).alias("last"))
    order = Window.partitionBy("key").orderBy("day")
    steps = by_day.select(
        "day", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("last").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    )
    step = lambda at, by: F.struct((at.isNotNull() & (at["oper"] != "D")).alias("there"), at["status"].alias("status"), F.lit(by).alias("by"))
    moves = steps.select("day", F.inline(F.array(step(F.col("before"), -1), step(F.col("after"), 1)))).where("there")
    changes = moves.groupBy("day", "status").agg(F.sum("by").alias("by")).where("by != 0")
    # From here on there is at most one row per day and status.
    last_day = log.agg(F.max(cdc.utc_date(F.col(cdc.COMMIT_TS)))).first()[0]
    own = Window.partitionBy("status").orderBy("day")
    spans = changes.select(
        "status", "day", F.sum("by").over(own).alias("orders"),
        F.coalesce(F.date_sub(F.lead("day").over(own), 1), F.lit(last_day).cast("date")).alias("until"),
    ).where("orders > 0")
    return spans.select(F.explode(F.sequence("day", "until")).alias("day"), "status", "orders")
