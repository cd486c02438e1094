"""Comparisons of finance report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT = ("entity", "scenario", "period")


def actual_vs_budget(lines: DataFrame) -> DataFrame:
    """Actual and budgeted amounts per entity, account, period and currency.

    ``lines`` carry the ``body_id`` and ``fetched_at`` of their report.  Of all
    reports on an entity, scenario and period only the one fetched last
    counts.  Lines are summed per report first, so few rows meet that choice.
    """
    lines = lines.withColumn("scenario", F.lower("scenario")).where("scenario IN ('actual', 'budget')")
    sums = lines.groupBy(*REPORT, "account", "currency", "fetched_at", "body_id").agg(
        F.sum(F.col("amount").cast("decimal(18,2)")).alias("amount")
    )
    newest = lines.groupBy(*(F.col(name).alias(f"newest_{name}") for name in REPORT)).agg(
        F.max(F.struct("fetched_at", "body_id")).alias("newest")
    )
    same = F.struct("fetched_at", "body_id") == F.col("newest")
    for name in REPORT:
        same &= F.col(name).eqNullSafe(F.col(f"newest_{name}"))

    def total(scenario: str) -> Column:
        return F.sum(F.when(F.col("scenario") == scenario, F.col("amount"))).cast("decimal(28,2)").alias(scenario)

    return sums.join(newest, same).groupBy("entity", "account", "period", "currency").agg(
        total("actual"), total("budget")
    ).withColumn("variance", (F.col("actual") - F.col("budget")).cast("decimal(29,2)"))
