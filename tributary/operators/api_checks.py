"""Checks over raw API responses: failed fetches and paged-run completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_pages(pages: DataFrame) -> DataFrame:
    """Failed responses, their error code, and whether a retry recovered.

    ``error_code`` is the ``errorCode`` of the first element when the body
    is a JSON array of objects holding one (an HTML body gives null).
    ``recovered``: a successful response for the same run and page was
    fetched later.  The latest success per page is one aggregate.
    """
    failed = pages.where(F.col("http_status") != 200)
    ok = pages.where(F.col("http_status") == 200).groupBy("query_locator", "page_no").agg(
        F.max("fetched_at").alias("last_ok")
    )
    return failed.join(ok, ["query_locator", "page_no"], "left").select(
        "page_id",
        "query_locator",
        "page_no",
        "http_status",
        F.get_json_object(F.col("body"), "$[0].errorCode").alias("error_code"),
        F.coalesce(F.col("last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per paged run: pages and records received against the reported total.

    ``records`` counts distinct record ids across successful responses;
    ``repeated_fetches`` counts successful fetches beyond the first per page;
    ``complete`` needs a response saying done and records equal to total.
    """
    ok = pages.where(F.col("http_status") == 200).select(
        "query_locator",
        "page_no",
        F.from_json(
            "body", "struct<totalSize:bigint,done:boolean,records:array<struct<Id:string>>>"
        ).alias("e"),
    )
    per_run = ok.groupBy("query_locator").agg(
        F.max("e.totalSize").alias("total_size"),
        F.count_distinct("page_no").alias("pages"),
        (F.count(F.lit(1)) - F.count_distinct("page_no")).alias("repeated_fetches"),
        F.bool_or(F.coalesce(F.col("e.done"), F.lit(False))).alias("any_done"),
    )
    ids = ok.select("query_locator", F.explode("e.records.Id").alias("id")).groupBy(
        "query_locator"
    ).agg(F.count_distinct("id").alias("records"))
    failed = pages.where(F.col("http_status") != 200).groupBy("query_locator").agg(
        F.count(F.lit(1)).alias("failed_fetches")
    )
    runs = pages.select("query_locator").distinct()
    return (
        runs.join(per_run, "query_locator", "left")
        .join(ids, "query_locator", "left")
        .join(failed, "query_locator", "left")
        .select(
            "query_locator",
            "total_size",
            F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("repeated_fetches", F.lit(0)).cast("bigint").alias("repeated_fetches"),
            F.coalesce("failed_fetches", F.lit(0)).cast("bigint").alias("failed_fetches"),
            F.coalesce(
                F.col("any_done") & (F.coalesce("records", F.lit(0)) == F.col("total_size")), F.lit(False)
            ).alias("complete"),
        )
    )
