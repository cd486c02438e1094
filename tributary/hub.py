"""Scheduled reports and jobs over the hub's raw source tables.

Each function takes a Spark session and the folder holding the raw source
tables (``<folder>/<name>.parquet``) and returns the job's result as a
DataFrame, so a scheduler, a notebook or a test can run it the same way.
Jobs that write (merges) keep their data below the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.deploy import ship_to_executors
from tributary.functions.metadata import add_ingestion_metadata
from tributary.functions.naming import normalized_names
from tributary.operators import (
    api_checks, cdc, csv_checks, finance, landing_drift, order_backlog, order_reports, quality, records, remote_files,
)
from tributary.plans import evolving
from tributary.plans import requests as job_requests
from tributary.schemas import ACCOUNT_RECORD
from tributary.sinks import snapshots
from tributary.sinks.tables import write_table
from tributary.sources import rest
from tributary.sources.change_files import file_schemas
from tributary.tables import read_source
from tributary.workspace import checkpointed, fresh_path, fresh_table_name

RAW_TABLES = (
    "cdc_landing", "erp_invoices", "csv_files", "shared_files", "crm_pages",
    "fin_reports", "job_requests",
)

# Point in time used by the audit snapshot report.
AUDIT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "cdc_landing")


# --- naming and provenance ---------------------------------------------------

def column_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw table's columns with their normalized names, by position."""
    rows = []
    for t in RAW_TABLES:
        cols = read_source(spark, tables_dir, t).columns
        for i, (src, new) in enumerate(zip(cols, normalized_names(cols))):
            rows.append((t, i + 1, src, new))
    return spark.createDataFrame(
        rows, "table_name string, position int, source_name string, normalized_name string"
    )


def invoices_with_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice extract with its two provenance columns (tag sqlserver)."""
    return add_ingestion_metadata(read_source(spark, tables_dir, "erp_invoices"), "sqlserver")


# --- change log ----------------------------------------------------------------

def changes_deduplicated(spark, tables_dir):
    """The change log with one row per change (first-landed copy)."""
    return cdc.dedup_redelivered(_log(spark, tables_dir))


def orders_current_state(spark, tables_dir):
    """The replicated orders table as of the latest change."""
    return cdc.current_state(_log(spark, tables_dir))


def orders_history(spark, tables_dir):
    """Every version of every order with its validity interval."""
    return cdc.scd2_history(_log(spark, tables_dir))


def update_diffs(spark, tables_dir):
    """Column-level old and new values of updates with before images."""
    return cdc.before_after_changes(_log(spark, tables_dir))


def late_changes(spark, tables_dir):
    """Changes that landed after a later-committed change."""
    ship_to_executors(spark)
    return cdc.late_arrivals(_log(spark, tables_dir))


def landing_manifest(spark, tables_dir):
    """One summary row per landed change file."""
    return cdc.landing_file_manifest(_log(spark, tables_dir))


def transactions(spark, tables_dir):
    """One summary row per source transaction."""
    return cdc.transaction_summary(_log(spark, tables_dir))


def hottest_orders(spark, tables_dir):
    """The ten orders with the most changes and their share."""
    return cdc.hot_keys(_log(spark, tables_dir))


def landing_lag(spark, tables_dir):
    """Daily landing-delay percentiles."""
    return cdc.landing_lag_quantiles(_log(spark, tables_dir))


def orders_as_of_audit_date(spark, tables_dir):
    """The orders table as it stood at the audit instant (UTC)."""
    return cdc.state_as_of(_log(spark, tables_dir), AUDIT_AS_OF)


def orders_merged_daily(spark, tables_dir):
    """Merge the change log day by day into a fresh current-state table."""
    target = fresh_path(spark, "orders_state")
    return cdc.merge_by_landing_day(_log(spark, tables_dir), target)


# --- quality -------------------------------------------------------------------

def invoice_profile(spark, tables_dir):
    """Exact column profile of the invoice extract."""
    return quality.column_profile(read_source(spark, tables_dir, "erp_invoices"))


def change_log_profile(spark, tables_dir):
    """Approximate column profile of the change log."""
    return quality.column_profile_approx(_log(spark, tables_dir))


def source_freshness(spark, tables_dir):
    """Row count and latest change or fetch time of each raw source."""
    def r(name):
        return read_source(spark, tables_dir, name)

    parts = [
        quality.freshness(r("cdc_landing"), "cdc_landing", F.col("header__timestamp"), F.col("landed_at")),
        quality.freshness(r("erp_invoices"), "erp_invoices", quality.wall_clock_as_utc(F.col("ModifiedAt"))),
        quality.freshness(r("crm_pages"), "crm_pages", F.col("fetched_at")),
        quality.freshness(r("fin_reports"), "fin_reports", F.col("fetched_at")),
        quality.freshness(r("csv_files"), "csv_files", F.col("modified_at")),
        quality.freshness(r("shared_files"), "shared_files", F.col("modified_at")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark, tables_dir):
    """Key values that occur more than once in the raw sources."""
    log = _log(spark, tables_dir)
    inv = read_source(spark, tables_dir, "erp_invoices")
    files = read_source(spark, tables_dir, "csv_files")
    checks = [
        quality.duplicate_keys(log, "change_seq_in_file", ["landed_file", "header__change_seq"]),
        quality.duplicate_keys(log, "change_seq", ["header__change_seq"]),
        quality.duplicate_keys(inv, "invoice_id", ["InvoiceID"]),
        quality.duplicate_keys(inv, "invoice_number", ["InvoiceNumber"]),
        quality.duplicate_keys(files, "file_path", ["file_path"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def invoice_order_links(spark, tables_dir):
    """Invoices whose order is deleted or unknown in the replicated orders."""
    return quality.invoice_order_links(read_source(spark, tables_dir, "erp_invoices"), _log(spark, tables_dir))


def order_status_by_day(spark, tables_dir):
    """Orders in each status at the end of every day, from the change log."""
    return order_backlog.daily_status_counts(_log(spark, tables_dir))


def order_billing(spark, tables_dir):
    """What was invoiced and paid of every current order."""
    return order_reports.billing_status(orders_current_state(spark, tables_dir), read_source(spark, tables_dir, "erp_invoices"))


def invoice_orders_at_issue(spark, tables_dir):
    """Every invoice with its order as it stood when the invoice was issued."""
    return order_reports.order_at_issue(read_source(spark, tables_dir, "erp_invoices"), _log(spark, tables_dir))


def order_fulfilment(spark, tables_dir, unreadable_table=None):
    """What was shipped and returned of every current order.

    Change files that cannot be read are added to ``unreadable_table``, by default a new one.
    """
    ship_to_executors(spark)
    files = read_source(spark, tables_dir, "landing_files")
    shipments, returns = (files.where(F.col("file_path").startswith(f"landing/dbo.{name}__ct/")) for name in ("Shipments", "Returns"))
    unreadable = file_schemas(shipments.unionAll(returns)).where("columns IS NULL").select("file_path", "landed_at")
    write_table(unreadable, unreadable_table or fresh_table_name("unreadable_files"), mode="append")
    return order_reports.fulfilment_status(orders_current_state(spark, tables_dir), shipments, returns)


def landing_schema_drift(spark, tables_dir):
    """Landed change files whose schema differs from their folder's."""
    ship_to_executors(spark)
    return landing_drift.schema_drift(read_source(spark, tables_dir, "landing_files"))


def shipments_loaded_by_day(spark, tables_dir):
    """All landed shipment changes in one table that took on each new column and wider type."""
    ship_to_executors(spark)
    files = read_source(spark, tables_dir, "landing_files").where(F.col("file_path").startswith("landing/dbo.Shipments__ct/"))
    return evolving.load_landing_days(files, fresh_table_name("shipment_changes"), fresh_path(spark, "shipment_changes"))


# --- files and APIs -------------------------------------------------------------

def remote_file_types(spark, tables_dir):
    """Detected kind of each remote file and whether it loads as CSV."""
    return remote_files.file_type_check(read_source(spark, tables_dir, "shared_files"))


def api_error_pages(spark, tables_dir, quarantine_table=None):
    """Failed API responses and whether they were recovered.

    The responses themselves are added to ``quarantine_table``, by default a new one.
    """
    pages = read_source(spark, tables_dir, "crm_pages")
    failed = pages.where(F.col("http_status") != 200)
    write_table(failed, quarantine_table or fresh_table_name("failed_responses"), mode="append")
    return api_checks.error_pages(pages)


def api_run_completeness(spark, tables_dir):
    """Completeness of each paged query run."""
    return api_checks.page_completeness(read_source(spark, tables_dir, "crm_pages"))


def _report_lines(spark, tables_dir):
    bodies = read_source(spark, tables_dir, "fin_reports").where(F.col("http_status") == 200)
    line = (
        "struct<Entity:string,Account:string,Scenario:string,Period:string,"
        "Amount:double,Currency:string,Comment:string>"
    )
    is_array = F.ltrim(F.col("body")).startswith("[")
    lines = F.when(is_array, F.from_json("body", f"array<{line}>")).otherwise(
        F.from_json("body", f"struct<rows:array<{line}>>").getField("rows")
    )
    exploded = bodies.select("body_id", "endpoint", "fetched_at", F.posexplode(lines).alias("line_no", "l"))
    return exploded.select(
        "body_id",
        "endpoint",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("l.Entity").alias("entity"),
        F.col("l.Account").alias("account"),
        F.col("l.Scenario").alias("scenario"),
        F.col("l.Period").alias("period"),
        F.col("l.Amount").alias("amount"),
        F.col("l.Currency").alias("currency"),
        F.col("l.Comment").alias("comment"),
        "fetched_at",
    )


def finance_report_lines(spark, tables_dir):
    """Lines of both finance endpoints in one table."""
    return _report_lines(spark, tables_dir).drop("fetched_at")


def finance_variances(spark, tables_dir):
    """Actual against budgeted amounts, from the newest version of every finance report."""
    return finance.actual_vs_budget(_report_lines(spark, tables_dir))


def account_records_flat(spark, tables_dir):
    """Account records of every query run, nested fields flattened."""
    pages = read_source(spark, tables_dir, "crm_pages")
    recs = rest.records_from_pages(pages, ACCOUNT_RECORD, keep_run=True).drop("fetched_at")
    return rest.flatten(recs, skip=("query_locator",))


def accounts_upserted(spark, tables_dir):
    """Accounts table kept by upserting each run's records by Id, run by run.

    The most recently modified version of an account wins; on a tie the
    later run's.  Runs merge in fetch order into a snapshot table.
    """
    from tributary.functions.naming import normalize_column_names
    pages = read_source(spark, tables_dir, "crm_pages")
    # Parsed once: every run's merge reads its part again.
    recs = checkpointed(rest.records_from_pages(pages, ACCOUNT_RECORD, keep_run=True))
    run_time = recs.groupBy("query_locator").agg(F.min("fetched_at").alias("run_at"))
    # One row per run, and a run may hold most of the records: they stay where they are.
    flat = normalize_column_names(recs.drop("fetched_at")).join(F.broadcast(run_time), "query_locator")
    versions = flat.select(
        *[c for c in flat.columns if c not in ("query_locator", "run_at")],
        F.col("query_locator").alias("source_locator"),
        records.instant("last_modified_date").alias("__modified"),
        "run_at",
    )
    target = fresh_path(spark, "accounts")
    # One row per run: bounded by the number of query runs.
    runs = [r[0] for r in run_time.orderBy("run_at").select("query_locator").collect()]
    version = snapshots.latest_version(spark, target)
    merge = lambda stored, batch: records.upsert_latest(stored, batch, "id", ["__modified", "run_at"])
    for run in runs:
        batch = merge(None, versions.where(F.col("source_locator") == run))
        version = snapshots.merge_version(batch, target, "id", merge, version)
        snapshots.commit_version(spark, target, version)
    accounts = snapshots.read_version(spark, target, version)
    accounts = versions if accounts is None else accounts.drop(snapshots.BUCKET)
    return accounts.drop("__modified", "run_at")


def csv_quarantine(spark, tables_dir, quarantine_table=None, loaded_table=None):
    """CSV records whose field count differs from their file's header.

    They are kept in ``quarantine_table`` and all other records are loaded
    into ``loaded_table``; both are replaced, and new ones by default.
    """
    ship_to_executors(spark)
    files = read_source(spark, tables_dir, "csv_files")
    quarantine_table = quarantine_table or fresh_table_name("csv_quarantine")
    write_table(csv_checks.bad_records(files), quarantine_table, mode="overwrite")
    write_table(csv_checks.good_records(files), loaded_table or fresh_table_name("csv_records"), mode="overwrite")
    return spark.table(quarantine_table)


def csv_inventory(spark, tables_dir):
    """One row per CSV drop file with header, counts and format quirks."""
    ship_to_executors(spark)
    return csv_checks.file_inventory(read_source(spark, tables_dir, "csv_files"))


def csv_drift(spark, tables_dir):
    """CSV files whose header drifts from their folder's baseline."""
    ship_to_executors(spark)
    return csv_checks.header_drift(read_source(spark, tables_dir, "csv_files"))


# --- job requests -----------------------------------------------------------------

def resolved_requests(spark, tables_dir):
    """Every job run request validated and resolved."""
    return job_requests.resolve(read_source(spark, tables_dir, "job_requests"))


def dataset_lineage(spark, tables_dir):
    """Upstream datasets of every dataset through valid job requests."""
    r = job_requests.resolve(read_source(spark, tables_dir, "job_requests")).where("valid")
    return job_requests.lineage_closure(r.select("source", "target"))
