from compare import assert_same, duck
from conftest import data_dir
from tributary import hub
from tributary.operators import quality


def test_column_profile_matches_sql(spark):
    d = data_dir("0.01")
    con = duck(d)
    cols = [r[0] for r in con.execute("DESCRIBE erp_invoices").fetchall()]
    sql = " UNION ALL ".join(
        f"SELECT '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}) FROM erp_invoices" for c in cols
    )
    got = hub.invoice_profile(spark, d).select("column_name", "rows", "nulls", "distinct_values")
    assert_same(got, con, sql)


def test_approx_profile_within_five_percent(spark):
    d = data_dir("0.01")
    con = duck(d)
    for r in hub.change_log_profile(spark, d).collect():
        exact, nulls, rows = con.execute(
            f'SELECT count(DISTINCT "{r.column_name}"), count(*) - count("{r.column_name}"), count(*) FROM cdc_landing'
        ).fetchall()[0]
        assert r.rows == rows and r.nulls == nulls
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_duplicate_keys_match_sql(spark):
    d = data_dir("0.01")
    sql = """
      SELECT 'change_seq_in_file', landed_file || '|' || header__change_seq, count(*) FROM cdc_landing
        GROUP BY landed_file, header__change_seq HAVING count(*) > 1
      UNION ALL SELECT 'change_seq', header__change_seq, count(*) FROM cdc_landing
        GROUP BY 2 HAVING count(*) > 1
      UNION ALL SELECT 'invoice_id', CAST(InvoiceID AS VARCHAR), count(*) FROM erp_invoices GROUP BY 2 HAVING count(*) > 1
      UNION ALL SELECT 'invoice_number', InvoiceNumber, count(*) FROM erp_invoices GROUP BY 2 HAVING count(*) > 1
      UNION ALL SELECT 'file_path', file_path, count(*) FROM csv_files GROUP BY 2 HAVING count(*) > 1
    """
    assert_same(hub.duplicate_keys(spark, d), duck(d), sql)


def test_invoice_links_match_sql(spark):
    d = data_dir("0.01")
    sql = """
      WITH latest AS (
        SELECT OrderID, arg_max(header__change_oper, header__change_seq) AS op
        FROM cdc_landing WHERE header__change_oper IN ('I','U','D') GROUP BY 1)
      SELECT i.InvoiceID, i.OrderID, CASE WHEN l.op IS NULL THEN 'unknown' ELSE 'deleted' END
      FROM erp_invoices i LEFT JOIN latest l USING (OrderID)
      WHERE i.OrderID IS NOT NULL AND (l.op IS NULL OR l.op = 'D')
    """
    assert_same(hub.invoice_order_links(spark, d), duck(d), sql)


def test_freshness_matches_sql(spark):
    d = data_dir("0.01")
    sql = """
      SELECT 'cdc_landing', count(*), max(header__timestamp), max(landed_at) FROM cdc_landing
      UNION ALL SELECT 'erp_invoices', count(*), max(ModifiedAt) AT TIME ZONE 'UTC', NULL FROM erp_invoices
      UNION ALL SELECT 'crm_pages', count(*), max(fetched_at), NULL FROM crm_pages
      UNION ALL SELECT 'fin_reports', count(*), max(fetched_at), NULL FROM fin_reports
      UNION ALL SELECT 'csv_files', count(*), max(modified_at), NULL FROM csv_files
      UNION ALL SELECT 'shared_files', count(*), max(modified_at), NULL FROM shared_files
    """
    assert_same(hub.source_freshness(spark, d), duck(d), sql)


def test_reconcile_null_group(spark):
    from decimal import Decimal

    src = spark.createDataFrame([(None, 1, Decimal(5)), ("A", 1, Decimal(2))], "r string, y int, amt decimal(19,4)")
    tgt = spark.createDataFrame([(None, 1, Decimal(5))], "r string, y int, amt decimal(19,4)")
    rows = {r.r: r for r in quality.reconcile(src, tgt, [("r", "r"), ("y", "y")], ("amt", "amt")).collect()}
    assert rows[None].matched and not rows["A"].matched and rows["A"].target_amount is None
