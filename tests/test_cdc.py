import datetime as dt
import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import data_dir
from tributary import hub
from tributary.operators import cdc
from tributary.streaming import landing_stream
from tributary.workspace import fresh_table_name

SQL_DIR = Path(__file__).resolve().parents[1] / "tributary" / "operators"

ORACLES = {
    "cdc_current_state": hub.orders_current_state,
    "cdc_state_as_of": hub.orders_as_of_audit_date,
    "cdc_dedup_redelivered": hub.changes_deduplicated,
    "cdc_hot_keys": hub.hottest_orders,
    "cdc_transaction_summary": hub.transactions,
    "cdc_landing_file_manifest": hub.landing_manifest,
    "cdc_scd2_history": hub.orders_history,
    "cdc_late_arrivals": hub.late_changes,
    "cdc_before_after_changes": hub.update_diffs,
    "daily_order_status_counts": hub.order_status_by_day,
    "order_billing_status": hub.order_billing,
    "invoice_order_at_issue": hub.invoice_orders_at_issue,
}


@pytest.mark.parametrize("name", ["cdc_current_state", "cdc_scd2_history", "cdc_late_arrivals", "daily_order_status_counts",
                                  "order_billing_status", "invoice_order_at_issue"])
def test_matches_sql_on_odd_rows(spark, name):
    d = str(Path(data_dir("0.001")).parent / "odd")
    assert_same(ORACLES[name](spark, d), duck(d), (SQL_DIR / f"{name}.sql").read_text())


def test_lag_quantiles_within_rank_error(spark):
    d = data_dir("0.01")
    got = {r.landing_date: r for r in hub.landing_lag(spark, d).collect()}
    con = duck(d)
    rows = con.execute(
        """
        WITH x AS (SELECT DISTINCT landed_file, header__change_seq, landed_at, header__timestamp
                   FROM cdc_landing)
        SELECT CAST(timezone('UTC', landed_at) AS DATE) AS d,
               list((epoch_us(landed_at) - epoch_us(header__timestamp)) / 1e6 ORDER BY 1) AS v
        FROM x GROUP BY 1
        """
    ).fetchall()
    assert len(rows) == len(got)
    for day, values in rows:
        values = sorted(values)
        g = got[day]
        assert g.rows == len(values)
        for q, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)))]
            assert lo - 1e-6 <= est <= hi + 1e-6


def test_daily_merge_equals_current_state(spark, tmp_path):
    # A small made-up log: late, repeated and re-delivered changes, a delete
    # followed by an older late update that must not revive the row.
    rows = [
        ("f1", "2026-01-01 01:00:00", "001", "I", 1, "a"),
        ("f1", "2026-01-01 01:00:00", "001", "I", 1, "a"),
        ("f2", "2026-01-02 01:00:00", "003", "D", 1, None),
        ("f3", "2026-01-03 01:00:00", "002", "U", 1, "late"),
        ("f3", "2026-01-03 01:00:00", "004", "I", 2, "b"),
        ("f4", "2026-01-04 01:00:00", "004", "I", 2, "b"),
        ("f4", "2026-01-04 01:00:00", "006", "U", 2, "c"),
        ("f4", "2026-01-04 01:00:00", "005", "B", 2, "b"),
    ]
    log = spark.createDataFrame(rows, "landed_file string, landed_at string, header__change_seq string, "
                                "header__change_oper string, OrderID bigint, Note string").select(
        "landed_file", F.to_timestamp("landed_at").alias("landed_at"), "header__change_seq",
        "header__change_oper", F.lit("t").alias("header__transaction_id"),
        F.to_timestamp("landed_at").alias("header__timestamp"), "OrderID", "Note",
    )
    merged = cdc.merge_by_landing_day(log, str(tmp_path / "state")).collect()
    direct = cdc.current_state(log).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, direct))
    assert [(r.order_id, r.note) for r in merged] == [(2, "c")]


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    for i in range(12):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = landing_stream.landing_stream(spark, str(tmp_path / "in" / "*.parquet"), spark.range(0).schema)
    table = fresh_table_name("loaded")
    for _ in range(2):  # started again, it finds nothing new
        query = landing_stream.start_incremental_load(stream, table, str(tmp_path / "progress"))
        query.awaitTermination()
    assert sorted(r.id for r in spark.table(table).collect()) == list(range(12))
    assert [p.name for p in (tmp_path / "progress" / "commits").iterdir() if p.name.isdigit()] == ["0"]


def _landed(spark, rows):
    # Made-up changes: sequence, order, landing hour and commit minute.
    return spark.createDataFrame(
        [(f"f{landed}", dt.datetime(2026, 1, 1) + dt.timedelta(hours=landed), f"{seq:035d}", "U", "t",
          dt.datetime(2026, 1, 1) + dt.timedelta(minutes=commit), order) for seq, order, landed, commit in rows],
        "landed_file string, landed_at timestamp, header__change_seq string, header__change_oper string, "
        "header__transaction_id string, header__timestamp timestamp, OrderID bigint",
    )


def test_late_arrivals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, 0 if rnd.random() < 0.6 else rnd.randint(1, 9), rnd.randint(i // 20, i // 20 + 5), i) for i in range(300)]
    got = {int(r.change_seq): r.overtaken_same_order for r in cdc.late_arrivals(_landed(spark, rows)).collect()}
    over = {s: [o2 == o for s2, o2, l2, _ in rows if s2 > s and l2 < l] for s, o, l, _ in rows}
    assert got == {s: any(same) for s, same in over.items() if same}


def test_only_changes_over_an_hour_behind_an_earlier_landing_are_late(spark):
    rows = [(1, 1, 0, 120), (2, 1, 1, 60), (3, 1, 1, 59), (4, 1, 1, 300), (5, 1, 1, 61), (6, 1, 2, 239), (7, 1, 2, 240)]
    log = _landed(spark, rows)
    kept = landing_stream.timely_changes(log, landing_stream.latest_commits(log))
    assert sorted(int(r[0]) for r in kept.collect()) == [1, 2, 4, 5, 7]
