"""Catalog tables are created once and kept; the dashboard's figures agree with each other."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgermatch.plans.load import create_raw_tables
from ledgermatch.plans.reconcile import review_dashboard
from ledgermatch.sources.landing import read_landing
from ledgermatch.sources.snapshots import SnapshotStore


def test_create_raw_tables_leaves_existing_tables_alone(spark):
    location = tempfile.mkdtemp(prefix="ledgermatch-tables-")
    tables = {r["tableName"] for r in create_raw_tables(spark, "ledger_tables_test", location).collect()}
    assert tables == {"raw_invoices", "raw_payments"}
    spark.sql(
        "INSERT INTO ledger_tables_test.raw_invoices VALUES "
        "(1, 'INV-1', 'CUST-1', DATE'2025-01-01', DATE'2025-01-31', 100.00, 'USD')"
    )
    create_raw_tables(spark, "ledger_tables_test", location)
    assert spark.table("ledger_tables_test.raw_invoices").count() == 1
    assert [f.dataType.simpleString() for f in spark.table("ledger_tables_test.raw_payments").schema] == [
        "bigint", "string", "string", "date", "decimal(12,2)", "string", "string"]


def test_dashboard_figures_agree(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="ledgermatch-dash-"))
    dash = review_dashboard(read_landing(spark, data_dir), store)
    overview = {r["load_id"]: r for r in dash.overview.collect()}
    counts = {}
    for r in dash.status_counts.collect():
        counts.setdefault(r["load_id"], {})[r["reconciliation_status"]] = r["row_count"]
    exceptions = dict(dash.exceptions.groupBy("load_id").count().collect())
    lines = dict(dash.csv_lines.groupBy("load_id").count().collect())
    accepted = [k for k, r in overview.items() if r["accepted"]]
    assert accepted and set(counts) == set(accepted)
    for load in accepted:
        row = overview[load]
        assert row["matched"] == counts[load]["matched"]
        assert row["exceptions"] == sum(v for k, v in counts[load].items() if k != "matched")
        assert exceptions.get(load, 0) == lines.get(load, 0) == row["exceptions"]
        unpaid = counts[load]["missing_payment"]
        assert sum(counts[load].values()) == row["payment_count"] + unpaid
    rejected = [r for r in overview.values() if not r["accepted"]]
    assert all(r["reasons"] and r["exceptions"] is None for r in rejected)
    audit = dash.audit.agg(F.count(F.lit(1))).first()[0]
    assert audit == 2 * len(accepted)


def test_results_view_answers_sql(spark, data_root):
    from ledgermatch.plans import jobs

    data_dir = os.path.join(data_root, "sf0.001")
    rows = jobs.results_view(spark, data_dir).count()
    by_sql = spark.sql(
        "SELECT reconciliation_status, count(*) AS n FROM reconciliation_results GROUP BY reconciliation_status"
    ).collect()
    assert sum(r["n"] for r in by_sql) == rows
    assert {r["reconciliation_status"] for r in by_sql} <= {
        "matched", "missing_payment", "missing_invoice", "amount_mismatch", "currency_mismatch"}
