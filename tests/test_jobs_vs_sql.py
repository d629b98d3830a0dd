"""Every landing-folder job against its reference SQL, on two table sets."""

import os

import pytest

from compare import assert_same, duckdb_over
from ledgermatch.plans import jobs
from ledgermatch.plans import reference_sql as sql

CASES = {
    "check_headers": sql.CHECK_HEADERS_SQL,
    "parse_dates": sql.PARSE_DATES_SQL,
    "parse_amounts": sql.PARSE_AMOUNTS_SQL,
    "check_currency_width": sql.CURRENCY_WIDTH_SQL,
    "check_not_null": sql.NOT_NULL_SQL,
    "check_primary_keys": sql.REPEATED_KEYS_SQL,
    "repeated_lines": sql.REPEATED_LINES_SQL,
    "distinct_keys": sql.DISTINCT_KEYS_SQL,
    "load_verdicts": sql.LOAD_VERDICTS_SQL,
    "accepted_invoices": sql.ACCEPTED_INVOICES_SQL,
    "accepted_payments": sql.ACCEPTED_PAYMENTS_SQL,
    "scan_invoices": sql.SCAN_INVOICES_SQL,
    "scan_payments": sql.SCAN_PAYMENTS_SQL,
    "quarantine_rejected_lines": sql.QUARANTINE_SQL,
    "file_load_report": sql.FILE_LOAD_REPORT_SQL,
    "full_outer_match": sql.FULL_OUTER_MATCH_SQL,
    "aligned_pairs": sql.ALIGNED_PAIRS_SQL,
    "classify": sql.CLASSIFY_SQL,
    "result_details": sql.RESULT_DETAILS_SQL,
    "results_view": sql.RESULTS_VIEW_SQL,
    "exceptions": sql.EXCEPTIONS_SQL,
    "orphan_payments": sql.ORPHAN_PAYMENTS_SQL,
    "unpaid_invoices": sql.UNPAID_INVOICES_SQL,
    "amount_disagreements": sql.AMOUNT_DISAGREEMENTS_SQL,
    "currency_disagreements": sql.CURRENCY_DISAGREEMENTS_SQL,
    "status_summary": sql.STATUS_SUMMARY_SQL,
    "ordered_summary": sql.STATUS_SUMMARY_SQL,
    "overall_status_summary": sql.OVERALL_SUMMARY_SQL,
    "status_counts": sql.STATUS_COUNTS_SQL,
    "headline_metrics": sql.HEADLINE_METRICS_SQL,
    "ordered_details": sql.RESULT_DETAILS_SQL,
    "source_totals": sql.SOURCE_TOTALS_SQL,
    "stored_totals": sql.STORED_TOTALS_SQL,
    "control_totals": sql.CONTROL_TOTALS_SQL,
    "load_and_verify": sql.CONTROL_TOTALS_SQL,
    "control_verdict": sql.CONTROL_VERDICT_SQL,
    "reload_tables": sql.RELOAD_TABLES_SQL,
    "replace_corrected_loads": sql.REPLACED_LOADS_SQL,
    "reconcile_report": sql.RECONCILE_REPORT_SQL,
    "export_exceptions_csv": sql.EXPORTED_COUNTS_SQL,
    "results_to_csv_lines": sql.RESULT_LINES_SQL,
    "write_dataset_csv": sql.DATASET_LINES_SQL,
    "run_end_to_end": sql.RESULT_DETAILS_SQL,
    "stream_ingest_loads": sql.CONTROL_TOTALS_SQL,
    "stream_status_counts": sql.STATUS_COUNTS_SQL,
    "stream_exceptions": sql.EXCEPTIONS_SQL,
    "exception_aging": sql.EXCEPTION_AGING_SQL,
    "payment_method_mix": sql.PAYMENT_METHOD_MIX_SQL,
    "customer_statements": sql.CUSTOMER_STATEMENTS_SQL,
    "propose_matches": sql.PROPOSE_MATCHES_SQL,
    "repair_rejected_loads": sql.REPAIRED_LOADS_SQL,
    "receivables_by_month": sql.RECEIVABLES_SQL,
    "apply_payments": sql.APPLIED_PAYMENTS_SQL,
    "merge_uploads_into_ledger": sql.MERGED_LEDGER_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duckdb_over(data_dir), CASES[name])


def test_approx_distinct_keys_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    con = duckdb_over(data_dir)
    exact = dict(con.execute(
        "SELECT 'invoices', count(DISTINCT invoice_id) FROM invoice_rows "
        "UNION ALL SELECT 'payments', count(DISTINCT payment_id) FROM payment_rows").fetchall())
    lines = dict(con.execute(
        "SELECT 'invoices', count(*) FROM (SELECT DISTINCT file_id, line_no FROM invoice_rows) "
        "UNION ALL SELECT 'payments', count(*) FROM (SELECT DISTINCT file_id, line_no FROM payment_rows)").fetchall())
    for row in jobs.approx_distinct_keys(spark, data_dir).collect():
        assert row["lines"] == lines[row["dataset"]]
        assert abs(row["approx_distinct_ids"] - exact[row["dataset"]]) <= 0.05 * exact[row["dataset"]]


def test_ordered_details_is_in_report_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = jobs.ordered_details(spark, data_dir).collect()
    rank = {"matched": 1, "missing_payment": 2, "missing_invoice": 3, "amount_mismatch": 4, "currency_mismatch": 5}
    keys = [(r["load_id"], rank[r["reconciliation_status"]], r["invoice_id"],
             (r["payment_id"] is None, r["payment_id"] or "")) for r in rows]
    assert keys == sorted(keys)


def test_ordered_summary_is_in_report_order(spark, data_root):
    rows = jobs.ordered_summary(spark, os.path.join(data_root, "sf0.001")).collect()
    rank = {"matched": 1, "missing_payment": 2, "missing_invoice": 3, "amount_mismatch": 4, "currency_mismatch": 5}
    keys = [(r["load_id"], rank[r["reconciliation_status"]]) for r in rows]
    assert keys == sorted(keys)
