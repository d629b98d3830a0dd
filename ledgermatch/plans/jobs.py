"""Jobs over a landing folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``source_files``, ``invoice_rows`` and ``payment_rows``
as parquet.  Jobs that store or export write under a folder of the shared
``spark.checkpoint.dir`` that belongs to ``data_dir``; each run writes a
new snapshot and publishes it through the snapshot commit log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import forecast, ledger, match, receivables, report, totals, validate
from ledgermatch.operators.lines import INVOICES, PAYMENTS
from ledgermatch.operators.verdicts import LoadJudgement, check_headers as header_checks
from ledgermatch.plans import exports, sketches
from ledgermatch.plans import load as loading
from ledgermatch.plans import reconcile as reconciling
from ledgermatch.plans.pipeline import Reconciliation
from ledgermatch.session import state_root
from ledgermatch.sources.landing import read_landing
from ledgermatch.sources.snapshots import SnapshotStore


def _store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, state_root(spark, data_dir))


def _judge(spark: SparkSession, data_dir: str, frozen: bool = False) -> LoadJudgement:
    judge = LoadJudgement(read_landing(spark, data_dir))
    if frozen:
        judge.freeze_verdicts()
    return judge


def _rec(spark: SparkSession, data_dir: str) -> Reconciliation:
    return Reconciliation.from_landing(read_landing(spark, data_dir))


# -- validation of uploads ------------------------------------------------

def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: does its header equal its dataset's header exactly?"""
    return header_checks(read_landing(spark, data_dir).files)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present date fields that are not strictly written calendar dates."""
    return validate.parse_dates(read_landing(spark, data_dir))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present amounts that are not exact decimals storable as money."""
    return validate.parse_amounts(read_landing(spark, data_dir))


def check_currency_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currencies longer than three characters after trailing spaces go."""
    return validate.check_currency_width(read_landing(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lacking one of their six required fields."""
    return validate.check_not_null(read_landing(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice or payment IDs repeated on distinct lines of one file."""
    return validate.check_primary_keys(read_landing(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once into the landing tables."""
    return validate.repeated_lines(read_landing(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: distinct lines beside distinct IDs, exactly."""
    return validate.distinct_keys(read_landing(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: exact line count and an estimate of distinct IDs, from sketches kept per file."""
    return sketches.estimate_distinct_keys(sketches.sketch_keys(read_landing(spark, data_dir), _store(spark, data_dir)))


def load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: accepted, and the sorted codes of every rule it breaks."""
    return _judge(spark, data_dir).verdicts()


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: header verdict, stored rows, lines, copies and bad lines."""
    return _judge(spark, data_dir).file_report()


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line of every rejected load with its codes; return them read back.

    The rejected loads with their load-level reasons are written beside them.
    """
    judge = _judge(spark, data_dir)
    judge.freeze_verdicts()
    store = _store(spark, data_dir)
    run_id = store.new_run()
    store.write(run_id, "quarantined_lines", judge.quarantined_lines())
    store.write(run_id, "rejected_loads", judge.rejected_loads())
    store.commit(run_id, "quarantine")
    return store.read(run_id, "quarantined_lines")


# -- typed records ----------------------------------------------------------

def scan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice line typed, unparseable fields null, loads not judged."""
    return _judge(spark, data_dir).scanned(INVOICES)


def scan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment line typed, unparseable fields null, loads not judged."""
    return _judge(spark, data_dir).scanned(PAYMENTS)


def accepted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice records of every accepted load."""
    return _judge(spark, data_dir, frozen=True).accepted_invoices()


def accepted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payment records of every accepted load."""
    return _judge(spark, data_dir, frozen=True).accepted_payments()


# -- matching ---------------------------------------------------------------

def full_outer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-payment pairs per accepted load, unpaid and unmatched kept."""
    return match.full_outer_match(_rec(spark, data_dir).pairs)


def aligned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs laid out in eleven aligned columns with a merged invoice ID."""
    return match.aligned_pairs(_rec(spark, data_dir).pairs)


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of five statuses for every pair, by fixed precedence."""
    return match.classify(_rec(spark, data_dir).pairs)


def result_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reconciled rows in the report columns with the signed difference."""
    return _rec(spark, data_dir).details


def results_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the classified pairs as the view reconciliation_results and read it."""
    return reconciling.publish_view(match.classified(_rec(spark, data_dir).pairs))


def exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reconciled row that is not matched."""
    return _rec(spark, data_dir).exceptions()


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose quoted invoice does not exist in their load."""
    rec = _rec(spark, data_dir)
    return match.orphan_payments(rec.invoices, rec.payments)


def unpaid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that no payment of their load quotes."""
    rec = _rec(spark, data_dir)
    return match.unpaid_invoices(rec.invoices, rec.payments, rec.quoted)


def amount_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose invoice has another amount, currency ignored."""
    rec = _rec(spark, data_dir)
    return match.amount_disagreements(rec.invoices, rec.payments)


def currency_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose invoice has another stored currency, amount ignored."""
    rec = _rec(spark, data_dir)
    return match.currency_disagreements(rec.invoices, rec.payments)


# -- reports ----------------------------------------------------------------

def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load and occurring status: count, totals and difference."""
    return _rec(spark, data_dir).summary()


def ordered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status summary sorted by load and report rank."""
    return report.ordered_summary(_rec(spark, data_dir).summary())


def overall_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status summary over all accepted loads together."""
    return report.status_summary(_rec(spark, data_dir).details, by_load=False)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five zero-filled, labelled status counts per accepted load."""
    return _rec(spark, data_dir).status_counts()


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load: record counts beside the five status counts."""
    return _rec(spark, data_dir).headline_metrics()


def ordered_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reconciled rows in report order."""
    return report.ordered_details(_rec(spark, data_dir).details)


def results_to_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reconciled row rendered as one export CSV line."""
    return exports.results_to_csv_lines(_rec(spark, data_dir).details)


# -- loading, storing and auditing ------------------------------------------

def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load and dataset: distinct lines and exact unrounded amount."""
    return _rec(spark, data_dir).source_totals()


def load_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge, store and audit every load; control totals per accepted load and dataset."""
    return loading.load_and_verify(read_landing(spark, data_dir), _store(spark, data_dir)).controls


def stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load and dataset: records and amounts read back after storing."""
    outcome = loading.load_and_verify(read_landing(spark, data_dir), _store(spark, data_dir))
    return outcome.controls.select("load_id", "dataset", "database_rows", "database_amount")


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source against stored figures with equality flags."""
    return load_and_verify(spark, data_dir)


def control_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load: do all its control totals agree?"""
    return totals.control_verdict(load_and_verify(spark, data_dir))


def reload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored tables with the newest accepted load; the invoices read back."""
    return loading.reload_tables(read_landing(spark, data_dir), _store(spark, data_dir)).invoices()


def replace_corrected_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: its verdict, the newer upload that replaces it, and how many of its records stay stored."""
    return loading.replace_corrected_loads(read_landing(spark, data_dir), _store(spark, data_dir))


def create_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog's typed tables of accepted records when absent; per table its columns and rows.

    A table without rows receives the records of all accepted loads; one that has some is left alone.
    """
    root = state_root(spark, data_dir)
    database = f"ledger_{root.rsplit('/', 1)[1]}"
    loading.create_raw_tables(spark, database, f"{root}/catalog")
    judge = _judge(spark, data_dir, frozen=True)
    counts = []
    for name, records in (("raw_invoices", judge.accepted_invoices), ("raw_payments", judge.accepted_payments)):
        table = spark.table(f"{database}.{name}")
        if table.isEmpty():
            records().write.insertInto(f"{database}.{name}")
        counts.append(spark.table(f"{database}.{name}").agg(F.count("*").alias("stored_rows")).select(
            F.lit(name).alias("table_name"), F.lit(", ".join(table.columns)).alias("columns"), "stored_rows"))
    return counts[0].unionByName(counts[1])


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the current stored load in report order (its exceptions exported)."""
    outcome = reconciling.reconcile_report(spark, read_landing(spark, data_dir), _store(spark, data_dir))
    return outcome.summary


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload loaded, judged, matched and classified; rows in report order."""
    return reconciling.run_end_to_end(read_landing(spark, data_dir), _store(spark, data_dir)).rows


def review_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: verdict, headline counts, control verdict and exception count."""
    return reconciling.review_dashboard(read_landing(spark, data_dir), _store(spark, data_dir)).overview


def export_exceptions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted load's exceptions as CSV; rows written per load, read back."""
    rec = _rec(spark, data_dir)
    rec.judge.freeze_verdicts()
    store = _store(spark, data_dir)
    run_id = store.new_run()
    path = store.path(run_id, "exceptions")
    exports.export_exceptions(rec.loads, rec.exceptions(), path)
    store.commit(run_id, "exceptions_export")
    return exports.exported_counts(spark, rec.loads, path)


def write_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted load's stored records as CSV; the data lines read back."""
    judge = _judge(spark, data_dir)
    judge.freeze_verdicts()
    store = _store(spark, data_dir)
    run_id = store.new_run()
    path = store.path(run_id, "datasets")
    exports.write_datasets(judge.accepted_loads(), judge.accepted_invoices(), judge.accepted_payments(), path)
    store.commit(run_id, "dataset_csv")
    return exports.read_datasets(spark, path)


# -- streaming ------------------------------------------------------------------

def _streamed(spark: SparkSession, data_dir: str):
    from ledgermatch.streaming.ingest import LandingStream

    # One folder for each landing place: a stopped run is resumed by the next call.
    stream = LandingStream(spark, f"{state_root(spark, data_dir)}/stream")
    stream.run_available({
        "files": f"{data_dir}/source_files.parquet*",
        "invoices": f"{data_dir}/invoice_rows.parquet*",
        "payments": f"{data_dir}/payment_rows.parquet*",
    })
    stream.finish()
    return stream


def stream_ingest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing tables in; control totals of every accepted load."""
    stream = _streamed(spark, data_dir)
    accepted = stream.load_versions().filter("accepted").select("load_id")
    return stream.controls().join(accepted, "load_id", "left_semi")


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing tables in; zero-filled status counts per accepted load."""
    stream = _streamed(spark, data_dir)
    accepted = stream.load_versions().filter("accepted").select("load_id")
    return stream.status_counts().join(accepted, "load_id", "left_semi")


def stream_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing tables in; every exception of every complete, accepted load, once."""
    return _streamed(spark, data_dir).exceptions()


def stream_ingest_loads_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing tables and trailers in; per load whether it is complete, and its verdict once it is."""
    from ledgermatch.streaming.completion import CompletionStream

    stream = CompletionStream(spark, f"{state_root(spark, data_dir)}/completion")
    stream.run_available({
        "files": f"{data_dir}/source_files.parquet*",
        "invoices": f"{data_dir}/invoice_rows.parquet*",
        "payments": f"{data_dir}/payment_rows.parquet*",
        "trailers": f"{data_dir}/file_trailers.parquet*",
    })
    return stream.progress()


# -- follow-up reports ------------------------------------------------------------

def exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open exceptions per accepted load, status and age band past due, as of the load's last file."""
    from ledgermatch.functions.parsing import utc_date

    landing = read_landing(spark, data_dir)
    rec = Reconciliation.from_landing(landing)
    as_of = landing.files.groupBy("load_id").agg(utc_date(F.max("received_at")).alias("as_of_date"))
    return report.exception_aging(rec.details, as_of)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load and payment method: payments, matched ones and amounts."""
    return report.payment_method_mix(_rec(spark, data_dir).details)


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load, customer and currency: invoiced, paid, balance and open invoices."""
    rec = _rec(spark, data_dir)
    return receivables.customer_statements(rec.invoices, rec.payments)


def propose_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payment without an invoice, the invoice it most likely pays and on what basis."""
    rec = _rec(spark, data_dir)
    return receivables.propose_matches(rec.invoices, rec.payments, rec.quoted)


def merge_uploads_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one ledger of all accepted loads, re-sent records replacing earlier ones, and reconcile it."""
    run = loading.merge_loads(read_landing(spark, data_dir), _store(spark, data_dir))
    return ledger.reconcile_across_loads(run.invoices(), run.payments())


def repair_rejected_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected upload: its verdict once plain formatting slips are repaired, and how many lines that mended."""
    return loading.repair_rejected_loads(read_landing(spark, data_dir), _store(spark, data_dir))


def receivables_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, invoiced, received and closing balance per currency and month, over the merged ledger."""
    run = loading.merge_loads(read_landing(spark, data_dir), _store(spark, data_dir))
    return receivables.receivables_by_month(run.invoices(), run.payments())


def apply_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which invoices each payment of the merged ledger pays, its quoted one first, and what remains of it."""
    run = loading.merge_loads(read_landing(spark, data_dir), _store(spark, data_dir))
    return receivables.apply_payments(run.invoices(), run.payments())


def predict_payments(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """Per invoice of the merged ledger open on ``day``: how likely it is paid within 30 days, and whether it was."""
    run = loading.merge_loads(read_landing(spark, data_dir), _store(spark, data_dir))
    return forecast.predict_payments(run.invoices(), run.payments(), day)
