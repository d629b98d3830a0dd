"""Reconciliation jobs over stored records: report, end-to-end run, dashboard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import match, report, totals
from ledgermatch.plans import exports
from ledgermatch.plans.load import LoadOutcome, StoredRun, load_and_verify, reload_tables
from ledgermatch.plans.pipeline import Reconciliation
from ledgermatch.schema import ALIGNED_FIELDS, EXPORT_FIELDS
from ledgermatch.sources.landing import Landing
from ledgermatch.sources.snapshots import SnapshotStore

VIEW_NAME = "reconciliation_results"
VIEW_COLUMNS = ("load_id", *ALIGNED_FIELDS, "reconciliation_status")


def stored_reconciliation(run: StoredRun) -> Reconciliation:
    return Reconciliation(run.invoices(), run.payments(), run.loads())


def publish_view(rows: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Define or replace the named view of classified pairs; returns it read in full."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


@dataclass
class ReportOutcome:
    summary: DataFrame
    export_path: str
    exported_rows: int


def reconcile_report(spark: SparkSession, landing: Landing, store: SnapshotStore) -> ReportOutcome:
    """Reconcile the current stored load: summary in report order plus exception export.

    The current load is stored first (full refresh), then the view is
    published over it, the summary is read from the view and the exceptions
    are exported; the exported count is read back from the written export.
    """
    return report_stored(spark, reload_tables(landing, store), by_load=False)


def report_stored(spark: SparkSession, run: StoredRun, by_load: bool = True) -> ReportOutcome:
    """The same report from stored tables alone, with any corrections made in them; no upload is read.

    The classified rows are stored once; the view, the summary and the export all read them.
    """
    store, export_run = run.store, run.store.new_run()
    store.write(export_run, "details", stored_reconciliation(run).details)
    details = store.read(export_run, "details")
    view = publish_view(details.select(*VIEW_COLUMNS))
    summary = report.ordered_summary(report.status_summary(view, by_load=by_load))
    path = store.path(export_run, "exceptions")
    exports.export_exceptions(run.loads(), match.exceptions(details), path)
    store.commit(export_run, "report_export")
    counted = exports.read_per_load(spark, path, EXPORT_FIELDS).count()
    return ReportOutcome(summary, path, counted)


@dataclass
class EndToEnd:
    load: LoadOutcome
    rows: DataFrame


def run_end_to_end(landing: Landing, store: SnapshotStore) -> EndToEnd:
    """Load, validate, match and classify every upload; rows in report order."""
    outcome = load_and_verify(landing, store)
    rec = stored_reconciliation(outcome.run)
    return EndToEnd(outcome, report.ordered_details(rec.details))


@dataclass
class Dashboard:
    """The review page's figures for every upload."""

    overview: DataFrame
    audit: DataFrame
    status_counts: DataFrame
    exceptions: DataFrame
    csv_lines: DataFrame


def review_dashboard(landing: Landing, store: SnapshotStore) -> Dashboard:
    outcome = load_and_verify(landing, store)
    rec = stored_reconciliation(outcome.run)
    stored_counts = (
        outcome.controls.groupBy("load_id")
        .agg(
            F.sum(F.when(F.col("dataset") == "invoices", F.col("database_rows"))).alias("invoice_count"),
            F.sum(F.when(F.col("dataset") == "payments", F.col("database_rows"))).alias("payment_count"),
        )
    )
    headline = rec.headline_metrics(stored_counts)
    verdict = totals.control_verdict(outcome.controls)
    exceptions_sorted = report.ordered_details(rec.exceptions())
    exception_counts = rec.exceptions().groupBy("load_id").agg(F.count(F.lit(1)).alias("exceptions"))
    overview = (
        outcome.verdicts.join(headline, "load_id", "left")
        .join(verdict, "load_id", "left")
        .join(exception_counts, "load_id", "left")
        .withColumn("exceptions", F.when(F.col("accepted"), F.coalesce("exceptions", F.lit(0).cast("bigint"))))
    )
    return Dashboard(
        overview=overview,
        audit=outcome.controls,
        status_counts=rec.status_counts(),
        exceptions=exceptions_sorted,
        csv_lines=exports.results_to_csv_lines(exceptions_sorted),
    )
