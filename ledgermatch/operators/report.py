"""Summaries, counts and orderings of reconciled rows.

Every aggregate here groups by a load and/or a status, so it runs as a
partial aggregation on each map task followed by a small final merge; the
shuffled data is at most one row per task per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.ranks import dashboard_rows, report_rank
from ledgermatch.schema import DASHBOARD, TOTAL, TOTAL_DIFFERENCE


def _totals():
    zero = F.lit(0).cast(TOTAL)
    invoice_total = F.coalesce(F.sum("invoice_amount"), zero).cast(TOTAL)
    payment_total = F.coalesce(F.sum("payment_amount"), zero).cast(TOTAL)
    return [
        F.count(F.lit(1)).alias("row_count"),
        invoice_total.alias("invoice_total"),
        payment_total.alias("payment_total"),
    ]


def _with_difference(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "difference", (F.col("payment_total") - F.col("invoice_total")).cast(TOTAL_DIFFERENCE)
    )


def status_summary(details: DataFrame, by_load: bool = True) -> DataFrame:
    """Per (load and) occurring status: rows, invoice total, payment total, difference.

    An invoice with two payments is counted twice; currencies are added
    without conversion; statuses with no rows are omitted.
    """
    keys = ["load_id", "reconciliation_status"] if by_load else ["reconciliation_status"]
    return _with_difference(details.groupBy(*keys).agg(*_totals()))


def ordered_summary(summary: DataFrame) -> DataFrame:
    """The summary in report order (by load first when it has ``load_id``)."""
    keys = (["load_id"] if "load_id" in summary.columns else []) + [report_rank(F.col("reconciliation_status"))]
    return summary.orderBy(*keys)


def ordered_details(details: DataFrame) -> DataFrame:
    """Rows in report order: load, status rank, invoice ID, payment ID (nulls last).

    The sort range-partitions on the whole key, so a hot invoice ID is split
    across tasks by its payment IDs.
    """
    keys = ["load_id"] if "load_id" in details.columns else []
    return details.orderBy(
        *keys,
        report_rank(F.col("reconciliation_status")),
        F.col("invoice_id").asc_nulls_last(),
        F.col("payment_id").asc_nulls_last(),
    )


def status_counts(details: DataFrame, loads: DataFrame) -> DataFrame:
    """Five labelled rows per load in dashboard order, zero-filled.

    ``loads`` lists the loads to report (one row per ``load_id``); each is
    expanded into its five status rows by exploding a constant array, and
    the counts are left-joined on (load_id, status).
    """
    counts = details.groupBy("load_id", "reconciliation_status").agg(F.count(F.lit(1)).alias("row_count"))
    grid = loads.select("load_id", F.explode(dashboard_rows()).alias("s")).select("load_id", "s.*")
    return grid.join(counts, ["load_id", "reconciliation_status"], "left").select(
        "load_id",
        "reconciliation_status",
        "label",
        "dashboard_rank",
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
    )


def status_count_columns(details: DataFrame) -> DataFrame:
    """One wide row per load with a count column per status (0 when none)."""
    return details.groupBy("load_id").agg(
        *[
            F.count_if(F.col("reconciliation_status") == status).alias(status)
            for status, _ in DASHBOARD
        ]
    )


def headline_metrics(details: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Per load: stored invoice and payment counts beside the five status counts.

    ``stored_counts`` has load_id, invoice_count, payment_count for every
    load to report.
    """
    zero = F.lit(0).cast("bigint")
    statuses = [s for s, _ in DASHBOARD]
    return stored_counts.join(status_count_columns(details), "load_id", "left").select(
        "load_id",
        "invoice_count",
        "payment_count",
        *[F.coalesce(F.col(s), zero).alias(s) for s in statuses],
    )


# Age bands of open exceptions, by days past the invoice due date.
AGING_BANDS = ("not_due", "1-30", "31-60", "61-90", "over_90", "no_invoice")


def exception_aging(details: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per load, status and age band: open exceptions and their signed amount.

    ``as_of`` has load_id and as_of_date (the day the load's files were in).
    Age is as_of_date minus due_date; rows without an invoice have no due
    date and fall in 'no_invoice'.
    """
    days = F.datediff(F.col("as_of_date"), F.col("due_date"))
    band = (
        F.when(F.col("due_date").isNull(), "no_invoice")
        .when(days <= 0, "not_due")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("over_90")
    )
    rows = details.filter(F.col("reconciliation_status") != "matched").join(as_of, "load_id")
    return rows.groupBy("load_id", "reconciliation_status", band.alias("aging_band")).agg(
        F.count(F.lit(1)).alias("exceptions"),
        F.sum("amount_difference").cast(TOTAL).alias("amount_difference"),
    )


def payment_method_mix(details: DataFrame) -> DataFrame:
    """Per load and payment method: paid rows, how many matched, and amounts paid.

    Shows which payment channels break matching.  Unpaid invoices carry no
    method and are left out.
    """
    paid = details.filter(F.col("payment_id").isNotNull())
    return paid.groupBy("load_id", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("reconciliation_status") == "matched").alias("matched"),
        F.sum("payment_amount").cast(TOTAL).alias("payment_total"),
        F.sum(F.when(F.col("reconciliation_status") != "matched", F.col("payment_amount")).otherwise(0)).cast(TOTAL)
        .alias("unmatched_total"),
    )
