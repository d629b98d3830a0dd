"""One ledger over all loads, in which a re-sent record replaces the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators import match


def newest_records(records: DataFrame, key: str) -> DataFrame:
    """The record of the newest load for every ``key``.

    ``records`` has load_id and latest_received_at, when the load's last file
    arrived; ties go to the larger load_id.  Merging the result with records
    that it already covers changes nothing, in whatever order loads come.
    """
    newest = F.max_by(F.struct(*records.columns), F.struct("latest_received_at", "load_id"))
    return records.groupBy(key).agg(newest.alias("newest")).select("newest.*")


def reconcile_across_loads(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs, unpaid invoices and payments without an invoice, whatever load each side came from.

    Both tables should be stored ones: then Spark can split the payments that
    quote one ID.  As within a load, a left join and an anti join stand for
    the full outer join, which could not be split.
    """
    inv = invoices.select(
        F.col("invoice_id").alias("inv_invoice_id"), F.col("load_id").alias("invoice_load_id"),
        F.col("amount").alias("invoice_amount"), F.col("currency").alias("invoice_currency"))
    pay = payments.select(
        F.col("invoice_id").alias("pay_invoice_id"), "payment_id", F.col("load_id").alias("payment_load_id"),
        F.col("amount").alias("payment_amount"), F.col("currency").alias("payment_currency"))
    paired = pay.join(inv, F.col("pay_invoice_id") == F.col("inv_invoice_id"), "left")
    quoted = pay.select(F.col("pay_invoice_id").alias("inv_invoice_id")).distinct()
    pairs = paired.unionByName(inv.join(quoted, "inv_invoice_id", "left_anti"), allowMissingColumns=True)
    return pairs.select(
        F.coalesce("inv_invoice_id", "pay_invoice_id").alias("invoice_id"), "payment_id",
        match.status(pairs).alias("reconciliation_status"), "invoice_load_id", "payment_load_id",
        "invoice_amount", "payment_amount", match.amount_difference().alias("amount_difference"))
