"""Pairing invoices with payments and classifying every pair.

Within each load, a payment pairs with the invoice whose ``invoice_id``
equals its quoted ``invoice_id`` exactly.  An invoice with k payments gives
k rows, an unpaid invoice one row with the payment side null and a payment
quoting no invoice one row with the invoice side null.

The full outer join is expressed as two joins, because adaptive execution
can split a skewed partition of a left outer join but never of a full outer
join, and one quoted invoice ID may carry a large share of all payments:

* payments LEFT JOIN invoices on (load_id, invoice_id) gives every payment,
  paired or not; a hot quoted ID sits on the splittable left side;
* invoices LEFT ANTI JOIN the distinct quoted (load_id, invoice_id) keys of
  the payments gives the unpaid invoices; the distinct keys are
  pre-aggregated map-side, so a hot key shrinks to one row per map task.

Their union equals the full outer join row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.schema import DIFFERENCE, MONEY

PAIR_COLUMNS = (
    "load_id",
    "inv_invoice_id",
    "pay_invoice_id",
    "payment_id",
    "customer_id",
    "invoice_date",
    "due_date",
    "payment_date",
    "invoice_amount",
    "payment_amount",
    "invoice_currency",
    "payment_currency",
    "payment_method",
)


def _invoice_side(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "load_id",
        F.col("invoice_id").alias("inv_invoice_id"),
        "customer_id",
        "invoice_date",
        "due_date",
        F.col("amount").alias("invoice_amount"),
        F.col("currency").alias("invoice_currency"),
    )


def _payment_side(payments: DataFrame) -> DataFrame:
    return payments.select(
        "load_id",
        F.col("invoice_id").alias("pay_invoice_id"),
        "payment_id",
        "payment_date",
        F.col("amount").alias("payment_amount"),
        F.col("currency").alias("payment_currency"),
        "payment_method",
    )


def match_pairs(invoices: DataFrame, payments: DataFrame, quoted: DataFrame | None = None) -> DataFrame:
    """Full outer match of stored invoices and payments within each load.

    ``invoices`` has the stored invoice columns and ``payments`` the stored
    payment columns, both with ``load_id``; invoice IDs are unique per load.
    ``quoted`` optionally gives the (load_id, invoice_id) pairs the payments
    quote, from any source that has them (copies do not matter).
    Returns :data:`PAIR_COLUMNS`, with the unmerged keys of both sides.
    """
    inv = _invoice_side(invoices)
    pay = _payment_side(payments)
    paid = pay.join(
        inv,
        (pay["load_id"] == inv["load_id"]) & (pay["pay_invoice_id"] == inv["inv_invoice_id"]),
        "left",
    ).select(pay["load_id"], *[c for c in PAIR_COLUMNS if c != "load_id"])
    if quoted is None:
        quoted = payments.select("load_id", "invoice_id")
    quoted = quoted.select("load_id", F.col("invoice_id").alias("inv_invoice_id")).distinct()
    unpaid = inv.join(quoted, ["load_id", "inv_invoice_id"], "left_anti")
    unpaid = unpaid.select(
        *[
            F.col(c) if c in unpaid.columns else F.lit(None).cast(paid.schema[c].dataType).alias(c)
            for c in PAIR_COLUMNS
        ]
    )
    return paid.unionByName(unpaid)


def full_outer_match(pairs: DataFrame) -> DataFrame:
    return pairs.select("load_id", "inv_invoice_id", "pay_invoice_id", "payment_id")


def aligned_pairs(pairs: DataFrame) -> DataFrame:
    """Eleven aligned columns with one merged invoice ID; absent sides stay null."""
    return pairs.select(
        "load_id",
        F.coalesce("inv_invoice_id", "pay_invoice_id").alias("invoice_id"),
        *PAIR_COLUMNS[3:],
    )


def status(pairs: DataFrame):
    """The first rule that applies, tested on the unmerged keys.

    Currency is tested before amount; equality is exact.
    """
    return (
        F.when(F.col("inv_invoice_id").isNull(), "missing_invoice")
        .when(F.col("pay_invoice_id").isNull(), "missing_payment")
        .when(F.col("invoice_currency") != F.col("payment_currency"), "currency_mismatch")
        .when(F.col("invoice_amount") != F.col("payment_amount"), "amount_mismatch")
        .otherwise("matched")
    )


def classified(pairs: DataFrame) -> DataFrame:
    """Aligned pairs with ``reconciliation_status`` appended."""
    return pairs.select(
        "load_id",
        F.coalesce("inv_invoice_id", "pay_invoice_id").alias("invoice_id"),
        *PAIR_COLUMNS[3:],
        status(pairs).alias("reconciliation_status"),
    )


def classify(pairs: DataFrame) -> DataFrame:
    return classified(pairs).select("load_id", "invoice_id", "payment_id", "reconciliation_status")


def amount_difference():
    """Payment minus invoice, an absent side counting as zero."""
    zero = F.lit(0).cast(MONEY)
    return (F.coalesce(F.col("payment_amount"), zero) - F.coalesce(F.col("invoice_amount"), zero)).cast(DIFFERENCE)


def result_details(pairs: DataFrame) -> DataFrame:
    """All reconciled rows in the thirteen report columns plus ``load_id``."""
    c = classified(pairs)
    return c.select(
        "load_id",
        "reconciliation_status",
        "invoice_id",
        *PAIR_COLUMNS[3:],
        amount_difference().alias("amount_difference"),
    )


def exceptions(details: DataFrame) -> DataFrame:
    """Every reconciled row that is not matched."""
    return details.filter(F.col("reconciliation_status") != "matched")


# -- one-sided questions: each is a semi or anti join, never the full match --

def orphan_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose quoted invoice does not exist in their load."""
    keys = invoices.select("load_id", "invoice_id")
    return payments.join(keys, ["load_id", "invoice_id"], "left_anti").select(*payments.columns)


def unpaid_invoices(invoices: DataFrame, payments: DataFrame, quoted: DataFrame | None = None) -> DataFrame:
    """Invoices no payment of their load quotes (quoted keys pre-aggregated)."""
    quoted = (payments if quoted is None else quoted).select("load_id", "invoice_id").distinct()
    return invoices.join(quoted, ["load_id", "invoice_id"], "left_anti").select(*invoices.columns)


def _with_invoice(invoices: DataFrame, payments: DataFrame, column: str) -> DataFrame:
    inv = invoices.select("load_id", "invoice_id", F.col(column).alias(f"invoice_{column}"))
    return payments.join(inv, ["load_id", "invoice_id"], "inner")


def amount_disagreements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose invoice exists in the load with another amount, any currency.

    Invoice IDs are unique per load, so the inner join gives each payment at
    most once.
    """
    return _with_invoice(invoices, payments, "amount").filter(
        F.col("amount") != F.col("invoice_amount")
    ).select("load_id", "payment_id", "invoice_id", "amount", "currency", "invoice_amount")


def currency_disagreements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose invoice exists in the load with another stored currency, any amount."""
    return _with_invoice(invoices, payments, "currency").filter(
        F.col("currency") != F.col("invoice_currency")
    ).select("load_id", "payment_id", "invoice_id", "amount", "currency", "invoice_currency")


def disagreement_counts(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Two rows: payments whose invoice differs in amount, and in currency.

    Each test stands alone, so a payment wrong in both counts in both rows.
    One join and one pass: both counts are conditional counts of the same
    paired rows.
    """
    inv = invoices.select(
        "load_id", "invoice_id", F.col("amount").alias("invoice_amount"), F.col("currency").alias("invoice_currency")
    )
    paired = payments.join(inv, ["load_id", "invoice_id"], "inner")
    counts = paired.agg(
        F.count_if(F.col("amount") != F.col("invoice_amount")).alias("amount"),
        F.count_if(F.col("currency") != F.col("invoice_currency")).alias("currency"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("amount").alias("test"), F.col("amount").alias("payments")),
                F.struct(F.lit("currency").alias("test"), F.col("currency").alias("payments")),
            )
        ).alias("t")
    ).select("t.test", "t.payments")
