"""Follow-up on open receivables: customer statements, applied and unapplied payments, and balances by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.operators import match
from ledgermatch.schema import MONEY, TOTAL, TOTAL_DIFFERENCE
from ledgermatch.session import materialize

#: Whole invoice IDs are looked for among the runs of these characters.
WORD = "[A-Za-z0-9-]+"


def customer_statements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per load, customer and invoice currency: invoiced, paid, balance and how many invoices stay open.

    Payments count towards the invoice they quote if they are in its currency,
    and several may settle it together.  They are summed per invoice before the
    join, so each invoice meets at most one row.
    """
    key = ["load_id", "invoice_id", "currency"]
    paid = payments.groupBy(*key).agg(F.sum("amount").alias("paid"))
    settled = invoices.join(paid, key, "left").withColumn("paid", F.coalesce("paid", F.lit(0).cast(TOTAL)))
    return (
        settled.groupBy("load_id", "customer_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.sum("amount").cast(TOTAL).alias("invoiced"),
            F.sum("paid").cast(TOTAL).alias("paid"),
            F.count_if(F.col("amount") != F.col("paid")).alias("open_count"),
        )
        .withColumn("balance", (F.col("invoiced") - F.col("paid")).cast(TOTAL_DIFFERENCE))
        .select("load_id", "customer_id", "currency", "invoice_count", "invoiced", "paid", "balance", "open_count")
    )


def _first_due(invoices: DataFrame, *key: str) -> DataFrame:
    """Per key the invoice due first, ties going to the smallest ID, as ``first`` (due_date, invoice_id)."""
    return invoices.groupBy(*key).agg(F.min(F.struct("due_date", "invoice_id")).alias("first"))


def propose_matches(invoices: DataFrame, payments: DataFrame, quoted: DataFrame | None = None) -> DataFrame:
    """For each payment without an invoice, the invoice of its load that it most likely pays.

    An invoice whose ID stands as a word in the quoted text comes first (basis
    ``reference``), then an unpaid one of the same amount and currency (basis
    ``amount``).  Candidates are reduced to one row per quoted text, and per
    amount, and stored before the payments join them: a placeholder that many
    payments quote is searched once, and Spark can split its payments.
    """
    orphans = materialize(match.orphan_payments(invoices, payments), "orphan-payments")
    named = _first_due(invoices.filter(F.col("invoice_id").rlike(f"^{WORD}$"))
                       .withColumn("word", F.lower("invoice_id")), "load_id", "word")
    words = (orphans.select("load_id", "invoice_id").distinct()
             .withColumn("word", F.explode(F.regexp_extract_all("invoice_id", F.lit(WORD), F.lit(0))))
             .withColumn("word", F.lower("word")))
    references = materialize(
        words.join(named, ["load_id", "word"]).groupBy("load_id", "invoice_id")
        .agg(F.min("first")["invoice_id"].alias("referred")), "references")
    amounts = materialize(
        _first_due(match.unpaid_invoices(invoices, payments, quoted), "load_id", "amount", "currency")
        .select("load_id", "amount", "currency", F.col("first.invoice_id").alias("same_amount")), "unpaid-amounts")
    return (
        orphans.join(references, ["load_id", "invoice_id"], "left")
        .join(amounts, ["load_id", "amount", "currency"], "left")
        .select(
            "load_id", "payment_id", F.col("invoice_id").alias("quoted_id"),
            F.coalesce("referred", "same_amount").alias("proposed_invoice_id"),
            F.when(F.col("referred").isNotNull(), "reference")
            .when(F.col("same_amount").isNotNull(), "amount").alias("basis"),
        )
    )


def receivables_by_month(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per currency and month: opening balance, invoiced, received and closing balance; months without records included.

    Records are summed per month first, so the running balance goes over a few rows per currency.
    """
    month = lambda date: F.trunc(date, "month").alias("month")
    zero = F.lit(0).cast(TOTAL)
    sums = (invoices.select("currency", month("invoice_date"), F.col("amount").alias("invoiced"), zero.alias("received"))
            .unionByName(payments.select("currency", month("payment_date"), zero.alias("invoiced"), F.col("amount").alias("received")))
            .groupBy("currency", "month").agg(F.sum("invoiced").cast(TOTAL).alias("invoiced"), F.sum("received").cast(TOTAL).alias("received")))
    months = sums.groupBy("currency").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "currency", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    rows = months.join(sums, ["currency", "month"], "left").select(
        "currency", "month", *(F.coalesce(c, zero).alias(c) for c in ("invoiced", "received")))
    so_far = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("invoiced") - F.col("received")).over(so_far).cast(TOTAL_DIFFERENCE)
    return rows.withColumn("closing", closing).select(
        "currency", "month", (F.col("closing") - F.col("invoiced") + F.col("received")).cast(TOTAL_DIFFERENCE).alias("opening"),
        "invoiced", "received", "closing")


def apply_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """What each payment pays: the invoice it quotes, then the customer's oldest open invoices in its currency.

    Only amounts above zero count, and only payments that quote such an
    invoice.  One row per payment and invoice it pays (``quoted`` tells whether it
    quotes it); what remains of a payment has a row without an invoice.

    Payments and open invoices of a customer are laid end to end on two lines of
    money.  Whatever lies side by side belongs together, so one sort per customer
    and currency finds all shares without comparing every payment with every invoice.
    """
    inv = invoices.filter("amount > 0").select("invoice_id", "customer_id", F.col("currency").alias("billed_in"), "due_date",
                                               F.col("amount").cast(TOTAL).alias("owed"))
    pay = payments.filter("amount > 0").select("payment_id", "invoice_id", "payment_date", "currency",
                                               F.col("amount").cast(TOTAL).alias("paid")).join(inv, "invoice_id")
    up_to = lambda by, order: Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(TOTAL)
    # An invoice is settled in the order of its payments in its own currency.
    same = F.col("currency") == F.col("billed_in")
    before = F.sum(F.when(same, F.col("paid")).otherwise(zero)).over(up_to(["invoice_id"], ["payment_date", "payment_id"])) - F.col("paid")
    first = pay.withColumn("applied", F.when(same, F.greatest(zero, F.least("paid", F.col("owed") - before))).otherwise(zero).cast(TOTAL))
    first = materialize(first, "quoted-invoices-paid")
    settled = first.groupBy("invoice_id").agg(F.sum("applied").alias("settled"))
    still_open = (inv.join(settled, "invoice_id", "left").withColumn("rest", F.col("owed") - F.coalesce("settled", zero))
                  .filter("rest > 0").withColumnRenamed("billed_in", "currency"))
    surplus = first.withColumn("rest", F.col("paid") - F.col("applied")).filter("rest > 0")
    group = ["customer_id", "currency"]
    nobody = F.lit(None).cast("string")
    ends = (surplus.select(*group, F.sum("rest").over(up_to(group, ["payment_date", "payment_id"])).alias("end"), "payment_id",
                           nobody.alias("invoice_id"))
            .unionByName(still_open.select(*group, F.sum("rest").over(up_to(group, ["due_date", "invoice_id"])).alias("end"),
                                           nobody.alias("payment_id"), "invoice_id"))
            .groupBy(*group, "end").agg(F.max("payment_id").alias("payment_id"), F.max("invoice_id").alias("invoice_id")))
    # From the far end back, the last payment and invoice seen are those that lie here.
    back = Window.partitionBy(*group).orderBy(F.desc("end"))
    here = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = ends.select(F.last("payment_id", ignorenulls=True).over(here).alias("payment_id"),
                         F.last("invoice_id", ignorenulls=True).over(here).alias("invoice_id"),
                         (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("applied")).filter("payment_id is not null")
    shares = shares.groupBy("payment_id", "invoice_id").agg(F.sum("applied").alias("applied")).withColumn(
        "quoted", F.when(F.col("invoice_id").isNotNull(), F.lit(False)))
    quoted = first.filter("applied > 0").withColumn("quoted", F.lit(True))
    columns = ("payment_id", "invoice_id", "quoted", F.col("applied").cast(MONEY).alias("applied"))
    return quoted.select(*columns).unionByName(shares.select(*columns))
