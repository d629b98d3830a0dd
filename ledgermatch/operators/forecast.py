"""Cash planning: how likely each open invoice is to be paid soon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.session import materialize

#: A load's own share of paid invoices counts against this many invoices that pay as the whole ledger does.
PRIOR_INVOICES = 20
#: No load is taken to have all of its invoices paid for certain.
MOST_PAID = 0.999


def _issued(invoices: DataFrame, payments: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Invoices dated up to ``day``: their age, after how many days they were paid if that is known, and what followed."""
    first = payments.groupBy("invoice_id").agg(F.min("payment_date").alias("first_paid"))
    known = F.col("first_paid") <= F.lit(day)
    return (invoices.filter(F.col("invoice_date") <= F.lit(day)).join(first, "invoice_id", "left").select(
        "load_id", "invoice_id", "customer_id", "amount", "currency",
        F.datediff(F.lit(day), "invoice_date").alias("age"),
        F.when(known, F.greatest(F.lit(0), F.datediff("first_paid", "invoice_date"))).alias("paid_after"),
        F.coalesce(F.col("first_paid").between(F.lit(day + dt.timedelta(1)), F.lit(day + dt.timedelta(horizon))),
                   F.lit(False)).alias("paid")))


def payment_curve(issued: DataFrame, horizon: int) -> DataFrame:
    """Per age in days, the share of the invoices ever paid that are paid by then, and ``horizon`` days later.

    A life table: each day's payments are set against the invoices still open and
    old enough to be seen on it, so recent invoices count for as long as they
    are known.  ``paid_share`` is the share of all invoices that are ever paid.
    One row per day, however many invoices there are; the windows run over those rows alone.
    """
    ended = issued.groupBy(F.coalesce("paid_after", "age").alias("age")).agg(
        F.count("*").alias("ended"), F.count("paid_after").alias("n_paid"))
    days = issued.agg(F.max("age").alias("last")).filter("last is not null").select(
        F.explode(F.sequence(F.lit(0), F.col("last") + horizon)).alias("age"))
    onwards = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One invoice more that is never paid keeps the share above zero.
    stays_open = 1 - F.coalesce("n_paid", F.lit(0)) / (F.coalesce(F.sum("ended").over(onwards), F.lit(0)) + 1)
    by_age = days.join(ended, "age", "left").withColumn("stays_open", stays_open)
    by_age = by_age.withColumn("paid_by", 1 - F.exp(F.sum(F.log("stays_open")).over(so_far)))
    everything = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.max("paid_by").over(everything)
    part = lambda paid_by: F.coalesce(F.try_divide(paid_by, share), F.lit(0.0))
    return by_age.select("age", share.alias("paid_share"), part(F.col("paid_by")).alias("by_now"),
                         part(F.lead("paid_by", horizon).over(Window.orderBy("age"))).alias("by_then"))


def predict_payments(invoices: DataFrame, payments: DataFrame, day: dt.date, horizon: int = 30) -> DataFrame:
    """For every invoice open on ``day``, the probability that a payment quotes it within ``horizon`` days, and whether one did.

    Open are invoices dated up to ``day`` that no payment dated up to then
    quotes; amounts and currencies do not matter.  Probabilities rest only on
    records dated up to ``day``.  They combine how long paid invoices take
    (:func:`payment_curve`) with how many invoices of the same load are paid at all: the
    longer an invoice stays open, the likelier it is one of those that never are.
    """
    issued = materialize(_issued(invoices, payments, day, horizon), "issued-invoices")
    curve = materialize(payment_curve(issued, horizon), "payment-curve")
    # Per load and age first, so that the curve meets few rows.
    loads = (issued.groupBy("load_id", "age").agg(F.count("*").alias("n"), F.count("paid_after").alias("n_paid"))
             .join(curve, "age").groupBy("load_id")
             .agg(F.sum("n_paid").alias("n_paid"), F.sum(F.col("n") * F.col("by_now")).alias("due"),
                  F.max("paid_share").alias("paid_share"))
             .select("load_id", F.least(F.lit(MOST_PAID), (F.col("n_paid") + PRIOR_INVOICES * F.col("paid_share"))
                                        / (F.col("due") + PRIOR_INVOICES)).alias("ever_paid")))
    ever = F.col("ever_paid")
    probability = ever * (F.col("by_then") - F.col("by_now")) / (1 - ever * F.col("by_now"))
    return (issued.filter("paid_after is null").join(curve, "age").join(materialize(loads, "paid-shares"), "load_id")
            .select("invoice_id", "customer_id", "amount", "currency", probability.alias("probability"), "paid"))
