"""Seeded synthetic ledgers with planted anomaly bands.

Row n = 1..count gives invoice n and its payment n.  Values are pure
functions of (seed, n), drawn with :func:`seeded_draw`, so the same count
and seed give the same rows on any cluster layout.  Rows come from
``spark.range``, which Spark splits across tasks without a shuffle.

Anomalies sit at fixed positions: payments 1..a quote an orphan invoice ID,
a+1..2a pay half the invoice floored to a cent and 2a+1..3a are in EUR.
Reconciled, this gives count + a rows: count - 3a matched and a each of
missing_invoice, missing_payment, amount_mismatch and currency_mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.seeded import seeded_draw
from ledgermatch.schema import MONEY

# Defaults of the generator: ledger size, seed and anomalies of each type.
DEFAULT_COUNT = 1000
DEFAULT_SEED = 42
DEFAULT_ANOMALIES = 10

# The payment methods a generated payment uses.
PAYMENT_METHODS = ("bank_transfer", "card", "check")

FIRST_DAY = "2025-01-01"
DAYS_IN_YEAR = 365
TERM_DAYS = 30
MAX_LAG_DAYS = 45
MIN_CENTS, MAX_CENTS = 1_000, 500_000
CUSTOMERS = 100


def check_arguments(count: int, anomalies: int = 0) -> None:
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    if anomalies < 0:
        raise ValueError(f"anomalies per type cannot be negative, got {anomalies}")
    if 3 * anomalies > count:
        raise ValueError(f"count ({count}) must be at least three times the anomalies per type ({anomalies})")


def _padded(prefix: str, n: Column) -> Column:
    # format_string pads to six digits and widens past a million instead of truncating.
    return F.format_string(prefix + "%06d", n)


def _cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(MONEY)


def ledger_rows(spark: SparkSession, count: int, seed: int = DEFAULT_SEED, anomalies: int = 0,
                partitions: int | None = None) -> DataFrame:
    """One wide row per n with the invoice and payment fields, anomalies applied."""
    check_arguments(count, anomalies)
    n = F.col("n")
    base = spark.range(1, count + 1, numPartitions=partitions).select(F.col("id").alias("n"))
    invoice_date = F.date_add(F.lit(FIRST_DAY).cast("date"), seeded_draw(seed, "date", n, DAYS_IN_YEAR).cast("int"))
    cents = F.lit(MIN_CENTS) + seeded_draw(seed, "amount", n, MAX_CENTS - MIN_CENTS + 1)
    lag = seeded_draw(seed, "lag", n, MAX_LAG_DAYS + 1).cast("int")
    method = F.element_at(
        F.array(*[F.lit(m) for m in PAYMENT_METHODS]),
        (seeded_draw(seed, "method", n, len(PAYMENT_METHODS)) + 1).cast("int"),
    )
    a = F.lit(anomalies)
    rows = base.select(
        "n",
        _padded("INV-", n).alias("invoice_id"),
        F.format_string("CUST-%04d", F.lit(1) + seeded_draw(seed, "customer", n, CUSTOMERS)).alias("customer_id"),
        invoice_date.alias("invoice_date"),
        cents.alias("cents"),
        lag.alias("lag"),
        method.alias("payment_method"),
    )
    return rows.select(
        "n",
        "invoice_id",
        "customer_id",
        "invoice_date",
        F.date_add("invoice_date", TERM_DAYS).alias("due_date"),
        _cents_to_money(F.col("cents")).alias("amount"),
        F.lit("USD").alias("currency"),
        _padded("PAY-", n).alias("payment_id"),
        F.when(n <= a, _padded("INV-ORPHAN-", n)).otherwise(F.col("invoice_id")).alias("pay_invoice_id"),
        F.date_add("invoice_date", F.col("lag")).alias("payment_date"),
        F.when((n > a) & (n <= 2 * a), _cents_to_money(F.floor(F.col("cents") / 2)))
        .otherwise(_cents_to_money(F.col("cents"))).alias("pay_amount"),
        F.when((n > 2 * a) & (n <= 3 * a), F.lit("EUR")).otherwise(F.lit("USD")).alias("pay_currency"),
        "payment_method",
    )


def generate_invoices(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    return ledger_rows(spark, count, seed).select(
        "invoice_id", "customer_id", "invoice_date", "due_date", "amount", "currency"
    )


def _payments(rows: DataFrame) -> DataFrame:
    return rows.select(
        "payment_id",
        F.col("pay_invoice_id").alias("invoice_id"),
        "payment_date",
        F.col("pay_amount").alias("amount"),
        F.col("pay_currency").alias("currency"),
        "payment_method",
    )


def generate_payments(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """One payment per invoice, in full and in its currency."""
    return _payments(ledger_rows(spark, count, seed))


def inject_anomalies(spark: SparkSession, count: int, seed: int = DEFAULT_SEED,
                     anomalies: int = DEFAULT_ANOMALIES) -> DataFrame:
    """The generated payments with the three anomaly bands planted."""
    return _payments(ledger_rows(spark, count, seed, anomalies))


def check_generated_shape(spark: SparkSession, count: int, seed: int = DEFAULT_SEED,
                          anomalies: int = DEFAULT_ANOMALIES) -> DataFrame:
    """The rules of :func:`broken_shapes` over the ledgers generated for these arguments."""
    return broken_shapes(ledger_rows(spark, count, seed, anomalies))


def broken_shapes(rows: DataFrame) -> DataFrame:
    """One row per n and broken rule: 'term', 'lag' or 'places'.

    ``rows`` pairs each invoice (n, invoice_date, due_date, amount) with its
    payment (payment_date, pay_amount).  The term is 30 days, the lag 0 to 45
    days, and both amounts have exactly two decimal places as text.
    """
    two_places = r"^-?[0-9]+\.[0-9]{2}$"
    lag = F.datediff("payment_date", "invoice_date")
    rules = F.array(
        F.when(F.datediff("due_date", "invoice_date") != TERM_DAYS, F.lit("term")),
        F.when((lag < 0) | (lag > MAX_LAG_DAYS), F.lit("lag")),
        F.when(
            ~F.col("amount").cast("string").rlike(two_places) | ~F.col("pay_amount").cast("string").rlike(two_places),
            F.lit("places"),
        ),
    )
    return rows.select("n", F.explode(F.array_compact(rules)).alias("rule"))


def write_test_ledgers(invoices: DataFrame, payments: DataFrame, path: str) -> tuple[str, str]:
    """Write generated ledgers as CSV datasets with their headers.

    Returns the invoices and payments folder paths.  Generated values hold
    no commas, quotes or nulls, so Spark's CSV writer renders them as the
    upload format expects.
    """
    paths = (f"{path}/invoices", f"{path}/payments")
    for df, target in zip((invoices, payments), paths):
        df.write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(target)
    return paths


def read_test_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV dataset written by :func:`write_test_ledgers` with a fixed schema."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
