"""Control totals: what each load's source files say against what was stored.

Source figures count distinct lines and add the written amounts exactly,
before rounding.  Stored figures are read back from the written records.
A disagreement is reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.schema import RAW_TOTAL, TOTAL


def _per_dataset(loads: DataFrame) -> DataFrame:
    """Two rows per load, one per dataset, without a join."""
    return loads.select("load_id", F.explode(F.array(F.lit("invoices"), F.lit("payments"))).alias("dataset"))


def source_totals(loads: DataFrame, invoice_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Per load and dataset: distinct source lines and the exact unrounded amount sum.

    The line frames have load_id and raw_amount, one row per distinct line.
    """
    def agg(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("load_id").agg(
            F.count(F.lit(1)).alias("source_rows"), F.sum("raw_amount").alias("source_amount")
        ).withColumn("dataset", F.lit(name))

    sums = agg(invoice_lines, "invoices").unionByName(agg(payment_lines, "payments"))
    return _per_dataset(loads).join(sums, ["load_id", "dataset"], "left").select(
        "load_id",
        "dataset",
        F.coalesce("source_rows", F.lit(0).cast("bigint")).alias("source_rows"),
        F.coalesce("source_amount", F.lit(0)).cast(RAW_TOTAL).alias("source_amount"),
    )


def stored_totals(loads: DataFrame, stored_invoices: DataFrame, stored_payments: DataFrame) -> DataFrame:
    """Per load and dataset: stored records and the sum of their rounded amounts."""
    def agg(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("load_id").agg(
            F.count(F.lit(1)).alias("database_rows"), F.sum("amount").alias("database_amount")
        ).withColumn("dataset", F.lit(name))

    sums = agg(stored_invoices, "invoices").unionByName(agg(stored_payments, "payments"))
    return _per_dataset(loads).join(sums, ["load_id", "dataset"], "left").select(
        "load_id",
        "dataset",
        F.coalesce("database_rows", F.lit(0).cast("bigint")).alias("database_rows"),
        F.coalesce("database_amount", F.lit(0)).cast(TOTAL).alias("database_amount"),
    )


def control_totals(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Source against stored figures with exact equality flags."""
    return source.join(stored, ["load_id", "dataset"], "inner").select(
        "load_id",
        "dataset",
        "source_rows",
        "database_rows",
        (F.col("source_rows") == F.col("database_rows")).alias("row_count_valid"),
        "source_amount",
        "database_amount",
        (F.col("source_amount") == F.col("database_amount")).alias("amount_valid"),
    )


def control_verdict(controls: DataFrame) -> DataFrame:
    """Per load: do both datasets' row counts and amounts agree?"""
    return controls.groupBy("load_id").agg(
        F.bool_and(F.col("row_count_valid") & F.col("amount_valid")).alias("totals_agree")
    )
