"""Landing tables with their formatting slips repaired, and a record of every repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.parsing import amount_is_bad, date_is_bad
from ledgermatch.functions.repairs import repaired_amount, repaired_date, repaired_header
from ledgermatch.operators.lines import INVOICES, PAYMENTS, DatasetSpec, dataset_files, stored_rows
from ledgermatch.sources.landing import Landing


def _repairs(spec: DatasetSpec) -> dict[str, Column]:
    return {"amount": repaired_amount(F.col("amount"))} | {c: repaired_date(F.col(c)) for c in spec.date_fields}


def repaired_landing(landing: Landing) -> Landing:
    """``landing`` as it would read without the slips; fields stay in their columns."""
    return Landing(files=landing.files.withColumn("header", repaired_header(F.col("header"))),
                   invoice_rows=landing.invoice_rows.withColumns(_repairs(INVOICES)),
                   payment_rows=landing.payment_rows.withColumns(_repairs(PAYMENTS)))


def repaired_values(landing: Landing) -> DataFrame:
    """Every field that breaks its rule as written but not once repaired: load_id, dataset, file_id, line_no, field, written, repaired."""
    found = []
    for spec in (INVOICES, PAYMENTS):
        rows = stored_rows(landing, spec).join(dataset_files(landing, spec), "file_id")
        bad = {"amount": amount_is_bad} | dict.fromkeys(spec.date_fields, date_is_bad)
        fields = F.array(*(F.when(bad[name](F.col(name)) & ~bad[name](repaired), F.struct(
            F.lit(name).alias("field"), F.col(name).alias("written"), repaired.alias("repaired")))
            for name, repaired in _repairs(spec).items()))
        found.append(rows.select("load_id", F.lit(spec.name).alias("dataset"), "file_id", "line_no",
                                 F.inline(F.array_compact(fields))))
    # Only the few fields found are shuffled to drop copies of their lines.
    return found[0].unionByName(found[1]).distinct()
