"""Distinct, typed and rule-checked lines of uploaded files.

A line is a distinct (file_id, line_no); copies of a stored line are
identical, so one copy stands for all.  Lines are joined to their file to
learn the load, and only lines of a file of the matching dataset are kept
(invoice lines of an 'invoices' file, payment lines of a 'payments' file).

Each typed line carries its parsed fields and one boolean per line-level
rule.  Keys repeated within a file are found by a separate aggregation on
(file_id, key), whose partial aggregation collapses hot keys map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.parsing import any_missing, money, raw_money, stored_currency, strict_date
from ledgermatch.sources.landing import Landing


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset's lines are laid out and checked."""

    name: str
    key: str
    text_fields: tuple[str, ...]
    date_fields: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        return (self.key,) + self.text_fields + self.date_fields + ("amount", "currency")


INVOICES = DatasetSpec("invoices", "invoice_id", ("customer_id",), ("invoice_date", "due_date"))
PAYMENTS = DatasetSpec("payments", "payment_id", ("invoice_id", "payment_method"), ("payment_date",))


def stored_rows(landing: Landing, spec: DatasetSpec) -> DataFrame:
    return landing.invoice_rows if spec is INVOICES else landing.payment_rows


def copied_lines(rows: DataFrame) -> DataFrame:
    """(file_id, line_no, copies) of every line stored in two or more rows.

    Nearly every line is stored once, so a group per line would hold about as
    many groups as rows.  Eight neighbouring lines share a group with a counter each.
    """
    at = F.coalesce(F.col("line_no").bitwiseAND(7), F.lit(0))
    counts = rows.groupBy("file_id", F.shiftright("line_no", 3).alias("block")).agg(
        *[F.count_if(at == i).alias(f"n{i}") for i in range(8)])
    lines = F.array(*[F.struct((F.shiftleft("block", 3) + i).alias("line_no"), F.col(f"n{i}").alias("copies"))
                      for i in range(8)])
    return (
        counts.filter(F.greatest(*[f"n{i}" for i in range(8)]) > 1)
        .select("file_id", F.inline(lines)).filter(F.col("copies") > 1)
    )


def distinct_lines(rows: DataFrame, copied: DataFrame | None = None) -> DataFrame:
    """One row per (file_id, line_no): redelivered copies count once.

    With ``copied``, the stored :func:`copied_lines` of these rows, only the rows
    of those lines are shuffled and sorted to drop copies; all others pass as they are.
    """
    if copied is None:
        return rows.dropDuplicates(["file_id", "line_no"])
    same_line = (rows["file_id"] == copied["file_id"]) & rows["line_no"].eqNullSafe(copied["line_no"])
    return rows.join(copied, same_line, "left_anti").unionByName(distinct_lines(rows.join(copied, same_line, "left_semi")))


def dataset_files(landing: Landing, spec: DatasetSpec) -> DataFrame:
    return landing.files.filter(F.col("dataset") == spec.name).select("file_id", "load_id")


def typed_lines(landing: Landing, spec: DatasetSpec, distinct: bool = True, copied: DataFrame | None = None) -> DataFrame:
    """Lines of every file of the dataset, with parsed fields and rule flags.

    Columns: load_id, file_id, line_no, n_fields, the raw text fields, the
    parsed ``*_value`` fields, ``raw_amount`` and the flags short_line,
    bad_date, bad_amount, bad_currency.  With ``distinct=False`` stored
    copies are kept, which is enough for questions that copies cannot
    change (does any line break a rule?) and saves the deduplicating shuffle.
    ``copied`` is passed on to :func:`distinct_lines`.
    """
    rows = stored_rows(landing, spec)
    if distinct:
        rows = distinct_lines(rows, copied)
    return parse_lines(rows.join(dataset_files(landing, spec), "file_id"), spec)


def parse_lines(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parsed fields and rule flags for lines that carry load_id."""
    raw = [F.col(c) for c in spec.fields]
    # Parse each field once; the flags below read the parsed columns, so the
    # regular expressions and date parsing are not repeated in the plan.
    parsed = lines.select(
        "load_id", "file_id", "line_no", "n_fields", *spec.fields,
        *[strict_date(F.col(c)).alias(f"{c}_value") for c in spec.date_fields],
        money(F.col("amount")).alias("amount_value"),
        stored_currency(F.col("currency")).alias("currency_value"),
        any_missing(F.col("n_fields"), raw).alias("short_line"),
    )
    bad_date = F.lit(False)
    for field in spec.date_fields:
        bad_date = bad_date | (F.col(field).isNotNull() & F.col(f"{field}_value").isNull())
    return parsed.select(
        "load_id", "file_id", "line_no", "n_fields", *spec.fields,
        *[f"{c}_value" for c in spec.date_fields],
        "amount_value",
        raw_money(F.col("amount")).alias("raw_amount"),
        "currency_value",
        "short_line",
        bad_date.alias("bad_date"),
        (F.col("amount").isNotNull() & F.col("amount_value").isNull()).alias("bad_amount"),
        (F.col("currency").isNotNull() & F.col("currency_value").isNull()).alias("bad_currency"),
    )


def key_counts(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Lines per (file_id, key) over distinct lines; more than one is a repeat.

    ``load_id`` is carried along when the lines have it (it depends on the
    file alone, so it does not split any group).
    """
    keys = (["load_id"] if "load_id" in lines.columns else []) + ["file_id", spec.key]
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))


def repeated_keys(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """(file_id, key) of every key found on two or more distinct lines of one file.

    Copies of a line share its line number, so a key is repeated exactly
    when its smallest and largest line numbers differ.  This works on raw
    rows, copies included, with fixed-size partial aggregation buffers, and
    a hot key collapses to one row per map task before the shuffle.
    ``load_id`` is carried along when present (it depends on the file).
    """
    keys = (["load_id"] if "load_id" in rows.columns else []) + ["file_id", spec.key]
    return (
        rows.groupBy(*keys)
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter(F.col("first_line") != F.col("last_line"))
        .select(*keys)
    )


def flag_repeated_key(lines: DataFrame, stored: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add ``repeated_key`` to every typed line.

    The repeated keys come from the ``stored`` rows, copies included, so the
    lines are not deduplicated a second time.  They are few, and each is one
    row, so a hot key stays splittable on the side of the lines.
    """
    repeats = repeated_keys(stored, spec).select("file_id", spec.key, F.lit(True).alias("repeated_key"))
    return (
        lines.join(repeats, ["file_id", spec.key], "left")
        .withColumn("repeated_key", F.coalesce(F.col("repeated_key"), F.lit(False)))
    )
