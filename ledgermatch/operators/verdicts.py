"""Judging uploads: header checks, load verdicts, accepted records and quarantine.

A load is one upload of an invoices file and a payments file.  It is
accepted only when it breaks no rule; any violation rejects the whole load.
All per-load figures are partial aggregations whose output has one row per
load or file, so no load, however large, is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.lines import (
    INVOICES,
    dataset_files,
    PAYMENTS,
    DatasetSpec,
    copied_lines,
    flag_repeated_key,
    stored_rows,
    typed_lines,
)
from ledgermatch.schema import EXPECTED_HEADERS, RAW_TOTAL
from ledgermatch.session import materialize
from ledgermatch.sources.landing import Landing


def check_headers(files: DataFrame) -> DataFrame:
    """Per file: does its first line equal its dataset's header exactly?

    A byte-order mark, a trailing space, another case, order or separator, an
    empty file and an unknown dataset all fail.
    """
    expected = F.when(F.col("dataset") == "invoices", F.lit(EXPECTED_HEADERS["invoices"])).when(
        F.col("dataset") == "payments", F.lit(EXPECTED_HEADERS["payments"])
    )
    ok = F.coalesce(F.col("header") == expected, F.lit(False))
    return files.select("file_id", "load_id", "dataset", ok.alias("header_ok"))


def _flag(name: str) -> Column:
    """A rule flag from an outer join, absent meaning not broken."""
    return F.coalesce(F.col(name), F.lit(False))


def _reasons(flags: dict[str, Column]) -> Column:
    """Sorted array of the codes whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in flags.items()])))


def invoice_records(lines: DataFrame) -> DataFrame:
    """Typed invoice lines as stored records."""
    return lines.select(
        "load_id",
        "invoice_id",
        "customer_id",
        F.col("invoice_date_value").alias("invoice_date"),
        F.col("due_date_value").alias("due_date"),
        F.col("amount_value").alias("amount"),
        F.col("currency_value").alias("currency"),
    )


def payment_records(lines: DataFrame) -> DataFrame:
    """Typed payment lines as stored records."""
    return lines.select(
        "load_id",
        "payment_id",
        "invoice_id",
        F.col("payment_date_value").alias("payment_date"),
        F.col("amount_value").alias("amount"),
        F.col("currency_value").alias("currency"),
        "payment_method",
    )


class LoadJudgement:
    """Typed lines and verdicts of every uploaded load.

    The object builds DataFrames.  Only the verdicts, once frozen, and the places of copied lines are computed at once.
    """

    def __init__(self, landing: Landing):
        self.landing = landing
        self.invoice_lines = typed_lines(landing, INVOICES)
        self.payment_lines = typed_lines(landing, PAYMENTS)
        self._frozen: DataFrame | None = None

    def freeze_verdicts(self) -> DataFrame:
        """Compute the verdicts once and keep them as a table in the shared folder.

        The table has one row per load and cuts the lineage, so later plans
        do not recompute every rule, and its file size lets the planner
        broadcast it to the line tables when, and only when, it is small.
        """
        if self._frozen is None:
            self._frozen = materialize(self._judged(), "verdicts")
        return self.verdicts()

    def lines(self, spec: DatasetSpec) -> DataFrame:
        return self.invoice_lines if spec is INVOICES else self.payment_lines

    # -- load level -------------------------------------------------------
    def file_rules(self) -> DataFrame:
        """Per load: file-count and header rules, from ``source_files`` alone."""
        files = check_headers(self.landing.files)
        return files.groupBy("load_id").agg(
            F.count_if(F.col("dataset") == "invoices").alias("invoice_files"),
            F.count_if(F.col("dataset") == "payments").alias("payment_files"),
            F.count(F.lit(1)).alias("all_files"),
            F.bool_and("header_ok").alias("headers_ok"),
        )

    def line_rules(self) -> DataFrame:
        """Per load: which line-level rules any of its lines break, key repeats included.

        One scan of each table and one aggregation: rows are grouped by
        (load, file, key) keeping the first and last line number and whether
        any row breaks each rule, then folded per load.  Copies cannot change
        any of these, so the stored rows are used as they are, and partial
        aggregation collapses a hot key before the shuffle.

        The lines and amounts of each dataset are added up too.  They hold for
        accepted loads, where no key is repeated and each group is one line.
        """
        flags = ["short_line", "bad_date", "bad_amount", "bad_currency"]
        per_key = []
        for spec in (INVOICES, PAYMENTS):
            rows = typed_lines(self.landing, spec, distinct=False)
            per_key.append(
                rows.groupBy("load_id", "file_id", F.col(spec.key).alias("key"))
                .agg(
                    (F.min("line_no") != F.max("line_no")).alias("repeated_key"),
                    *[F.bool_or(c).alias(c) for c in flags],
                    F.max("raw_amount").alias("amount"),
                )
                .withColumn("dataset", F.lit(spec.name))
            )
        keys = per_key[0].unionByName(per_key[1])
        sources = []
        for spec in (INVOICES, PAYMENTS):
            own = F.col("dataset") == spec.name
            sources += [F.count_if(own).alias(f"{spec.name}_rows"),
                        F.sum(F.when(own, F.col("amount"))).alias(f"{spec.name}_amount")]
        return keys.groupBy("load_id").agg(*[F.bool_or(c).alias(c) for c in flags + ["repeated_key"]], *sources)

    def verdicts(self) -> DataFrame:
        """One row per load: load_id, accepted, reasons (sorted rule codes)."""
        return self._judged().select("load_id", "accepted", "reasons")

    def source_totals(self) -> DataFrame:
        """Per accepted load and dataset: distinct source lines and the exact unrounded amount sum."""
        per_dataset = F.array(*[
            F.struct(
                F.lit(spec.name).alias("dataset"),
                F.coalesce(f"{spec.name}_rows", F.lit(0).cast("bigint")).alias("source_rows"),
                F.coalesce(f"{spec.name}_amount", F.lit(0)).cast(RAW_TOTAL).alias("source_amount"),
            )
            for spec in (INVOICES, PAYMENTS)
        ])
        return self._judged().filter("accepted").select("load_id", F.inline(per_dataset))

    def _judged(self) -> DataFrame:
        """The verdicts beside what the load's lines add up to."""
        if self._frozen is not None:
            return self._frozen
        joined = self.file_rules().join(self.line_rules(), "load_id", "left")
        reasons = _reasons(
            {
                "bad_amount": _flag("bad_amount"),
                "bad_currency": _flag("bad_currency"),
                "bad_date": _flag("bad_date"),
                "bad_header": ~F.col("headers_ok"),
                "file_count": ~(
                    (F.col("invoice_files") == 1) & (F.col("payment_files") == 1) & (F.col("all_files") == 2)
                ),
                "repeated_key": _flag("repeated_key"),
                "short_line": _flag("short_line"),
            }
        )
        return joined.select(
            "load_id", (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"),
            *[f"{spec.name}_{figure}" for spec in (INVOICES, PAYMENTS) for figure in ("rows", "amount")],
        )

    def accepted_loads(self) -> DataFrame:
        return self.verdicts().filter("accepted").select("load_id")

    def restricted(self, loads: DataFrame) -> Landing:
        """The landing tables cut down to the files of ``loads`` before any shuffle.

        Rows are semi-joined on their file, so deduplication and parsing only
        ever see the lines that are asked for.
        """
        files = self.landing.files.join(loads, "load_id", "left_semi")
        ids = files.select("file_id")
        return Landing(
            files=files,
            invoice_rows=self.landing.invoice_rows.join(ids, "file_id", "left_semi"),
            payment_rows=self.landing.payment_rows.join(ids, "file_id", "left_semi"),
        )

    def rejected_loads(self) -> DataFrame:
        return self.verdicts().filter(~F.col("accepted"))

    def lines_of(self, loads: DataFrame, spec: DatasetSpec) -> DataFrame:
        """Distinct typed lines of the given loads; only their own rows are deduplicated.

        Once the verdicts are frozen, the few lines that have copies are stored first, so that Spark knows how many
        they are and need not shuffle the others.

        Lines are told apart by file and line number, not by their keys, so a
        join on the keys deals them out anew and can split a hot one.
        """
        landing = self.restricted(loads)
        copied = None
        if self._frozen is not None:
            copied = materialize(copied_lines(stored_rows(landing, spec)).select("file_id", "line_no"), "copied-lines")
        return typed_lines(landing, spec, copied=copied)

    # -- records ----------------------------------------------------------
    def accepted_invoices(self) -> DataFrame:
        """Typed invoice records of accepted loads, as they are stored."""
        return invoice_records(self.lines_of(self.accepted_loads(), INVOICES))

    def accepted_payments(self) -> DataFrame:
        """Typed payment records of accepted loads, as they are stored."""
        return payment_records(self.lines_of(self.accepted_loads(), PAYMENTS))

    def quoted_keys(self) -> DataFrame:
        """(load_id, invoice_id) pairs quoted by accepted payments, read from stored rows.

        Copies cannot add a pair, so no deduplication of lines is needed;
        the distinct pairs are pre-aggregated map-side.
        """
        files = dataset_files(self.landing, PAYMENTS).join(self.accepted_loads(), "load_id", "left_semi")
        return self.landing.payment_rows.join(files, "file_id").select("load_id", "invoice_id").distinct()

    def scanned(self, spec: DatasetSpec) -> DataFrame:
        """Every distinct line of the dataset's files, typed, without judging the load."""
        lines = self.lines(spec)
        if spec is INVOICES:
            fields = [
                "invoice_id", "customer_id",
                F.col("invoice_date_value").alias("invoice_date"),
                F.col("due_date_value").alias("due_date"),
            ]
            tail = [F.col("currency_value").alias("currency")]
        else:
            fields = ["payment_id", "invoice_id", F.col("payment_date_value").alias("payment_date")]
            tail = [F.col("currency_value").alias("currency"), "payment_method"]
        return lines.select(
            "load_id", "file_id", "line_no", *fields,
            F.col("amount_value").alias("amount"), "raw_amount", *tail,
        )

    # -- line level -------------------------------------------------------
    def flagged_lines(self, spec: DatasetSpec, loads: DataFrame | None = None) -> DataFrame:
        """Distinct lines with all five line-level flags and their sorted codes.

        With ``loads``, only the lines of those loads are read and checked.
        """
        landing = self.landing if loads is None else self.restricted(loads)
        lines = flag_repeated_key(typed_lines(landing, spec), stored_rows(landing, spec), spec)
        reasons = _reasons(
            {code: F.col(code) for code in ("bad_amount", "bad_currency", "bad_date", "repeated_key", "short_line")}
        )
        return lines.select(
            "load_id", F.lit(spec.name).alias("dataset"), "file_id", "line_no", reasons.alias("reasons")
        )

    def quarantined_lines(self) -> DataFrame:
        """Every distinct line of every rejected load, tagged with its line-level codes."""
        rejected = self.rejected_loads().select("load_id")
        return self.flagged_lines(INVOICES, rejected).unionByName(self.flagged_lines(PAYMENTS, rejected))

    def file_report(self) -> DataFrame:
        """Per uploaded file: header verdict, stored rows, distinct lines, copies and bad lines."""
        stored = (
            self.landing.invoice_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored_rows"))
            .withColumn("dataset", F.lit("invoices"))
            .unionByName(
                self.landing.payment_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored_rows"))
                .withColumn("dataset", F.lit("payments"))
            )
        )
        bad = F.size("reasons") > 0
        lines = (
            self.flagged_lines(INVOICES).unionByName(self.flagged_lines(PAYMENTS))
            .groupBy("file_id", "dataset")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_lines"))
        )
        zero = F.lit(0).cast("bigint")
        return (
            check_headers(self.landing.files)
            .join(stored, ["file_id", "dataset"], "left")
            .join(lines, ["file_id", "dataset"], "left")
            .select(
                "file_id", "load_id", "dataset", "header_ok",
                F.coalesce("stored_rows", zero).alias("stored_rows"),
                F.coalesce("lines", zero).alias("lines"),
                (F.coalesce("stored_rows", zero) - F.coalesce("lines", zero)).alias("repeated_rows"),
                F.coalesce("bad_lines", zero).alias("bad_lines"),
            )
        )

