"""The reconciliation of every accepted load, as one lazily built plan.

Nothing here runs until an action: the class only wires operators so that
every report shares one definition of lines, verdicts and pairs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators import match, report, totals
from ledgermatch.operators.lines import INVOICES, PAYMENTS
from ledgermatch.operators.verdicts import LoadJudgement
from ledgermatch.sources.landing import Landing


class Reconciliation:
    """Matching and classification of accepted invoices and payments.

    Built either from the landing tables (records judged on the fly) or from
    stored records via :meth:`from_records`.
    """

    def __init__(self, invoices: DataFrame, payments: DataFrame, loads: DataFrame,
                 judge: LoadJudgement | None = None, quoted: DataFrame | None = None):
        self.invoices = invoices
        self.payments = payments
        self.loads = loads
        self.judge = judge
        self.quoted = quoted

    @classmethod
    def from_landing(cls, landing: Landing) -> "Reconciliation":
        """Judge every load first (one job, checkpointed), then plan on accepted records.

        The verdicts have one row per load; checkpointing them runs every
        rule once and cuts their lineage out of the record plans, so the
        records only join a small, materialised table of accepted loads.
        """
        judge = LoadJudgement(landing)
        judge.freeze_verdicts()
        return cls(judge.accepted_invoices(), judge.accepted_payments(), judge.accepted_loads(), judge,
                   judge.quoted_keys())

    @cached_property
    def pairs(self) -> DataFrame:
        return match.match_pairs(self.invoices, self.payments, self.quoted)

    @cached_property
    def details(self) -> DataFrame:
        return match.result_details(self.pairs)

    def exceptions(self) -> DataFrame:
        return match.exceptions(self.details)

    def summary(self) -> DataFrame:
        return report.status_summary(self.details)

    def status_counts(self) -> DataFrame:
        return report.status_counts(self.details, self.loads)

    def record_counts(self) -> DataFrame:
        """Per load: invoice_count and payment_count of its records (0 when none)."""
        zero = F.lit(0).cast("bigint")
        inv = self.invoices.groupBy("load_id").agg(F.count(F.lit(1)).alias("invoice_count"))
        pay = self.payments.groupBy("load_id").agg(F.count(F.lit(1)).alias("payment_count"))
        return self.loads.join(inv, "load_id", "left").join(pay, "load_id", "left").select(
            "load_id",
            F.coalesce("invoice_count", zero).alias("invoice_count"),
            F.coalesce("payment_count", zero).alias("payment_count"),
        )

    def headline_metrics(self, stored_counts: DataFrame | None = None) -> DataFrame:
        return report.headline_metrics(self.details, stored_counts if stored_counts is not None else self.record_counts())

    def source_totals(self) -> DataFrame:
        if self.judge is None:
            raise ValueError("source totals need the landing tables")
        inv = self.judge.lines_of(self.loads, INVOICES)
        pay = self.judge.lines_of(self.loads, PAYMENTS)
        return totals.source_totals(self.loads, inv, pay)
