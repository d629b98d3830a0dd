"""Status orderings and labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.schema import DASHBOARD, REPORT_ORDER


def report_rank(status: Column) -> Column:
    """1-based position of a status in report order (matched first)."""
    return F.array_position(F.array(*[F.lit(s) for s in REPORT_ORDER]), status).cast("int")


def dashboard_rows() -> Column:
    """The five dashboard rows as an array of structs, for ``explode``.

    Exploding this constant five-element array per load gives one row per
    status without a join against a separate table.
    """
    return F.array(
        *[
            F.struct(
                F.lit(status).alias("reconciliation_status"),
                F.lit(label).alias("label"),
                F.lit(rank).cast("int").alias("dashboard_rank"),
            )
            for rank, (status, label) in enumerate(DASHBOARD, start=1)
        ]
    )
