"""Hand-written reconciliation cases: every status, precedence, part payments and empty sides."""

from decimal import Decimal

from pyspark.sql import functions as F

from builders import billed, landing, paid, upload
from ledgermatch.operators import report
from ledgermatch.operators.match import amount_disagreements, currency_disagreements
from ledgermatch.plans.pipeline import Reconciliation


def _reconciled(spark, invoices, payments):
    return Reconciliation.from_landing(landing(spark, upload(1), invoices, payments))


def _statuses(rec):
    return {r["payment_id"] or r["invoice_id"]: r["reconciliation_status"] for r in rec.details.collect()}


def test_a_quarter_of_rent_and_repairs(spark):
    """A landlord's ledger: rent paid, overpaid, unpaid, paid in francs, and a stray deposit."""
    rec = _reconciled(
        spark,
        [billed(2, 2, "rent-jan", "930.00"), billed(2, 3, "rent-feb", "930.00"), billed(2, 4, "rent-mar", "930.00"),
         billed(2, 5, "boiler", "412.37")],
        [paid(3, 2, "t1", "rent-jan", "930.00"), paid(3, 3, "t2", "rent-feb", "951.50"),
         paid(3, 4, "t3", "boiler", "412.37", "CHF"), paid(3, 5, "t4", "deposit", "1860.00")])
    rows = [(r["reconciliation_status"], r["invoice_id"], r["amount_difference"])
            for r in report.ordered_details(rec.details).collect()]
    assert rows == [
        ("matched", "rent-jan", Decimal("0.00")), ("missing_payment", "rent-mar", Decimal("-930.00")),
        ("missing_invoice", "deposit", Decimal("1860.00")), ("amount_mismatch", "rent-feb", Decimal("21.50")),
        ("currency_mismatch", "boiler", Decimal("0.00"))]
    totals = {r["dataset"]: (r["source_rows"], r["source_amount"]) for r in rec.source_totals().collect()}
    assert totals == {"invoices": (4, Decimal("3202.37")), "payments": (4, Decimal("4153.87"))}


def test_a_wrong_currency_hides_a_wrong_amount(spark):
    rec = _reconciled(spark, [billed(2, 2, "tyres", "318.40")], [paid(3, 2, "t9", "tyres", "300.00", "GBP")])
    assert _statuses(rec) == {"t9": "currency_mismatch"}
    # Each disagreement is still found on its own.
    assert amount_disagreements(rec.invoices, rec.payments).count() == 1
    assert currency_disagreements(rec.invoices, rec.payments).count() == 1


def test_instalments_each_face_the_whole_invoice(spark):
    rec = _reconciled(spark, [billed(2, 2, "piano", "2400.00")],
                      [paid(3, n, f"part{n}", "piano", "800.00") for n in (2, 3, 4)] + [paid(3, 5, "all", "piano", "2400.00")])
    assert _statuses(rec) == {"part2": "amount_mismatch", "part3": "amount_mismatch", "part4": "amount_mismatch",
                              "all": "matched"}
    totals = {r["reconciliation_status"]: (r["row_count"], r["invoice_total"]) for r in rec.summary().collect()}
    assert totals == {"matched": (1, Decimal("2400.00")), "amount_mismatch": (3, Decimal("7200.00"))}


def test_a_payment_years_later_still_matches(spark):
    rec = _reconciled(spark, [billed(2, 2, "loan")], [paid(3, 2, "t1", "loan", on="2031-12-24")])
    counts = {r["reconciliation_status"]: r["row_count"] for r in rec.status_counts().collect()}
    assert counts == {"matched": 1, "amount_mismatch": 0, "currency_mismatch": 0, "missing_payment": 0,
                      "missing_invoice": 0}


def test_empty_sides(spark):
    assert set(_statuses(_reconciled(spark, [billed(2, 2, "a"), billed(2, 3, "b")], [])).values()) == {"missing_payment"}
    assert set(_statuses(_reconciled(spark, [], [paid(3, 2, "t1", "a")])).values()) == {"missing_invoice"}
    empty = _reconciled(spark, [], [])
    assert empty.summary().count() == 0 and {r["row_count"] for r in empty.status_counts().collect()} == {0}


def test_quoted_ids_compare_exactly(spark):
    rec = _reconciled(
        spark, [billed(2, 2, "Lamp-3"), billed(2, 3, "")],
        [paid(3, 2, "case", "LAMP-3"), paid(3, 3, "space", "Lamp-3 "), paid(3, 4, "blank", ""),
         paid(3, 5, "low", "Lamp-3", currency="eur"), paid(3, 6, "padded", "Lamp-3", currency="EUR ")])
    assert _statuses(rec) == {"case": "missing_invoice", "space": "missing_invoice", "blank": "matched",
                              "low": "currency_mismatch", "padded": "matched"}


def test_loads_never_pair_with_each_other(spark):
    rec = Reconciliation.from_landing(
        landing(spark, upload(1) + upload(2), [billed(2, 2, "sofa")], [paid(5, 2, "t1", "sofa")]))
    assert {(r["load_id"], r["reconciliation_status"]) for r in rec.details.collect()} == {
        (1, "missing_payment"), (2, "missing_invoice")}


def test_zero_with_a_large_exponent_is_an_amount(spark):
    rec = _reconciled(spark, [billed(2, 2, "gift", "0e50")], [paid(3, 2, "t1", "gift", "-0.0E60")])
    assert _statuses(rec) == {"t1": "matched"}


def test_methods_without_mismatches_have_zero_unmatched(spark):
    rec = _reconciled(spark, [billed(2, 2, "desk")], [paid(3, 2, "t1", "desk")])
    (row,) = report.payment_method_mix(rec.details).collect()
    assert (row["matched"], row["unmatched_total"]) == (1, Decimal("0.00"))


def test_a_hot_quoted_invoice_is_split(spark):
    """From the landing tables on, the placeholder that most payments quote does not end in one task."""
    forced = {
        "spark.sql.autoBroadcastJoinThreshold": "50k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    land = landing(spark, upload(1), [billed(2, 2, "known")], [paid(3, 2, "t0", "known")])
    line = (F.col("id") + 3).alias("line_no")
    many = spark.range(0, 20_000, 1, 8)
    invoices = many.select(F.lit(2).alias("file_id"), line, F.lit(6).alias("n_fields"),
                           F.format_string("bill-%d", "id").alias("invoice_id"), F.lit("c").alias("customer_id"),
                           F.lit("2025-03-03").alias("invoice_date"), F.lit("2025-04-02").alias("due_date"),
                           F.lit("5.00").alias("amount"), F.lit("EUR").alias("currency"))
    payments = many.select(F.lit(3).alias("file_id"), line, F.lit(6).alias("n_fields"),
                           F.format_string("t-%d", "id").alias("payment_id"),
                           F.when(F.col("id") % 2 == 0, "placeholder").otherwise(F.format_string("bill-%d", "id"))
                           .alias("invoice_id"), F.lit("2025-03-20").alias("payment_date"),
                           F.lit("5.00").alias("amount"), F.lit("EUR").alias("currency"),
                           F.lit("card").alias("payment_method"))
    land = type(land)(land.files, land.invoice_rows.unionByName(invoices), land.payment_rows.unionByName(payments))
    previous = {k: spark.conf.get(k, None) for k in forced}
    for k, v in forced.items():
        spark.conf.set(k, v)
    try:
        rec = Reconciliation.from_landing(land)
        rec.judge.freeze_verdicts()
        details = Reconciliation.from_landing(land).details
        assert details.collect()
        plan = details._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan and "LeftOuter" in plan
