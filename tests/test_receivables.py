"""Customer statements, proposed matches and the merged ledger over small ledgers made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from ledgermatch.operators.ledger import newest_records, reconcile_across_loads
from ledgermatch.operators.receivables import customer_statements, propose_matches
from ledgermatch.schema import INVOICE_RECORD_SCHEMA, PAYMENT_RECORD_SCHEMA

DAY = dt.date(2031, 5, 1)


def _invoices(spark, *rows):
    """Rows of (load, ID, customer, days until due, amount, currency)."""
    return spark.createDataFrame(
        [(load, i, c, DAY, DAY + dt.timedelta(due), D(amount), cur) for load, i, c, due, amount, cur in rows],
        INVOICE_RECORD_SCHEMA)


def _payments(spark, *rows):
    """Rows of (load, ID, quoted invoice, amount, currency)."""
    return spark.createDataFrame([(load, p, i, DAY, D(amount), cur, "wire") for load, p, i, amount, cur in rows],
                                 PAYMENT_RECORD_SCHEMA)


def test_part_payments_settle_an_invoice_and_double_ones_leave_it_open(spark):
    invoices = _invoices(spark, (1, "halves", "ann", 9, "80", "EUR"), (1, "twice", "ann", 9, "30", "EUR"),
                         (1, "other currency", "ann", 9, "5", "USD"), (1, "credit", "", 9, "-7", "EUR"),
                         (1, "free", "", 9, "0", "EUR"))
    payments = _payments(spark, (1, "a", "halves", "40", "EUR"), (1, "b", "halves", "40", "EUR"),
                         (1, "c", "twice", "30", "EUR"), (1, "d", "twice", "30", "EUR"),
                         (1, "e", "other currency", "5", "EUR"), (2, "f", "credit", "-7", "EUR"))
    rows = {tuple(r)[1:] for r in customer_statements(invoices, payments).collect()}
    assert rows == {("ann", "EUR", 2, D(110), D(140), D(-30), 1), ("ann", "USD", 1, D(5), D(0), D(5), 1),
                    ("", "EUR", 2, D(-7), D(0), D(-7), 1)}


def test_proposals_prefer_references_then_amounts(spark):
    invoices = _invoices(spark, (1, "Q-7", "c", 9, "10", "EUR"), (1, "q-8", "c", 5, "10", "EUR"),
                         (1, "Q-9", "c", 5, "10", "EUR"), (1, "paid", "c", 1, "10", "EUR"), (2, "Q-5", "c", 1, "6", "EUR"))
    payments = _payments(spark, (1, "whole", "paid", "10", "EUR"), (1, "word", "for (q-7)", "1", "EUR"),
                         (1, "two", "Q-7/Q-8", "1", "EUR"), (1, "part", "Q-77", "10", "EUR"),
                         (1, "blank", "", "10", "EUR"), (1, "none", "Q-5", "6", "EUR"), (1, "usd", "?", "10", "USD"))
    found = {r["payment_id"]: (r["proposed_invoice_id"], r["basis"]) for r in propose_matches(invoices, payments).collect()}
    assert found == {"word": ("Q-7", "reference"), "two": ("q-8", "reference"), "part": ("Q-9", "amount"),
                     "blank": ("Q-9", "amount"), "none": (None, None), "usd": (None, None)}


def test_merging_keeps_the_newest_record_and_is_repeatable(spark):
    times = spark.createDataFrame([(1, DAY), (2, DAY + dt.timedelta(1)), (3, DAY)], "load_id long, latest_received_at date")
    invoices = _invoices(spark, (1, "x", "c", 9, "10", "EUR"), (2, "x", "c", 9, "11", "EUR"), (3, "x", "c", 9, "12", "EUR"),
                         (1, "y", "c", 9, "20", "EUR"), (3, "y", "c", 9, "21", "EUR")).join(times, "load_id")
    merged = newest_records(invoices, "invoice_id")
    assert {(r["invoice_id"], r["load_id"]) for r in merged.collect()} == {("x", 2), ("y", 3)}
    again = newest_records(merged.unionByName(invoices.filter("load_id = 1")), "invoice_id")
    assert sorted(again.collect()) == sorted(merged.collect())

    payments = _payments(spark, (1, "p", "x", "11", "EUR"), (1, "q", "z", "3", "EUR"))
    rows = {tuple(r) for r in reconcile_across_loads(merged, payments).collect()}
    assert rows == {("x", "p", "matched", 2, 1, D(11), D(11), D(0)), ("z", "q", "missing_invoice", None, 1, None, D(3), D(3)),
                    ("y", None, "missing_payment", 3, None, D(21), None, D(-21))}
