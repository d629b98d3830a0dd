"""Load verdicts on planted faults: every rule rejects the whole load."""

import datetime as dt
from decimal import Decimal

from builders import billed, landing, paid, upload
from ledgermatch.operators.verdicts import LoadJudgement

GOOD_INV = [billed(2, 2, "INV-1"), billed(2, 3, "INV-2")]
GOOD_PAY = [paid(3, 2, "PAY-1", "INV-1")]


def _verdict(spark, files=None, inv=None, pay=None):
    land = landing(spark, files or upload(1), GOOD_INV if inv is None else inv, GOOD_PAY if pay is None else pay)
    (row,) = LoadJudgement(land).verdicts().collect()
    return row["accepted"], row["reasons"]


def test_good_load_is_accepted(spark):
    assert _verdict(spark) == (True, [])


def test_line_rules(spark):
    assert _verdict(spark, inv=GOOD_INV + [billed(2, 4, "INV-3", amount="1,000.00")]) == (False, ["bad_amount"])
    assert _verdict(spark, inv=GOOD_INV + [billed(2, 4, "INV-3", issued="2025-02-30")]) == (False, ["bad_date"])
    assert _verdict(spark, pay=GOOD_PAY + [paid(3, 3, "PAY-2", "INV-2", currency="USDX")]) == (
        False, ["bad_currency"])
    short = (2, 4, 5, "INV-3", "CUST-1", "2025-01-01", "2025-01-31", "100.00", None)
    assert _verdict(spark, inv=GOOD_INV + [short]) == (False, ["short_line"])
    assert _verdict(spark, pay=GOOD_PAY + [paid(3, 3, "PAY-1", "INV-2")]) == (False, ["repeated_key"])


def test_copies_are_not_repeats_and_extra_fields_pass(spark):
    inv = GOOD_INV + [billed(2, 2, "INV-1"), billed(2, 4, "INV-3", n_fields=7, customer="")]
    assert _verdict(spark, inv=inv) == (True, [])


def test_file_and_header_rules(spark):
    bom = "﻿" + "invoice_id,customer_id,invoice_date,due_date,amount,currency"
    assert _verdict(spark, files=upload(1, headers=(bom, None)))[1] == ["bad_header"]
    only_invoices = upload(1)[:1]
    assert _verdict(spark, files=only_invoices) == (False, ["file_count"])
    extra = upload(1) + [(9, 1, "invoices", "x.csv", "invoice_id,customer_id,invoice_date,due_date,amount,currency",
                          dt.datetime(2025, 1, 1))]
    assert _verdict(spark, files=extra) == (False, ["file_count"])
    empty = upload(1, headers=("", None))
    assert _verdict(spark, files=empty, inv=[]) == (False, ["bad_header"])


def test_many_rules_are_all_listed_sorted(spark):
    inv = GOOD_INV + [billed(2, 4, "INV-1", amount="N/A", issued="2025")]
    assert _verdict(spark, files=upload(1)[:1], inv=inv) == (
        False, ["bad_amount", "bad_date", "file_count", "repeated_key"])


def test_judging_adds_up_each_source_line_once(spark):
    # Made-up lines: one is stored twice, one amount has three decimals; load 2 is rejected.
    inv = GOOD_INV + [billed(2, 2, "INV-1"), billed(2, 4, "INV-3", amount="61.685"), billed(4, 2, "INV-1", amount="N/A")]
    judge = LoadJudgement(landing(spark, upload(1) + upload(2), inv, []))
    expected = {(1, "invoices"): (3, Decimal("229.885")), (1, "payments"): (0, Decimal(0))}
    for _ in ("planned", "frozen"):
        got = {(r["load_id"], r["dataset"]): (r["source_rows"], r["source_amount"]) for r in judge.source_totals().collect()}
        assert got == expected
        judge.freeze_verdicts()
