"""Matching and classification against a plain-Python full outer join on random ledgers."""

import random
from decimal import Decimal

import pytest

from ledgermatch.operators.match import match_pairs, result_details

INVOICE_SCHEMA = ("load_id bigint, invoice_id string, customer_id string, invoice_date date, due_date date, "
                  "amount decimal(12,2), currency string")
PAYMENT_SCHEMA = ("load_id bigint, payment_id string, invoice_id string, payment_date date, amount decimal(12,2), "
                  "currency string, payment_method string")
# Made-up look-alike IDs and codes for the test, so near misses are common.
IDS = ["INV-1", "inv-1", " INV-1", "INV-2", "INV-3", "", "INV-0000000000"]
CURRENCIES = ["USD", "EUR", "usd", "US "]
AMOUNTS = [Decimal("100.00"), Decimal("50.00"), Decimal("0.00"), Decimal("-5.00")]


def _expected(invoices, payments):
    by_key = {(i[0], i[1]): i for i in invoices}
    quoted = set()
    rows = []
    for p in payments:
        key = (p[0], p[2])
        quoted.add(key)
        inv = by_key.get(key)
        if inv is None:
            status, inv_amount = "missing_invoice", None
        elif inv[6] != p[5]:
            status, inv_amount = "currency_mismatch", inv[5]
        elif inv[5] != p[4]:
            status, inv_amount = "amount_mismatch", inv[5]
        else:
            status, inv_amount = "matched", inv[5]
        rows.append((p[0], status, p[2], p[1], p[4] - (inv_amount or 0)))
    for key, inv in by_key.items():
        if key not in quoted:
            rows.append((inv[0], "missing_payment", inv[1], None, -inv[5]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5, 6, 7])
def test_random_ledgers(spark, seed):
    rng = random.Random(seed)
    invoices, payments = [], []
    for load in (1, 2, 3):
        for inv_id in rng.sample(IDS, rng.randint(0, len(IDS))):
            invoices.append((load, inv_id, "C", None, None, rng.choice(AMOUNTS), rng.choice(CURRENCIES)))
        for n in range(rng.randint(0, 12)):
            payments.append((load, f"PAY-{load}-{n}", rng.choice(IDS), None, rng.choice(AMOUNTS),
                             rng.choice(CURRENCIES), "card"))
    inv = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    pay = spark.createDataFrame(payments, PAYMENT_SCHEMA)
    got = [
        (r["load_id"], r["reconciliation_status"], r["invoice_id"], r["payment_id"], r["amount_difference"])
        for r in result_details(match_pairs(inv, pay)).collect()
    ]
    assert sorted(got, key=repr) == _expected(invoices, payments)
