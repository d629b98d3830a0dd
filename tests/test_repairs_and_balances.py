"""Repaired uploads, applied payments and monthly balances on hand-written ledgers."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from builders import billed, landing, paid, upload
from ledgermatch.functions.repairs import repaired_amount, repaired_date, repaired_header
from ledgermatch.operators import receivables
from ledgermatch.plans import load
from ledgermatch.schema import EXPECTED_HEADERS, INVOICE_RECORD_SCHEMA, PAYMENT_RECORD_SCHEMA
from ledgermatch.sources.snapshots import SnapshotStore


@pytest.mark.parametrize("repair, cases", [
    (repaired_amount, {"1,250.00": "1250.00", "12,50": "12,50", "$40.00": "40.00", "€1,000,000": "1000000", "$$4": "$4", "N/A": "N/A",
                       "1,250,00": "1,250,00", "-1,250.5": "-1250.5", "1250,000": "1250,000", "61.685": "61.685", None: None}),
    (repaired_date, {"2025-3-7": "2025-03-07", "2025-03-7": "2025-03-07", "2025-3-17": "2025-03-17", "2025-13-1": "2025-13-01",
                     "3/7/2025": "3/7/2025", "20250307": "20250307", None: None}),
    (repaired_header, {"\ufeffA;b": "a,b", "b\ufeff": "b\ufeff", "É": "É", None: None})])
def test_only_plain_slips_are_repaired(spark, repair, cases):
    table = spark.createDataFrame([(value,) for value in cases], "written string")
    rows = table.select("written", repair(table["written"]).alias("repaired")).collect()
    assert {r["written"]: r["repaired"] for r in rows} == cases


def test_repaired_loads_are_stored_beside_earlier_ones(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="ledgermatch-repairs-"))
    shouted = "\ufeff" + EXPECTED_HEADERS["invoices"].upper().replace(",", ";")
    uploads = landing(
        spark, upload(1) + upload(2, headers=(shouted, None)) + upload(3),
        [billed(2, 2, "crane"), billed(4, 2, "winch", amount="$1,250.00", issued="2025-3-7"), billed(4, 2, "winch", amount="$1,250.00", issued="2025-3-7"),
         billed(4, 3, "hoist"), billed(6, 2, "lift", amount="12,50"), billed(6, 3, "ramp", due="2025-4-2")],
        [paid(5, 2, "t1", "winch", amount="€7")])
    load.load_and_verify(uploads, store)
    found = load.repair_rejected_loads(uploads, store).collect()
    assert sorted(map(tuple, found)) == [(2, True, [], 2), (3, False, ["bad_amount"], 1)]
    stored = load.latest_run(store, load.REPAIRED_KIND)
    assert {(r["invoice_id"], str(r["amount"]), str(r["invoice_date"])) for r in stored.invoices().collect()} == {
        ("winch", "1250.00", "2025-03-07"), ("hoist", "84.10", "2025-03-03")}
    assert [r["invoice_id"] for r in load.latest_run(store, load.LOAD_KIND).invoices().collect()] == ["crane"]
    repairs = store.read(store.latest("repairs"), "repairs").filter("load_id = 2 and dataset = 'invoices'").collect()
    assert {(r["field"], r["written"], r["repaired"]) for r in repairs} == {
        ("amount", "$1,250.00", "1250.00"), ("invoice_date", "2025-3-7", "2025-03-07")}


def _applied(invoices, payments):
    """Payment by payment, invoice by invoice."""
    bills = {i[1]: i for i in invoices if i[5] > 0}
    rest = {key: bill[5] for key, bill in bills.items()}
    given = sorted((p for p in payments if p[4] > 0 and p[2] in bills), key=lambda p: (p[3], p[1]))
    left, rows = {p[1]: p[4] for p in given}, []

    def pay(payment, key, quoted):
        amount = min(left[payment], rest[key])
        if amount > 0:
            rows.append((payment, key, quoted, amount))
            left[payment] -= amount
            rest[key] -= amount
    for _, payment, key, _, _, currency, _ in given:
        if bills[key][6] == currency:
            pay(payment, key, True)
    for _, payment, key, _, _, currency, _ in given:
        for bill in sorted(bills.values(), key=lambda b: (b[4], b[1])):
            if (bill[2], bill[6]) == (bills[key][2], currency):
                pay(payment, bill[1], False)
    return sorted(rows + [(p, None, None, amount) for p, amount in left.items() if amount > 0], key=str)


@pytest.mark.parametrize("seed", range(3))
def test_payments_are_applied_in_order(spark, seed):
    draw = random.Random(seed)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(days=draw.randrange(20))
    money = lambda: Decimal(draw.randrange(-2, 12)) / 2
    invoices = [(1, f"i{n}", draw.choice("ab"), day(), day(), money(), draw.choice(["EUR", "USD"])) for n in range(25)]
    payments = [(1, f"p{n}", f"i{draw.randrange(28)}", day(), money() * 2, draw.choice(["EUR", "EUR", "USD"]), "card") for n in range(40)]
    found = receivables.apply_payments(spark.createDataFrame(invoices, INVOICE_RECORD_SCHEMA),
                                       spark.createDataFrame(payments, PAYMENT_RECORD_SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == [
        (p, i, q, amount.quantize(Decimal("0.01"))) for p, i, q, amount in _applied(invoices, payments)]


def test_months_without_records_carry_the_balance(spark):
    invoices = spark.createDataFrame([(1, "i1", "a", dt.date(2025, 1, 9), dt.date(2025, 2, 9), Decimal(50), "EUR")], INVOICE_RECORD_SCHEMA)
    payments = spark.createDataFrame([(1, "p1", "?", dt.date(2025, 3, 1), Decimal(20), "EUR", "card"),
                                      (1, "p2", "i1", dt.date(2025, 3, 2), Decimal(5), "usd", "card")], PAYMENT_RECORD_SCHEMA)
    rows = receivables.receivables_by_month(invoices, payments).collect()
    assert sorted((r["currency"], r["month"].month, *map(int, r[2:])) for r in rows) == [
        ("EUR", 1, 0, 50, 0, 50), ("EUR", 2, 50, 0, 0, 50), ("EUR", 3, 50, 0, 20, 30), ("usd", 3, 0, 0, 5, -5)]
