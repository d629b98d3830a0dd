"""Payment forecasts against a plain-Python version, over ledgers made up for the tests, and on stored ledgers."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest

from compare import assert_same, duckdb_over
from ledgermatch.operators.forecast import MOST_PAID, PRIOR_INVOICES, predict_payments
from ledgermatch.plans import jobs
from ledgermatch.plans import reference_sql as sql
from ledgermatch.schema import INVOICE_RECORD_SCHEMA, PAYMENT_RECORD_SCHEMA

DAY = dt.date(2031, 5, 1)


def _ledger(seed):
    """(load, invoice, issued) and (payment, quoted invoice, date), some of them before the invoice or long after."""
    draw = random.Random(seed)
    invoices = [(draw.randint(1, 3), f"i{n}", DAY - dt.timedelta(draw.randint(-20, 90))) for n in range(150)]
    payments = [(f"p{n}", quoted, issued + dt.timedelta(draw.choice([-3, 0, 5, 20, 31, 44, 80])))
                for n, (load, quoted, issued) in enumerate(draw.choices(invoices, k=140)) if load < 3]
    return invoices, payments + [("stray", "no such invoice", DAY)]


def _frames(spark, invoices, payments):
    return (spark.createDataFrame([(load, i, "c", on, on, D(5), "EUR") for load, i, on in invoices], INVOICE_RECORD_SCHEMA),
            spark.createDataFrame([(1, p, i, on, D(5), "EUR", "wire") for p, i, on in payments], PAYMENT_RECORD_SCHEMA))


def _predicted(spark, invoices, payments):
    rows = predict_payments(*_frames(spark, invoices, payments), DAY).collect()
    assert len(rows) == len({r["invoice_id"] for r in rows})
    return {r["invoice_id"]: (pytest.approx(r["probability"], abs=1e-9), r["paid"]) for r in rows}


def _expected(invoices, payments):
    first = {}
    for _, quoted, on in payments:
        first[quoted] = min(on, first.get(quoted, on))
    seen = []
    for load, i, issued in invoices:
        if issued <= DAY:
            paid = first.get(i, dt.date.max)
            seen.append((load, i, (DAY - issued).days, max(0, (paid - issued).days) if paid <= DAY else None, paid))
    open_share, paid_by = 1.0, []
    for k in range(max((age for _, _, age, _, _ in seen), default=0) + 31):
        at_risk = sum((age if after is None else after) >= k for _, _, age, after, _ in seen)
        open_share *= 1 - sum(after == k for _, _, _, after, _ in seen) / (at_risk + 1)
        paid_by.append(1 - open_share)
    share = paid_by[-1]
    curve = [p / share if share else 0 for p in paid_by]
    ever = {}
    for load in {s[0] for s in seen}:
        own = [s for s in seen if s[0] == load]
        ever[load] = min(MOST_PAID, (sum(s[3] is not None for s in own) + PRIOR_INVOICES * share)
                         / (sum(curve[s[2]] for s in own) + PRIOR_INVOICES))
    return {i: (ever[load] * (curve[age + 30] - curve[age]) / (1 - ever[load] * curve[age]), 1 <= (paid - DAY).days <= 30)
            for load, i, age, after, paid in seen if after is None}


@pytest.mark.parametrize("seed", [1, 2])
def test_forecast_equals_the_plain_version(spark, seed):
    ledger = _ledger(seed)
    assert _predicted(spark, *ledger) == _expected(*ledger)


def test_later_records_change_no_probability(spark):
    invoices, payments = _ledger(3)
    known = _predicted(spark, [i for i in invoices if i[2] <= DAY], [p for p in payments if p[2] <= DAY])
    whole = _predicted(spark, invoices, payments)
    assert {i: p for i, (p, _) in known.items()} == {i: p.expected for i, (p, _) in whole.items()}
    assert any(paid for _, paid in whole.values()) and not any(paid for _, paid in known.values())


def test_ledgers_without_payments_or_invoices(spark):
    assert _predicted(spark, [(1, "a", DAY), (1, "later", DAY + dt.timedelta(1))], []) == {"a": (0, False)}
    assert _predicted(spark, [], [("p", "a", DAY)]) == {}


def test_forecast_beats_the_best_constant(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    forecast = jobs.predict_payments(spark, data_dir)
    assert_same(forecast.drop("probability"), duckdb_over(data_dir), sql.OPEN_INVOICES_SQL)
    paid = forecast.selectExpr("probability", "double(paid) AS paid")
    error, constant = paid.selectExpr("avg(pow(probability - paid, 2))", "var_pop(paid)").first()
    assert error <= 0.75 * constant
