"""Small landing tables built in memory for hand-written cases.

Every file, invoice and payment built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgermatch.schema import EXPECTED_HEADERS
from ledgermatch.sources.landing import Landing

FILES = "file_id bigint, load_id bigint, dataset string, file_name string, header string, received_at timestamp"
INVOICE_ROWS = ("file_id bigint, line_no bigint, n_fields int, invoice_id string, customer_id string, "
                "invoice_date string, due_date string, amount string, currency string")
PAYMENT_ROWS = ("file_id bigint, line_no bigint, n_fields int, payment_id string, invoice_id string, "
                "payment_date string, amount string, currency string, payment_method string")


def upload(load_id: int, at: dt.datetime | None = None, headers: tuple[str, str] | None = None):
    """Source-file rows of one load: invoices file 2*id, payments file 2*id+1."""
    at = at or dt.datetime(2025, 1, 1) + dt.timedelta(hours=load_id)
    inv_header, pay_header = headers or (None, None)
    inv_header = EXPECTED_HEADERS["invoices"] if inv_header is None else inv_header
    pay_header = EXPECTED_HEADERS["payments"] if pay_header is None else pay_header
    return [
        (2 * load_id, load_id, "invoices", f"uploads/t/load-{load_id}/invoices.csv", inv_header, at),
        (2 * load_id + 1, load_id, "payments", f"uploads/t/load-{load_id}/payments.csv", pay_header, at),
    ]


def billed(file_id, line_no, invoice_id, amount="84.10", currency="EUR", customer="northwind-7",
           issued="2025-03-03", due="2025-04-02", n_fields=6):
    """An invoice line."""
    return (file_id, line_no, n_fields, invoice_id, customer, issued, due, amount, currency)


def paid(file_id, line_no, payment_id, quoted, amount="84.10", currency="EUR", method="card", on="2025-03-20",
         n_fields=6):
    """A payment line that quotes an invoice."""
    return (file_id, line_no, n_fields, payment_id, quoted, on, amount, currency, method)


def landing(spark, files, invoices, payments) -> Landing:
    return Landing(
        files=spark.createDataFrame(files, FILES),
        invoice_rows=spark.createDataFrame(invoices, INVOICE_ROWS),
        payment_rows=spark.createDataFrame(payments, PAYMENT_ROWS),
    )
