"""Column layouts, rule codes and status tables shared by every job.

These values define the file formats and reports of the reconciliation
service, so they are stated once here and imported everywhere else.
"""

from __future__ import annotations

# Header fields of an invoices CSV file, in file order.
INVOICE_FIELDS = ("invoice_id", "customer_id", "invoice_date", "due_date", "amount", "currency")

# Header fields of a payments CSV file, in file order.
PAYMENT_FIELDS = ("payment_id", "invoice_id", "payment_date", "amount", "currency", "payment_method")

# The exact first line each dataset's file must carry.
EXPECTED_HEADERS = {
    "invoices": ",".join(INVOICE_FIELDS),
    "payments": ",".join(PAYMENT_FIELDS),
}

DATASETS = ("invoices", "payments")

# Columns of the exception export and of every rendered result line, in order.
EXPORT_FIELDS = (
    "reconciliation_status",
    "invoice_id",
    "payment_id",
    "customer_id",
    "invoice_date",
    "due_date",
    "payment_date",
    "invoice_amount",
    "payment_amount",
    "invoice_currency",
    "payment_currency",
    "payment_method",
    "amount_difference",
)

# The eleven aligned columns of a matched or unmatched invoice-payment pair.
ALIGNED_FIELDS = EXPORT_FIELDS[1:12]

# Report order of the five statuses (summary and detail listings).
REPORT_ORDER = ("matched", "missing_payment", "missing_invoice", "amount_mismatch", "currency_mismatch")

# Dashboard order and labels of the five statuses.
DASHBOARD = (
    ("matched", "Matched"),
    ("amount_mismatch", "Amount mismatches"),
    ("currency_mismatch", "Currency mismatches"),
    ("missing_payment", "Missing payments"),
    ("missing_invoice", "Missing invoices / orphan payments"),
)

# Rule codes a load can break.  Line-level rules also tag single lines.
LINE_RULES = ("short_line", "bad_date", "bad_amount", "bad_currency", "repeated_key")
LOAD_RULES = ("file_count", "bad_header") + LINE_RULES

INVOICE_RECORD_SCHEMA = (
    "load_id bigint, invoice_id string, customer_id string, invoice_date date, "
    "due_date date, amount decimal(12,2), currency string"
)
PAYMENT_RECORD_SCHEMA = (
    "load_id bigint, payment_id string, invoice_id string, payment_date date, "
    "amount decimal(12,2), currency string, payment_method string"
)

MONEY = "decimal(12,2)"
RAW_MONEY = "decimal(28,10)"
DIFFERENCE = "decimal(13,2)"
TOTAL = "decimal(22,2)"
TOTAL_DIFFERENCE = "decimal(23,2)"
RAW_TOTAL = "decimal(38,10)"
