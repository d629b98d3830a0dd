"""Reference SQL for the landing-folder jobs, written for DuckDB.

Each constant states in plain SQL what one job of :mod:`ledgermatch.plans.jobs`
returns, over views named ``source_files``, ``invoice_rows`` and
``payment_rows``.  The tests run both and compare the rows.  The SQL is an
independent formulation (a true FULL OUTER JOIN, DISTINCT rows, list
functions), so it checks the Spark plans rather than repeating them.
"""

from __future__ import annotations

INVOICE_HEADER = "invoice_id,customer_id,invoice_date,due_date,amount,currency"
PAYMENT_HEADER = "payment_id,invoice_id,payment_date,amount,currency,payment_method"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({x}, 1, 4) <> '0000' "
        f"THEN try_strptime({x}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({x}, '[0-9]{{8}}') AND substr({x}, 1, 4) <> '0000' "
        f"THEN try_strptime({x}, '%Y%m%d')::DATE END)"
    )


def _money(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({x} AS DECIMAL(12,2)) END)"
    )


def _raw(x: str) -> str:
    return f"(CASE WHEN {_money(x)} IS NOT NULL THEN try_cast({x} AS DECIMAL(28,10)) END)"


def _currency(x: str) -> str:
    return f"(CASE WHEN length(rtrim({x})) <= 3 THEN rpad(rtrim({x}), 3, ' ') END)"


def _bad_date(x: str) -> str:
    return f"({x} IS NOT NULL AND {_date(x)} IS NULL)"


def _field(x: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_matches({x}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END, '')"
    )


def _line(*exprs: str) -> str:
    return " || ',' || ".join(_field(e) for e in exprs)


def _d(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d')"


# Distinct typed lines of each dataset's files, with their rule flags.
LINES = f"""
files AS (SELECT * FROM source_files),
inv AS (
  SELECT f.load_id, l.*,
    {_date('l.invoice_date')} AS invoice_date_v, {_date('l.due_date')} AS due_date_v,
    {_money('l.amount')} AS amount_v, {_raw('l.amount')} AS raw_amount, {_currency('l.currency')} AS currency_v,
    (l.n_fields < 6 OR l.invoice_id IS NULL OR l.customer_id IS NULL OR l.invoice_date IS NULL
      OR l.due_date IS NULL OR l.amount IS NULL OR l.currency IS NULL) AS short_line,
    ({_bad_date('l.invoice_date')} OR {_bad_date('l.due_date')}) AS bad_date,
    (l.amount IS NOT NULL AND {_money('l.amount')} IS NULL) AS bad_amount,
    (l.currency IS NOT NULL AND length(rtrim(l.currency)) > 3) AS bad_currency
  FROM (SELECT DISTINCT * FROM invoice_rows) l JOIN files f ON f.file_id = l.file_id AND f.dataset = 'invoices'
),
pay AS (
  SELECT f.load_id, l.*,
    {_date('l.payment_date')} AS payment_date_v,
    {_money('l.amount')} AS amount_v, {_raw('l.amount')} AS raw_amount, {_currency('l.currency')} AS currency_v,
    (l.n_fields < 6 OR l.payment_id IS NULL OR l.invoice_id IS NULL OR l.payment_date IS NULL
      OR l.amount IS NULL OR l.currency IS NULL OR l.payment_method IS NULL) AS short_line,
    {_bad_date('l.payment_date')} AS bad_date,
    (l.amount IS NOT NULL AND {_money('l.amount')} IS NULL) AS bad_amount,
    (l.currency IS NOT NULL AND length(rtrim(l.currency)) > 3) AS bad_currency
  FROM (SELECT DISTINCT * FROM payment_rows) l JOIN files f ON f.file_id = l.file_id AND f.dataset = 'payments'
),
inv_rep AS (SELECT file_id, invoice_id FROM inv GROUP BY file_id, invoice_id HAVING count(*) > 1),
pay_rep AS (SELECT file_id, payment_id FROM pay GROUP BY file_id, payment_id HAVING count(*) > 1),
file_rules AS (
  SELECT load_id,
    count(*) FILTER (WHERE dataset = 'invoices') AS n_inv,
    count(*) FILTER (WHERE dataset = 'payments') AS n_pay,
    count(*) AS n_all,
    bool_and(coalesce(header = CASE dataset WHEN 'invoices' THEN '{INVOICE_HEADER}'
                                            WHEN 'payments' THEN '{PAYMENT_HEADER}' END, false)) AS headers_ok
  FROM files GROUP BY load_id
),
line_rules AS (
  SELECT load_id, bool_or(short_line) AS short_line, bool_or(bad_date) AS bad_date,
         bool_or(bad_amount) AS bad_amount, bool_or(bad_currency) AS bad_currency
  FROM (SELECT load_id, short_line, bad_date, bad_amount, bad_currency FROM inv
        UNION ALL SELECT load_id, short_line, bad_date, bad_amount, bad_currency FROM pay)
  GROUP BY load_id
),
rep_loads AS (
  SELECT DISTINCT f.load_id FROM files f
  WHERE f.file_id IN (SELECT file_id FROM inv_rep) OR f.file_id IN (SELECT file_id FROM pay_rep)
),
verdicts AS (
  SELECT fr.load_id,
    list_sort(list_distinct([
      CASE WHEN coalesce(lr.bad_amount, false) THEN 'bad_amount' END,
      CASE WHEN coalesce(lr.bad_currency, false) THEN 'bad_currency' END,
      CASE WHEN coalesce(lr.bad_date, false) THEN 'bad_date' END,
      CASE WHEN NOT fr.headers_ok THEN 'bad_header' END,
      CASE WHEN NOT (fr.n_inv = 1 AND fr.n_pay = 1 AND fr.n_all = 2) THEN 'file_count' END,
      CASE WHEN rl.load_id IS NOT NULL THEN 'repeated_key' END,
      CASE WHEN coalesce(lr.short_line, false) THEN 'short_line' END
    ])) AS reasons
  FROM file_rules fr LEFT JOIN line_rules lr USING (load_id) LEFT JOIN rep_loads rl USING (load_id)
),
accepted AS (SELECT load_id FROM verdicts WHERE len(reasons) = 0),
acc_inv AS (
  SELECT load_id, invoice_id, customer_id, invoice_date_v AS invoice_date, due_date_v AS due_date,
         amount_v AS amount, currency_v AS currency
  FROM inv WHERE load_id IN (SELECT load_id FROM accepted)
),
acc_pay AS (
  SELECT load_id, payment_id, invoice_id, payment_date_v AS payment_date, amount_v AS amount,
         currency_v AS currency, payment_method
  FROM pay WHERE load_id IN (SELECT load_id FROM accepted)
)"""

# Pairs, classification and details of every accepted load.
MATCHED = LINES + """,
pairs AS (
  SELECT coalesce(i.load_id, p.load_id) AS load_id, i.invoice_id AS inv_invoice_id,
         p.invoice_id AS pay_invoice_id, p.payment_id,
         coalesce(i.invoice_id, p.invoice_id) AS invoice_id,
         i.customer_id, i.invoice_date, i.due_date, p.payment_date,
         i.amount AS invoice_amount, p.amount AS payment_amount,
         i.currency AS invoice_currency, p.currency AS payment_currency, p.payment_method,
         CASE WHEN i.invoice_id IS NULL THEN 'missing_invoice'
              WHEN p.invoice_id IS NULL THEN 'missing_payment'
              WHEN i.currency <> p.currency THEN 'currency_mismatch'
              WHEN i.amount <> p.amount THEN 'amount_mismatch'
              ELSE 'matched' END AS reconciliation_status
  FROM acc_inv i FULL OUTER JOIN acc_pay p ON i.load_id = p.load_id AND i.invoice_id = p.invoice_id
),
details AS (
  SELECT load_id, reconciliation_status, invoice_id, payment_id, customer_id, invoice_date, due_date,
         payment_date, invoice_amount, payment_amount, invoice_currency, payment_currency, payment_method,
         (coalesce(payment_amount, 0) - coalesce(invoice_amount, 0))::DECIMAL(13,2) AS amount_difference
  FROM pairs
),
summary AS (
  SELECT load_id, reconciliation_status, count(*) AS row_count,
         coalesce(sum(invoice_amount), 0)::DECIMAL(22,2) AS invoice_total,
         coalesce(sum(payment_amount), 0)::DECIMAL(22,2) AS payment_total
  FROM details GROUP BY load_id, reconciliation_status
),
source_t AS (
  SELECT a.load_id, d.dataset,
    CASE d.dataset WHEN 'invoices' THEN (SELECT count(*) FROM inv WHERE inv.load_id = a.load_id)
                   ELSE (SELECT count(*) FROM pay WHERE pay.load_id = a.load_id) END AS source_rows,
    CASE d.dataset WHEN 'invoices' THEN (SELECT coalesce(sum(raw_amount), 0) FROM inv WHERE inv.load_id = a.load_id)
                   ELSE (SELECT coalesce(sum(raw_amount), 0) FROM pay WHERE pay.load_id = a.load_id)
    END::DECIMAL(38,10) AS source_amount
  FROM accepted a, (VALUES ('invoices'), ('payments')) d(dataset)
),
stored_t AS (
  SELECT a.load_id, d.dataset,
    CASE d.dataset WHEN 'invoices' THEN (SELECT count(*) FROM acc_inv x WHERE x.load_id = a.load_id)
                   ELSE (SELECT count(*) FROM acc_pay x WHERE x.load_id = a.load_id) END AS database_rows,
    CASE d.dataset WHEN 'invoices' THEN (SELECT coalesce(sum(amount), 0) FROM acc_inv x WHERE x.load_id = a.load_id)
                   ELSE (SELECT coalesce(sum(amount), 0) FROM acc_pay x WHERE x.load_id = a.load_id)
    END::DECIMAL(22,2) AS database_amount
  FROM accepted a, (VALUES ('invoices'), ('payments')) d(dataset)
),
controls AS (
  SELECT s.load_id, s.dataset, s.source_rows, t.database_rows, s.source_rows = t.database_rows AS row_count_valid,
         s.source_amount, t.database_amount, s.source_amount = t.database_amount AS amount_valid
  FROM source_t s JOIN stored_t t USING (load_id, dataset)
),
current_load AS (
  SELECT f.load_id FROM files f WHERE f.load_id IN (SELECT load_id FROM accepted)
  GROUP BY f.load_id ORDER BY max(f.received_at) DESC, f.load_id DESC LIMIT 1
)"""


def _with(body: str, prefix: str = LINES) -> str:
    return f"WITH {prefix}\n{body}"


CHECK_HEADERS_SQL = f"""
SELECT file_id, load_id, dataset,
       coalesce(header = CASE dataset WHEN 'invoices' THEN '{INVOICE_HEADER}'
                                      WHEN 'payments' THEN '{PAYMENT_HEADER}' END, false) AS header_ok
FROM source_files"""

PARSE_DATES_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM invoice_rows), p AS (SELECT DISTINCT * FROM payment_rows)
SELECT file_id, line_no, 'invoice_date' AS field, invoice_date AS value FROM i WHERE {_bad_date('invoice_date')}
UNION ALL SELECT file_id, line_no, 'due_date', due_date FROM i WHERE {_bad_date('due_date')}
UNION ALL SELECT file_id, line_no, 'payment_date', payment_date FROM p WHERE {_bad_date('payment_date')}"""

PARSE_AMOUNTS_SQL = f"""
SELECT 'invoices' AS dataset, file_id, line_no, amount AS value FROM (SELECT DISTINCT * FROM invoice_rows)
WHERE amount IS NOT NULL AND {_money('amount')} IS NULL
UNION ALL
SELECT 'payments', file_id, line_no, amount FROM (SELECT DISTINCT * FROM payment_rows)
WHERE amount IS NOT NULL AND {_money('amount')} IS NULL"""

CURRENCY_WIDTH_SQL = """
SELECT 'invoices' AS dataset, file_id, line_no, currency AS value FROM (SELECT DISTINCT * FROM invoice_rows)
WHERE length(rtrim(currency)) > 3
UNION ALL
SELECT 'payments', file_id, line_no, currency FROM (SELECT DISTINCT * FROM payment_rows)
WHERE length(rtrim(currency)) > 3"""

NOT_NULL_SQL = """
SELECT 'invoices' AS dataset, file_id, line_no, n_fields FROM (SELECT DISTINCT * FROM invoice_rows)
WHERE n_fields < 6 OR invoice_id IS NULL OR customer_id IS NULL OR invoice_date IS NULL OR due_date IS NULL
   OR amount IS NULL OR currency IS NULL
UNION ALL
SELECT 'payments', file_id, line_no, n_fields FROM (SELECT DISTINCT * FROM payment_rows)
WHERE n_fields < 6 OR payment_id IS NULL OR invoice_id IS NULL OR payment_date IS NULL OR amount IS NULL
   OR currency IS NULL OR payment_method IS NULL"""

REPEATED_KEYS_SQL = """
SELECT 'invoices' AS dataset, file_id, invoice_id AS key_value, count(*) AS lines
FROM (SELECT DISTINCT * FROM invoice_rows) GROUP BY file_id, invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'payments', file_id, payment_id, count(*)
FROM (SELECT DISTINCT * FROM payment_rows) GROUP BY file_id, payment_id HAVING count(*) > 1"""

REPEATED_LINES_SQL = """
SELECT 'invoices' AS dataset, file_id, line_no, count(*) AS copies FROM invoice_rows
GROUP BY file_id, line_no HAVING count(*) > 1
UNION ALL
SELECT 'payments', file_id, line_no, count(*) FROM payment_rows
GROUP BY file_id, line_no HAVING count(*) > 1"""

DISTINCT_KEYS_SQL = """
SELECT 'invoices' AS dataset, file_id, count(*) AS lines, count(DISTINCT invoice_id) AS distinct_ids
FROM (SELECT DISTINCT * FROM invoice_rows) GROUP BY file_id
UNION ALL
SELECT 'payments', file_id, count(*), count(DISTINCT payment_id)
FROM (SELECT DISTINCT * FROM payment_rows) GROUP BY file_id"""

LOAD_VERDICTS_SQL = _with("SELECT load_id, len(reasons) = 0 AS accepted, reasons FROM verdicts")

ACCEPTED_INVOICES_SQL = _with("SELECT * FROM acc_inv")

ACCEPTED_PAYMENTS_SQL = _with("SELECT * FROM acc_pay")

SCAN_INVOICES_SQL = _with("""
SELECT load_id, file_id, line_no, invoice_id, customer_id, invoice_date_v AS invoice_date, due_date_v AS due_date,
       amount_v AS amount, raw_amount, currency_v AS currency FROM inv""")

SCAN_PAYMENTS_SQL = _with("""
SELECT load_id, file_id, line_no, payment_id, invoice_id, payment_date_v AS payment_date,
       amount_v AS amount, raw_amount, currency_v AS currency, payment_method FROM pay""")

_LINE_REASONS = """list_sort(list_distinct([
      CASE WHEN bad_amount THEN 'bad_amount' END, CASE WHEN bad_currency THEN 'bad_currency' END,
      CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN repeated THEN 'repeated_key' END,
      CASE WHEN short_line THEN 'short_line' END]))"""

QUARANTINE_SQL = _with(f"""
, flagged AS (
  SELECT load_id, 'invoices' AS dataset, file_id, line_no, bad_amount, bad_currency, bad_date, short_line,
         (file_id, invoice_id) IN (SELECT (file_id, invoice_id) FROM inv_rep) AS repeated FROM inv
  UNION ALL
  SELECT load_id, 'payments', file_id, line_no, bad_amount, bad_currency, bad_date, short_line,
         (file_id, payment_id) IN (SELECT (file_id, payment_id) FROM pay_rep) FROM pay
)
SELECT load_id, dataset, file_id, line_no, {_LINE_REASONS} AS reasons
FROM flagged WHERE load_id NOT IN (SELECT load_id FROM accepted)""").replace("WITH \nfiles", "WITH files")

FILE_LOAD_REPORT_SQL = _with(f"""
, flagged AS (
  SELECT 'invoices' AS dataset, file_id, bad_amount, bad_currency, bad_date, short_line,
         (file_id, invoice_id) IN (SELECT (file_id, invoice_id) FROM inv_rep) AS repeated FROM inv
  UNION ALL
  SELECT 'payments', file_id, bad_amount, bad_currency, bad_date, short_line,
         (file_id, payment_id) IN (SELECT (file_id, payment_id) FROM pay_rep) FROM pay
),
per_file AS (
  SELECT dataset, file_id, count(*) AS lines, count(*) FILTER (WHERE len({_LINE_REASONS}) > 0) AS bad_lines
  FROM flagged GROUP BY dataset, file_id
),
stored AS (
  SELECT 'invoices' AS dataset, file_id, count(*) AS stored_rows FROM invoice_rows GROUP BY file_id
  UNION ALL SELECT 'payments', file_id, count(*) FROM payment_rows GROUP BY file_id
)
SELECT f.file_id, f.load_id, f.dataset,
       coalesce(f.header = CASE f.dataset WHEN 'invoices' THEN '{INVOICE_HEADER}'
                                          WHEN 'payments' THEN '{PAYMENT_HEADER}' END, false) AS header_ok,
       coalesce(s.stored_rows, 0) AS stored_rows, coalesce(p.lines, 0) AS lines,
       coalesce(s.stored_rows, 0) - coalesce(p.lines, 0) AS repeated_rows, coalesce(p.bad_lines, 0) AS bad_lines
FROM files f LEFT JOIN stored s ON s.file_id = f.file_id AND s.dataset = f.dataset
LEFT JOIN per_file p ON p.file_id = f.file_id AND p.dataset = f.dataset""")

FULL_OUTER_MATCH_SQL = _with("SELECT load_id, inv_invoice_id, pay_invoice_id, payment_id FROM pairs", MATCHED)

ALIGNED_PAIRS_SQL = _with("""
SELECT load_id, invoice_id, payment_id, customer_id, invoice_date, due_date, payment_date, invoice_amount,
       payment_amount, invoice_currency, payment_currency, payment_method FROM pairs""", MATCHED)

CLASSIFY_SQL = _with("SELECT load_id, invoice_id, payment_id, reconciliation_status FROM pairs", MATCHED)

RESULT_DETAILS_SQL = _with("SELECT * FROM details", MATCHED)

RESULTS_VIEW_SQL = _with("""
SELECT load_id, invoice_id, payment_id, customer_id, invoice_date, due_date, payment_date, invoice_amount,
       payment_amount, invoice_currency, payment_currency, payment_method, reconciliation_status FROM pairs""", MATCHED)

EXCEPTIONS_SQL = _with("SELECT * FROM details WHERE reconciliation_status <> 'matched'", MATCHED)

ORPHAN_PAYMENTS_SQL = _with("""
SELECT p.* FROM acc_pay p WHERE NOT EXISTS (
  SELECT 1 FROM acc_inv i WHERE i.load_id = p.load_id AND i.invoice_id = p.invoice_id)""")

UNPAID_INVOICES_SQL = _with("""
SELECT i.* FROM acc_inv i WHERE NOT EXISTS (
  SELECT 1 FROM acc_pay p WHERE p.load_id = i.load_id AND p.invoice_id = i.invoice_id)""")

AMOUNT_DISAGREEMENTS_SQL = _with("""
SELECT p.load_id, p.payment_id, p.invoice_id, p.amount, p.currency, i.amount AS invoice_amount
FROM acc_pay p JOIN acc_inv i ON i.load_id = p.load_id AND i.invoice_id = p.invoice_id
WHERE p.amount <> i.amount""")

CURRENCY_DISAGREEMENTS_SQL = _with("""
SELECT p.load_id, p.payment_id, p.invoice_id, p.amount, p.currency, i.currency AS invoice_currency
FROM acc_pay p JOIN acc_inv i ON i.load_id = p.load_id AND i.invoice_id = p.invoice_id
WHERE p.currency <> i.currency""")

STATUS_SUMMARY_SQL = _with("""
SELECT *, (payment_total - invoice_total)::DECIMAL(23,2) AS difference FROM summary""", MATCHED)

OVERALL_SUMMARY_SQL = _with("""
SELECT reconciliation_status, sum(row_count)::BIGINT AS row_count,
       sum(invoice_total)::DECIMAL(22,2) AS invoice_total, sum(payment_total)::DECIMAL(22,2) AS payment_total,
       (sum(payment_total) - sum(invoice_total))::DECIMAL(23,2) AS difference
FROM summary GROUP BY reconciliation_status""", MATCHED)

STATUS_COUNTS_SQL = _with("""
SELECT a.load_id, s.reconciliation_status, s.label, s.dashboard_rank,
       (SELECT count(*) FROM details d WHERE d.load_id = a.load_id
          AND d.reconciliation_status = s.reconciliation_status) AS row_count
FROM accepted a, (VALUES ('matched', 'Matched', 1), ('amount_mismatch', 'Amount mismatches', 2),
                         ('currency_mismatch', 'Currency mismatches', 3), ('missing_payment', 'Missing payments', 4),
                         ('missing_invoice', 'Missing invoices / orphan payments', 5))
     s(reconciliation_status, label, dashboard_rank)""", MATCHED)

HEADLINE_METRICS_SQL = _with("""
SELECT a.load_id,
  (SELECT count(*) FROM acc_inv x WHERE x.load_id = a.load_id) AS invoice_count,
  (SELECT count(*) FROM acc_pay x WHERE x.load_id = a.load_id) AS payment_count,
  count(*) FILTER (WHERE d.reconciliation_status = 'matched') AS matched,
  count(*) FILTER (WHERE d.reconciliation_status = 'amount_mismatch') AS amount_mismatch,
  count(*) FILTER (WHERE d.reconciliation_status = 'currency_mismatch') AS currency_mismatch,
  count(*) FILTER (WHERE d.reconciliation_status = 'missing_payment') AS missing_payment,
  count(*) FILTER (WHERE d.reconciliation_status = 'missing_invoice') AS missing_invoice
FROM accepted a LEFT JOIN details d USING (load_id) GROUP BY a.load_id""", MATCHED)

SOURCE_TOTALS_SQL = _with("SELECT * FROM source_t", MATCHED)

STORED_TOTALS_SQL = _with("SELECT * FROM stored_t", MATCHED)

CONTROL_TOTALS_SQL = _with("SELECT * FROM controls", MATCHED)

CONTROL_VERDICT_SQL = _with("""
SELECT load_id, bool_and(row_count_valid AND amount_valid) AS totals_agree FROM controls GROUP BY load_id""", MATCHED)

RELOAD_TABLES_SQL = _with("SELECT * FROM acc_inv WHERE load_id IN (SELECT load_id FROM current_load)", MATCHED)

RECONCILE_REPORT_SQL = _with("""
SELECT reconciliation_status, row_count, invoice_total, payment_total,
       (payment_total - invoice_total)::DECIMAL(23,2) AS difference
FROM summary WHERE load_id IN (SELECT load_id FROM current_load)""", MATCHED)

EXPORTED_COUNTS_SQL = _with("""
SELECT a.load_id, (SELECT count(*) FROM details d WHERE d.load_id = a.load_id
                     AND d.reconciliation_status <> 'matched') AS exported_rows FROM accepted a""", MATCHED)

RESULT_LINES_SQL = _with(f"""
SELECT load_id, invoice_id, payment_id, {_line('reconciliation_status', 'invoice_id', 'payment_id', 'customer_id',
    _d('invoice_date'), _d('due_date'), _d('payment_date'), 'invoice_amount::VARCHAR', 'payment_amount::VARCHAR',
    'invoice_currency', 'payment_currency', 'payment_method', 'amount_difference::VARCHAR')} AS csv_line
FROM details""", MATCHED)

DATASET_LINES_SQL = _with(f"""
SELECT load_id, 'invoices' AS dataset, invoice_id AS record_id,
       {_line('invoice_id', 'customer_id', _d('invoice_date'), _d('due_date'), 'amount::VARCHAR', 'currency')} AS csv_line
FROM acc_inv
UNION ALL
SELECT load_id, 'payments', payment_id,
       {_line('payment_id', 'invoice_id', _d('payment_date'), 'amount::VARCHAR', 'currency', 'payment_method')}
FROM acc_pay""")

RUN_END_TO_END_SQL = RESULT_DETAILS_SQL

EXCEPTION_AGING_SQL = _with("""
SELECT d.load_id, d.reconciliation_status,
  CASE WHEN d.due_date IS NULL THEN 'no_invoice'
       WHEN date_diff('day', d.due_date, a.as_of_date) <= 0 THEN 'not_due'
       WHEN date_diff('day', d.due_date, a.as_of_date) <= 30 THEN '1-30'
       WHEN date_diff('day', d.due_date, a.as_of_date) <= 60 THEN '31-60'
       WHEN date_diff('day', d.due_date, a.as_of_date) <= 90 THEN '61-90'
       ELSE 'over_90' END AS aging_band,
  count(*) AS exceptions, sum(d.amount_difference)::DECIMAL(22,2) AS amount_difference
FROM details d JOIN (SELECT load_id, max(received_at)::DATE AS as_of_date FROM files GROUP BY load_id) a
  USING (load_id)
WHERE d.reconciliation_status <> 'matched'
GROUP BY ALL""", MATCHED)

PAYMENT_METHOD_MIX_SQL = _with("""
SELECT load_id, payment_method, count(*) AS payments,
       count(*) FILTER (WHERE reconciliation_status = 'matched') AS matched,
       sum(payment_amount)::DECIMAL(22,2) AS payment_total,
       coalesce(sum(payment_amount) FILTER (WHERE reconciliation_status <> 'matched'), 0)::DECIMAL(22,2) AS unmatched_total
FROM details WHERE payment_id IS NOT NULL GROUP BY load_id, payment_method""", MATCHED)

CUSTOMER_STATEMENTS_SQL = _with("""
, settled AS (
  SELECT i.load_id, i.customer_id, i.currency, i.amount,
         coalesce((SELECT sum(p.amount) FROM acc_pay p
                   WHERE p.load_id = i.load_id AND p.invoice_id = i.invoice_id AND p.currency = i.currency), 0) AS paid
  FROM acc_inv i
)
SELECT load_id, customer_id, currency, count(*) AS invoice_count, sum(amount)::DECIMAL(22,2) AS invoiced,
       sum(paid)::DECIMAL(22,2) AS paid, (sum(amount) - sum(paid))::DECIMAL(23,2) AS balance,
       count(*) FILTER (WHERE amount <> paid) AS open_count
FROM settled GROUP BY load_id, customer_id, currency""")

PROPOSE_MATCHES_SQL = _with("""
, orphans AS (
  SELECT p.* FROM acc_pay p LEFT JOIN acc_inv i ON i.load_id = p.load_id AND i.invoice_id = p.invoice_id
  WHERE i.invoice_id IS NULL
),
words AS (
  SELECT DISTINCT load_id, invoice_id AS quoted_id, unnest(regexp_extract_all(invoice_id, '[A-Za-z0-9-]+')) AS word
  FROM orphans
),
referred AS (
  SELECT w.load_id, w.quoted_id, i.invoice_id,
         row_number() OVER (PARTITION BY w.load_id, w.quoted_id ORDER BY i.due_date, i.invoice_id) AS place
  FROM words w JOIN acc_inv i ON i.load_id = w.load_id AND lower(i.invoice_id) = lower(w.word)
  WHERE regexp_full_match(i.invoice_id, '[A-Za-z0-9-]+')
),
same_amount AS (
  SELECT i.load_id, i.amount, i.currency, i.invoice_id,
         row_number() OVER (PARTITION BY i.load_id, i.amount, i.currency ORDER BY i.due_date, i.invoice_id) AS place
  FROM acc_inv i LEFT JOIN (SELECT DISTINCT load_id, invoice_id FROM acc_pay) p
    ON p.load_id = i.load_id AND p.invoice_id = i.invoice_id
  WHERE p.invoice_id IS NULL
)
SELECT o.load_id, o.payment_id, o.invoice_id AS quoted_id,
       coalesce(r.invoice_id, s.invoice_id) AS proposed_invoice_id,
       CASE WHEN r.invoice_id IS NOT NULL THEN 'reference' WHEN s.invoice_id IS NOT NULL THEN 'amount' END AS basis
FROM orphans o LEFT JOIN referred r ON r.load_id = o.load_id AND r.quoted_id = o.invoice_id AND r.place = 1
LEFT JOIN same_amount s ON s.load_id = o.load_id AND s.amount = o.amount AND s.currency = o.currency AND s.place = 1""")

#: The newest record of every invoice and payment ID.
KEPT = """
, arrived AS (SELECT load_id, max(received_at) AS at FROM files GROUP BY load_id),
inv_kept AS (
  SELECT i.* FROM acc_inv i JOIN arrived a USING (load_id)
  QUALIFY row_number() OVER (PARTITION BY i.invoice_id ORDER BY a.at DESC, i.load_id DESC) = 1
),
pay_kept AS (
  SELECT p.* FROM acc_pay p JOIN arrived a USING (load_id)
  QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY a.at DESC, p.load_id DESC) = 1
)"""

MERGED_LEDGER_SQL = _with(KEPT + """
SELECT coalesce(i.invoice_id, p.invoice_id) AS invoice_id, p.payment_id,
       CASE WHEN i.invoice_id IS NULL THEN 'missing_invoice' WHEN p.payment_id IS NULL THEN 'missing_payment'
            WHEN i.currency <> p.currency THEN 'currency_mismatch' WHEN i.amount <> p.amount THEN 'amount_mismatch'
            ELSE 'matched' END AS reconciliation_status,
       i.load_id AS invoice_load_id, p.load_id AS payment_load_id, i.amount AS invoice_amount,
       p.amount AS payment_amount, (coalesce(p.amount, 0) - coalesce(i.amount, 0))::DECIMAL(13,2) AS amount_difference
FROM inv_kept i FULL OUTER JOIN pay_kept p ON p.invoice_id = i.invoice_id""")

LOAD_COMPLETION_SQL = _with("""
, arrived AS (
  SELECT 'invoices' AS dataset, file_id, count(DISTINCT line_no) AS lines FROM invoice_rows GROUP BY file_id
  UNION ALL SELECT 'payments', file_id, count(DISTINCT line_no) FROM payment_rows GROUP BY file_id
),
declared AS (SELECT file_id, sum(data_lines)::BIGINT AS lines FROM file_trailers GROUP BY file_id),
progress AS (
  SELECT f.load_id, coalesce(sum(d.lines), 0)::BIGINT AS declared_lines, coalesce(sum(a.lines), 0)::BIGINT AS arrived_lines,
         count(*) FILTER (WHERE f.dataset = 'invoices') > 0 AND count(*) FILTER (WHERE f.dataset = 'payments') > 0
           AND bool_and(coalesce(d.lines = coalesce(a.lines, 0), false)) AS complete
  FROM files f LEFT JOIN declared d ON d.file_id = f.file_id
  LEFT JOIN arrived a ON a.file_id = f.file_id AND a.dataset = f.dataset
  GROUP BY f.load_id
)
SELECT p.load_id, p.complete, p.declared_lines, p.arrived_lines,
       CASE WHEN p.complete THEN len(v.reasons) = 0 END AS accepted, CASE WHEN p.complete THEN v.reasons END AS reasons
FROM progress p JOIN verdicts v ON v.load_id = p.load_id""")

REPLACED_LOADS_SQL = _with("""
, keys AS (
  SELECT DISTINCT f.load_id, f.dataset, r.invoice_id AS key FROM invoice_rows r JOIN files f ON f.file_id = r.file_id
  WHERE f.dataset = 'invoices'
  UNION SELECT f.load_id, f.dataset, r.payment_id FROM payment_rows r JOIN files f ON f.file_id = r.file_id
  WHERE f.dataset = 'payments'
),
sizes AS (
  SELECT f.load_id, max(f.received_at) AS at, (SELECT count(*) FROM keys k WHERE k.load_id = f.load_id) AS n
  FROM files f GROUP BY f.load_id
),
shared AS (
  SELECT a.load_id, b.load_id AS newer, count(*) AS n FROM keys a JOIN keys b USING (dataset, key) GROUP BY ALL
),
replaced AS (
  SELECT s.load_id, arg_min(s.newer, (b.at, b.load_id)) AS replaced_by
  FROM shared s JOIN sizes a ON a.load_id = s.load_id AND a.n = s.n JOIN sizes b ON b.load_id = s.newer
  WHERE (b.at, b.load_id) > (a.at, a.load_id) AND s.newer IN (SELECT load_id FROM accepted)
  GROUP BY s.load_id
)
SELECT v.load_id, len(v.reasons) = 0 AS accepted, r.replaced_by,
       CASE WHEN r.replaced_by IS NULL THEN (SELECT count(*) FROM acc_inv i WHERE i.load_id = v.load_id) ELSE 0 END AS stored_invoices,
       CASE WHEN r.replaced_by IS NULL THEN (SELECT count(*) FROM acc_pay p WHERE p.load_id = v.load_id) ELSE 0 END AS stored_payments
FROM verdicts v LEFT JOIN replaced r ON r.load_id = v.load_id""")

RECEIVABLES_SQL = _with(KEPT + """
, moved AS (
  SELECT currency, date_trunc('month', invoice_date)::DATE AS month, amount AS invoiced, 0 AS received FROM inv_kept
  UNION ALL SELECT currency, date_trunc('month', payment_date)::DATE, 0, amount FROM pay_kept
),
months AS (
  SELECT currency, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM moved GROUP BY currency
),
sums AS (
  SELECT m.currency, m.month, coalesce(sum(invoiced), 0)::DECIMAL(22,2) AS invoiced, coalesce(sum(received), 0)::DECIMAL(22,2) AS received
  FROM months m LEFT JOIN moved v ON v.currency = m.currency AND v.month = m.month GROUP BY m.currency, m.month
),
running AS (SELECT *, sum(invoiced - received) OVER (PARTITION BY currency ORDER BY month) AS closing FROM sums)
SELECT currency, month, (closing - invoiced + received)::DECIMAL(23,2) AS opening, invoiced, received,
       closing::DECIMAL(23,2) AS closing FROM running""")

APPLIED_PAYMENTS_SQL = _with(KEPT + """
, owed AS (SELECT * FROM inv_kept WHERE amount > 0),
given AS (
  SELECT p.payment_id, p.invoice_id, p.payment_date, p.currency, p.amount, i.customer_id, i.amount AS owed, i.currency = p.currency AS same
  FROM pay_kept p JOIN owed i ON i.invoice_id = p.invoice_id WHERE p.amount > 0
),
quoted AS (
  SELECT *, CASE WHEN same THEN greatest(0, least(amount, owed - coalesce(sum(CASE WHEN same THEN amount ELSE 0 END) OVER (
    PARTITION BY invoice_id ORDER BY payment_date, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) ELSE 0 END AS applied
  FROM given
),
surplus AS (
  SELECT payment_id, customer_id, currency, amount - applied AS rest, sum(amount - applied) OVER (
    PARTITION BY customer_id, currency ORDER BY payment_date, payment_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM quoted WHERE amount > applied
),
unsettled AS (
  SELECT i.invoice_id, i.customer_id, i.currency, i.due_date, i.amount - coalesce(s.applied, 0) AS rest
  FROM owed i LEFT JOIN (SELECT invoice_id, sum(applied) AS applied FROM quoted GROUP BY invoice_id) s ON s.invoice_id = i.invoice_id
),
still_open AS (
  SELECT *, sum(rest) OVER (PARTITION BY customer_id, currency ORDER BY due_date, invoice_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM unsettled WHERE rest > 0
),
further AS (
  SELECT s.payment_id, o.invoice_id, least(s.upto, o.upto) - greatest(s.upto - s.rest, o.upto - o.rest) AS applied
  FROM surplus s JOIN still_open o ON o.customer_id = s.customer_id AND o.currency = s.currency
    AND least(s.upto, o.upto) > greatest(s.upto - s.rest, o.upto - o.rest)
)
SELECT payment_id, invoice_id, true AS quoted, applied::DECIMAL(12,2) AS applied FROM quoted WHERE applied > 0
UNION ALL SELECT payment_id, invoice_id, false, applied::DECIMAL(12,2) FROM further
UNION ALL SELECT s.payment_id, NULL, NULL, (s.rest - coalesce(f.applied, 0))::DECIMAL(12,2)
FROM surplus s LEFT JOIN (SELECT payment_id, sum(applied) AS applied FROM further GROUP BY payment_id) f ON f.payment_id = s.payment_id
WHERE s.rest > coalesce(f.applied, 0)""")


def _plain_amount(x: str) -> str:
    bare = f"regexp_replace({x}, '^[$€]', '')"
    return (f"(CASE WHEN regexp_full_match({bare}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.eE][^,]*)?') "
            f"THEN replace({bare}, ',', '') ELSE {bare} END)")


def _plain_date(x: str) -> str:
    return (f"regexp_replace(regexp_replace({x}, '^([0-9]{{4}})-([0-9])-', '\\1-0\\2-'), "
            f"'^([0-9]{{4}}-[0-9]{{2}})-([0-9])$', '\\1-0\\2')")


def _mended(amount: str, *dates: str) -> str:
    return " OR ".join([f"({amount} IS NOT NULL AND {_money(amount)} IS NULL AND {_money(_plain_amount(amount))} IS NOT NULL)",
                        *(f"({_bad_date(d)} AND NOT {_bad_date(_plain_date(d))})" for d in dates)])


#: The verdicts are taken twice: over the tables as they are, then over tables of the same names with repaired fields.
REPAIRED_LOADS_SQL = f"""
WITH written AS ({LOAD_VERDICTS_SQL}),
mended AS (
  SELECT load_id, count(*) AS repaired_lines FROM (
    SELECT DISTINCT f.load_id, l.file_id, l.line_no FROM invoice_rows l JOIN source_files f ON f.file_id = l.file_id
    WHERE f.dataset = 'invoices' AND ({_mended('l.amount', 'l.invoice_date', 'l.due_date')})
    UNION ALL SELECT DISTINCT f.load_id, l.file_id, l.line_no FROM payment_rows l JOIN source_files f ON f.file_id = l.file_id
    WHERE f.dataset = 'payments' AND ({_mended('l.amount', 'l.payment_date')}))
  GROUP BY load_id
),
source_files AS (
  SELECT * REPLACE (translate(regexp_replace(header, '^' || chr(65279), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ;', 'abcdefghijklmnopqrstuvwxyz,') AS header)
  FROM main.source_files
),
invoice_rows AS (
  SELECT * REPLACE ({_plain_amount('amount')} AS amount, {_plain_date('invoice_date')} AS invoice_date, {_plain_date('due_date')} AS due_date)
  FROM main.invoice_rows
),
payment_rows AS (
  SELECT * REPLACE ({_plain_amount('amount')} AS amount, {_plain_date('payment_date')} AS payment_date) FROM main.payment_rows
),
{LINES}
SELECT v.load_id, len(v.reasons) = 0 AS accepted, v.reasons, coalesce(m.repaired_lines, 0) AS repaired_lines
FROM verdicts v JOIN written w ON w.load_id = v.load_id LEFT JOIN mended m ON m.load_id = v.load_id WHERE NOT w.accepted"""

OPEN_INVOICES_SQL = _with(KEPT + """
SELECT invoice_id, customer_id, amount, currency,
       EXISTS (SELECT 1 FROM pay_kept p WHERE p.invoice_id = i.invoice_id
               AND p.payment_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-30') AS paid
FROM inv_kept i WHERE invoice_date <= DATE '2025-09-30'
  AND NOT EXISTS (SELECT 1 FROM pay_kept p WHERE p.invoice_id = i.invoice_id AND p.payment_date <= DATE '2025-09-30')""")
