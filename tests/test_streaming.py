"""Streamed ingestion ends where the batch jobs end, across late files, copies and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from builders import FILES, INVOICE_ROWS, PAYMENT_ROWS, billed, paid, upload
from compare import assert_same, duckdb_over
from ledgermatch.plans import reference_sql as sql
from ledgermatch.sources.landing import read_landing
from ledgermatch.streaming.ingest import LandingStream


def _write(df, folder, name):
    # New part files land directly in the watched folder, as uploads do.
    df.write.mode("append").parquet(folder)


def test_staggered_arrival_with_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    land = read_landing(spark, data_dir)
    src = tempfile.mkdtemp(prefix="ledgermatch-stream-src-")
    root = tempfile.mkdtemp(prefix="ledgermatch-stream-")
    sources = {k: os.path.join(src, k) for k in ("files", "invoices", "payments")}

    early = F.col("file_id") % 2 == 0
    # First arrivals: even files, and the lines of every invoices file.
    _write(land.files.filter(early), sources["files"], "part1")
    _write(land.invoice_rows, sources["invoices"], "part1")
    _write(land.payment_rows.filter(F.col("line_no") % 3 == 0), sources["payments"], "part1")
    stream = LandingStream(spark, root)
    stream.run_available(sources, max_files_per_trigger=1)

    # Later: the other files, the remaining payment lines and redelivered copies.
    _write(land.files.filter(~early), sources["files"], "part2")
    _write(land.payment_rows.filter(F.col("line_no") % 3 != 0), sources["payments"], "part2")
    _write(land.invoice_rows.filter(F.col("line_no") % 5 == 0), sources["invoices"], "copies")
    resumed = LandingStream(spark, root)
    resumed.run_available(sources, max_files_per_trigger=1)
    resumed.finish()

    con = duckdb_over(data_dir)
    accepted = resumed.load_versions().filter("accepted").select("load_id")
    assert_same(resumed.controls().join(accepted, "load_id", "left_semi"), con, sql.CONTROL_TOTALS_SQL)
    assert_same(resumed.status_counts().join(accepted, "load_id", "left_semi"), con, sql.STATUS_COUNTS_SQL)
    assert_same(resumed.exceptions(), con, sql.EXCEPTIONS_SQL)


def _rows(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_late_payments_replace_earlier_exceptions(spark):
    """Payments that arrive after everything else, even after ``finish``, leave no stale exception."""
    src = tempfile.mkdtemp(prefix="ledgermatch-stream-src-")
    root = tempfile.mkdtemp(prefix="ledgermatch-stream-")
    sources = {k: os.path.join(src, k) for k in ("files", "invoices", "payments")}
    _rows(spark, sources["files"], upload(1) + upload(40), FILES)
    _rows(spark, sources["invoices"], [billed(2, 2, "crane"), billed(2, 3, "hoist")], INVOICE_ROWS)
    _rows(spark, sources["payments"], [paid(81, 2, "stray", "none")], PAYMENT_ROWS)
    first = LandingStream(spark, root)
    first.run_available(sources)
    assert first.exceptions().count() == 0  # nothing was declared complete

    _rows(spark, sources["payments"], [paid(3, 2, "t1", "crane")], PAYMENT_ROWS)
    second = LandingStream(spark, root)
    second.run_available(sources)
    second.finish()
    found = lambda s: {(r["load_id"], r["invoice_id"], r["reconciliation_status"]) for r in s.exceptions().collect()}
    stray = (40, "none", "missing_invoice")
    assert found(second) == {(1, "hoist", "missing_payment"), stray}

    _rows(spark, sources["payments"], [paid(3, 3, "t2", "hoist")], PAYMENT_ROWS)
    third = LandingStream(spark, root)
    third.run_available(sources)
    assert found(third) == {stray}


def test_a_batch_is_not_held_in_memory_and_counts_once_when_replayed(spark):
    held = lambda: len(spark.sparkContext._jsc.getPersistentRDDs())
    during = []

    class Watched(LandingStream):
        def _advance(self, touched, batch_id):
            during.append(held())
            super()._advance(touched, batch_id)

    parts = [spark.createDataFrame(rows, schema).withColumn("kind", F.lit(kind)) for kind, rows, schema in (
        ("files", upload(3), FILES), ("invoices", [billed(6, 2, "lathe"), billed(6, 3, "anvil")], INVOICE_ROWS),
        ("payments", [paid(7, 2, "t1", "lathe")], PAYMENT_ROWS))]
    batch = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    stream = Watched(spark, tempfile.mkdtemp(prefix="ledgermatch-stream-"))
    before = held()
    for _ in range(2):
        stream.process_batch(batch, 0)
        stream.finish()
        assert {(r["dataset"], r["source_rows"], r["database_rows"]) for r in stream.controls().collect()} == {
            ("invoices", 2, 2), ("payments", 1, 1)}
        assert [r["invoice_id"] for r in stream.exceptions().collect()] == ["anvil"]
    assert during == [before, before]
