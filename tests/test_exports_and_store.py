"""Exports round-trip exactly; stored tables change together or not at all."""

import csv
import glob
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import billed, landing, paid, upload
from ledgermatch.operators.match import exceptions
from ledgermatch.plans import exports
from ledgermatch.plans.load import load_and_verify, reload_tables
from ledgermatch.plans.reconcile import reconcile_report
from ledgermatch.plans.pipeline import Reconciliation
from ledgermatch.sources.snapshots import SnapshotStore

# Made-up IDs for the test, chosen to need CSV quoting.
TRICKY = ['INV,1', 'INV "2"', ' INV-3 ', "INV\n4", "", "INV\r5", "INV\r\n6"]


def _scratch():
    return tempfile.mkdtemp(prefix="ledgermatch-export-")


def test_csv_lines_quote_only_when_needed(spark):
    inv = [billed(2, i + 2, key, customer=key) for i, key in enumerate(TRICKY)]
    rec = Reconciliation.from_landing(landing(spark, upload(1), inv, []))
    lines = exports.results_to_csv_lines(rec.details).collect()
    expected = {}
    for key in TRICKY:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(
            ["missing_payment", key, "", key, "2025-03-03", "2025-04-02", "", "84.10", "", "EUR", "", "",
             "-84.10"])
        expected[key] = buf.getvalue()
    assert {r["invoice_id"]: r["csv_line"] for r in lines} == expected


def test_export_round_trip_and_header_only(spark):
    inv = [billed(2, i + 2, key) for i, key in enumerate(TRICKY)]
    files = upload(1) + upload(2)
    land = landing(spark, files, inv + [billed(4, 2, "INV-OK")], [paid(5, 2, "PAY-OK", "INV-OK")])
    rec = Reconciliation.from_landing(land)
    path = os.path.join(_scratch(), "exceptions")
    exports.export_exceptions(rec.loads, exceptions(rec.details), path)
    counts = {r["load_id"]: r["exported_rows"] for r in exports.exported_counts(spark, rec.loads, path).collect()}
    assert counts == {1: len(TRICKY), 2: 0}
    back = exports.read_export(spark, path).collect()
    assert sorted(r["invoice_id"] or "" for r in back) == sorted(TRICKY)
    header_only = glob.glob(os.path.join(path, "load_id=2", "part-*"))
    text = "".join(open(p).read() for p in sorted(header_only))
    assert text == exports.EXPORT_HEADER + "\n"
    first = sorted(glob.glob(os.path.join(path, "load_id=1", "part-*")))[0]
    assert open(first).readline().rstrip("\n") == exports.EXPORT_HEADER


def test_failed_load_keeps_previous_state(spark):
    store = SnapshotStore(spark, _scratch())
    good = landing(spark, upload(1), [billed(2, 2, "INV-1")], [paid(3, 2, "PAY-1", "INV-1")])
    first = reload_tables(good, store)
    assert [r["invoice_id"] for r in first.invoices().collect()] == ["INV-1"]
    bad = landing(spark, upload(1) + upload(2, headers=(None, "payment_id;invoice_id")),
                  [billed(2, 2, "INV-1"), billed(4, 2, "INV-2")], [paid(3, 2, "PAY-1", "INV-1")])
    second = reload_tables(bad, store)
    assert [r["load_id"] for r in second.invoices().collect()] == [1]
    assert store.latest("current") == second.run_id


def test_nothing_accepted_empties_the_tables(spark):
    store = SnapshotStore(spark, _scratch())
    reload_tables(landing(spark, upload(1), [billed(2, 2, "chair")], [paid(3, 2, "t1", "chair")]), store)
    bad = landing(spark, upload(3), [billed(6, 2, "table", amount="lots")], [])
    run = reload_tables(bad, store)
    assert run.invoices().collect() == run.payments().collect() == []
    outcome = reconcile_report(spark, bad, store)
    assert outcome.summary.collect() == [] and outcome.exported_rows == 0


def test_uncommitted_run_is_invisible(spark):
    store = SnapshotStore(spark, _scratch())
    good = landing(spark, upload(1), [billed(2, 2, "INV-1")], [paid(3, 2, "PAY-1", "INV-1")])
    committed = reload_tables(good, store)
    orphan_run = store.new_run()
    store.write(orphan_run, "invoices", good.invoice_rows)
    assert store.latest("current") == committed.run_id


def test_rerun_gives_same_tables_and_totals(spark):
    good = landing(spark, upload(1), [billed(2, 2, "INV-1", amount="61.685"), billed(2, 3, "INV-2")],
                   [paid(3, 2, "PAY-1", "INV-1")])
    store = SnapshotStore(spark, _scratch())
    a = load_and_verify(good, store)
    b = load_and_verify(good, store)
    assert sorted(a.run.invoices().collect()) == sorted(b.run.invoices().collect())
    assert sorted(a.controls.collect()) == sorted(b.controls.collect())
    flags = {r["dataset"]: (r["row_count_valid"], r["amount_valid"]) for r in a.controls.collect()}
    assert flags == {"invoices": (True, False), "payments": (True, True)}


def test_missing_input_names_the_path(spark):
    from ledgermatch.sources.landing import read_landing
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_landing(spark, "/nowhere/landing").files.count()


def test_exported_lines_are_made_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def line(load_id):
        made.add(1)
        return f"made-up line of {load_id}"

    loads = spark.range(20).withColumnRenamed("id", "load_id")
    exports.write_per_load(loads, loads.withColumn("csv_line", line("load_id")), "header", [F.col("csv_line")], str(tmp_path / "out"))
    assert made.value == 20
    assert spark.read.text(str(tmp_path / "out")).count() == 40
