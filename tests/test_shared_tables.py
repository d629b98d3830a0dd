"""Stored tables share files between runs; only what changed is written again."""

import os
import tempfile

import pytest

from builders import billed, landing, paid, upload
from compare import duckdb_over
from ledgermatch.functions.csvtext import csv_line
from ledgermatch.operators import generate
from ledgermatch.plans import jobs, load, sketches
from ledgermatch.plans import reference_sql as sql
from ledgermatch.sources.snapshots import SnapshotStore


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="ledgermatch-shared-"))


def _files(store):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(os.path.join(store.root, "parts")) for name in names}


def _three_loads(spark, third="hoist", more=()):
    return landing(spark, upload(1) + upload(2) + upload(3), [billed(2, 2, "crane"), billed(4, 2, "winch"), billed(6, 2, third)],
                   [paid(3, 2, "t1", "crane"), paid(5, 2, "t2", "winch"), *more])


def test_only_changed_loads_are_written(spark, store):
    first = load.load_and_verify(_three_loads(spark), store)
    before = _files(store)
    again = load.load_and_verify(_three_loads(spark), store)
    assert _files(store) == before
    assert sorted(first.controls.collect()) == sorted(again.controls.collect())
    changed = load.load_and_verify(_three_loads(spark, "lift", [paid(7, 2, "t3", "lift")]), store)
    after = _files(store)
    assert before.items() < after.items()
    assert {r["load_id"] for r in spark.read.parquet(*(f for f in after.keys() - before.keys() if f.endswith(".parquet"))).collect()} == {3}
    assert {r["invoice_id"] for r in changed.run.invoices().collect()} == {"crane", "winch", "lift"}
    # Earlier runs still read what they stored.
    assert {r["invoice_id"] for r in first.run.invoices().collect()} == {"crane", "winch", "hoist"}
    assert load.reload_tables(_three_loads(spark, "lift", [paid(7, 2, "t3", "lift")]), store).loads().collect() == [(3,)]
    assert _files(store) == after


def test_corrections_leave_other_loads_in_place_and_do_not_last(spark, store):
    uploads = _three_loads(spark)
    run = load.load_and_verify(uploads, store).run
    before = _files(store)
    corrected = run.payments().filter("load_id = 2").replace("winch", "winch-2")
    load.replace_payments(run, corrected)
    assert before.items() < _files(store).items()
    quoted = lambda run: {(r["payment_id"], r["invoice_id"]) for r in run.payments().collect()}
    assert quoted(load.latest_run(store, load.LOAD_KIND)) == {("t1", "crane"), ("t2", "winch-2")}
    assert quoted(load.load_and_verify(uploads, store).run) == {("t1", "crane"), ("t2", "winch")}


def test_a_failed_run_keeps_the_old_one(spark, store, monkeypatch):
    load.load_and_verify(_three_loads(spark), store)

    def fail(lines):
        raise OSError("made up for the test")
    monkeypatch.setattr(load, "payment_records", fail)
    with pytest.raises(OSError):
        load.load_and_verify(_three_loads(spark, "lift"), store)
    kept = load.latest_run(store, load.LOAD_KIND)
    assert {r["invoice_id"] for r in kept.invoices().collect()} == {"crane", "winch", "hoist"}


def test_replaced_loads_are_retired(spark, store):
    invoices = [billed(2, 2, "a"), billed(2, 3, "b"), billed(4, 2, "a"), billed(4, 3, "b"), billed(4, 4, "c"),
                billed(6, 2, "a", amount="lots"), billed(8, 2, "b"), billed(8, 3, "c"), billed(8, 4, "a")]
    payments = [paid(3, 2, "p", "a"), paid(5, 2, "p", "a"), paid(5, 3, "q", "b"), paid(7, 2, "q", "a"), paid(9, 2, "p", "a")]
    found = load.replace_corrected_loads(landing(spark, [f for i in range(1, 6) for f in upload(i)], invoices, payments), store)
    before = _files(store)
    # Load 3 is rejected but its correction came; load 4 lacks a payment of load 2; load 5 holds nothing.
    assert sorted(map(tuple, found.collect())) == [
        (1, True, 2, 0, 0), (2, True, None, 3, 2), (3, False, None, 0, 0), (4, True, None, 3, 1), (5, True, None, 0, 0)]
    assert _files(store) == before
    assert load.latest_run(store, load.UNREPLACED_KIND).loads().count() == 3


def test_sketches_follow_new_uploads_alone(spark, store):
    keys = lambda file_id, first, n: [billed(file_id, i + 2, f"invoice {first + i}") for i in range(n)]
    estimate = lambda uploads: {r["dataset"]: (r["lines"], r["approx_distinct_ids"])
                                for r in sketches.estimate_distinct_keys(sketches.sketch_keys(uploads, store)).collect()}
    lines, keys_found = estimate(landing(spark, upload(1), keys(2, 0, 3000) + keys(2, 0, 10), []))["invoices"]
    assert lines == 3000 and abs(keys_found - 3000) < 150
    # The second upload comes alone and shares half of its keys with the first.
    found = estimate(landing(spark, upload(2), keys(4, 2000, 2000), [paid(5, 2, "t", "x")]))
    assert found["invoices"][0] == 5000 and abs(found["invoices"][1] - 4000) < 200
    assert found["payments"] == (1, 1.0)


def test_tables_are_created_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = {r["table_name"]: r["stored_rows"] for r in jobs.create_raw_tables(spark, data_dir).collect()}
    con = duckdb_over(data_dir)
    assert found == {"raw_invoices": len(con.execute(sql.ACCEPTED_INVOICES_SQL).fetchall()),
                     "raw_payments": len(con.execute(sql.ACCEPTED_PAYMENTS_SQL).fetchall())}
    assert {r["table_name"]: r["stored_rows"] for r in jobs.create_raw_tables(spark, data_dir).collect()} == found


def test_absent_columns_are_empty_fields(spark):
    rows = spark.createDataFrame([("x,y", 3)], "a string, c int")
    assert rows.select(csv_line(rows, ["a", "b", "c", "d"])).first()[0] == '"x,y",,3,'


def test_each_broken_shape_is_reported(spark):
    good = ("2025-01-01", "2025-01-31", "10.00", "2025-02-15", "10.00")
    broken = {2: (1, "2025-01-30"), 3: (3, "2025-02-16"), 4: (3, "2024-12-31"), 5: (2, "10.0"), 6: (4, "10")}
    rows = [(1, *good)] + [(n, *good[:at], value, *good[at + 1:]) for n, (at, value) in broken.items()]
    found = generate.broken_shapes(spark.createDataFrame(
        rows, "n int, invoice_date string, due_date string, amount string, payment_date string, pay_amount string"))
    assert sorted(map(tuple, found.collect())) == [(2, "term"), (3, "lag"), (4, "lag"), (5, "places"), (6, "places")]
