"""Streamed loads are judged when their trailers say so, in whatever order everything arrives."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import FILES, INVOICE_ROWS, PAYMENT_ROWS, billed, paid, upload
from compare import LANDING_TABLES, assert_same, duckdb_over
from ledgermatch.plans import jobs
from ledgermatch.plans import reference_sql as sql
from ledgermatch.streaming.completion import CompletionStream

TRAILERS = "trailer_id bigint, file_id bigint, data_lines bigint"
TABLES = {"files": "source_files", "invoices": "invoice_rows", "payments": "payment_rows", "trailers": "file_trailers"}


class Feed:
    """Watched folders, and a stream over them that starts anew at each step."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="ledgermatch-completion-")
        self.sources = {kind: os.path.join(tempfile.mkdtemp(prefix="ledgermatch-completion-src-"), kind) for kind in TABLES}

    def arrive(self, **rows):
        schemas = {"files": FILES, "invoices": INVOICE_ROWS, "payments": PAYMENT_ROWS, "trailers": TRAILERS}
        for kind, schema in schemas.items():
            self.spark.createDataFrame(rows.get(kind, []), schema).write.mode("append").parquet(self.sources[kind])
        self.stream = CompletionStream(self.spark, self.root)
        self.stream.run_available(self.sources)
        return {r["load_id"]: (r["complete"], r["declared_lines"], r["arrived_lines"], r["accepted"])
                for r in self.stream.progress().collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completion_equals_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(jobs.stream_ingest_loads_completion(spark, data_dir),
                duckdb_over(data_dir, (*LANDING_TABLES, "file_trailers")), sql.LOAD_COMPLETION_SQL)


def test_trailers_before_between_and_after_lines_with_restarts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    feed = Feed(spark)
    tables = {kind: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for kind, name in TABLES.items()}
    # By file: its trailer comes first, between its lines, or last; every fifth line comes twice.
    place = F.pmod(F.col("file_id"), F.lit(3))
    steps = {"files": F.col("file_id") % 2, "trailers": place, "invoices": F.col("line_no") % 2, "payments": 1 + F.col("line_no") % 2}
    for step in range(3):
        for kind, table in tables.items():
            now = table.filter(steps[kind] == step)
            again = table.filter((F.col("line_no") % 5 == 0) & (steps[kind] < step)) if "line_no" in table.columns else now.limit(0)
            now.unionByName(again).write.mode("append").parquet(feed.sources[kind])
        CompletionStream(spark, feed.root).run_available(feed.sources, max_files_per_trigger=1)
    stream, con = CompletionStream(spark, feed.root), duckdb_over(data_dir, (*LANDING_TABLES, "file_trailers"))
    assert_same(stream.progress(), con, sql.LOAD_COMPLETION_SQL)
    ready = f"SELECT load_id FROM ({sql.LOAD_COMPLETION_SQL}) WHERE accepted"
    assert_same(stream.stored_invoices(), con, f"SELECT * FROM ({sql.ACCEPTED_INVOICES_SQL}) WHERE load_id IN ({ready})")
    assert_same(stream.stored_payments(), con, f"SELECT * FROM ({sql.ACCEPTED_PAYMENTS_SQL}) WHERE load_id IN ({ready})")


def test_only_new_rows_of_a_load_reopen_it(spark):
    feed = Feed(spark)
    one = feed.arrive(files=upload(1) + upload(2), invoices=[billed(2, 2, "crane"), billed(4, 2, "hoist")],
                      payments=[paid(3, 2, "t1", "crane")], trailers=[(1, 2, 1), (2, 3, 1), (3, 4, 2)])
    # The second load still waits; the first is judged all the same.
    assert one == {1: (True, 2, 2, True), 2: (False, 2, 1, None)}
    versions = lambda: feed.stream.load_versions().filter("load_id = 1").first()["batch_id"]
    first = versions()
    # A line delivered again, and a line of the other load, change nothing.
    assert feed.arrive(invoices=[billed(2, 2, "crane"), billed(4, 3, "winch")])[1] == (True, 2, 2, True)
    assert versions() == first
    assert feed.arrive(payments=[paid(3, 3, "t2", "none")])[1] == (False, 2, 3, None)
    assert feed.stream.stored_invoices().count() == 0
    assert feed.arrive(trailers=[(4, 3, 1)])[1] == (True, 3, 3, True)
    assert {r["payment_id"] for r in feed.stream.exceptions().collect()} == {"t2"}
    # An empty file is complete once its trailer says so.
    assert feed.arrive(trailers=[(5, 5, 0)])[2] == (True, 2, 2, True)


def test_a_batch_reads_only_the_partitions_of_its_loads(spark):
    feed = Feed(spark)
    feed.arrive(files=[f for load in range(1, 30) for f in upload(load)],
                invoices=[billed(2 * load, 2, f"i{load}") for load in range(1, 30)])
    staging, load = feed.stream.staging, spark.createDataFrame([(7,)], "load_id bigint")
    rows = staging.landing(load).invoice_rows
    buckets = staging.buckets_of(staging.files(load))
    assert len(buckets) <= 2 and [r["invoice_id"] for r in rows.collect()] == ["i7"]
    # Only the invoice scan has such a filter; the load's files have yet to be found among all files.
    (scanned,) = set(re.findall(r"PartitionFilters: \[bucket#\d+ IN \(([\d,]+)\)\]", rows._jdf.queryExecution().toString()))
    assert sorted(map(int, scanned.split(","))) == buckets
