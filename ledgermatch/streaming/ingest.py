"""Structured Streaming ingestion of uploaded files and lines.

The three landing tables are read as file streams and unioned into one
stream of tagged rows.  Each micro-batch (``foreachBatch``):

1. appends its rows to a staging area, laid out by file.  A replayed batch only
   adds copies, and copies of a file or line count once everywhere downstream, so
   the staging is idempotent without overwriting anything;
2. finds the loads it touches (its files' loads and the loads of the files
   its lines belong to) and judges those loads again from their staged rows;
3. appends a new version of every output for those loads, tagged with the
   batch ID.  Readers take each load's latest version, so a load that gains
   lines later is simply re-judged.

Exceptions are published for loads that were declared complete:
:meth:`LandingStream.finish` does that once the input is exhausted.  No clock
decides it.  Lines that arrive later still make a new version of the load, and
readers then see that version's exceptions in place of the earlier ones.

Progress is kept in the stream's checkpoint folder, so a stopped stream
resumes where it left off; outputs written twice by a replayed batch are
identical and are read back once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.operators import match, report, totals
from ledgermatch.operators.verdicts import LoadJudgement
from ledgermatch.schema import INVOICE_RECORD_SCHEMA, PAYMENT_RECORD_SCHEMA
from ledgermatch.session import bound_scans, bound_shuffles, materialize, passing_frames
from ledgermatch.sources.landing import table_schema
from ledgermatch.streaming.staging import ALL_COLUMNS, KINDS, Staging, read_or_empty


@dataclass(frozen=True)
class StreamPaths:
    """Where the stream keeps its progress, staging and outputs."""

    root: str

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.root, name)


def tagged_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of rows from the landing sources, tagged with ``kind``.

    ``sources`` maps 'files', 'invoices', 'payments' and, where they are sent,
    'trailers' to paths a file stream can watch (a folder or a glob).
    """
    streams = []
    for kind in sources:
        columns = KINDS[kind]
        reader = spark.readStream.schema(table_schema(columns))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(sources[kind])
        streams.append(
            df.select(
                F.lit(kind).alias("kind"),
                *[
                    F.col(c) if c in columns else F.lit(None).cast(table_schema((c,)).split(" ", 1)[1]).alias(c)
                    for c in ALL_COLUMNS
                ],
            )
        )
    return reduce(DataFrame.unionByName, streams)


class LandingStream:
    """Stateful ingestion of the landing streams with versioned outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.paths = StreamPaths(root)
        self.staging = Staging(spark, self.paths.staging)

    def _read(self, path: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, path, schema)

    # -- one micro-batch ----------------------------------------------------
    @passing_frames()
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Not kept in memory: only its IDs are read again, and the steps below need that memory for their sorts.
        if batch.isEmpty():
            return
        self.staging.append(batch)
        self._advance(materialize(self._touched(batch), "touched-loads"), batch_id)

    def _touched(self, batch: DataFrame) -> DataFrame:
        """The loads that own a row of the batch, as far as their files have arrived."""
        by_files = batch.filter(F.col("kind") == "files").select("load_id")
        others = batch.filter(F.col("kind") != "files").select("file_id").distinct()
        by_others = others.join(self.staging.files().select("file_id", "load_id"), "file_id").select("load_id")
        return by_files.unionByName(by_others).distinct()

    def _advance(self, touched: DataFrame, batch_id: int) -> None:
        """What one batch changes for the loads it touches."""
        self._judge(touched, batch_id)

    def _append(self, rows: DataFrame, path: str, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(path)

    def _store(self, records: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
        """Append the batch's records and read them back, from its partition alone."""
        written = lambda: self._read(path, f"{schema}, batch_id bigint").filter(F.col("batch_id") == batch_id).drop("batch_id")
        # Records are unique within a load; only an earlier attempt at this batch can have left copies.
        replayed = not written().isEmpty()
        self._append(records, path, batch_id)
        return written().distinct() if replayed else written()

    def _judge(self, loads: DataFrame, batch_id: int) -> None:
        """Judge ``loads`` from their staged rows and append a version of all their outputs."""
        judge = LoadJudgement(self.staging.landing(loads))
        verdicts = judge.freeze_verdicts()
        file_times = judge.landing.files.groupBy("load_id").agg(
            F.count_if(F.col("dataset") == "invoices").alias("invoice_files"),
            F.count_if(F.col("dataset") == "payments").alias("payment_files"),
            F.max("received_at").alias("latest_received_at"),
        )
        stored_inv = self._store(judge.accepted_invoices(), self.paths.invoices, INVOICE_RECORD_SCHEMA, batch_id)
        stored_pay = self._store(judge.accepted_payments(), self.paths.payments, PAYMENT_RECORD_SCHEMA, batch_id)
        accepted = verdicts.filter("accepted").select("load_id")
        controls = totals.control_totals(judge.source_totals(), totals.stored_totals(accepted, stored_inv, stored_pay))
        self._append(controls, self.paths.controls, batch_id)
        # Matched once, for both the counts and the exceptions.
        details = materialize(match.result_details(match.match_pairs(stored_inv, stored_pay)), "batch-details")
        self._append(report.status_counts(details, accepted), self.paths.status_counts, batch_id)
        self._append(match.exceptions(details), self.paths.exceptions, batch_id)
        # The verdicts come last: readers take the version they name, so it is whole by then.
        self._append(verdicts.join(file_times, "load_id", "left"), self.paths.loads, batch_id)

    # -- latest versions ------------------------------------------------------
    def load_versions(self) -> DataFrame:
        """Each load's latest verdict with its file counts and last file time."""
        loads = self._read(
            self.paths.loads,
            "load_id bigint, accepted boolean, reasons array<string>, invoice_files bigint, "
            "payment_files bigint, latest_received_at timestamp, batch_id bigint",
        )
        latest = Window.partitionBy("load_id")
        return (
            loads.withColumn("latest_batch", F.max("batch_id").over(latest))
            .filter(F.col("batch_id") == F.col("latest_batch"))
            .drop("latest_batch")
            .dropDuplicates(["load_id"])
        )

    def latest(self, path: str, schema: str) -> DataFrame:
        """Rows of ``path`` from each load's latest batch, replays read once."""
        rows = self._read(path, schema + ", batch_id bigint")
        current = self.load_versions().select("load_id", "batch_id")
        return rows.join(current, ["load_id", "batch_id"], "left_semi").drop("batch_id").distinct()

    def controls(self) -> DataFrame:
        return self.latest(
            self.paths.controls,
            "load_id bigint, dataset string, source_rows bigint, database_rows bigint, row_count_valid boolean, "
            "source_amount decimal(38,10), database_amount decimal(22,2), amount_valid boolean",
        )

    def status_counts(self) -> DataFrame:
        return self.latest(
            self.paths.status_counts,
            "load_id bigint, reconciliation_status string, label string, dashboard_rank int, row_count bigint",
        )

    def stored_invoices(self) -> DataFrame:
        return self.latest(self.paths.invoices, INVOICE_RECORD_SCHEMA)

    def stored_payments(self) -> DataFrame:
        return self.latest(self.paths.payments, PAYMENT_RECORD_SCHEMA)

    # -- exceptions of complete loads ----------------------------------------
    def finish(self) -> None:
        """Declare every load with both files complete, once the input is exhausted."""
        both = (F.col("invoice_files") >= 1) & (F.col("payment_files") >= 1)
        known = self._read(self.paths.complete, "load_id bigint")
        (self.load_versions().filter(both).select("load_id").join(known, "load_id", "left_anti")
         .write.mode("append").parquet(self.paths.complete))

    def latest_exceptions(self) -> DataFrame:
        """The exceptions of every accepted load, from its latest version."""
        schema = (
            "load_id bigint, reconciliation_status string, invoice_id string, payment_id string, "
            "customer_id string, invoice_date date, due_date date, payment_date date, "
            "invoice_amount decimal(12,2), payment_amount decimal(12,2), invoice_currency string, "
            "payment_currency string, payment_method string, amount_difference decimal(13,2)"
        )
        return self.latest(self.paths.exceptions, schema)

    def exceptions(self) -> DataFrame:
        """The exceptions of every complete, accepted load."""
        complete = self._read(self.paths.complete, "load_id bigint")
        return self.latest_exceptions().join(complete, "load_id", "left_semi")

    # -- running --------------------------------------------------------------
    def run_available(self, sources: dict[str, str], max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop; resumes from saved progress."""
        bound_scans(self.spark)
        bound_shuffles(self.spark, *sources.values())
        query = (
            tagged_stream(self.spark, sources, max_files_per_trigger)
            .writeStream.trigger(availableNow=True)
            .option("checkpointLocation", self.paths.checkpoint)
            .foreachBatch(self.process_batch)
            .start()
        )
        query.awaitTermination()
