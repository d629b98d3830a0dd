"""Loading: judge every upload, store accepted records, audit what was stored.

Stored tables live in a :class:`SnapshotStore`.  A run's manifest names, for each
stored load, the parts that hold its invoices and its payments, beside what its source
files said.  A run writes only loads that are new or have changed since; all
others stay in the files where they are, shared with earlier runs.  The manifest is
committed after everything it names, so both tables change together and a
failed run keeps the previous state.  Totals are read back from the written files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import totals
from ledgermatch.operators.corrections import replaced_loads
from ledgermatch.operators.ledger import newest_records
from ledgermatch.operators.lines import INVOICES, PAYMENTS, dataset_files, stored_rows
from ledgermatch.operators.repair import repaired_landing, repaired_values
from ledgermatch.operators.verdicts import LoadJudgement, invoice_records, payment_records
from ledgermatch.schema import INVOICE_RECORD_SCHEMA, PAYMENT_RECORD_SCHEMA
from ledgermatch.session import materialize, passing_frames
from ledgermatch.sources.landing import Landing
from ledgermatch.sources.snapshots import SnapshotStore

LOAD_KIND = "load"
CURRENT_KIND = "current"
LEDGER_KIND = "ledger"
UNREPLACED_KIND = "unreplaced"
REPAIRED_KIND = "repaired"

#: One row per stored load.  ``stamp`` identifies its source lines; ``sources`` has their figures per dataset.
MANIFEST = ("load_id bigint, stamp string, invoices string, payments string, "
            "sources array<struct<dataset:string,source_rows:bigint,source_amount:decimal(38,10)>>")


@dataclass
class StoredRun:
    """A committed run of stored tables."""

    store: SnapshotStore
    run_id: str

    def manifest(self) -> DataFrame:
        return self.store.read(self.run_id, "manifest", MANIFEST)

    def _records(self, table: str, schema: str) -> DataFrame:
        return self.store.read_parts(table, schema, self.manifest().select("load_id", F.col(table).alias("part")))

    def invoices(self) -> DataFrame:
        return self._records("invoices", INVOICE_RECORD_SCHEMA)

    def payments(self) -> DataFrame:
        return self._records("payments", PAYMENT_RECORD_SCHEMA)

    def loads(self) -> DataFrame:
        return self.manifest().select("load_id")

    def source_totals(self) -> DataFrame:
        """What the source files of each load said when it was stored."""
        return self.manifest().select("load_id", F.inline("sources"))


@dataclass
class LoadOutcome:
    run: StoredRun
    verdicts: DataFrame
    controls: DataFrame


def load_stamps(landing: Landing) -> DataFrame:
    """(load_id, stamp): a checksum of each load's stored lines, the same in any order, from one scan without a shuffle of lines."""
    sums = []
    for spec in (INVOICES, PAYMENTS):
        rows = stored_rows(landing, spec)
        line = F.xxhash64(F.lit(spec.name), *rows.columns).cast("decimal(20,0)").alias("line")
        sums.append(rows.select("file_id", line).join(dataset_files(landing, spec), "file_id").select("load_id", "line"))
    stamps = sums[0].unionByName(sums[1]).groupBy("load_id").agg(F.sum("line").alias("total"), F.count("*").alias("n"))
    return (landing.files.select("load_id").distinct().join(stamps, "load_id", "left")
            .select("load_id", F.concat_ws("/", F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0))).alias("stamp")))


def _commit(store: SnapshotStore, run_id: str, kind: str, manifest: DataFrame) -> StoredRun:
    store.write(run_id, "manifest", manifest.select(*(c.split(" ")[0] for c in MANIFEST.split(", "))))
    store.commit(run_id, kind)
    return StoredRun(store, run_id)


@passing_frames()
def store_loads(judge: LoadJudgement, loads: DataFrame, store: SnapshotStore, kind: str) -> StoredRun:
    """Make ``loads`` (load_id) the stored ones of ``kind``, writing only those whose lines are not stored yet.

    ``loads`` are accepted ones.  The figures of their source come from the pass that judged them, so the lines
    are deduplicated and parsed for the records alone.
    """
    wanted = materialize(load_stamps(judge.landing).join(loads, "load_id", "left_semi"), "load-stamps")
    known = [run.manifest() for k in {kind, LOAD_KIND} if (run := latest_run(store, k))]
    manifest = store.spark.createDataFrame([], MANIFEST)
    for earlier in known:
        manifest = manifest.unionByName(earlier)
    manifest = materialize(manifest.dropDuplicates(["load_id", "stamp"]).join(wanted, ["load_id", "stamp"], "left_semi"),
                           "stored-loads")
    new = wanted.join(manifest, "load_id", "left_anti")
    run_id = store.new_run()
    if not new.isEmpty():
        ids = new.select("load_id")
        store.write_part(run_id, "invoices", invoice_records(judge.lines_of(ids, INVOICES)))
        store.write_part(run_id, "payments", payment_records(judge.lines_of(ids, PAYMENTS)))
        sources = (judge.source_totals().groupBy("load_id")
                   .agg(F.collect_list(F.struct("dataset", "source_rows", "source_amount")).alias("sources")))
        part = F.lit(run_id)
        added = new.join(sources, "load_id").select("load_id", "stamp", part.alias("invoices"), part.alias("payments"), "sources")
        manifest = manifest.unionByName(materialize(added, "added-loads"))
    return _commit(store, run_id, kind, manifest)


def load_and_verify(landing: Landing, store: SnapshotStore) -> LoadOutcome:
    """Judge every load, store accepted ones and return control totals.

    Every check runs before anything is written.  Accepted loads' records
    are stored, the run is committed, and the stored totals are read back
    from the written files to compare with the source totals.
    """
    judge = LoadJudgement(landing)
    verdicts = judge.freeze_verdicts()
    run = store_loads(judge, judge.accepted_loads(), store, LOAD_KIND)
    stored = totals.stored_totals(run.loads(), run.invoices(), run.payments())
    return LoadOutcome(run, verdicts, totals.control_totals(run.source_totals(), stored))


def file_outcomes(landing: Landing, outcome: LoadOutcome) -> DataFrame:
    """One row per uploaded file: its load's verdict, the records read from it and what was stored of them.

    An accepted load has one file of each dataset, so its control totals are
    those of its files.  Files of rejected loads store nothing and have no amounts.
    """
    lines = landing.invoice_rows.select("file_id", "line_no").unionByName(
        landing.payment_rows.select("file_id", "line_no"))
    read = lines.distinct().groupBy("file_id").agg(F.count("*").alias("read_rows"))
    controls = outcome.controls.select("load_id", "dataset", "database_rows", "source_amount", "database_amount")
    return (landing.files.select("file_id", "load_id", "dataset")
            .join(outcome.verdicts.select("load_id", "accepted"), "load_id")
            .join(read, "file_id", "left").join(controls, ["load_id", "dataset"], "left")
            .select("file_id", "load_id", "dataset", "accepted",
                    F.coalesce("read_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("database_rows", F.lit(0)).alias("database_rows"), "source_amount", "database_amount"))


def latest_file_times(files: DataFrame) -> DataFrame:
    return files.groupBy("load_id").agg(F.max("received_at").alias("latest_received_at"))


def current_load(files: DataFrame, accepted: DataFrame) -> DataFrame:
    """The accepted load whose latest file arrived last (ties: larger load_id).

    At most one row, built by an aggregate, never collected.
    """
    times = latest_file_times(files).join(accepted, "load_id", "left_semi")
    return times.agg(
        F.max_by("load_id", F.struct("latest_received_at", "load_id")).alias("load_id")
    ).filter(F.col("load_id").isNotNull())


@passing_frames()
def reload_tables(landing: Landing, store: SnapshotStore) -> StoredRun:
    """Full refresh: the stored tables become the newest accepted load.

    Loads apply in order of their latest file time (ties: smaller load_id
    first); each accepted load replaces both tables and a rejected one
    changes nothing, so the result is the last accepted load in that order.
    Without any accepted load both tables are empty.
    """
    judge = LoadJudgement(landing)
    judge.freeze_verdicts()
    # At most one row, so broadcasting it is bounded.
    return store_loads(judge, F.broadcast(current_load(landing.files, judge.accepted_loads())), store, CURRENT_KIND)


def replace_corrected_loads(landing: Landing, store: SnapshotStore) -> DataFrame:
    """Store all accepted loads, then retire those that a newer one replaces; per load what is left of it.

    Retiring a load only takes it out of the manifest.  The files of all other loads stay as they are.
    """
    judge = LoadJudgement(landing)
    verdicts = judge.freeze_verdicts()
    stored = store_loads(judge, judge.accepted_loads(), store, LOAD_KIND)
    replaced = materialize(replaced_loads(landing, verdicts, latest_file_times(landing.files)), "replaced-loads")
    left = _commit(store, store.new_run(), UNREPLACED_KIND, stored.manifest().join(replaced, "load_id", "left_anti"))
    counts = totals.stored_totals(left.loads(), left.invoices(), left.payments()).groupBy("load_id").agg(
        *(F.sum(F.when(F.col("dataset") == d, F.col("database_rows"))).alias(f"stored_{d}") for d in ("invoices", "payments")))
    return verdicts.join(replaced, "load_id", "left").join(counts, "load_id", "left").select(
        "load_id", "accepted", "replaced_by", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_invoices", "stored_payments")))


def repair_rejected_loads(landing: Landing, store: SnapshotStore) -> DataFrame:
    """Repair plain formatting slips in rejected loads, judge them again and store those that now pass.

    Every repaired value is recorded as written and as repaired.  Loads stored earlier are not touched.
    """
    judge = LoadJudgement(landing)
    judge.freeze_verdicts()
    rejected = judge.restricted(judge.rejected_loads().select("load_id"))
    again = LoadJudgement(repaired_landing(rejected))
    verdicts = again.freeze_verdicts()
    run_id = store.new_run()
    store.write(run_id, "repairs", repaired_values(rejected))
    store.commit(run_id, "repairs")
    store_loads(again, again.accepted_loads(), store, REPAIRED_KIND)
    lines = (store.read(run_id, "repairs").select("load_id", "dataset", "file_id", "line_no").distinct()
             .groupBy("load_id").agg(F.count("*").alias("repaired_lines")))
    return verdicts.join(lines, "load_id", "left").select(
        "load_id", "accepted", "reasons", F.coalesce("repaired_lines", F.lit(0)).alias("repaired_lines"))


@passing_frames()
def merge_loads(landing: Landing, store: SnapshotStore) -> StoredRun:
    """Store one ledger of all accepted loads, each record from the newest load that holds it."""
    judge = LoadJudgement(landing)
    judge.freeze_verdicts()
    times = latest_file_times(landing.files)
    run_id = store.new_run()
    for name, key, records in (("invoices", "invoice_id", judge.accepted_invoices()),
                               ("payments", "payment_id", judge.accepted_payments())):
        newest = newest_records(records.join(times, "load_id"), key)
        store.write_part(run_id, name, newest.select(*records.columns))
    nothing = lambda name, kind: F.lit(None).cast(kind).alias(name)
    return _commit(store, run_id, LEDGER_KIND, judge.accepted_loads().select(
        "load_id", nothing("stamp", "string"), F.lit(run_id).alias("invoices"), F.lit(run_id).alias("payments"),
        nothing("sources", MANIFEST.split("sources ")[1])))


@passing_frames()
def replace_payments(run: StoredRun, payments: DataFrame) -> StoredRun:
    """Publish ``run`` with corrected ``payments`` as the newest load run.

    ``payments`` holds all payments of each load that it holds any of.  The payments of
    other loads, and all invoices, stay in their files.
    """
    store, run_id = run.store, run.store.new_run()
    store.write_part(run_id, "payments", payments)
    corrected = store.read_parts("payments", PAYMENT_RECORD_SCHEMA, run.loads().withColumn("part", F.lit(run_id)))
    changed = materialize(corrected.select("load_id").distinct(), "corrected-loads")
    manifest = run.manifest()
    # Without its stamp a corrected load no longer passes for what its source says.
    now = manifest.join(changed, "load_id", "left_semi").withColumn("payments", F.lit(run_id)).withColumn(
        "stamp", F.lit(None).cast("string"))
    return _commit(store, run_id, LOAD_KIND, manifest.join(changed, "load_id", "left_anti").unionByName(now))


def latest_run(store: SnapshotStore, kind: str) -> StoredRun | None:
    run_id = store.latest(kind)
    return StoredRun(store, run_id) if run_id else None


def create_raw_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the typed stored tables when absent; existing ones are left alone.

    The database and both tables live under ``location``, a folder every
    executor can reach.  Returns the catalog's view of the two tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, schema in (("raw_invoices", INVOICE_RECORD_SCHEMA), ("raw_payments", PAYMENT_RECORD_SCHEMA)):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({schema}) USING parquet "
            f"LOCATION '{location}/{name}'"
        )
    return spark.sql(f"SHOW TABLES IN {database}").filter(F.col("tableName").isin("raw_invoices", "raw_payments"))
