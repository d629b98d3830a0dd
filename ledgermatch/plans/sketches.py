"""Distinct-key estimates that follow new uploads without reading old lines again.

Every file keeps a sketch of its keys beside its exact number of lines.
Sketches merge without loss, so the estimate over all uploads only needs theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.lines import INVOICES, PAYMENTS, distinct_lines, stored_rows
from ledgermatch.sources.landing import Landing
from ledgermatch.sources.snapshots import SnapshotStore

SKETCH_KIND = "key_sketches"
SKETCHES = "dataset string, file_id bigint, stored_rows bigint, lines bigint, sketch binary"
#: Base-2 logarithm of a sketch's size; its relative error is about 1.2 %, in about 4 KB.
SKETCH_SIZE = 13


def sketch_keys(landing: Landing, store: SnapshotStore) -> DataFrame:
    """Bring the stored sketches up to date with ``landing`` and return them all.

    ``landing`` may hold all uploads or just the latest: files sketched earlier stay.
    A file is sketched if it is new or more of its rows have arrived; of the others
    only the row count is read.
    """
    run = store.latest(SKETCH_KIND)
    known = store.read(run, SKETCH_KIND, SKETCHES) if run else store.spark.createDataFrame([], SKETCHES)
    made = []
    for spec in (INVOICES, PAYMENTS):
        rows = stored_rows(landing, spec)
        counts = rows.groupBy("file_id").agg(F.count("*").alias("stored_rows"))
        changed = counts.join(known.filter(F.col("dataset") == spec.name), ["file_id", "stored_rows"], "left_anti")
        lines = distinct_lines(rows.join(changed, "file_id").select("file_id", "stored_rows", "line_no", spec.key))
        made.append(lines.groupBy("file_id", "stored_rows").agg(
            F.count("*").alias("lines"), F.hll_sketch_agg(spec.key, F.lit(SKETCH_SIZE)).alias("sketch"))
            .select(F.lit(spec.name).alias("dataset"), "file_id", "stored_rows", "lines", "sketch"))
    run = store.new_run()
    store.write(run, "new_sketches", made[0].unionByName(made[1]))
    new = store.read(run, "new_sketches", SKETCHES)
    store.write(run, SKETCH_KIND, known.join(new, ["dataset", "file_id"], "left_anti").select(*new.columns).unionByName(new))
    store.commit(run, SKETCH_KIND)
    return store.read(run, SKETCH_KIND, SKETCHES)


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Per dataset: exact distinct lines and the estimated number of distinct keys, 0 when there are no lines."""
    merged = sketches.groupBy("dataset").agg(
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("keys"))
    datasets = sketches.sparkSession.createDataFrame([(spec.name,) for spec in (INVOICES, PAYMENTS)], "dataset string")
    return datasets.join(merged, "dataset", "left").select(
        "dataset", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("keys", F.lit(0.0)).alias("approx_distinct_ids"))
