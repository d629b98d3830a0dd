"""Judging streamed loads when their trailers show that they are complete.

A trailer says how many data lines of a file were sent.  Every micro-batch
counts, for the loads it touches, the lines that have arrived against those
declared.  A load is judged in the batch that completes it, whatever other
loads still wait for.  A new file, trailer or line opens it again; a line that is
only delivered once more changes no count, and so nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.session import materialize
from ledgermatch.streaming.ingest import LandingStream

PROGRESS = "load_id bigint, files bigint, trailers bigint, declared_lines bigint, arrived_lines bigint, complete boolean"
#: These only ever grow, so a load is as it was exactly when none of them has changed.
COUNTS = ["files", "trailers", "arrived_lines"]


class CompletionStream(LandingStream):
    """A landing stream with trailers: only complete loads are judged, and only their records are stored."""

    def _counted(self, loads: DataFrame) -> DataFrame:
        """PROGRESS of ``loads`` from their staged rows, read from the partitions of their files alone."""
        files = self.staging.files(loads).select("file_id", "load_id", "dataset", "bucket")
        buckets = self.staging.buckets_of(files)
        lines = [self.staging.rows(kind, buckets).select("file_id", "line_no").distinct().groupBy("file_id")
                 .agg(F.count("*").alias("lines")).withColumn("dataset", F.lit(kind)) for kind in ("invoices", "payments")]
        trailers = (self.staging.rows("trailers", buckets).dropDuplicates(["trailer_id"]).groupBy("file_id")
                    .agg(F.count("*").alias("trailers"), F.sum("data_lines").alias("declared")))
        either = lambda name: F.coalesce(F.col(name), F.lit(0))
        has = lambda dataset: F.coalesce(F.bool_or(F.col("dataset") == dataset), F.lit(False))
        return (files.join(lines[0].unionByName(lines[1]), ["file_id", "dataset"], "left").join(trailers, "file_id", "left")
                .groupBy("load_id").agg(
                    F.count("*").alias("files"), F.sum(either("trailers")).alias("trailers"),
                    F.sum(either("declared")).alias("declared_lines"), F.sum(either("lines")).alias("arrived_lines"),
                    (has("invoices") & has("payments")
                     & F.bool_and((either("trailers") > 0) & (either("declared") == either("lines")))).alias("complete")))

    def _advance(self, touched: DataFrame, batch_id: int) -> None:
        known = self._latest_progress(before=batch_id).select("load_id", *COUNTS)
        changed = materialize(self._counted(touched).join(known, ["load_id", *COUNTS], "left_anti"), "load-progress")
        complete = changed.filter("complete").select("load_id")
        if not complete.isEmpty():
            self._judge(complete, batch_id)
        # Written last, like the verdicts: it makes this batch's version of a load the current one.
        self._append(changed, self.paths.progress, batch_id)

    def _latest_progress(self, before: int | None = None) -> DataFrame:
        rows = self._read(self.paths.progress, f"{PROGRESS}, batch_id bigint")
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        newest = F.max("batch_id").over(Window.partitionBy("load_id"))
        return (rows.withColumn("newest", newest).filter(F.col("batch_id") == F.col("newest")).drop("newest")
                .dropDuplicates(["load_id"]))

    def load_versions(self) -> DataFrame:
        """The verdicts of the loads that are complete now."""
        complete = self._latest_progress().filter("complete").select("load_id", "batch_id")
        return super().load_versions().join(complete, ["load_id", "batch_id"], "left_semi")

    def exceptions(self) -> DataFrame:
        """The exceptions of every load that is complete and accepted."""
        return self.latest_exceptions()

    def progress(self) -> DataFrame:
        """Per load: declared and arrived lines, whether it is complete, and its verdict if so."""
        verdicts = self.load_versions().select("load_id", "accepted", "reasons")
        return self._latest_progress().join(verdicts, "load_id", "left").select(
            "load_id", "complete", "declared_lines", "arrived_lines", "accepted", "reasons")
