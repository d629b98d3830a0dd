"""Rows that have arrived, staged so that a load's rows are found without reading the others.

Lines can arrive before the file they belong to, so their load is unknown then.
Rows are therefore laid out in partitions by a hash of their file.  Readers name the
partitions they need, and only those are listed and scanned.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import materialize
from ledgermatch.sources.landing import (
    FILE_COLUMNS,
    INVOICE_ROW_COLUMNS,
    PAYMENT_ROW_COLUMNS,
    TRAILER_COLUMNS,
    Landing,
    table_schema,
)

KINDS = {"files": FILE_COLUMNS, "invoices": INVOICE_ROW_COLUMNS, "payments": PAYMENT_ROW_COLUMNS,
         "trailers": TRAILER_COLUMNS}
ALL_COLUMNS = tuple(dict.fromkeys(c for columns in KINDS.values() for c in columns))
#: Partitions of each kind of row.
BUCKETS = 256


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class Staging:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def append(self, batch: DataFrame) -> None:
        """Stage tagged rows.  Spark merges small partitions and splits those of a large file before they are written."""
        bucket = F.pmod(F.xxhash64("file_id"), F.lit(BUCKETS)).cast("int")
        (batch.withColumn("bucket", bucket).hint("rebalance", "kind", "bucket")
         .write.mode("append").partitionBy("kind", "bucket").parquet(self.root))

    def rows(self, kind: str, buckets: list[int] | None = None) -> DataFrame:
        """Staged rows of one kind, copies included, from all partitions or the given ones."""
        rows = read_or_empty(self.spark, os.path.join(self.root, f"kind={kind}"), f"{table_schema(KINDS[kind])}, bucket int")
        return rows if buckets is None else rows.filter(F.col("bucket").isin(buckets))

    def files(self, loads: DataFrame | None = None) -> DataFrame:
        """One row per file, of ``loads`` when given; a file's lines are in the partition ``bucket`` too."""
        files = self.rows("files").dropDuplicates(["file_id"])
        return files if loads is None else files.join(loads, "load_id", "left_semi")

    def buckets_of(self, files: DataFrame) -> list[int]:
        """The partitions that hold the rows of ``files``: at most BUCKETS numbers."""
        return sorted(r["bucket"] for r in files.select("bucket").distinct().collect())

    def landing(self, loads: DataFrame) -> Landing:
        """The staged landing tables cut down to ``loads``; only the partitions of their files are read."""
        files = materialize(self.files(loads), "staged-files")
        buckets, ids = self.buckets_of(files), files.select("file_id")
        lines = lambda kind: self.rows(kind, buckets).drop("bucket").join(ids, "file_id", "left_semi")
        return Landing(files=files.drop("bucket"), invoice_rows=lines("invoices"), payment_rows=lines("payments"))
