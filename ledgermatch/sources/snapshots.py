"""Immutable snapshots published through an append-only commit log.

Each run writes its tables under a new folder ``runs/<run_id>/``.  Only
after every table of the run is written does it append one row to the
``_commits`` table; readers take the newest committed run of a kind.  A
failed or interrupted run leaves an uncommitted folder that no reader
sees, so the previous state stays current, and several tables of one run
become visible together.  Nothing is ever deleted or overwritten in place.

Large tables can be shared between runs.  A run then writes only its own part,
``parts/<table>/part=<run_id>/``, and a small table of the run says which part
holds which load.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def commits_path(self) -> str:
        return os.path.join(self.root, "_commits")

    def new_run(self) -> str:
        """A fresh run ID; IDs sort in creation order."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, run_id: str, table: str) -> str:
        return os.path.join(self.root, "runs", run_id, table)

    def write(self, run_id: str, table: str, df: DataFrame, fmt: str = "parquet", **options) -> str:
        path = self.path(run_id, table)
        df.write.mode("errorifexists").format(fmt).options(**options).save(path)
        return path

    def commit(self, run_id: str, kind: str) -> None:
        """Make a run visible to readers of ``kind``."""
        row = self.spark.range(1).select(
            F.lit(run_id).alias("run_id"), F.lit(kind).alias("kind"), F.current_timestamp().alias("committed_at")
        )
        row.coalesce(1).write.mode("append").parquet(self.commits_path)

    def latest(self, kind: str) -> str | None:
        """The newest committed run ID of ``kind``, or None."""
        try:
            commits = self.spark.read.parquet(self.commits_path)
        except AnalysisException:
            return None
        row = commits.filter(F.col("kind") == kind).agg(F.max("run_id").alias("run_id")).first()
        return row["run_id"] if row else None

    def read(self, run_id: str, table: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.path(run_id, table))

    def write_part(self, run_id: str, table: str, df: DataFrame) -> None:
        """Write what a run adds to a shared table."""
        df.write.mode("errorifexists").parquet(os.path.join(self.root, "parts", table, f"part={run_id}"))

    def read_parts(self, table: str, schema: str, places: DataFrame) -> DataFrame:
        """The rows of a shared table that ``places`` (load_id, part) names; only the parts named there are opened."""
        root = os.path.join(self.root, "parts", table)
        parts = [r["part"] for r in places.select("part").distinct().collect()]
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("basePath", root).schema(f"{schema}, part string").parquet(
            *(os.path.join(root, f"part={part}") for part in parts))
        return rows.join(places, ["load_id", "part"], "left_semi").select(
            *self.spark.createDataFrame([], schema).columns)
