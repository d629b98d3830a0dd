"""Spark session settings and the shared working folder.

The settings turn on adaptive execution, which re-plans joins from
measured sizes: it coalesces small shuffle partitions, turns a join into a
broadcast join only when a side is measured below the threshold, and
splits skewed partitions of splittable joins.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ledgermatch",
                  settings: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`SCALE_SETTINGS` plus ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_scale_settings(spark: SparkSession) -> None:
    """Turn on adaptive execution in an existing session; its time zone is left alone."""
    for key, value in SCALE_SETTINGS.items():
        if key.startswith("spark.sql.adaptive."):
            spark.conf.set(key, value)


#: Most bytes of landing tables that one task scans.  Their lines pack so tightly that each MB holds about 100,000 of
#: them, which take 30 MB while they are sorted or grouped.
SCAN_BYTES = 16 << 20


def bound_scans(spark: SparkSession) -> None:
    """Let no task scan more than :data:`SCAN_BYTES`, so its memory does not grow with the tables; a lower limit stays.

    Spark counts every file as 4 MB more than it has, which would leave a task four files.  Exports have a folder of small
    files per load, so a task gets up to 32 of them here, and their folders are listed by a few hundred tasks.
    """
    _at_most(spark, "spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    _at_most(spark, "spark.sql.files.openCostInBytes", SCAN_BYTES // 32)
    _at_most(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 256)


def _at_most(spark: SparkSession, name: str, size: int) -> None:
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)) > size:
        spark.conf.set(name, str(size))


#: Bytes of shuffled lines that adaptive execution gives to one task.  They take about ten times as much while they are sorted.
SHUFFLE_BYTES = 16 << 20


def bound_shuffles(spark: SparkSession, *tables: str) -> None:
    """Let no task receive much more than :data:`SHUFFLE_BYTES`, however large the ``tables`` (paths or patterns) are.

    Adaptive execution merges small shuffle partitions up to that size, but splits none that is larger, except of
    skewed joins.  So shuffles start with a partition for each 8 MB of the tables, if that is more than they have now.
    Of a skewed join, Spark by default leaves partitions of up to 256 MB whole; here it splits those above twice the size.
    """
    _at_most(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES)
    _at_most(spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 2 * SHUFFLE_BYTES)
    factor = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    if float(spark.conf.get(factor)) > 2:
        spark.conf.set(factor, "2")
    size = 0
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(table)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        size += sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(path) or [])
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = size // (SHUFFLE_BYTES // 2)
    if wanted > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(name, str(wanted))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep stored tables, exports and checkpoints under it, so it must be
    visible to every executor.  It is read from the session, never guessed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def state_root(spark: SparkSession, data_dir: str) -> str:
    """A folder under :func:`work_root` that belongs to one landing location."""
    # A URI names the same place wherever the driver was started; a plain path may be relative.
    place = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "ledgermatch", digest)


#: What the surrounding blocks of :func:`passing_frames` have to delete, the innermost last.
_blocks: ContextVar[tuple[list, ...]] = ContextVar("passing_frames", default=())


@contextmanager
def passing_frames() -> Iterator[None]:
    """Deletes at the end of the block, or of the function it decorates, what :func:`materialize` wrote in it.

    For jobs whose result is stored by then.  Frames written with ``keep`` stay, unless a block further out ends.
    """
    made: list = []
    token = _blocks.set((*_blocks.get(), made))
    try:
        yield
    finally:
        _blocks.reset(token)
        for spark, path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, label: str, keep: bool = False):
    """Write ``df`` as a parquet table under the shared folder and read it back.

    This cuts the lineage like a checkpoint, and the written files give the
    planner real size statistics, so a small result is broadcast to later
    joins while a large one is joined by shuffle; the choice is Spark's,
    made against its broadcast threshold.  The files stay until the innermost
    block of :func:`passing_frames` ends, or with ``keep`` the one around it.
    """
    import uuid

    spark = df.sparkSession
    path = os.path.join(work_root(spark), "ledgermatch", "frames", f"{label}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    blocks = _blocks.get()[:-1] if keep else _blocks.get()
    if blocks:
        blocks[-1].append((spark, path))
    return spark.read.schema(df.schema).parquet(path)
