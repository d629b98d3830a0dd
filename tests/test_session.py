"""Tables that jobs write on the way: kept while they are needed, then deleted."""

import os

import pytest

from builders import billed, landing, paid, upload
from ledgermatch.plans.load import merge_loads, reload_tables
from ledgermatch.session import SCAN_BYTES, SHUFFLE_BYTES, bound_scans, bound_shuffles, materialize, passing_frames, work_root
from ledgermatch.sources.snapshots import SnapshotStore


def _frames(spark):
    folder = f"{work_root(spark)}/ledgermatch/frames"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_frames_go_with_their_block_and_kept_ones_with_the_next(spark):
    before = _frames(spark)
    names = lambda: {f.split("-")[0] for f in _frames(spark) - before}
    with passing_frames():
        with passing_frames():
            materialize(spark.range(3), "inner")
            kept = materialize(spark.range(4), "kept", keep=True)
            assert names() == {"inner", "kept"}
        assert names() == {"kept"} and kept.count() == 4
    assert not names()
    lasting = materialize(spark.range(5), "lasting")
    with pytest.raises(ValueError), passing_frames():
        materialize(spark.range(6), "failed")
        raise ValueError
    assert names() == {"lasting"} and lasting.count() == 5


@pytest.mark.parametrize("store_ledger", [reload_tables, merge_loads])
def test_storing_a_ledger_leaves_no_frames(spark, tmp_path, store_ledger):
    before = _frames(spark)
    uploads = landing(spark, upload(1), [billed(2, 2, "made-up-1")], [paid(3, 2, "made-up-2", "made-up-1")])
    run = store_ledger(uploads, SnapshotStore(spark, str(tmp_path)))
    assert (run.invoices().count(), run.payments().count()) == (1, 1)
    assert _frames(spark) == before


def test_scans_are_bounded_and_lower_limits_stay(spark):
    name = "spark.sql.files.maxPartitionBytes"
    try:
        for given, bounded in (("128m", str(SCAN_BYTES)), ("4096", "4096")):
            spark.conf.set(name, given)
            bound_scans(spark)
            assert spark.conf.get(name) == bounded
    finally:
        spark.conf.unset(name)


def test_a_task_scans_many_small_files(spark, tmp_path):
    for i in range(1000):
        (tmp_path / f"{i}.txt").write_text("x")
    bound_scans(spark)
    lines = spark.read.text(str(tmp_path))
    assert lines.rdd.getNumPartitions() <= 64 and lines.count() == 1000


def test_shuffles_start_with_more_partitions_for_larger_tables(spark, tmp_path):
    size, parts = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    (tmp_path / "rows.parquet").mkdir()
    with open(tmp_path / "rows.parquet" / "part", "wb") as large:
        large.truncate(100 * SHUFFLE_BYTES)
    try:
        bound_shuffles(spark, str(tmp_path / "absent.parquet"))
        assert spark.conf.get(size) == str(SHUFFLE_BYTES) and spark.conf.get(parts, None) is None
        bound_shuffles(spark, str(tmp_path / "rows.parquet*"))
        assert spark.conf.get(parts) == "200"
        spark.conf.set(parts, "300")
        spark.conf.set(size, "4096")
        bound_shuffles(spark, str(tmp_path / "rows.parquet"))
        assert (spark.conf.get(parts), spark.conf.get(size)) == ("300", "4096")
    finally:
        spark.conf.unset(size)
        spark.conf.unset(parts)


def test_skewed_partitions_are_split_early_and_lower_limits_stay(spark, tmp_path):
    size, factor = (f"spark.sql.adaptive.skewJoin.skewedPartition{name}" for name in ("ThresholdInBytes", "Factor"))
    try:
        for given, bounded in (("256m", "5"), (str(2 * SHUFFLE_BYTES), "2")), (("1k", "1.5"), ("1k", "1.5")):
            spark.conf.set(size, given[0])
            spark.conf.set(factor, given[1])
            bound_shuffles(spark, str(tmp_path / "absent.parquet"))
            assert (spark.conf.get(size), spark.conf.get(factor)) == bounded
    finally:
        spark.conf.unset(size)
        spark.conf.unset(factor)
