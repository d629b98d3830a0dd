"""Finding loads whose records all come again in a newer upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.lines import INVOICES, PAYMENTS, dataset_files, stored_rows
from ledgermatch.session import materialize
from ledgermatch.sources.landing import Landing


def load_keys(landing: Landing) -> DataFrame:
    """The distinct invoice and payment IDs of every load: load_id, dataset, key."""
    keys = [stored_rows(landing, spec).join(dataset_files(landing, spec), "file_id")
            .select("load_id", F.lit(spec.name).alias("dataset"), F.col(spec.key).alias("key")) for spec in (INVOICES, PAYMENTS)]
    return keys[0].unionByName(keys[1]).distinct()


def replaced_loads(landing: Landing, verdicts: DataFrame, times: DataFrame) -> DataFrame:
    """(load_id, replaced_by) for each load whose IDs are all in one newer accepted load; the oldest such load counts.

    ``times`` has each load's latest_received_at; of two with the same time the larger load_id is newer.

    Whatever holds all IDs of a load also holds its rarest one.  Only loads
    that share it are compared in full, however common other IDs are.
    """
    keys = materialize(load_keys(landing), "load-keys")
    held = keys.groupBy("dataset", "key").agg(F.count("*").alias("loads"))
    rarest = (keys.join(held, ["dataset", "key"]).groupBy("load_id")
              .agg(F.count("*").alias("keys"), F.min_by(F.struct("dataset", "key"), F.struct("loads", "dataset", "key")).alias("k"))
              .select("load_id", "keys", "k.dataset", "k.key"))
    arrived = F.struct("latest_received_at", "load_id")
    old = rarest.join(times, "load_id").select("dataset", "key", "keys", arrived.alias("old"))
    new = (keys.join(verdicts.filter("accepted").select("load_id"), "load_id", "left_semi").join(times, "load_id")
           .select("dataset", "key", arrived.alias("new")))
    pairs = materialize(old.join(new, ["dataset", "key"]).filter("new > old").select("old", "new", "keys"), "correction-candidates")
    shared = (pairs.select("*", F.col("old.load_id").alias("load_id")).join(keys, "load_id").drop("load_id")
              .join(keys.withColumnRenamed("load_id", "newer"), ["dataset", "key"]).filter("newer = new.load_id")
              .groupBy("old", "new", "keys").agg(F.count("*").alias("shared")))
    return (shared.filter("shared = keys").groupBy(F.col("old.load_id").alias("load_id"))
            .agg(F.min("new").alias("new")).select("load_id", F.col("new.load_id").alias("replaced_by")))
