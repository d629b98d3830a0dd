"""Copying stored records to a relational database and reading them back.

Writes go out in parallel from every task in batches; reads are split into
ranges of a numeric column so each task reads one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df`` (truncate, then insert in batches)."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", True)
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
               partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``partition_column``."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", partitions)
        .options(**(properties or {}))
        .load()
    )


def jdbc_roundtrip(spark: SparkSession, invoices: DataFrame, payments: DataFrame, url: str,
                   properties: dict[str, str] | None = None, partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """Copy stored invoices and payments to ``url`` and read both back, split by load_id."""
    out = []
    for df, table in ((invoices, "raw_invoices"), (payments, "raw_payments")):
        write_table(df, url, table, properties)
        bounds = df.agg(F.min("load_id").alias("lo"), F.max("load_id").alias("hi")).first()
        lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
        out.append(read_table(spark, url, table, "load_id", lo, hi + 1, partitions, properties))
    return out[0], out[1]
