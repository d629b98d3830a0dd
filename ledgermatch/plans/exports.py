"""CSV exports written per load.

A load's export is a folder ``load_id=<id>/`` of text part files whose
concatenation in name order is one CSV document: the header line first,
then the data lines in report order.  Rows are range-partitioned on the
full sort key, so a large load is written by many tasks in parallel, and
every load gets at least its header line, so a load without rows still has
a header-only export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.csvtext import csv_line
from ledgermatch.functions.ranks import report_rank
from ledgermatch.schema import EXPECTED_HEADERS, EXPORT_FIELDS, INVOICE_FIELDS, PAYMENT_FIELDS
from ledgermatch.session import materialize, passing_frames

EXPORT_HEADER = ",".join(EXPORT_FIELDS)


def results_to_csv_lines(details: DataFrame) -> DataFrame:
    """Every reconciled row rendered as one line of the export format."""
    return details.select("load_id", "invoice_id", "payment_id", csv_line(details, EXPORT_FIELDS).alias("csv_line"))


@passing_frames()
def write_per_load(loads: DataFrame, lines: DataFrame, header: str, order: list[Column], path: str) -> None:
    """Write one CSV document per load under ``path``.

    ``lines`` has load_id, the columns named in ``order`` and ``csv_line``;
    ``loads`` lists every load that gets a document (one row per load_id).
    """
    sort_names = [f"_k{i}" for i in range(len(order))]
    data = lines.select(
        "load_id", F.lit(1).alias("_part"), *[c.alias(n) for c, n in zip(order, sort_names)],
        F.col("csv_line").alias("value"),
    )
    # Range partitioning reads its input twice, first for the bounds; the lines are made only once.
    data = materialize(data, "csv-lines")
    heads = loads.select(
        "load_id", F.lit(0).alias("_part"),
        *[F.lit(None).cast(data.schema[n].dataType).alias(n) for n in sort_names],
        F.lit(header).alias("value"),
    )
    key = [F.col("load_id"), F.col("_part")] + [F.col(n).asc_nulls_last() for n in sort_names]
    (
        heads.unionByName(data)
        .repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .select("load_id", "value")
        .write.mode("errorifexists")
        .partitionBy("load_id")
        .text(path)
    )


def read_per_load(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """Records of per-load documents: load_id and the text fields, header dropped.

    Parsed as CSV with multi-line records, so a quoted field holding a line
    break stays one record.  An empty field reads as null.
    """
    schema = ", ".join(f"{f} string" for f in fields)
    records = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        # As written; guessed line ends would follow a carriage return inside a field.
        .option("lineSep", "\n")
        .csv(path)
    )
    if "load_id" not in records.columns:
        # No load had a document: the write produced no load folders.
        records = records.withColumn("load_id", F.lit(None).cast("bigint")).filter(F.lit(False))
    is_header = F.lit(True)
    for f in fields:
        is_header = is_header & F.col(f).eqNullSafe(F.lit(f))
    return records.filter(~is_header).select(F.col("load_id").cast("bigint").alias("load_id"), *fields)


def export_exceptions(loads: DataFrame, exceptions: DataFrame, path: str) -> None:
    """Write each load's exceptions in report order, header first."""
    lines = exceptions.select(
        "load_id", "reconciliation_status", "invoice_id", "payment_id",
        csv_line(exceptions, EXPORT_FIELDS).alias("csv_line"),
    )
    order = [report_rank(F.col("reconciliation_status")), F.col("invoice_id"), F.col("payment_id")]
    write_per_load(loads, lines, EXPORT_HEADER, order, path)


def exported_counts(spark: SparkSession, loads: DataFrame, path: str) -> DataFrame:
    """Per load: data lines found in its written export (0 for header-only)."""
    counts = read_per_load(spark, path, EXPORT_FIELDS).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("exported_rows")
    )
    return loads.join(counts, "load_id", "left").select(
        "load_id", F.coalesce("exported_rows", F.lit(0).cast("bigint")).alias("exported_rows")
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse an exception export back into its thirteen text fields plus load_id."""
    return read_per_load(spark, path, EXPORT_FIELDS)


DATASET_LAYOUT = {
    "invoices": ("invoice_id", INVOICE_FIELDS),
    "payments": ("payment_id", PAYMENT_FIELDS),
}


def write_datasets(loads: DataFrame, invoices: DataFrame, payments: DataFrame, path: str) -> None:
    """Write each load's stored invoices and payments as CSV with their headers."""
    for name, records in (("invoices", invoices), ("payments", payments)):
        key, fields = DATASET_LAYOUT[name]
        lines = records.select("load_id", key, csv_line(records, fields).alias("csv_line"))
        write_per_load(loads, lines, EXPECTED_HEADERS[name], [F.col(key)], f"{path}/{name}")


def read_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Records written by :func:`write_datasets`: load_id, dataset, record_id, csv_line.

    The record ID is the first field; an empty field is the empty ID.  The
    line is rendered again from the parsed text fields, which reproduces
    the written line exactly.
    """
    frames = []
    for name, (_, fields) in DATASET_LAYOUT.items():
        records = read_per_load(spark, f"{path}/{name}", fields)
        frames.append(
            records.select(
                "load_id",
                F.lit(name).alias("dataset"),
                F.coalesce(F.col(fields[0]), F.lit("")).alias("record_id"),
                csv_line(records, fields).alias("csv_line"),
            )
        )
    return frames[0].unionByName(frames[1])
