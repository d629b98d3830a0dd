"""The raw landing tables of uploaded files and lines.

``source_files`` has one row per uploaded file; ``invoice_rows`` and
``payment_rows`` have one row per data line of a file, every field kept as
text.  A line may be stored more than once; copies are identical.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import bound_scans, bound_shuffles

FILE_COLUMNS = ("file_id", "load_id", "dataset", "file_name", "header", "received_at")
INVOICE_ROW_COLUMNS = (
    "file_id", "line_no", "n_fields",
    "invoice_id", "customer_id", "invoice_date", "due_date", "amount", "currency",
)
PAYMENT_ROW_COLUMNS = (
    "file_id", "line_no", "n_fields",
    "payment_id", "invoice_id", "payment_date", "amount", "currency", "payment_method",
)
TRAILER_COLUMNS = ("trailer_id", "file_id", "data_lines")

_TYPES = {"trailer_id": "bigint", "data_lines": "bigint", "file_id": "bigint", "load_id": "bigint", "line_no": "bigint", "n_fields": "int",
          "received_at": "timestamp"}


@dataclass(frozen=True)
class Landing:
    """The three landing tables as DataFrames with fixed column types."""

    files: DataFrame
    invoice_rows: DataFrame
    payment_rows: DataFrame


def table_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in columns)


def read_table(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read one parquet table with its declared column types.

    Declaring the schema skips the job that would read file footers to
    infer it.  A missing path raises ``FileNotFoundError`` naming it.
    """
    try:
        df = spark.read.schema(table_schema(columns)).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            raise FileNotFoundError(f"No such input: {path}") from error
        raise
    return df.select(*[F.col(c).cast(_TYPES.get(c, "string")).alias(c) for c in columns])


def read_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Read ``source_files``, ``invoice_rows`` and ``payment_rows`` under ``data_dir``."""
    bound_scans(spark)
    bound_shuffles(spark, *(os.path.join(data_dir, f"{rows}.parquet") for rows in ("invoice_rows", "payment_rows")))
    return Landing(
        files=read_table(spark, os.path.join(data_dir, "source_files.parquet"), FILE_COLUMNS),
        invoice_rows=read_table(spark, os.path.join(data_dir, "invoice_rows.parquet"), INVOICE_ROW_COLUMNS),
        payment_rows=read_table(spark, os.path.join(data_dir, "payment_rows.parquet"), PAYMENT_ROW_COLUMNS),
    )
