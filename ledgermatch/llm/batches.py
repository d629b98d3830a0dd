"""Runs a plain function over every text of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Results sent back at once; keeps long ones, such as sets of shingles, out of memory.
RESULT_ROWS = 500


def per_text(table: DataFrame, start: Callable[[], Callable[[str], tuple]], returns: str, text: str = "text",
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with the columns ``returns`` computed from its text.

    ``start`` runs once per task and gives the function that maps one text to
    a tuple of values.  A null text counts as empty.  Only the kept columns and
    the text reach Python, and texts are unpacked one at a time.
    """
    added = _parse_datatype_string(returns)
    schema = StructType([table.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for at in range(0, whole.num_rows, RESULT_ROWS):
                batch = whole.slice(at, RESULT_ROWS)
                rows = [compute(value.as_py() or "") for value in batch.column(len(keep))]
                made = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)]
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + made,
                                                 names=schema.names)

    return table.select(*keep, text).mapInArrow(run, schema)
