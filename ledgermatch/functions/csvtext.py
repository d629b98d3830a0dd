"""Rendering values as fields and lines of the export CSV format.

Null is the empty field; dates are YYYY-MM-DD; decimals are plain with their
scale; a field containing a comma, a double quote, a carriage return or a
line feed is wrapped in double quotes with inner quotes doubled.  Spaces are
kept.  The result has no line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType


def csv_field(value: Column, data_type: DataType | None = None) -> Column:
    if isinstance(data_type, DateType):
        text = F.date_format(value, "yyyy-MM-dd")
    elif isinstance(data_type, DecimalType):
        # Decimal to string is plain notation with the column's scale.
        text = value.cast("string")
    else:
        text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(df, fields) -> Column:
    """One CSV line from the named columns of ``df``, in the given order; a column it lacks is an empty field."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(",", *[csv_field(F.col(name), types[name]) if name in types else F.lit("")
                              for name in fields])
