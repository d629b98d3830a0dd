"""Repairs of plain formatting slips in headers, amounts and dates.

Each gives what the field would read without the slip.  Sound values contain none of
these slips and never change; a value that is wrong in another way stays wrong.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A whole part in groups of three digits, then no more commas.
GROUPED_AMOUNT = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.eE][^,]*)?\z"


def repaired_header(header: Column) -> Column:
    """Without a leading byte-order mark, in lower case, with commas for semicolons."""
    return F.translate(F.regexp_replace(header, r"^\x{FEFF}", ""), string.ascii_uppercase + ";", string.ascii_lowercase + ",")


def repaired_amount(amount: Column) -> Column:
    """Without one leading currency sign, and without commas that part groups of three digits."""
    bare = F.regexp_replace(amount, "^[$€]", "")
    return F.when(bare.rlike(GROUPED_AMOUNT), F.replace(bare, F.lit(","), F.lit(""))).otherwise(bare)


def repaired_date(date: Column) -> Column:
    """With two digits for a month or day that has one."""
    return F.regexp_replace(F.regexp_replace(date, r"^([0-9]{4})-([0-9])-", "$1-0$2-"), r"^([0-9]{4}-[0-9]{2})-([0-9])\z", "$1-0$2")
