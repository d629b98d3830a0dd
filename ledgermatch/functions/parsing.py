"""Strict parsing of the text fields of uploaded lines.

Every function returns a Column, so parsing runs inside whole-stage codegen
on the executors.  A field that is not valid parses to null; the matching
``*_is_bad`` predicate is true only for a present but invalid field, because
a missing field is a separate rule (short lines).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.schema import MONEY, RAW_MONEY

# A date is written YYYY-MM-DD or YYYYMMDD, ASCII digits only, nothing else.
DASHED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE = r"^[0-9]{8}\z"

# An amount: optional sign, digits with an optional fraction or a fraction
# alone, then an optional exponent; no spaces, separators or symbols.
AMOUNT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same with zeros alone: zero whatever the exponent, which a cast may refuse.
ZERO_TEXT = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"


def _decimal(text: Column, kind: str) -> Column:
    return F.coalesce(text.try_cast(kind), F.when(text.rlike(ZERO_TEXT), F.lit(0).cast(kind)))


def strict_date(text: Column) -> Column:
    """The calendar date a field names, or null unless it is exactly valid.

    Compact dates are rewritten with dashes, then cast, which refuses days that
    no calendar has (2025-02-30) and is much faster than a date pattern.  Year 0 is refused.
    """
    dashed = (
        F.when(text.rlike(DASHED_DATE), text)
        .when(
            text.rlike(COMPACT_DATE),
            F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)),
        )
    )
    # Both forms start with the four-digit year.
    return F.when(text.substr(1, 4) != F.lit("0000"), dashed.try_cast("date"))


def date_is_bad(text: Column) -> Column:
    return text.isNotNull() & strict_date(text).isNull()


def money(text: Column) -> Column:
    """The amount rounded to cents half away from zero, null when invalid.

    The cast rounds from the exact written value, so 1.00499999 gives 1.00,
    and it yields null when the rounded value needs 10^10 or more.
    """
    return F.when(text.rlike(AMOUNT_TEXT), _decimal(text, MONEY))


def raw_money(text: Column) -> Column:
    """The valid amount at ten decimals, unrounded to cents, for source totals."""
    return F.when(money(text).isNotNull(), _decimal(text, RAW_MONEY))


def amount_is_bad(text: Column) -> Column:
    return text.isNotNull() & money(text).isNull()


def currency_is_bad(text: Column) -> Column:
    """True when a code is longer than three characters once trailing spaces go."""
    return text.isNotNull() & (F.length(F.rtrim(text)) > 3)


def stored_currency(text: Column) -> Column:
    """The code as a fixed three-character value: trailing spaces removed,
    then padded with spaces.  Case is kept; too-long codes give null."""
    trimmed = F.rtrim(text)
    return F.when(F.length(trimmed) <= 3, F.rpad(trimmed, 3, " "))


def any_missing(n_fields: Column, fields: list[Column]) -> Column:
    """A line is short when it had fewer than six fields or lacks one of them."""
    missing = n_fields < 6
    for field in fields:
        missing = missing | field.isNull()
    return missing


def utc_date(instant: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
