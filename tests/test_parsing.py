"""Field parsing rules on hand-built values, including malformed ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch.functions.parsing import (
    amount_is_bad,
    currency_is_bad,
    date_is_bad,
    money,
    raw_money,
    stored_currency,
    strict_date,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_dates(spark):
    values = ["2025-01-05", "20250105", "2024-02-29", "0001-01-01", "2025-02-30", "2025-02-29", "2025-3-7",
              "07/03/2025", "2025", "2025-13-01", "", "tomorrow", " 2025-01-05", "2025-01-05 ", "0000-01-01",
              "2025-01-05\n", "٢٠٢٥-٠١-٠٥", None]
    got = _one(spark, values, strict_date)
    assert got[:4] == [dt.date(2025, 1, 5), dt.date(2025, 1, 5), dt.date(2024, 2, 29), dt.date(1, 1, 1)]
    assert all(v is None for v in got[4:])
    bad = _one(spark, values, date_is_bad)
    assert bad[:4] == [False] * 4 and all(bad[4:-1]) and bad[-1] is False


def test_amounts_round_half_away_from_zero(spark):
    values = ["12.50", "250", "61.685", "-1.005", "1e2", ".5", "12.", "+3.5", "1.00499999999999",
              "9999999999.994"]
    assert _one(spark, values, money) == [Decimal(x) for x in
                                          ["12.50", "250.00", "61.69", "-1.01", "100.00", "0.50", "12.00",
                                           "3.50", "1.00", "9999999999.99"]]
    assert _one(spark, ["61.685", "1e2"], raw_money) == [Decimal("61.6850000000"), Decimal("100.0000000000")]


def test_bad_amounts(spark):
    values = ["1,250.00", "$40.00", "NaN", "1_000", "N/A", "", "12345678901.00", "9999999999.995", " 1.00",
              "1.00 ", "€40.00", "1e400", "--1", "."]
    assert all(_one(spark, values, amount_is_bad))
    assert _one(spark, [None], amount_is_bad) == [False]


def test_currency_width_and_padding(spark):
    values = ["USD", "USD ", "US", "usd", "", "USDX", " USD", "DOLLAR", "USD\t"]
    assert _one(spark, values, stored_currency) == ["USD", "USD", "US ", "usd", "   ", None, None, None, None]
    assert _one(spark, values, currency_is_bad) == [False, False, False, False, False, True, True, True, True]
