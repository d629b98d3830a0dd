"""Amount and date parsing against a plain-Python statement of the same rules, on random text."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from ledgermatch.functions.parsing import money, strict_date

AMOUNT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_money(text):
    if not AMOUNT.fullmatch(text):
        return None
    try:
        cents = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return cents if abs(cents) < Decimal(10) ** 10 else None


def python_date(text):
    if re.fullmatch(r"[0-9]{8}", text):
        text = f"{text[:4]}-{text[4:6]}-{text[6:]}"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text.startswith("0000"):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def _amount_text(rng):
    parts = [rng.choice(["", "+", "-", " "]), "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))]
    if rng.random() < 0.7:
        parts.append("." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 4))))
    if rng.random() < 0.2:
        parts.append(rng.choice("eE") + rng.choice(["", "+", "-"]) + str(rng.randint(0, 14)))
    if rng.random() < 0.1:
        parts.append(rng.choice([",", "_", "$", " ", "x"]))
    return "".join(parts)


def _date_text(rng):
    y, m, d = rng.randint(0, 2100), rng.randint(0, 13), rng.randint(0, 32)
    form = rng.choice(["{:04d}-{:02d}-{:02d}", "{:04d}{:02d}{:02d}", "{}-{}-{}", "{:04d}/{:02d}/{:02d}"])
    return form.format(y, m, d)


def test_amounts_match_python(spark):
    rng = random.Random(20250101)
    values = [_amount_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(money(F.col("s"))).collect()]
    for text, value in zip(values, got):
        assert value == python_money(text), text


def test_dates_match_python(spark):
    rng = random.Random(20250102)
    values = [_date_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strict_date(F.col("s"))).collect()]
    for text, value in zip(values, got):
        assert value == python_date(text), text
