"""The seeded generator: repeatable, layout-independent, anomalies where planted."""

import pytest

from ledgermatch.operators import generate, report
from ledgermatch.operators.match import match_pairs, result_details
from pyspark.sql import functions as F


def _one_load(df):
    return df.select(F.lit(0).cast("bigint").alias("load_id"), *df.columns)


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    a = generate.inject_anomalies(spark, 500, 7, 5).collect()
    b = generate.ledger_rows(spark, 500, 7, 5, partitions=13)
    b = generate._payments(b).collect()
    assert sorted(a) == sorted(b)
    assert generate.generate_invoices(spark, 50, 1).collect() != generate.generate_invoices(spark, 50, 2).collect()


def test_thousand_rows_give_the_documented_counts(spark):
    inv = _one_load(generate.generate_invoices(spark, 1000))
    pay = _one_load(generate.inject_anomalies(spark, 1000))
    summary = report.status_summary(result_details(match_pairs(inv, pay)), by_load=False)
    counts = {r["reconciliation_status"]: r["row_count"] for r in summary.collect()}
    assert counts == {"matched": 970, "missing_invoice": 10, "missing_payment": 10,
                      "amount_mismatch": 10, "currency_mismatch": 10}
    ids = inv.agg(F.count_distinct("invoice_id")).first()[0]
    assert ids == 1000


def test_shape_rules_hold(spark):
    assert generate.check_generated_shape(spark, 1200, 7, 0).count() == 0
    row = generate.generate_invoices(spark, 1_000_001).filter("invoice_id = 'INV-1000001'").count()
    assert row == 1


def test_arguments_are_checked(spark):
    with pytest.raises(ValueError):
        generate.generate_invoices(spark, 0)
    with pytest.raises(ValueError):
        generate.inject_anomalies(spark, 10, anomalies=4)
    with pytest.raises(ValueError):
        generate.inject_anomalies(spark, 10, anomalies=-1)
