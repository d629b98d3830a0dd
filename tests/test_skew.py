"""The skew-splittable match equals a plain full outer join, and its plan has none."""

from pyspark.sql import functions as F

from ledgermatch.operators.match import PAIR_COLUMNS, match_pairs


def _brute_force(inv, pay):
    i = inv.alias("i")
    p = pay.alias("p")
    joined = i.join(p, (F.col("i.load_id") == F.col("p.load_id")) & (F.col("i.invoice_id") == F.col("p.invoice_id")),
                    "full_outer")
    return joined.select(
        F.coalesce("i.load_id", "p.load_id").alias("load_id"),
        F.col("i.invoice_id").alias("inv_invoice_id"), F.col("p.invoice_id").alias("pay_invoice_id"),
        "p.payment_id", "i.customer_id", "i.invoice_date", "i.due_date", "p.payment_date",
        F.col("i.amount").alias("invoice_amount"), F.col("p.amount").alias("payment_amount"),
        F.col("i.currency").alias("invoice_currency"), F.col("p.currency").alias("payment_currency"),
        "p.payment_method",
    )


def _ledgers(spark):
    inv = spark.range(0, 300).select(
        (F.col("id") % 3).alias("load_id"), F.format_string("INV-%d", "id").alias("invoice_id"),
        F.lit("C").alias("customer_id"), F.current_date().alias("invoice_date"), F.current_date().alias("due_date"),
        F.lit(1).cast("decimal(12,2)").alias("amount"), F.lit("USD").alias("currency"))
    # A third of all payments quote one placeholder invoice that does not exist.
    pay = spark.range(0, 900).select(
        (F.col("id") % 3).alias("load_id"), F.format_string("PAY-%d", "id").alias("payment_id"),
        F.when(F.col("id") % 3 == 0, F.lit("INV-0")).when(F.col("id") % 7 == 0, F.lit("INV-NONE"))
        .otherwise(F.format_string("INV-%d", F.col("id") % 250)).alias("invoice_id"),
        F.current_date().alias("payment_date"), F.lit(1).cast("decimal(12,2)").alias("amount"),
        F.lit("USD").alias("currency"), F.lit("card").alias("payment_method"))
    return inv, pay


def test_equals_full_outer_join(spark):
    inv, pay = _ledgers(spark)
    ours = match_pairs(inv, pay).select(*PAIR_COLUMNS).collect()
    theirs = _brute_force(inv, pay).select(*PAIR_COLUMNS).collect()
    assert sorted(ours, key=repr) == sorted(theirs, key=repr)


def test_plan_has_no_full_outer_join(spark):
    inv, pay = _ledgers(spark)
    plan = match_pairs(inv, pay)._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan
    assert "LeftOuter" in plan and "LeftAnti" in plan


def test_adaptive_execution_splits_the_hot_key(spark):
    """With sort-merge joins forced, the hot quoted invoice ID is split, not sent to one task."""
    forced = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    previous = {k: spark.conf.get(k, None) for k in forced}
    for k, v in forced.items():
        spark.conf.set(k, v)
    try:
        inv, pay = _ledgers(spark)
        pairs = match_pairs(inv, pay)
        pairs.collect()
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan and "LeftOuter" in plan
