"""Invoice and payment reconciliation on Spark.

Judges uploaded invoice and payment files, stores accepted loads with
control totals, pairs every payment with its invoice, classifies each pair
and reports summaries, counts and exception exports, all as DataFrame jobs.
"""
