"""Lines stored more than once are found without a group for every line."""

from builders import billed, landing, paid, upload
from ledgermatch.operators.verdicts import LoadJudgement


def _most_groups(df) -> int:
    """The most rows that an aggregation of the finished query gave out."""
    found, plans = [0], [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif "QueryStage" in plan.nodeName():
            plans.append(plan.plan())
        if "Aggregate" in plan.nodeName():
            found.append(plan.metrics().apply("numOutputRows").value())
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return max(found)


def test_only_copied_lines_of_accepted_loads_are_grouped(spark):
    invoices = [billed(2, n, f"i{n}") for n in range(2, 2002)]
    payments = [paid(3, n, f"p{n}", f"i{n}") for n in range(2, 2002)]
    judge = LoadJudgement(landing(spark, upload(1), invoices + invoices[:3] * 2, payments + payments[-1:]))
    judge.freeze_verdicts()
    for records, key in ((judge.accepted_invoices(), "invoice_id"), (judge.accepted_payments(), "payment_id")):
        found = [r[key] for r in records.collect()]
        assert len(found) == len(set(found)) == 2000
        assert _most_groups(records) < 20
