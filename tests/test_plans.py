"""The physical plans have the shape the jobs rely on at scale."""

from visitflow import schemas
from visitflow.operators import orders as o
from visitflow.operators.flatten import flatten_sessions
from visitflow.plans.order_events import order_events_from_sources
from visitflow.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_reads_only_needed_fields_and_never_shuffles(spark, sf001):
    df = flatten_sessions(Sources(spark, sf001).sessions(schemas.FLATTEN_SESSIONS))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "pagePath" not in plan and "isImpression" not in plan


def test_order_join_plan_has_no_python_and_no_cartesian(spark, sf001):
    src = Sources(spark, sf001)
    plan = _plan(order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), src.transactions()))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_first_category_is_an_aggregate_not_a_sort(spark, sf001):
    plan = _plan(o.first_category_per_visit(Sources(spark, sf001).transactions()))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = Sources(spark, sf001).sessions().where(F.col("date").between("20260801", "20260807"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date" in plan.split("PushedFilters")[1][:200]
