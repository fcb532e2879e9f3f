"""Physical plan checks: top-k is planned as a top-k, Python runs only in the
downsampler, and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from shoplens.plans import fulfilment, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(sales.top_customers(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(sales.top_products(spark, sf001))


@pytest.mark.parametrize("job", [sales.customer_spend, sales.top_customers, sales.orphan_orders,
                                 fulfilment.carrier_performance, fulfilment.return_reasons,
                                 
                                 ])
def test_relational_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_are_pruned(spark, sf001):
    plan = _plan(sales.customer_spend(spark, sf001))
    assert "ReadSchema: struct<customer_id:string,product_id:bigint,quantity:bigint,seq:bigint>" in plan
