"""Physical-plan checks: the repricing plan stays in the JVM and prunes at the scans."""

from pricewell.plans import reprice
from pricewell.plans.inputs import read_inputs
from pricewell.operators import orders as ords
from pricewell.sources import tables
from tests.helpers import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reprice_plan_has_no_python_and_uses_top_n(spark):
    inputs = read_inputs(spark, tables_dir("sf0.01"))
    prices = reprice.recent_prices(inputs)
    plan = _plan(prices)
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"]:
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    candidates = ords.top_recent_products(ords.latest_order_snapshot(inputs.orders), 1000)
    assert "TakeOrderedAndProject" in _plan(candidates)


def test_scans_read_only_needed_columns_and_push_filters(spark):
    orders = tables.order_snapshots(spark, tables_dir("sf0.01"))
    plan = _plan(ords.last_order_time(orders))
    assert "ReadSchema: struct<product_id:bigint,order_time:timestamp_ntz>" in \
        ords.last_order_time(orders)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "IsNotNull(order_time)" in plan


def test_latest_orders_are_reduced_before_the_shuffle_and_read_once(spark):
    plan = _plan(ords.latest_order_snapshot(tables.order_snapshots(spark, tables_dir("sf0.01"))))
    first_exchange = plan.index("Exchange hashpartitioning(product_id")
    assert "WindowGroupLimit" in plan[first_exchange:] and plan.count("FileScan") == 1
