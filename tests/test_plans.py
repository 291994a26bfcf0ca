"""Physical plans: filters and projections reach the scan, no cartesian
products, no row-at-a-time Python."""

import os

from ludotheque.plans import history, rentals


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_open_lines_pushes_filter(spark, data_root):
    plan = _plan(history.open_lines(spark, os.path.join(data_root, "sf0.001")))
    assert "IsNull(returned_date)" in plan


def test_history_plan_has_no_cartesian_or_python(spark, data_root):
    plan = _plan(history.history_rows(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_projection_is_pruned(spark, data_root):
    plan = _plan(rentals.invoice_cap_violations(spark, os.path.join(data_root, "sf0.001")))
    assert "invoice_date" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_cart_replay_uses_arrow_batches(spark, data_root):
    from ludotheque.plans import carts

    plan = _plan(carts.cart_replay(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_numbering_window_runs_once(spark, data_root):
    plan = _plan(history.history_rows(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("row_number()") == 1
    assert "partial_count(1)" in plan
