"""Plan checks over every job: no Python UDFs, no Cartesian products."""

from __future__ import annotations

import inspect

import pytest

from aislehouse import jobs

STAGED = {"feeds"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _job_names():
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in STAGED or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", _job_names())
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_history_rows_shuffle_by_key_and_time_bucket(spark):
    import datetime as dt
    import re

    from aislehouse.operators.history import scd2

    # One hot key with changes over many hours, plus a quiet one.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, i % 4, t0 + dt.timedelta(minutes=37 * i)) for i in range(400)] + [(2, 0, t0)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, seq timestamp")
    plan = scd2(df, ["k"], "seq")._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any(e.startswith("k#") and "__bucket" in e for e in exchanges)
    # The only exchanges by the key alone carry per-(key, hour) summaries, never every row.
    assert "Window [lag(__tracked" in plan


def test_history_shuffles_rows_twice_and_without_their_text(spark):
    import re

    from aislehouse.operators.history import scd2

    df = spark.createDataFrame([], "k bigint, v bigint, path string, seq timestamp")
    plan = scd2(df, ["k"], "seq", ["path"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    below = re.split(r"Exchange hashpartitioning", plan)
    assert len(below) == 3
    assert "__text" in below[1] and "__text" not in below[2]


def test_stock_versions_are_built_once_for_their_values(spark):
    from aislehouse.plans.stock_return import monthly_stock_value

    versions = spark.createDataFrame([], "store_id bigint, cost_value decimal(18,2), effective_from timestamp, effective_to timestamp")
    by_store = versions.repartition("store_id")
    plan = monthly_stock_value(by_store)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
