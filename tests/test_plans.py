"""Plan shape of every job over a tables folder: built-in expressions and equi-joins only."""

import inspect
import os

import pytest

from carelens.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _table_jobs():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]):
            out.append(name)
    return out


@pytest.mark.parametrize("name", _table_jobs())
def test_plan_uses_builtins_and_equi_joins(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)
