"""Plan checks over every batch job: no Python UDF evaluation and no cartesian product or
nested-loop join, with automatic broadcasts off so the join methods are those of a large cluster."""

from __future__ import annotations

import re

import pytest

from tradelens.__main__ import available_jobs

SKIP = ("stream_", "append_", "refresh_", "replace_", "load_", "sync_", "alarm_for", "build_")
JOBS = {name: fn for name, fn in sorted(available_jobs().items()) if not name.startswith(SKIP)
        and not name.endswith(("_history", "_incremental")) and name != "logistics_refresh"}
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas")


@pytest.fixture()
def no_auto_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, small_root, no_auto_broadcast, name):
    df = JOBS[name](spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)
