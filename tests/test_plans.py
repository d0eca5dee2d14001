"""Physical plans of the report, check and network queries stay on the scalable path.

No nested-loop or cartesian join, no row-at-a-time Python evaluation, and no
window without a partition key over input rows (one over an already limited
top-k result is fine).
"""

import inspect

import pytest

from airlock.operators.conflicts import flag_skipped
from airlock.operators.validate import orphan_violations
from airlock.plans import checks, network, reports, rules

FORBIDDEN = ("BroadcastNestedLoopJoinExec", "CartesianProductExec", "BatchEvalPythonExec")


def _queries():
    for mod in (reports, checks, rules, network):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "feed_dir"]:
                yield name, fn


QUERIES = sorted(_queries())


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _limited(plan) -> bool:
    return any(n.nodeName() in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit") for n in _nodes(plan))


@pytest.mark.parametrize("name,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_plan_has_no_unscalable_operator(spark, sf001, name, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().sparkPlan()
    for node in _nodes(plan):
        cls = node.getClass().getSimpleName()
        assert cls not in FORBIDDEN, (name, cls)
        if cls == "WindowExec" and node.partitionSpec().isEmpty():
            assert _limited(node), (name, "window over all input rows")


def test_reference_check_groups_no_parent_keys(spark):
    """Parent keys may repeat without changing the answer, so no task has to hold them in a table of groups."""
    rows = spark.createDataFrame([(1, 7), (2, 8), (3, None), (4, 9), (5, 9)], "line_no long, parent_id int")
    parents = spark.createDataFrame([(7,), (7,), (8,)], "key long")
    found = orphan_violations(rows, "parent_id", parents, "line_no")
    assert sorted(r.line_no for r in found.collect()) == [4, 5]
    grouped = [n for n in _nodes(found._jdf.queryExecution().sparkPlan()) if n.nodeName() == "HashAggregate"]
    assert len(grouped) == 2  # the two steps that group the references


def test_references_are_tested_without_moving_the_rows(spark):
    rows = spark.range(4_000_000).selectExpr("id as line_no", "if(id % 1000 = 0, null, id - 100) as parent_id")
    parents = spark.range(-100, 3_999_000).where("id <> 63").toDF("key")
    found = orphan_violations(rows, "parent_id", parents, "line_no", eager=True)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["value"] for r in found.collect()} == {63} | set(range(3_999_000, 3_999_900))


def test_rows_stay_in_place_when_few_keys_collide(spark):
    rows = spark.range(4_000_000).selectExpr("id as line_no", "if(id = 3999999, 7, id) as key")
    flagged = flag_skipped(rows, ("key",), "line_no")
    assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert [r["line_no"] for r in flagged.where("_skipped").collect()] == [3999999]
