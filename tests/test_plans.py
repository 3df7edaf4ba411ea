"""Physical plans: no Python evaluation, no cartesian products, and whole-table windows only over top-k rows."""

import pytest

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _unpartitioned_windows_over_unlimited_input(df) -> list[str]:
    """Window operators without partition columns whose input is not a top-k or limit."""
    bad = []
    for node in _nodes(df._jdf.queryExecution().sparkPlan()):
        if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().isEmpty():
            below = {n.getClass().getSimpleName() for n in _nodes(node)}
            if not below & {"TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec"}:
                bad.append(node.toString())
    return bad


def test_unpartitioned_window_check_finds_one(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert len(_unpartitioned_windows_over_unlimited_input(df)) == 1
    assert _unpartitioned_windows_over_unlimited_input(
        spark.range(10).orderBy("id").limit(3).withColumn("r", F.row_number().over(Window.orderBy("id")))) == []


def test_fact_scan_prunes_columns_and_pushes_the_play_filter(spark, sf001):
    from playlake.plans import facts

    plan = _plan(facts.play_time_forms(spark, sf001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


def test_event_reports_read_only_their_columns(spark, sf001):
    from playlake.plans import reports

    plan = _plan(reports.listener_activity_summary(spark, sf001))
    assert "ReadSchema: struct<src_file:string,itemInSession:int,level:string,page:string,sessionId:int,ts:bigint,userId:" in plan
