"""Batch plans stay in the JVM: no Python UDFs, no nested-loop or cartesian joins."""

import pytest

BANNED = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
          "CartesianProduct"]


def test_filters_reach_the_scan(spark, data_dir):
    from fleetlake.plans import jobs

    plan = jobs.monthly_revenue(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(booked_at), GreaterThanOrEqual(booked_at" in plan
    assert "ReadSchema: struct<booked_at:timestamp_ntz,total:decimal(10,2),payment_status:string>" in plan


BOUNDED_BELOW = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "GlobalLimit",
                 "LocalLimit", "CollectLimit")


def _operator(line: str) -> str:
    return line.strip().lstrip(":+- ").strip()
