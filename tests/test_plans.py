"""Check physical plans for performance regressions that would go unnoticed on small tables."""

from __future__ import annotations

import re

import pytest

from tidewatch.queries import (
    sensor_levels,
    sensor_patterns,
    sensor_sql,
    sensor_windows,
    traffic,
)

FORBIDDEN_PLAN_NODES = (
    "SinglePartition",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
)
SLICING_SHUFFLE = "Exchange shufflepartitionidpassthrough"


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(query):
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        sensor_levels.running_level_mean,
        sensor_levels.rolling_top_three_levels,
        sensor_windows.watermark_audit,
        sensor_patterns.pattern_group,
    ],
)
def test_ordered_queries_use_one_slicing_shuffle_and_stay_in_jvm(plan, query):
    plan_text = plan(query)
    assert plan_text.count(SLICING_SHUFFLE) == 1
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan_text]


def test_window_counts_shuffle_only_partial_counts(plan):
    plan_text = plan(sensor_windows.sliding_count)
    map_side_plan = plan_text[
        plan_text.index("partial_count") : plan_text.index("FileScan")
    ]
    assert "BroadcastHashJoin" in map_side_plan
    assert "Exchange" not in map_side_plan


def test_single_stage_pattern_uses_predicate_pushdown(plan):
    plan_text = plan(sensor_patterns.pattern_single)
    assert "EqualTo(id,sensor_1)" in plan_text
    assert "Exchange" not in plan_text


def test_interval_join_is_planned_as_equi_join(plan):
    assert not [
        node
        for node in FORBIDDEN_PLAN_NODES
        if node in plan(traffic.views_before_purchases)
    ]


@pytest.mark.parametrize(
    "query", [sensor_sql.sql_session_sum, traffic.hot_items_sliding]
)
def test_no_shuffle_partitions_by_skewed_key_alone(plan, query):
    assert not re.search(r"hashpartitioning\((id|item_id)#\w+, \d+\)", plan(query))


def test_session_count_runs_bounded_number_of_spark_jobs(spark, data_dir):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    sensor_windows.session_count(spark, data_dir).collect()
    assert 0 < sum(job_id > last_job_id for job_id in tracker.getJobIdsForGroup()) <= 20
