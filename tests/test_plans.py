"""Tests for physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit, sha2, spark_partition_id

from refreshops.functions.times import SECOND, timestamp_ntz_lit
from refreshops.operators import calls, joins, listings
from refreshops.operators.joins import skew_join
from refreshops.operators.log_updates import update_log
from refreshops.plans.cycle.dispatch import ready_jobs
from refreshops.plans.cycle.status import daily_backlog
from refreshops.plans.harvest.scans import scan_usages
from refreshops.plans.reports.alerts import (
    precedence_violations,
    stale_jobs,
    trigger_latency,
)
from refreshops.plans.reports.history import active_refreshes
from tests.support import (
    at,
    configured,
    make_input_df,
    collect_sorted_rows,
    count_shuffled_rows,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(params=["true", "false"], ids=["split by Spark", "salted"])
def tiny_partitions(spark, as_if_large, monkeypatch, request):
    """Lower the skew thresholds so that small test data triggers skew handling."""
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 1000)
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.enabled": request.param,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def skewed_log(spark):
    """Return a run log in which one job and one run ID account for 60 percent of the rows."""
    skewed_key = expr("if(pmod(id, 5) < 3, 'hot', string(id))")
    start = timestamp_ntz_lit(at("01 00:00")) + col("id") * lit(SECOND)
    runs_df = spark.range(40_000, numPartitions=16).withColumns(
        {"execution_id": skewed_key, "job_name": skewed_key, "start_time": start}
    )
    padded_df = runs_df.withColumn(
        "error_message", sha2(col("id").cast("string"), 512)
    ).drop("id")
    return make_input_df(spark, "executions", []).unionByName(
        padded_df, allowMissingColumns=True
    )


def largest_task_share(df):
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    counts = partition_ids.value_counts().field("counts").to_pylist()
    return max(counts) / sum(counts)


def test_skew_join_splits_hot_key_unlike_plain_join(skewed_log, tiny_partitions):
    counts_df = skewed_log.groupBy("job_name").count()
    assert largest_task_share(skewed_log.join(counts_df, "job_name")) > 0.6
    assert largest_task_share(skew_join(skewed_log, counts_df, "job_name")) < 0.2


@pytest.mark.parametrize("tiny_partitions", ["false"], indirect=True)
def test_salting_splits_hot_key_from_single_partition(skewed_log, tiny_partitions):
    partitioned_df = skewed_log.repartition("job_name")
    counts_df = skewed_log.groupBy("job_name").count()
    assert largest_task_share(skew_join(partitioned_df, counts_df, "job_name")) < 0.2


def test_stale_jobs_uses_broadcast_semi_join_and_filter_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(stale_jobs(spark, sample_dir))
    assert re.search(r"BroadcastHashJoin \[job_name#\d+, start_time.*LeftSemi", plan)
    assert "EqualTo(result,OK)" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_across_key_types(spark, how):
    int_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    bigint_df = spark.createDataFrame(
        [(1, "a"), (2**40, "b"), (None, "c")], "key bigint, value string"
    )
    for left, right in [(int_df, bigint_df), (bigint_df, int_df)]:
        assert collect_sorted_rows(
            skew_join(left, right, "key", how)
        ) == collect_sorted_rows(left.join(right, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_does_not_drop_or_duplicate_rows(spark, tiny_partitions, how):
    key_expr = (
        "CASE pmod(id, 4) WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN id END AS key"
    )
    left = spark.range(20_000, numPartitions=5).selectExpr(key_expr, "id")
    right = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (2, "c")], "key bigint, value string"
    )
    assert collect_sorted_rows(
        skew_join(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_run_listing_handles_skewed_job_name(spark, skewed_log, tiny_partitions):
    jobs_df = make_input_df(spark, "jobs", [{"job_name": "hot"}])
    sharepoint_source = {"job_name": "hot", "datasource_type": "SharePointList"}
    sources_df = make_input_df(spark, "refresh_job_sources", [sharepoint_source])
    assert (
        largest_task_share(
            listings.build_run_listing(skewed_log, jobs_df, sources_df, "UTC")
        )
        < 0.2
    )


def test_update_log_handles_skewed_execution_id(spark, skewed_log, tiny_partitions):
    call = {
        "call_id": 1,
        "called_at": at("30 12:00"),
        "execution_id": "hot",
        "job_name": "hot",
    }
    calls_df = make_input_df(spark, "log_calls", [{**call, "action": "success"}])
    updated_df = update_log(
        skewed_log,
        calls.filter_valid_calls(calls_df, calls.FLOW_ACTIONS),
        calls.FLOW_ACTIONS,
    )
    assert largest_task_share(updated_df) < 0.2


def test_small_batch_is_shuffled_to_avoid_single_task_join_sorts(spark, as_if_large):
    run = {"execution_id": "run", "job_name": "job", "start_time": at("30 11:00")}
    call = {**run, "call_id": 1, "called_at": at("30 12:00"), "action": "register"}
    batch_df = calls.filter_valid_calls(
        make_input_df(spark, "log_calls", [call]), ["register"]
    )
    assert (
        count_shuffled_rows(
            update_log(
                make_input_df(spark, "executions", [run]), batch_df, ["register"]
            )
        )
        > 0
    )


def test_ready_jobs_scans_log_once_with_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    lines = plan_of(ready_jobs(spark, sample_dir)).splitlines()
    (scan,) = [line for line in lines if "executions.parquet" in line]
    assert "GreaterThanOrEqual(end_time,2026-03-29T22:00)" in scan
    assert "error_message" not in scan


def test_scans_are_flattened_without_a_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(scan_usages(spark, sample_dir))


@pytest.mark.parametrize(
    "job", [active_refreshes, daily_backlog, precedence_violations, trigger_latency]
)
def test_time_based_matching_avoids_cartesian_and_nested_loop_joins(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
