"""Tests for date partition pruning when reading and writing a working copy of the run log."""

from pathlib import Path

import pytest

from refreshops.jobs import all_jobs
from refreshops.sources import TableStore
from tests.replay import (
    OUTCOME_COLUMNS,
    TYPE_COLUMNS,
    ControlStore,
    assert_table_equals,
)
from tests.support import at, collect_sorted_rows, count_scanned_rows, write_tables

JOBS = all_jobs()
RUNS_PER_DAY = 20


def run(job_name, start, end, result="OK", run_id="cycle"):
    times = {"start_time": start and at(start), "end_time": end and at(end)}
    return {"execution_id": run_id, "job_name": job_name, "result": result, **times}


DAILY_RUNS = [
    run(
        f"job {n}",
        f"{day:02} 03:00",
        f"{day:02} 04:00",
        ("OK", "Error")[n % 2],
        f"day {day}",
    )
    for day in range(1, 31)
    for n in range(RUNS_PER_DAY)
]
EDGE_CASE_RUNS = [
    run("for weeks", "02 00:00", "29 22:00"),
    run("overnight", "28 00:00", "29 23:59", "Error"),
    run("two nights", "27 23:59", "29 22:00"),
    run("no start", None, "30 01:00"),
    run("open", "03 00:00", None, "Ongoing"),
    run("ends before it starts", "30 00:00", "01 00:00", "Error"),
]
JOB_NAMES = sorted({row["job_name"] for row in DAILY_RUNS + EDGE_CASE_RUNS})
TABLES = {
    "executions": DAILY_RUNS + EDGE_CASE_RUNS,
    "refresh_jobs": [
        {"job_name": name, "workspace_id": "w", "priority": 1} for name in JOB_NAMES
    ],
    "refresh_job_precedence": [{"job_name": "open", "precedent_job_name": "job 1"}],
    "refresh_job_sources": [{"job_name": "open", "datasource_type": "SharePointList"}],
}


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    """Return the directories of the compacted log and the unpartitioned input tables."""
    data_dir = write_tables(tmp_path_factory.mktemp("plain"), **TABLES)
    JOBS["executions_compaction"](spark, data_dir, f"{data_dir}/out")
    return [f"{data_dir}/out", data_dir]


@pytest.mark.parametrize(
    "name",
    "completed_jobs error_jobs failed_attempts pending_refreshes cycle_status backlog_by_priority "
    "ready_jobs ready_queue_guarded active_refreshes active_refreshes_failed "
    "active_refreshes_matrix".split(),
)
def test_prunes_old_partitions_without_missing_runs(spark, places, name):
    result_df = JOBS[name](spark, places)
    assert (
        0
        < count_scanned_rows(result_df, "executions")
        <= 3 * RUNS_PER_DAY + len(EDGE_CASE_RUNS)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        JOBS[name](spark, places[1])
    )


def test_batch_rewrites_only_affected_partitions(spark, tmp_path, out_dir):
    call = dict.fromkeys((*OUTCOME_COLUMNS, *TYPE_COLUMNS, "start_time")) | {
        "called_at": at("31 09:00")
    }
    calls = [
        call | {"action": "failure", "execution_id": "day 5", "job_name": "job 0"},
        call | {"action": "start", "execution_id": "new", "job_name": "flow"},
        call | {"action": "register", **run("job 3", "17 03:00", "20 00:00")},
        call | {"action": "register", **run("job 3", None, None)},
    ]
    calls = [{**call, "call_id": call_id} for call_id, call in enumerate(calls)]
    data_dir = write_tables(tmp_path, **TABLES, log_calls=calls)
    files_before = set(
        JOBS["executions_compaction"](spark, data_dir, out_dir).inputFiles()
    )
    updated_df = JOBS["log_calls_apply"](spark, [out_dir, data_dir], out_dir)

    rewritten_days = {
        Path(file).parents[1].name[-2:]
        for file in set(updated_df.inputFiles()) ^ files_before
    }
    assert rewritten_days == {"05", "17", "31", "__"}
    reference_store = ControlStore(TABLES)
    reference_store.apply_calls(calls)
    assert_table_equals(updated_df, reference_store.tables["executions"])

    JOBS["log_calls_apply"](spark, [out_dir, data_dir], out_dir)
    rerun_df = TableStore(spark, out_dir).read("executions")
    assert set(rerun_df.inputFiles()) == set(updated_df.inputFiles())
