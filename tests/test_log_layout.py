"""Test that the run log is repartitioned on write only if it is not already clustered by day."""

import pytest

from refreshops.plans.runlog.logging_calls import log_calls_apply
from refreshops.sources import TableStore
from tests.replay import (
    OUTCOME_COLUMNS,
    TYPE_COLUMNS,
    ControlStore,
    assert_table_equals,
)
from tests.support import (
    at,
    configured,
    write_feed_file,
    collect_sorted_rows,
    count_shuffled_rows,
)

DAYS = (10, 11, 12, 13)
RUNS_PER_DAY = 25_000
LOG = [
    {"execution_id": f"run {day} {n}", "job_name": f"job {n}"}
    | {"start_time": at(f"{day} 03:00"), "end_time": at(f"{day} 04:00")}
    for day in DAYS
    for n in range(RUNS_PER_DAY)
]
CALL_SPECS = [
    ("failure", "run 10 5", "job 5", None),
    ("register", "again", "job 2", at("11 03:00")),
    ("register", "unseen", "job 2", None),
    ("start", "new", "flow", None),
    ("success", "run 12 7", "job 7", None),
]
CALLS = [
    dict.fromkeys((*OUTCOME_COLUMNS, *TYPE_COLUMNS))
    | {"call_id": call_id, "called_at": at("31 09:00"), "action": action}
    | {"execution_id": run_id, "job_name": name, "start_time": start}
    for call_id, (action, run_id, name, start) in enumerate(CALL_SPECS)
]


@pytest.fixture
def apply(spark, tmp_path, out_dir):
    """Apply an incremental batch using one task per log file, and verify the resulting log."""
    expected = ControlStore({"executions": LOG})
    write_feed_file(tmp_path, "jobs", [])

    def apply_batch(calls):
        data_dir = write_feed_file(tmp_path, "log_calls", calls)
        with configured(spark, {"spark.sql.files.openCostInBytes": "128m"}):
            updated_df = log_calls_apply(spark, [out_dir, data_dir], out_dir)
        expected.apply_calls(calls)
        assert_table_equals(updated_df, expected.tables["executions"])
        return updated_df

    return apply_batch


def test_time_ordered_log_shuffles_only_affected_runs(
    spark, tmp_path, out_dir, apply, committed
):
    for offset in range(0, len(LOG), RUNS_PER_DAY):
        write_feed_file(tmp_path, "executions", LOG[offset : offset + RUNS_PER_DAY])
    for batch in (CALLS[:-1], CALLS[-1:]):
        apply(batch)
        assert count_shuffled_rows(committed["executions"]) < 50

    stored_df = TableStore(spark, out_dir).read("executions")
    assert stored_df.filter("NOT start_date <=> date(start_time)").isEmpty()
    assert collect_sorted_rows(stored_df.filter("lingers"), "execution_id") == sorted(
        spec[1:2] for spec in CALL_SPECS
    )


def test_unordered_log_is_repartitioned_into_few_files(tmp_path, apply):
    for offset in range(8):
        write_feed_file(tmp_path, "executions", LOG[offset::8])
    assert len(apply(CALLS).inputFiles()) == len(DAYS) + len(CALLS)
