"""Test batch processing of logging calls against a sequential replay."""

import pytest

from refreshops.plans.runlog import logging_calls
from refreshops.sources import Tables, TableStore
from tests.awkward import EdgeCaseTableGenerator
from tests.replay import (
    OUTCOME_COLUMNS,
    TYPE_COLUMNS,
    ControlStore,
    assert_table_equals,
    is_usable,
)
from tests.support import at, collect_sorted_rows, write_tables

FLOW = {"start", "success", "failure"}


def replay_calls(tables, actions):
    """Replay the calls with the given actions and return the resulting control tables."""
    store = ControlStore(tables)
    store.apply_calls(call for call in tables["log_calls"] if call["action"] in actions)
    return store.tables


@pytest.mark.parametrize(
    ("job", "actions", "written"),
    [
        (logging_calls.log_executions, FLOW, ["executions"]),
        (logging_calls.log_jobs, FLOW, ["jobs"]),
        (logging_calls.register_executions, {"register"}, ["executions"]),
        (logging_calls.register_jobs, {"register"}, ["jobs"]),
        (logging_calls.log_calls_apply, FLOW | {"register"}, ["executions", "jobs"]),
    ],
)
def test_batch_matches_sequential_replay(
    spark, tmp_path, out_dir, job, actions, written
):
    tables = EdgeCaseTableGenerator(seed=2).all()
    job(spark, write_tables(tmp_path, **tables), out_dir)
    store = TableStore(spark, out_dir)
    expected = replay_calls(tables, actions)
    for name in written:
        assert_table_equals(Tables(spark, out_dir)[name], expected[name])

    calls = {
        call["call_id"]: call
        for call in tables["log_calls"]
        if call["action"] in actions
    }
    applied_ids = {call_id for call_id, call in calls.items() if is_usable(call)}
    for name in written:
        assert collect_sorted_rows(
            store.read(f"{name}_receipts"), "entry_id"
        ) == sorted(zip(applied_ids))
    assert collect_sorted_rows(store.read("skipped_calls"), "call_id") == sorted(
        zip(calls.keys() - applied_ids)
    )


def test_interleaved_register_and_flow_calls_apply_to_same_run(spark, tmp_path):
    now = at("30 12:00")
    base_call = dict.fromkeys(OUTCOME_COLUMNS + TYPE_COLUMNS) | {
        "job_name": "a",
        "called_at": now,
        "start_time": now,
    }
    events = [("register", "x"), ("start", "y"), ("failure", "y"), ("register", "z")]
    events += [("start", "y"), ("success", "z"), ("failure", "x")]
    calls = [
        {**base_call, "call_id": call_id, "action": action, "execution_id": run_id}
        for call_id, (action, run_id) in enumerate(events)
    ]
    tables = {"executions": [], "jobs": [], "log_calls": calls}
    result_df = logging_calls.log_calls_apply(spark, write_tables(tmp_path, **tables))
    expected = [("y", None), ("z", "Success"), ("z", "Success")]
    assert collect_sorted_rows(result_df, "execution_id", "result") == expected
    assert_table_equals(
        result_df, replay_calls(tables, FLOW | {"register"})["executions"]
    )


def test_rerun_does_not_duplicate_start_rows(spark, awkward_dir, out_dir):
    first_run_rows = collect_sorted_rows(
        logging_calls.log_executions(spark, awkward_dir, out_dir)
    )
    assert (
        collect_sorted_rows(logging_calls.log_executions(spark, awkward_dir, out_dir))
        == first_run_rows
    )


@pytest.mark.parametrize(
    "job", [logging_calls.register_jobs, logging_calls.log_calls_apply]
)
def test_monotonic_mode_never_reverts_state_to_older_run(spark, tmp_path, out_dir, job):
    early, late = at("29 10:00"), at("30 10:00")
    initial_states = [
        {"job_name": name, "start_time": late, "result": "stored"} for name in "abc"
    ]
    updates = [
        ("a", early),
        ("b", late),
        ("c", None),
        ("d", late),
        ("d", early),
        ("e", None),
    ]
    base_call = {
        "action": "register",
        "called_at": at("30 12:00"),
        "execution_id": "cycle",
    }
    calls = [
        {
            **base_call,
            "call_id": n,
            "job_name": name,
            "start_time": start,
            "result": f"call {n}",
        }
        for n, (name, start) in enumerate(updates)
    ]
    job(
        spark,
        write_tables(tmp_path, jobs=initial_states, log_calls=calls),
        out_dir,
        monotonic=True,
    )
    states = dict(
        collect_sorted_rows(Tables(spark, out_dir)["jobs"], "job_name", "result")
    )
    assert states == {
        "a": "stored",
        "b": "call 1",
        "c": "stored",
        "d": "call 3",
        "e": "call 5",
    }
    assert TableStore(spark, out_dir).read("jobs_receipts").count() == len(calls)
    if job is logging_calls.log_calls_apply:
        assert Tables(spark, out_dir)["executions"].count() == len(calls)
