"""Test jobs that update the whole control store against a sequential replay."""

from collections import Counter

import pytest

from refreshops.plans.config.edits import config_commit_history
from refreshops.plans.config.migrations import (
    control_store_case_blind,
    job_rename_migration,
)
from refreshops.plans.cycle.daily import daily_operations_run
from refreshops.sources import Tables, TableStore
from tests.replay import (
    CONTROL_TABLES,
    ControlStore,
    assert_table_equals,
    case_blind,
    parse_precedents,
    load_valid_edits,
)
from tests.support import (
    at,
    listing_pages,
    collect_sorted_rows,
    run_reference_sql,
    stop_before_commit,
    write_tables,
)


def least(rows, column):
    return min(
        (row[column] for row in rows if row.get(column) is not None), default=None
    )


def replayed_history(tables, data_dir):
    store = ControlStore(tables)
    history = []
    latest_by_job = {}
    for request in filter(store.apply_request, load_valid_edits(tables, data_dir)):
        name = request["job_name"]
        (job,), states = store.rows("refresh_jobs", name), store.rows("jobs", name)
        previous = latest_by_job.get(name, {"version": 0})
        previous["valid_to"] = request["requested_at"]
        edges = store.rows("refresh_job_precedence", name)
        latest_by_job[name] = job | {
            "request_id": request["request_id"],
            "action": request["action"],
            "version": previous["version"] + 1,
            "valid_from": request["requested_at"],
            "precedents": sorted(edge["precedent_job_name"] for edge in edges),
            "job_type": least(states, "job_type"),
            "object_type": least(states, "object_type"),
        }
        history.append(latest_by_job[name])
    return store, history


@pytest.mark.parametrize("batches", [1, 2])
def test_history_records_job_config_after_each_request(
    spark, awkward, awkward_dir, tmp_path, out_dir, batches
):
    if batches == 2:
        early_requests = [
            row
            for row in awkward["config_requests"]
            if row["requested_at"] < at("30 23:30")
        ]
        first_batch_dir = write_tables(
            tmp_path, **awkward | {"config_requests": early_requests}
        )
        config_commit_history(spark, first_batch_dir, out_dir)
    history_df = config_commit_history(spark, [out_dir, awkward_dir], out_dir)
    store, expected = replayed_history(awkward, awkward_dir)
    assert len(expected) > 20
    assert collect_sorted_rows(history_df) == sorted(
        tuple(map(row.get, history_df.columns)) for row in expected
    )
    for name in CONTROL_TABLES[1:]:
        assert_table_equals(Tables(spark, out_dir)[name], store.tables[name])


def test_case_insensitive_merges_match_sequential_replay(
    spark, awkward, tmp_path, out_dir
):
    requests = awkward["config_requests"]
    with_duplicate_precedents = [
        row if row["request_id"] % 9 else row | {"precedent_job_names": "b|B"}
        for row in requests
    ]
    tables = awkward | {"config_requests": with_duplicate_precedents}
    data_dir = write_tables(tmp_path, **tables)
    store = ControlStore(tables, case_blind)
    for request in load_valid_edits(tables, data_dir):
        precedents = parse_precedents(request) if request["action"] == "save" else ()
        if len(set(map(case_blind, precedents))) == len(precedents):
            store.apply_request(request)
    store.apply_calls(tables["log_calls"] + tables["mixed_calls"])

    summary_df = control_store_case_blind(spark, data_dir, out_dir)
    for name in CONTROL_TABLES:
        assert_table_equals(Tables(spark, out_dir)[name], store.tables[name])
    rejected_df = TableStore(spark, out_dir).read("refused_requests")
    assert ("repeated_precedent",) in collect_sorted_rows(rejected_df, "error")

    def build_summary_row(key):
        runs, states, jobs, edges = (store.rows(name, key) for name in CONTROL_TABLES)
        config_values = (
            least(jobs, column) for column in ("job_name", "priority", "deleted")
        )
        counts = len(edges), len(runs), sum(not run.get("end_time") for run in runs)
        return (
            key,
            *config_values,
            least(states, "job_name"),
            least(states, "result"),
            *counts,
        )

    keys = {
        case_blind(row["job_name"]) for rows in store.tables.values() for row in rows
    }
    assert collect_sorted_rows(summary_df) == list(map(build_summary_row, sorted(keys)))


def test_daily_run_matches_sequential_replay(
    spark, awkward, awkward_dir, tmp_path, out_dir
):
    def get_reference_rows(name):
        return run_reference_sql(name, awkward_dir).to_pylist()

    polls = {poll["poll_id"]: poll for poll in awkward["run_polls"]}
    register_fields = {"action": "register", "job_type": "Platform", "polled": True}
    poll_calls = []
    for run in get_reference_rows("item_poll_decisions") + get_reference_rows(
        "on_demand_results"
    ):
        poll = polls[run["poll_id"]]
        ordering_fields = {"call_id": poll["poll_id"], "called_at": poll["polled_at"]}
        poll_calls.append(poll | run | register_fields | ordering_fields)
    store = ControlStore(awkward)
    for request in load_valid_edits(awkward, awkward_dir):
        store.apply_request(request)
    store.apply_calls(awkward["log_calls"] + awkward["mixed_calls"] + poll_calls)
    (current_period,) = [
        period
        for period in get_reference_rows("cycle_cutoffs")
        if not period["valid_to"]
    ]
    cutoff = (
        current_period["cutoff_utc"] if current_period["overridden"] else at("30 22:00")
    )

    def count_since_cutoff(result, time_col):
        log = (row for row in store.tables["executions"] if row.get("result") == result)
        return Counter(
            row["job_name"] for row in log if row[time_col] and row[time_col] >= cutoff
        )

    successes = count_since_cutoff("OK", "end_time")
    failures = count_since_cutoff("Error", "start_time")
    sources = (
        row for row in get_reference_rows("job_sources_load") if row["datasource_type"]
    )
    sharepoint_jobs = {
        r["job_name"]
        for r in sources
        if r["datasource_type"][:10].lower() == "sharepoint"
    }
    jobs = store.tables["refresh_jobs"]
    queue = []
    expected = []
    sorted_jobs = sorted(
        (failures[job["job_name"]], job["priority"], job["job_name"]) for job in jobs
    )
    for attempts, priority, name in sorted_jobs:
        edges = store.rows("refresh_job_precedence", name)
        if successes[name]:
            state = "completed"
        elif not all(successes[edge["precedent_job_name"]] for edge in edges):
            state = "blocked"
        elif name in sharepoint_jobs and len(sharepoint_jobs.intersection(queue)) == 2:
            state = "held"
        else:
            state = "dispatched"
            queue.append(name)
        queue_status = (
            state,
            len(queue) if name in queue else None,
            attempts,
            name in sharepoint_jobs,
        )
        run_summary = len(store.rows("executions", name)), least(
            store.rows("jobs", name), "result"
        )
        expected.append((name, priority, *queue_status, *run_summary, cutoff))

    assert collect_sorted_rows(
        daily_operations_run(spark, awkward_dir, out_dir)
    ) == sorted(expected)
    for name in CONTROL_TABLES:
        assert_table_equals(Tables(spark, out_dir)[name], store.tables[name])


def test_rename_migration_preserves_history_and_skips_name_conflicts(
    spark, tmp_path, out_dir
):
    names = {"old": "New", "blocked": "Taken", "twin 1": "Twin", "twin 2": "Twin"}
    items = [
        dict(id=job, name=item, type="T", workspaceId="w")
        for job, item in names.items()
    ]
    new_name = "New - T"
    data_dir = write_tables(
        tmp_path,
        listing_pages=listing_pages([{"id": "w"}], items),
        refresh_jobs=[
            dict(job_name=job, object_id=job, workspace_id="v", workspace_name="V")
            for job in names
        ],
        refresh_job_precedence=[
            {"job_name": job, "precedent_job_name": "old"}
            for job in ("old", "Taken - T")
        ],
        refresh_job_sources=[{"job_name": "old"}] * 2,
        jobs=[{"job_name": "old"}],
        executions=[{"job_name": name} for name in ("old", new_name, "blocked")],
    )
    with stop_before_commit("jobs"):
        job_rename_migration(spark, data_dir, out_dir)
    assert not any(TableStore(spark, out_dir).exists(name) for name in CONTROL_TABLES)
    assert collect_sorted_rows(job_rename_migration(spark, data_dir, out_dir)) == [
        ("blocked", "Taken - T", False, "v", "V", None, 1, 0, 0, 0),
        ("old", new_name, True, "w", "V", "New", 2, 2, 1, 2),
        ("twin 1", "Twin - T", False, "v", "V", None, 0, 0, 0, 0),
        ("twin 2", "Twin - T", False, "v", "V", None, 0, 0, 0, 0),
    ]
    read_table = TableStore(spark, out_dir).read
    assert collect_sorted_rows(read_table("refresh_job_precedence")) == [
        (new_name, new_name),
        ("Taken - T", new_name),
    ]
    assert collect_sorted_rows(read_table("jobs"), "job_name") == [(new_name,)]
    skip_reasons = collect_sorted_rows(read_table("unmigrated_jobs"), "obstacle")
    assert skip_reasons == [("name_contested",), ("name_contested",), ("name_taken",)]
