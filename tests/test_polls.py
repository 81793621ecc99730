import json

import pytest

from refreshops.plans.runlog import replies
from refreshops.sources import Tables, TableStore
from tests.support import (
    assert_matches_reference_sql,
    at,
    collect_sorted_rows,
    run_reference_sql,
    stop_before_commit,
    write_tables,
)


def poll(poll_id, *runs, kind="history"):
    return {
        **dict.fromkeys(["workspace_id", "object_id"], "x"),
        "poll_id": poll_id,
        "polled_at": at("30 12:00"),
        "kind": kind,
        "execution_id": "cycle",
        "pipeline_run_id": "visit",
        "job_name": f"job {poll_id}",
        "object_type": "Dataflow",
        "body": json.dumps({"value": runs} if kind == "history" else runs[0]),
    }


def run(status, end="30T11:30:00", job_type="Refresh"):
    times = {
        "startTimeUtc": "2026-03-29T20:00:00",
        "endTimeUtc": end and f"2026-03-{end}",
    }
    return {"status": status, "jobType": job_type, **times}


def test_refresh_decision_depends_on_status_end_time_and_cutoff(spark, tmp_path):
    cases = [
        ([], "NeverRun", True),
        ([run("Cancelled"), run("Completed", job_type="Publish")], "NeverRun", True),
        ([run("Cancelled"), run("Deduped", None)], "Ongoing", False),
        ([run("Completed", "29T22:00:00")], "OK", False),
        ([run("Completed", "29T21:59:59.9999999")], "OK", True),
        ([run("Failed", "30T11:00:00")], "Error", True),
        ([run("Failed", "30T11:00:00.000001")], "Error", False),
        ([run("Disabled", None)], "Disabled", True),
    ]
    data_dir = write_tables(
        tmp_path, run_polls=[poll(n, *case[0]) for n, case in enumerate(cases)]
    )
    decisions_df = replies.item_poll_decisions(spark, data_dir)
    expected = [(poll_id, *case[1:]) for poll_id, case in enumerate(cases)]
    assert (
        collect_sorted_rows(decisions_df, "poll_id", "result", "should_trigger")
        == expected
    )
    custom_cutoff_df = replies.item_poll_decisions(
        spark, data_dir, cutoff=at("30 11:30")
    )
    assert collect_sorted_rows(
        custom_cutoff_df.filter("NOT should_trigger"), "result"
    ) == [("Ongoing",)]


def test_polls_are_written_exactly_once_after_restart(spark, tmp_path, out_dir):
    existing_run = {
        "job_name": "job 1",
        "start_time": at("29 20:00"),
        "created_at": at("29 20:01"),
    }
    polls = [poll(1, run("Completed")), poll(2), {**poll(3), "body": None}]
    data_dir = write_tables(tmp_path, run_polls=polls * 2, executions=[existing_run])
    with stop_before_commit("jobs"):
        replies.item_poll_decisions(spark, data_dir, out_dir)
    replies.item_poll_decisions(spark, data_dir, out_dir)

    read_table = TableStore(spark, out_dir).read
    assert collect_sorted_rows(
        read_table("executions"), "job_name", "execution_id", "result", "created_at"
    ) == [
        ("job 1", "cycle", "OK", at("29 20:01")),
        ("job 2", "cycle", "NeverRun", at("30 12:00")),
    ]
    assert collect_sorted_rows(read_table("jobs"), "job_name", "result") == [
        ("job 1", "OK"),
        ("job 2", "NeverRun"),
    ]
    assert collect_sorted_rows(
        read_table("refreshes_to_start"), "job_name", "run_type"
    ) == [("job 2", "Refresh")]
    assert collect_sorted_rows(read_table("unreadable_polls"), "poll_id") == [(3,)]
    assert collect_sorted_rows(
        read_table("refresh_attempt_log"), "poll_id", "phase"
    ) == [
        (1, "latest_refresh_get"),
        (1, "trigger_skipped"),
        (2, "latest_refresh_get"),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(read_table("refresh_attempt_log"), "attempt_log_id")
            )
        )
        == 3
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_audit_rows_match_reference_sql_and_have_new_ids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    appended_df = replies.attempt_log_append(spark, data_dir)
    assert_matches_reference_sql(
        appended_df.drop("attempt_log_id"), "audited_polls", data_dir
    )
    existing_ids = collect_sorted_rows(
        Tables(spark, data_dir)["refresh_attempt_log"], "attempt_log_id"
    )
    ids = existing_ids + collect_sorted_rows(appended_df, "attempt_log_id")
    assert appended_df.dtypes[0] == ("attempt_log_id", "bigint") and ids == sorted(
        set(ids)
    )


def test_attempt_log_appends_only_new_polls(
    spark, awkward, awkward_dir, tmp_path, out_dir
):
    initial_tables = awkward | {"run_polls": awkward["run_polls"][:100]}
    replies.attempt_log_append(spark, write_tables(tmp_path, **initial_tables), out_dir)
    replies.attempt_log_append(spark, awkward_dir, out_dir)
    assert replies.attempt_log_append(spark, awkward_dir, out_dir).isEmpty()

    log_df = TableStore(spark, out_dir).read("refresh_attempt_log")
    original_df = Tables(spark, awkward_dir)["refresh_attempt_log"]
    assert collect_sorted_rows(
        log_df.filter("poll_id IS NULL"), *original_df.columns
    ) == collect_sorted_rows(original_df)
    expected_count = original_df.count() + len(
        run_reference_sql("audited_polls", awkward_dir)
    )
    assert (
        log_df.count()
        == log_df.select("attempt_log_id").distinct().count()
        == expected_count
    )
    new_ids = collect_sorted_rows(log_df.dropna(subset="poll_id"), "attempt_log_id")
    assert new_ids[0] > collect_sorted_rows(original_df, "attempt_log_id")[-1]
    assert replies.attempt_log_append(
        spark, [out_dir, awkward_dir], f"{tmp_path}/next"
    ).isEmpty()


def test_on_demand_runs_use_pipeline_run_id_as_execution_id(spark, tmp_path, out_dir):
    rate_limit_response = {"statusCode": 429}
    polls = [
        poll(1, run("Cancelled"), kind="on_demand"),
        poll(2, rate_limit_response, kind="on_demand"),
    ]
    replies.on_demand_results(spark, write_tables(tmp_path, run_polls=polls), out_dir)
    read_table = TableStore(spark, out_dir).read
    for name in ("executions", "jobs"):
        actual = collect_sorted_rows(
            read_table(name), "execution_id", "result", "job_type"
        )
        assert actual == [("visit", "Error", "Platform")]
    assert collect_sorted_rows(
        read_table("unreadable_polls"), "poll_id", "execution_id"
    ) == [(2, "cycle")]


def test_run_history_quarantines_unreadable_polls(spark, tmp_path, out_dir):
    # The last body is synthetic and deliberately truncated.
    polls = [poll(1, {"id": "r", **run("Failed")}), poll(2), {**poll(3), "body": "{"}]
    history_df = replies.run_history_load(
        spark, write_tables(tmp_path, run_polls=polls * 2), out_dir
    )
    assert collect_sorted_rows(history_df, "run_id", "polls") == [("r", 1)]
    assert collect_sorted_rows(
        TableStore(spark, out_dir).read("unreadable_polls"), "poll_id"
    ) == [(3,)]


def test_drop_never_run_triggers_refresh_without_placeholder_rows(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, run_polls=[poll(1), poll(2, run("Completed"))])
    decisions_df = replies.item_poll_decisions(
        spark, data_dir, out_dir, drop_never_run=True
    )
    assert collect_sorted_rows(decisions_df, "result", "should_trigger") == [
        ("NeverRun", True),
        ("OK", False),
    ]
    for name in ("executions", "jobs"):
        assert collect_sorted_rows(Tables(spark, out_dir)[name], "job_name") == [
            ("job 2",)
        ]
