"""Streams that get their files one by one, out of order, and are stopped in between."""

import pytest

from refreshops.sources import TableStore
from refreshops.streaming import live_tables
from tests.support import (
    assert_matches_reference_sql,
    at,
    write_feed_file,
    collect_sorted_rows,
    stop_before_commit,
    write_tables,
)

# Each job with its feed and the table that it keeps.
STREAMS = [
    (live_tables.stream_register_runs, "run_polls", "live_executions"),
    (live_tables.stream_latest_state, "log_calls", "live_jobs"),
    (live_tables.stream_run_counts, "executions", "run_counts"),
    (live_tables.stream_run_pairing, "log_calls", "paired_runs"),
    (live_tables.stream_config_changes, "refresh_jobs", "workspace_changes"),
    (live_tables.stream_pending_refreshes, "log_calls", "live_pending"),
    (live_tables.stream_attempt_sessions, "refresh_attempt_log", "attempt_sessions"),
]


@pytest.mark.parametrize(("job", "feed", "table"), STREAMS)
def test_batches_and_a_stop_change_nothing(
    spark, awkward, awkward_dir, tmp_path, out_dir, job, feed, table
):
    def run_after(records):
        return job(
            spark, [write_feed_file(tmp_path, feed, records), awkward_dir], out_dir
        )

    run_after(awkward[feed][0::3])
    with stop_before_commit(table):
        run_after(awkward[feed][1::3])
    assert_matches_reference_sql(
        run_after(awkward[feed][2::3]), job.__name__, awkward_dir
    )


@pytest.mark.parametrize(("job", "feed", "table"), STREAMS)
def test_the_table_exists_before_any_file_arrives(
    spark, empty_dir, tmp_path, out_dir, job, feed, table
):
    (tmp_path / f"{feed}.parquet").mkdir()
    assert job(spark, [str(tmp_path), empty_dir], out_dir).isEmpty()
    assert TableStore(spark, out_dir).exists(table)


def test_a_failure_ends_a_stream_that_would_run_for_ever(spark, awkward_dir, out_dir):
    with stop_before_commit("live_unreadable_polls"):
        live_tables.stream_register_runs(spark, awkward_dir, out_dir, every="1 second")
    assert not spark.streams.active


def test_unreadable_polls_are_set_aside_once(spark, tmp_path, out_dir):
    # A body cut off on purpose, made up for this test.
    for _ in range(2):
        data_dir = write_feed_file(
            tmp_path, "run_polls", [{"poll_id": 1, "kind": "history", "body": "{"}]
        )
        live_tables.stream_register_runs(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        TableStore(spark, out_dir).read("live_unreadable_polls"), "poll_id"
    ) == [(1,)]


def test_only_a_later_time_gives_a_change_notice(spark, tmp_path, out_dir):
    for name, time in [
        ("b", "30 10:00"),
        ("c", "30 09:00"),
        ("a", "30 10:00"),
        ("d", "30 11:00"),
    ]:
        job = {"job_name": name, "workspace_id": "w", "last_modified_on": at(time)}
        live_tables.stream_config_changes(
            spark, write_feed_file(tmp_path, "refresh_jobs", [job]), out_dir
        )
    notices = TableStore(spark, out_dir).read("change_notices")
    assert collect_sorted_rows(notices, "job_name") == [("b",), ("d",)]


def test_a_later_call_takes_a_success_back(spark, tmp_path, out_dir):
    configuration = write_tables(
        tmp_path / "configuration",
        refresh_jobs=[{"job_name": "a"}, {"job_name": "b"}],
        refresh_job_precedence=[{"job_name": "b", "precedent_job_name": "a"}],
    )
    run = {"action": "register", "execution_id": "x", "job_name": "a"}
    run |= dict.fromkeys(["called_at", "start_time", "end_time"], at("30 23:00"))
    steps = [("OK", [("b", 0, False)]), ("Error", [("a", 1, False), ("b", 0, True)])]
    for number, (result, expected) in enumerate(steps):
        feed = write_feed_file(
            tmp_path, "log_calls", [{**run, "call_id": number, "result": result}]
        )
        pending = live_tables.stream_pending_refreshes(
            spark, [feed, configuration], out_dir
        )
        assert collect_sorted_rows(pending) == expected


def test_a_small_batch_writes_only_its_jobs_and_their_dependants(
    spark, tmp_path, out_dir
):
    configuration = write_tables(
        tmp_path / "configuration",
        refresh_jobs=[{"job_name": str(number)} for number in range(100)],
        refresh_job_precedence=[
            {"job_name": str(number + 1), "precedent_job_name": str(number)}
            for number in range(99)
        ],
    )
    run = {"action": "register", "execution_id": "x", "result": "OK"}
    run |= dict.fromkeys(["called_at", "start_time", "end_time"], at("30 23:00"))
    files = []
    for number in (0, 50):
        feed = write_feed_file(
            tmp_path, "log_calls", [{**run, "call_id": number, "job_name": str(number)}]
        )
        pending = live_tables.stream_pending_refreshes(
            spark, [feed, configuration], out_dir
        )
        files.append(set(pending.inputFiles()))
    assert collect_sorted_rows(
        spark.read.parquet(*files[1] - files[0]), "job_name"
    ) == [("50",), ("51",)]
    assert pending.count() == 98
    assert collect_sorted_rows(pending.filter("NOT blocked"), "job_name") == [
        ("1",),
        ("51",),
    ]


def test_a_late_call_unites_two_sessions(spark, tmp_path, out_dir):
    def sessions_after(*times):
        calls = [
            {"job_name": "a", "logged_at": at(time), "phase": "x"} for time in times
        ]
        data_dir = write_feed_file(tmp_path, "refresh_attempt_log", calls)
        sessions = live_tables.stream_attempt_sessions(spark, data_dir, out_dir)
        return collect_sorted_rows(sessions, "session_start", "calls")

    assert sessions_after("30 10:10", "30 11:10") == [
        (at("30 10:10"), 1),
        (at("30 11:10"), 1),
    ]
    assert sessions_after("30 10:40") == [(at("30 10:10"), 3)]
