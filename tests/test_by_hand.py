"""Test ties, nulls and boundary conditions against hand-computed results.

The cycle starts on the 29th at 22:00 and the as-of time is the 30th at 12:00.
The malformed JSON samples are synthetic.
"""

from datetime import date, timedelta

import pytest

from refreshops.jobs import all_jobs
from tests.support import at, listing_pages, collect_sorted_rows, write_tables

JOBS = all_jobs()
CUTOFF = "29 22:00"
JUST_BEFORE = "29 21:59:59.999999"
DELETED_ON = date(2026, 3, 1)


def run(name, result="OK", start=None, end=None, run_id="r", **further):
    times = {"start_time": start and at(start), "end_time": end and at(end)}
    return {
        "execution_id": run_id,
        "job_name": name,
        "result": result,
        **times,
        **further,
    }


def job(name, priority=1, **further):
    defaults = dict.fromkeys(
        ["workspace_id", "workspace_name", "object_type", "object_id"], "w"
    )
    return {
        "job_name": name,
        "object_name": name,
        "priority": priority,
        **defaults,
        **further,
    }


def make_precedence_rows(name, *precedents):
    return [
        {"job_name": name, "precedent_job_name": precedent} for precedent in precedents
    ]


def make_datasource_row(name, connection, source_type="SharePointList"):
    return {
        "job_name": name,
        "datasource_type": source_type,
        "datasource_connection": connection,
    }


def item(item_id, name, item_type="Dataflow", workspace="w"):
    return {"id": item_id, "name": name, "type": item_type, "workspaceId": workspace}


@pytest.fixture
def result(spark, tmp_path):
    def run_job(name, *columns, **tables):
        return collect_sorted_rows(
            JOBS[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_job


def test_cutoff_filters_errors_by_end_time_and_attempts_by_start_time(result):
    log = [run("a", "Error", None, CUTOFF)] * 2 + [run("a", "OK", CUTOFF, "30 01:00")]
    log += [run("b", "Error", CUTOFF, JUST_BEFORE), run("b", "Error", CUTOFF)]
    log += [
        run("c", "Failed", CUTOFF, CUTOFF),
        run("d", "Error", JUST_BEFORE, "30 01:00"),
    ]
    assert result("error_jobs", executions=log) == [
        ("a", at(CUTOFF), 2),
        ("d", at("30 01:00"), 1),
    ]
    assert result("failed_attempts", executions=log) == [
        ("a", 1, 0),
        ("b", 2, 2),
        ("c", 1, 0),
    ]


def test_reports_blocked_jobs_cycle_status_and_backlog(result):
    tables = {
        "refresh_jobs": [
            job("done", workspace_id="v"),
            job("self", 0, deleted=DELETED_ON),
            job("next", 10),
        ],
        "refresh_job_precedence": [
            *make_precedence_rows("done", "x"),
            *make_precedence_rows("self", "self", "Z", "é", "done"),
            *make_precedence_rows("next", "done"),
        ],
        "executions": [
            run("done", end=CUTOFF),
            run("Z", end=JUST_BEFORE),
            run("é", "ok", end=CUTOFF),
        ],
    }
    blocked = result("blocked_jobs", "job_name", "blocker_count", "blockers", **tables)
    assert blocked == [("self", 3, "Z|self|é")]
    assert result("cycle_status", **tables) == [
        (None, 3, 1, 2, 1, 1, False),
        ("v", 1, 1, 0, 0, 0, True),
        ("w", 2, 0, 2, 1, 1, False),
    ]
    assert result("backlog_by_priority", **tables) == [
        (0, False, 1, 1, 1),
        (1, True, 1, 0, 0),
        *((priority, True, 0, 0, 0) for priority in range(2, 10)),
        (10, True, 1, 0, 1),
    ]


def test_cycle_is_finished_for_tenant_without_jobs(result):
    assert result("cycle_status") == [(None, 0, 0, 0, 0, 0, True)]


def test_source_cap_ranks_jobs_per_site_including_null_site(result):
    sources = [make_datasource_row(name, None) for name in "aaBcd"] + [
        make_datasource_row("c", "s", "sharepoint")
    ]
    assert result(
        "ready_per_source_cap",
        refresh_jobs=[job("a", 5), job("B", 5), job("c", 9), job("d", 1), job("e")],
        refresh_job_sources=[*sources, make_datasource_row("e", None, "Sql")],
        executions=[run("d", "Error", CUTOFF), run("B", "Error", JUST_BEFORE)],
    ) == [
        ("B", 5, 0, 1, True),
        ("a", 5, 0, 2, True),
        ("c", 9, 0, 3, False),
        ("d", 1, 1, 4, False),
        ("e", 1, 0, None, True),
    ]


def test_parses_workspaces_and_flags_invalid_listing_pages(result):
    bodies = [
        '{"workspaces":[{"id":"a","name":"first"},{"name":"no id"}],"value":[{"id":"unread"}]}',
        '{"workspaces":null,"value":[{"id":"a"},{"id":"a","name":"","displayName":" y"}]}',
        '{"value":[{"id":"a","type":"Personal"}]}',
        '{"value":[{"id":"w"}]},"continuationUri":null',
        *(None, '{"error":{}}', '{"workspaces":[],"value":[{"id":"unread"}]}'),
    ]
    pages = [
        dict(
            page_id=n,
            endpoint="admin_workspaces",
            fetched_at=at(f"30 0{n}:00"),
            body=body,
        )
        for n, body in enumerate(bodies)
    ]
    snapshot = result("workspace_snapshot", listing_pages=pages)
    assert snapshot == [("a", " y", None, None, at("30 01:00"))]
    health = result(
        "listing_page_health", "page_id", "entries", "problem", listing_pages=pages
    )
    assert [row[1:] for row in health] == [
        *((2, None), (2, None), (1, None)),
        *((None, "malformed"), (None, "empty"), (None, "no_list"), (0, None)),
    ]


def test_reconciles_catalog_with_job_config(result):
    workspaces = [
        {"id": "w", "name": "W"},
        {"id": "v"},
        {"id": "p", "type": "Personal"},
    ]
    items = [
        item("1", "A"),
        item("1", "A"),
        item("2", None, workspace="v"),
        item("3", "a STAGING"),
    ]
    items += [
        item("4", "Old", "Report"),
        item("4", "New", "Report"),
        item("5", "B", "App"),
    ]
    items += [item("6", "C", None), item("7", "D", workspace="p")]
    jobs = [job("A - Dataflow - W", deleted=DELETED_ON), job("moved", object_id="2")]
    jobs += [job("Old - Report - W", object_id="4"), job("app", object_id="5")]
    tables = {"listing_pages": listing_pages(workspaces, items), "refresh_jobs": jobs}
    assert result("catalog_type_summary", **tables) == [
        ("Dataflow", 4, 2),
        ("Report", 2, 1),
    ]
    coverage = result("catalog_coverage", "object_id", "configured", **tables)
    assert coverage == [("1", True), ("2", False)]
    unconfigured = result("catalog_not_configured", **tables)
    assert unconfigured == [("2", None, "Dataflow", "v", None, "Dataflow")]
    assert result("config_drift", **tables) == [
        ("Old - Report - W", "4", "renamed", "New - Report - W"),
        ("app", "5", "missing", None),
        ("moved", "2", "moved", "Dataflow"),
    ]


def test_settings_pivot_takes_max_value_per_case_sensitive_key(result):
    details = [
        ("a", '{"server":"Z","url":""}'),
        ("a", '{"server":"a","path":null,"URL":"u"}'),
    ]
    details += [("b", '{"server":'), ("", '{"url":"u"}'), (None, "{}")]
    first, *others = (
        {"datasourceId": key, "connectionDetails": text} for key, text in details
    )
    scans = [{"scan_id": 1, "instances": [first], "misconfigured_instances": others}]
    expected = [("a", "a", None, "", None, 4), ("b", None, None, None, None, 0)]
    assert result("connection_settings_pivot", scan_results=scans) == expected


def test_precedent_preview_handles_each_edit_mode(result):
    edits = [
        ("Append", " b |\xa0A||", "+7", (7, "A\nb\nc", "A|b|c")),
        ("Remove", "b|c", "2147483648", (1, None, "")),
        ("Replace", None, " -3 ", (-3, None, "")),
        ("Clear", "x", "1.0", (1, "No precedents", "")),
        ("No Change", "x", None, (1, "b\nc", "b|c")),
        ("append", "x", "٣", (1, None, "")),
    ]
    fields = ("request_id", "mode", "precedent_job_names", "priority")
    base_request = {"action": "preview", "job_name": "\ta"}
    requests = [
        base_request | dict(zip(fields, (n, *edit))) for n, edit in enumerate(edits)
    ]
    tables = {
        "refresh_jobs": [job("a")],
        "refresh_job_precedence": make_precedence_rows("a", "c", "b"),
    }
    previews = result("precedent_edit_preview", config_requests=requests * 2, **tables)
    assert previews == [(n, "a", *edit[3]) for n, edit in enumerate(edits)]


def test_workspace_summary_shows_only_values_shared_by_all_jobs(result):
    jobs = [
        job(
            "b",
            deleted=DELETED_ON,
            last_modified_by="x",
            last_modified_on=at("02 00:00"),
        )
    ]
    jobs += [
        job("Z", 2, deleted=DELETED_ON),
        job("alone", workspace_id="v", last_modified_by="x"),
    ]
    assert result("workspace_job_summary", refresh_jobs=jobs) == [
        ("v", 1, None, "w", "w", 1, "x", ""),
        ("w", 2, at("02 00:00"), "w", "w", None, None, "Z|b"),
    ]


def test_last_modified_time_is_localized_across_dst_transition(result):
    times = [None, at("29 00:59:59"), at("29 01:00")]
    jobs = [job(str(n), last_modified_on=time) for n, time in enumerate(times)]
    local_times = result("refresh_jobs_report", "last_modified_on", refresh_jobs=jobs)
    assert local_times == [(None,), (at("29 01:59:59"),), (at("29 03:00"),)]


def test_duplicate_labels_are_suffixed_in_job_name_order_and_may_still_collide(result):
    object_names = {
        "b": "Sales %",
        "Z": "_sales pct",
        "c": "sales_pct_2",
        "d": "2025 P&L #1",
        "e": "在庫",
    }
    jobs = [job(name, object_name=text) for name, text in object_names.items()]
    jobs.append(job("f", object_name="SALES%", workspace_id="v"))
    assert dict(
        result("normalize_labels", "job_name", "unique_label", refresh_jobs=jobs)
    ) == {
        "Z": "sales_pct",
        "b": "sales_pct_2",
        "c": "sales_pct_2",
        "d": "c_2025_p_and_l_num_1",
        "e": "col",
        "f": "sales_pct",
    }


def test_detects_drift_between_job_state_and_latest_run(result):
    early, late = "30 01:00", "30 02:00"
    log = [
        run("no state", start=early),
        run("no run"),
        *(run("old", start=t) for t in (early, late)),
    ]
    log += [
        run("tie", "OK", early),
        run("tie", "Error", early, late),
        run("fine", None, early),
    ]
    states = [run(name, start=early) for name in ("no run", "old", "tie")] + [
        log[-1],
        run("unused"),
    ]
    assert result("jobs_state_drift", executions=log, jobs=states) == [
        ("no run", "missing_run", at(early), "OK", None, None),
        ("no state", "missing_state", None, None, at(early), "OK"),
        ("old", "other_run", at(early), "OK", at(late), "OK"),
        ("tie", "other_outcome", at(early), "OK", at(early), "Error"),
    ]


def test_names_collide_by_case_and_trailing_spaces_only(result):
    assert result(
        "job_name_collisions",
        refresh_jobs=[job("é"), job("É")],
        executions=[run(name) for name in ("é", "é ", "é ", " é", "é\t")],
        refresh_job_precedence=make_precedence_rows("x", "X"),
    ) == [("x", ["X", "x"], None, 0), ("é", ["É", "é", "é "], "É", 2)]


def test_jobs_exactly_at_thresholds_are_neither_stale_nor_stuck(result):
    log = [run("at limit", end="28 12:00"), run("at limit", "Ongoing", "30 00:00")]
    log += [
        run("late", end="28 11:59:59.999999"),
        run("future", end="30 12:00:00.000001"),
    ]
    log += [
        run("stuck", end="30 12:00"),
        *[run("stuck", "Ongoing", "29 23:59:59.999999")] * 2,
    ]
    log += [
        run("stuck", "Ongoing", "01 00:00"),
        run("stuck", "Error", "01 00:00", "01 01:00"),
    ]
    jobs = [
        *map(job, ("at limit", "late", "future", "stuck")),
        job("deleted", deleted=DELETED_ON),
    ]
    assert result("stale_jobs", refresh_jobs=jobs, executions=log) == [
        ("future", "w", None, True, 0),
        ("late", "w", at("28 11:59:59.999999"), True, 0),
        ("stuck", "w", at("30 12:00"), False, 1),
    ]


def test_back_to_back_runs_are_not_concurrent(result):
    log = [run("a", start="30 01:00", end=end) for end in ("30 01:30", "30 02:00")]
    log += [
        run("a", start="30 02:00", end="30 03:00"),
        run("b", start="30 01:00", end="30 03:00"),
    ]
    log += [
        run("b", start="30 02:59:59", end="30 04:00"),
        run("b", start=CUTOFF, end=CUTOFF),
    ]
    sources = [
        make_datasource_row("a", "s"),
        make_datasource_row("a", "s"),
        make_datasource_row("b", "s"),
        make_datasource_row("a", "t"),
        make_datasource_row("a", None),
    ]
    assert result("throttle_peaks", executions=log, refresh_job_sources=sources) == [
        ("s", 4, 3, at("30 02:59:59"), 1_000_000),
        ("t", 2, 1, at("30 01:00"), 0),
    ]


def test_outlier_requires_ten_runs_and_duration_over_three_times_lower_median(result):
    def make_runs(name, *durations_us):
        starts = (at(f"{day + 1:02} 00:00") for day in range(len(durations_us)))
        return [
            run(
                name,
                start_time=start,
                end_time=start + timedelta(microseconds=duration_us),
            )
            for start, duration_us in zip(starts, durations_us)
        ]

    log = (
        make_runs("ten", 0, 10, 10, 10, 10, 20, 20, 20, 30, 31)
        + make_runs("nine", *[1] * 8, 99) * 2
    )
    assert result("duration_outliers", executions=log) == [
        ("ten", at("10 00:00"), 31, 10, 10)
    ]


def test_attempt_log_audit_strips_one_layer_of_quotes(result):
    calls = [("'get'", "'null'", "{"), ("get", None, None)]
    calls.append(("''get''", "429", '{"error":{"code":"c"}}'))
    log = [
        dict(zip(("phase", "http_status", "api_response_json"), call))
        | dict(
            attempt_log_id=n,
            logged_at=at("30 23:59"),
            pipeline_run_id=str(n),
            job_name="a",
        )
        for n, call in enumerate(calls)
    ]
    assert result("attempt_log_audit", refresh_attempt_log=log) == [
        (date(2026, 3, 30), "'get'", "429", "c", 1, 1, 1),
        (date(2026, 3, 30), "get", None, None, 2, 2, 1),
    ]


def test_rollup_duration_uses_only_successful_runs_with_valid_timestamps(result):
    log = [
        run("a", "OK", "29 23:59", "29 23:59:01.500000"),
        run("a", "OK", "29 01:00", "29 00:00"),
    ]
    log += [run("a", "Error", "30 00:00", "30 01:00")] * 2 + [
        run("a"),
        run("other", start=CUTOFF),
    ]
    total = (4, 2, 1, 0.5, 1.5)
    assert result("reliability_rollup", executions=log, refresh_jobs=[job("a")]) == [
        (0, None, None, None, *total),
        (1, "w", None, None, *total),
        (2, "w", "w", None, *total),
        (3, "w", "w", date(2026, 3, 29), 2, 0, 1, 0.0, 1.5),
        (3, "w", "w", date(2026, 3, 30), 2, 2, 1, 1.0, None),
    ]


def test_cycle_summary_requires_at_least_two_jobs(result):
    log = [run("clean", "Success"), run("retried"), run("retried", "Error", end=CUTOFF)]
    log += [
        run("failed", "Failed"),
        run("other", None),
        *[run("alone", run_id="s")] * 2,
    ]
    assert result("cycle_summary", executions=log) == [
        ("r", 4, None, at(CUTOFF), 1, 1, 1, 1)
    ]


def test_failure_episodes_include_runs_with_any_error_row(result):
    events = [
        ("Error", "01:00"),
        ("Ongoing", "01:30"),
        ("OK", "02:00"),
        ("Error", "02:00"),
    ]
    events += [("OK", "03:00:00.999999"), ("Error", "04:00")]
    log = [run("a", outcome, f"30 {time}") for outcome, time in events] + [
        run("a", "Error")
    ]
    assert result("failure_episodes", executions=log) == [
        ("a", at("30 01:00"), at("30 02:00"), 2, at("30 03:00:00.999999"), 7200),
        ("a", at("30 04:00"), at("30 04:00"), 1, None, None),
    ]


def test_failure_rates_count_runs_once_per_source_including_null_source(result):
    sources = [make_datasource_row("a", None, None)] * 2 + [
        make_datasource_row(name, "s", "T") for name in "ab"
    ]
    log = [run("a", outcome) for outcome in ("OK", "OK", "OK", "Error", "Failed")]
    sources.append(make_datasource_row(None, "t", "T"))
    assert result(
        "source_failure_rates", executions=log, refresh_job_sources=sources
    ) == [
        (None, None, 1, 4, 1, 0.25, 1),
        ("T", "s", 2, 4, 1, 0.25, 1),
        ("T", "t", 0, 0, 0, None, 0),
    ]


def test_error_patterns_mask_words_with_digits_in_first_line(result):
    messages = [
        "Row 12 of é9x\r\nmore",
        '{"errorDescription":"Row t3 of é0\\r"}',
        None,
        "\nlater",
    ]
    log = [
        run(str(n % 2), "Error", error_message=text) for n, text in enumerate(messages)
    ]
    log += [
        run("a", "Failed", CUTOFF, error_message='{"errorDescription":4}'),
        run("a", "error"),
    ]
    assert result("error_patterns", executions=log) == [
        ("", 2, 2, None, None),
        ("Row # of é#\r", 2, 2, None, None),
        ('{"errorDescription":#}', 1, 1, at(CUTOFF), at(CUTOFF)),
    ]


def test_recent_executions_break_ties_and_count_second_boundaries(result):
    start = "30 01:00:00.900000"
    log = [
        run("a", start=start, end="30 01:00:01.100000"),
        run("a", start=start),
        run("no start"),
    ]
    log += [run("Z", start=start, end="30 00:59:59.999999")] * 2
    recent = result(
        "recent_executions", "position", "job_name", "duration_seconds", executions=log
    )
    assert recent[:4] == [(1, "Z", -1), (2, "Z", -1), (3, "a", None), (4, "a", 1)]
    assert recent[4:] == [(5, "no start", None)]
    assert len(result("recent_executions", executions=log * 5)) == 20


def test_active_interval_includes_start_and_excludes_end(result):
    log = [
        run("a", start="01 00:00", end="29 12:02"),
        *[run("a", start="30 12:00")] * 2,
        run("a"),
    ]
    log += [
        run("between", start="30 01:00:01", end="30 01:01"),
        run("other", start=CUTOFF),
    ]
    sources = [
        make_datasource_row("a", "s"),
        make_datasource_row("a", "t"),
        make_datasource_row("between", "s"),
        make_datasource_row("other", "s", "Sql"),
    ]
    matrix = result(
        "active_refreshes_matrix", executions=log, refresh_job_sources=sources
    )
    assert matrix == [("a", [1, *[0] * 1438, 2], 2)]


def test_frequent_errors_include_message_at_exactly_one_percent(result):
    messages = (
        ["Full"] * 4 + ["full", "", None] + [f"once {number}" for number in range(395)]
    )
    log = [run("a", "Failed", error_message=text) for text in messages]
    log.append(run("a", "OK", error_message="Full"))
    assert result("frequent_errors", executions=log) == [("Full", 4, 400)]
