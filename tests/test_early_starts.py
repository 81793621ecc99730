"""Test that the early-start audit shuffles each run once and handles nulls and duplicates."""

from datetime import timedelta

from refreshops.operators import audits
from tests.support import at, make_input_df, collect_sorted_rows, count_shuffled_rows


def run_early_starts_audit(spark, log, edges):
    runs = (
        dict(zip(("job_name", "result", "start_time", "end_time"), row)) for row in log
    )
    dependencies = (
        {"job_name": job, "precedent_job_name": precedent} for job, precedent in edges
    )
    return audits.find_early_starts(
        make_input_df(spark, "executions", runs),
        make_input_df(spark, "refresh_job_precedence", dependencies),
    )


def test_shuffles_runs_once_and_omits_unrelated_jobs_from_timeline(
    spark, monkeypatch, as_if_large
):
    captured_dfs = []
    original_running = audits.running

    def running_spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(audits, "running", running_spy)
    times = (at("10 03:00") + timedelta(seconds=n) for n in range(1000))
    log = [("alone", "OK", time, time) for time in times]
    log += [
        ("load", "OK", at("10 03:00"), at("10 04:00")),
        ("report", "OK", at("10 03:30"), None),
    ]
    assert run_early_starts_audit(spark, log, [("report", "load")]).count() == 1

    (timeline_df,) = captured_dfs
    assert count_shuffled_rows(timeline_df) < len(log) + 10
    assert timeline_df.count() == 2


def test_null_and_duplicate_rows_yield_one_row_per_run_and_dependency(spark):
    log = [
        ("load", "OK", None, at("10 04:00")),
        ("load", "OK", at("11 01:00"), None),
        ("load", "Error", at("11 01:30"), at("11 02:00")),
        (None, "OK", at("10 01:00"), at("10 02:00")),
        ("report", "Ongoing", at("10 03:00"), None),
        ("report", "OK", at("10 03:00"), at("10 03:30")),
        ("report", "OK", at("10 04:00"), at("10 04:30")),
        ("report", "Error", at("11 03:00"), at("11 03:30")),
        ("report", "OK", None, at("11 05:00")),
        ("report", None, at("12 03:00"), None),
        ("loose", "OK", at("10 03:00"), at("10 03:30")),
    ]
    edges = [
        ("report", "load"),
        (None, "load"),
        ("loose", None),
        *2 * [("loose", "loose")],
    ]
    assert collect_sorted_rows(run_early_starts_audit(spark, 2 * log, edges)) == [
        ("loose", at("10 03:00"), None, at("09 22:00"), None),
        *2 * [("loose", at("10 03:00"), "loose", at("09 22:00"), None)],
        ("report", at("10 03:00"), "load", at("09 22:00"), None),
        ("report", at("11 03:00"), "load", at("10 22:00"), at("10 04:00")),
    ]
    assert run_early_starts_audit(spark, log, []).isEmpty()
    assert run_early_starts_audit(spark, [], edges).isEmpty()
