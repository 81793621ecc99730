"""Compare approximate statistics with exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from refreshops.operators import estimates
from refreshops.plans.insights import statistics
from refreshops.sources import TableStore
from tests.support import at, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def run_log(awkward):
    """Return edge-case rows plus enough regular rows to force the sketches to approximate."""
    rng, rows = Random(7), list(awkward["executions"])
    for _ in range(60_000):
        start = at("01 00:00") + timedelta(
            days=rng.choice([0, 0, 1, 6, 7, 20]) + rng.random()
        )
        end = start + timedelta(seconds=rng.lognormvariate(5, 2))
        name = f"job {rng.randrange(30_000)}"
        rows.append(
            {"job_name": name, "result": "OK", "start_time": start, "end_time": end}
        )
    return rows


@pytest.fixture(scope="module")
def data_dir(spark, run_log, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("log"), executions=run_log)


def test_percentiles_are_within_rank_error_tolerance(spark, run_log, data_dir):
    durations = defaultdict(list)
    for row in run_log:
        start, end = row["start_time"], row["end_time"]
        if row["result"] == "OK" and start and end and end >= start:
            micros = (end - start) // timedelta.resolution
            durations[row.get("object_type"), start.date()].append(micros)

    result = statistics.duration_percentiles(spark, data_dir).collect()
    assert len(result) == len(durations)
    for object_type, day, run_count, *percentiles in result:
        exact = sorted(durations[object_type, day])
        assert run_count == len(exact) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert exact[0] <= estimate <= exact[-1]
            assert bisect_left(exact, estimate) / run_count <= quantile + 0.001
            assert bisect_right(exact, estimate) / run_count >= quantile - 0.001


def test_distinct_job_estimates_are_accurate_and_match_sketches(
    spark, run_log, data_dir, out_dir
):
    names = defaultdict(list)
    for row in run_log:
        if row["start_time"] and row["result"] != "NeverRun":
            names[row["start_time"].date()].append(row["job_name"])

    result = collect_sorted_rows(
        statistics.active_jobs_estimate(spark, data_dir, out_dir)
    )
    assert [row[:2] for row in result] == sorted(
        (day, len(jobs)) for day, jobs in names.items()
    )
    for day, _, daily_estimate, weekly_estimate in result:
        weekly_jobs = {
            name
            for run_day, jobs in names.items()
            if 0 <= (day - run_day).days < 7
            for name in jobs
        }
        assert daily_estimate == pytest.approx(len(set(names[day])), rel=0.03)
        assert weekly_estimate == pytest.approx(len(weekly_jobs), rel=0.03)
    sketches_df = TableStore(spark, out_dir).read("daily_job_sketches")
    assert collect_sorted_rows(estimates.estimate_active_jobs(sketches_df)) == result


def test_empty_log_returns_no_estimates(spark, empty_dir):
    assert statistics.duration_percentiles(spark, empty_dir).isEmpty()
    assert statistics.active_jobs_estimate(spark, empty_dir).isEmpty()
