from datetime import date, datetime
from pathlib import Path

import pytest

from refreshops.operators import runs
from refreshops.plans.reports import history
from refreshops.plans.runlog.upkeep import executions_compaction
from refreshops.sources import TableStore
from tests.support import (
    at,
    read_column_in_file_order,
    collect_sorted_rows,
    write_tables,
)


def test_executions_report_applies_time_zone_and_overwrites_output(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path, executions=[{"job_name": "a", "start_time": at("07 17:30")}]
    )
    expected = {
        "Asia/Tokyo": (date(2026, 3, 8), "02:00:00"),
        "UTC": (date(2026, 3, 7), "17:00:00"),
    }
    for zone, start in expected.items():
        history.executions_report(spark, data_dir, out_dir, zone)
        report_df = TableStore(spark, out_dir).read("executions_report")
        assert collect_sorted_rows(report_df, "start_date", "start_hour") == [start]


@pytest.mark.parametrize(
    ("job", "time"),
    [(history.jobs_report, "created_at"), (history.failed_executions, "start_time")],
)
def test_reports_are_written_newest_first(spark, awkward_dir, as_if_large, job, time):
    timestamps = read_column_in_file_order(job(spark, awkward_dir), time)
    assert timestamps == sorted(
        timestamps, key=lambda value: value or datetime.min, reverse=True
    )


def test_active_interval_includes_start_and_excludes_end(spark, tmp_path):
    intervals = {
        "on the ticks": ("30 11:57", "30 11:59"),
        "between ticks": ("30 11:57:00.000001", "30 11:57:59"),
        "backwards": ("30 11:59", "30 11:50"),
        "until the first tick": ("01 00:00", "29 12:01:00.000001"),
        "open": ("30 12:00", None),
    }
    executions = [
        {"job_name": name, "start_time": at(start), "end_time": end and at(end)}
        for name, (start, end) in intervals.items()
    ]
    active_df = history.active_refreshes(
        spark, write_tables(tmp_path, executions=executions), zone="UTC"
    )
    assert collect_sorted_rows(active_df, "axis_datetime", "job_name") == [
        (at("29 12:01"), "until the first tick"),
        (at("30 11:57"), "on the ticks"),
        (at("30 11:58"), "on the ticks"),
        (at("30 12:00"), "open"),
    ]


def test_timeline_filters_by_local_start_hour_and_sharepoint_source(spark, tmp_path):
    starts = [("reader", "30 01:10"), ("reader", "30 02:10"), ("other", "30 01:10")]
    data_dir = write_tables(
        tmp_path,
        executions=[
            {"job_name": name, "start_time": at(start)} for name, start in starts
        ],
        refresh_job_sources=[
            {"job_name": "reader", "datasource_type": "SharePointList"}
        ],
    )
    hour_filter = {"start_hour": 10}
    for filters, expected in [
        ({}, 3),
        (hour_filter, 2),
        (hour_filter | {"sharepoint_only": True}, 1),
    ]:
        totals_df = history.active_refreshes_failed(spark, data_dir, **filters)
        assert collect_sorted_rows(totals_df)[-1] == (at("30 21:00"), expected, None)


def test_compaction_partitions_by_date_reports_counts_and_is_idempotent(
    spark, awkward, awkward_dir, out_dir
):
    compacted_df = executions_compaction(spark, awkward_dir, out_dir)
    partitions = {Path(file).parents[1].name for file in compacted_df.inputFiles()}
    assert {
        "start_date=2026-03-29",
        "start_date=__HIVE_DEFAULT_PARTITION__",
    } <= partitions
    count_before = len(awkward["executions"])
    count_after = compacted_df.count()
    report_df = TableStore(spark, out_dir).read("compaction_report")
    assert collect_sorted_rows(report_df) == [
        (count_before, count_after, count_before - count_after)
    ]
    assert collect_sorted_rows(runs.compact(compacted_df)) == collect_sorted_rows(
        compacted_df
    )
    assert collect_sorted_rows(
        executions_compaction(spark, out_dir, out_dir)
    ) == collect_sorted_rows(compacted_df)
