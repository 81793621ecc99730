"""Tests that tables round-trip unchanged through each source type."""

import json
import os
from datetime import timezone
from pathlib import Path

from refreshops.plans.harvest.scans import datasource_instances, job_sources_load
from refreshops.sources import Tables, TableStore
from refreshops.streaming.live_tables import stream_run_pairing
from tests.support import assert_matches_reference_sql, at, collect_sorted_rows


def save_response(path, text, fetched_at):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    os.utime(path, (fetched_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)


def test_reads_json_lines_as_batch_and_streaming_source(
    spark, awkward, awkward_dir, tmp_path
):
    lines = (json.dumps(call, default=str) for call in awkward["log_calls"])
    (tmp_path / "log_calls.json").write_text("\n".join(lines))
    expected = collect_sorted_rows(Tables(spark, awkward_dir)["log_calls"])
    assert collect_sorted_rows(Tables(spark, str(tmp_path))["log_calls"]) == expected
    paired_df = stream_run_pairing(spark, str(tmp_path))
    assert_matches_reference_sql(paired_df, "stream_run_pairing", awkward_dir)


def test_reads_tables_from_catalog_database(spark, awkward_dir, empty_dir):
    jobs_df = Tables(spark, awkward_dir)["jobs"]
    spark.sql("CREATE DATABASE control")
    jobs_df.select(*reversed(jobs_df.columns)).write.saveAsTable("control.jobs")
    tables = Tables(spark, ["database:control", empty_dir])
    assert collect_sorted_rows(tables["jobs"]) == collect_sorted_rows(jobs_df)
    assert tables["executions"].isEmpty()


def test_page_metadata_is_derived_from_file_paths(spark, tmp_path):
    # The second page is synthetic and deliberately truncated.
    pages = [
        (2, "admin_items", None, at("08 02:30"), '{"value":\n["在庫"]}'),
        (10, "member_items", "w1", at("30 12:00"), "{"),
    ]
    for page_id, endpoint, workspace, fetched_at, body in pages:
        folder = tmp_path / "listing_pages.replies" / endpoint / (workspace or "")
        save_response(folder / f"{page_id}.json", body, fetched_at)
    assert collect_sorted_rows(Tables(spark, str(tmp_path))["listing_pages"]) == pages


def test_saved_scans_preserve_nested_connection_details(spark, tmp_path):
    details = {"server": "s", "database": "d"}
    instance = {
        "datasourceId": "a",
        "datasourceType": "Sql",
        "connectionDetails": details,
    }
    response = json.dumps({"misconfiguredDatasourceInstances": [instance]}, indent=2)
    # The second response is synthetic and deliberately truncated.
    for scan_id, text in enumerate([response, response[:-1]], start=1):
        save_response(
            tmp_path / "scan_results.replies" / f"{scan_id}.json", text, at("30 12:00")
        )
    assert collect_sorted_rows(datasource_instances(spark, str(tmp_path))) == [
        (1, "a", "Sql", "s;d", True)
    ]


def test_empty_and_misnamed_files_are_reported(spark, tmp_path, out_dir):
    files = {
        "1.json": '{"value":[]}',
        "2.json": "",
        "3 copy.json": "{}",
        "page.json": "{}",
    }
    for folder in ("listing_pages.replies/admin_items", "scan_results.replies"):
        for name, text in files.items():
            save_response(tmp_path / "with space" / folder / name, text, at("30 12:00"))
    job_sources_load(spark, str(tmp_path / "with space"), out_dir)
    for table in ("unreadable_pages", "unreadable_scans"):
        reported = collect_sorted_rows(
            TableStore(spark, out_dir).read(table), "file", "problem"
        )
        expected = [
            ("2.json", "empty"),
            ("3%20copy.json", "misnamed"),
            ("page.json", "misnamed"),
        ]
        assert [(Path(file).name, problem) for file, problem in reported] == expected
