import json

import pytest
from pyspark.errors import PySparkException

from refreshops.operators.catalog import normalize_columns
from refreshops.operators.datasources import pivot_settings
from refreshops.plans.harvest import items, scans
from refreshops.sources import Tables, TableStore
from tests.support import (
    assert_matches_reference_sql,
    write_feed_file,
    collect_sorted_rows,
    stop_before_commit,
    write_tables,
)


def page(page_id, endpoint, entries, workspace_id=None):
    body = json.dumps({"value": entries})
    return {
        "page_id": page_id,
        "endpoint": endpoint,
        "workspace_id": workspace_id,
        "body": body,
    }


def test_empty_harvest_preserves_catalog(spark, awkward_dir, empty_dir, out_dir):
    items.catalog_load(spark, awkward_dir, out_dir)
    items.catalog_load(spark, empty_dir, out_dir)
    catalog_df = TableStore(spark, out_dir).read("item_catalog")
    assert_matches_reference_sql(catalog_df, "catalog_load", awkward_dir)


def test_member_harvest_skips_unreadable_workspace(spark, tmp_path, out_dir, caplog):
    item = {"id": "1", "displayName": "Stock", "type": "Dataflow"}
    pages = [
        page(
            1,
            "member_workspaces",
            [{"id": key, "displayName": key.upper()} for key in "ab"],
        ),
        page(2, "member_items", [item], "a"),
        # Synthetic response body, deliberately truncated.
        {
            **page(3, "member_items", [], "b"),
            "body": '{"value":[{"id":"2","type":"Dataflow"}',
        },
    ]
    catalog_df = items.catalog_load_member(
        spark, write_tables(tmp_path, listing_pages=pages), out_dir
    )
    assert collect_sorted_rows(catalog_df, "job_name") == [("Stock - Dataflow - A",)]
    unreadable_df = TableStore(spark, out_dir).read("unreadable_pages")
    assert collect_sorted_rows(unreadable_df) == [(3, "member_items", "b", "malformed")]
    assert "unreadable" in caplog.text


def test_every_snapshot_table_is_written_even_if_empty(spark, tmp_path, out_dir):
    pages = [
        page(1, "admin_items", [{"id": "1", "workspaceId": "a", "type": "Dataflow"}])
    ]
    items.artifact_snapshots(
        spark, write_tables(tmp_path, listing_pages=pages), out_dir
    )
    store = TableStore(spark, out_dir)
    counts = [
        store.read(name).count()
        for name in ("semantic_models", "dataflows", "pipelines")
    ]
    assert counts == [0, 1, 0]


@pytest.mark.parametrize("fault", ["missing", "damaged"])
def test_unreadable_scans_still_load_catalog_and_return_empty_sources(
    spark, awkward_dir, tmp_path, out_dir, fault
):
    Tables(spark, awkward_dir)["listing_pages"].write.parquet(
        f"{tmp_path}/listing_pages.parquet"
    )
    if fault == "damaged":
        (tmp_path / "scan_results.parquet").write_text(
            "made up for this test, and not Parquet"
        )
    sources_df = scans.job_sources_load(spark, str(tmp_path), out_dir)
    assert sources_df.isEmpty()
    assert sources_df.dtypes == Tables(spark, awkward_dir)["refresh_job_sources"].dtypes
    catalog_df = TableStore(spark, out_dir).read("item_catalog")
    assert_matches_reference_sql(catalog_df, "catalog_load", awkward_dir)


def test_transient_storage_error_preserves_sources(
    spark, awkward_dir, out_dir, monkeypatch
):
    def raise_timeout(*_):
        # Synthetic error that follows Spark's message format.
        raise PySparkException(
            "[FAILED_READ_FILE.NO_HINT] Encountered error while reading file "
            "s3a://data/scan_results.parquet.\nCaused by: java.net.SocketTimeoutException"
        )

    scans.harvest_reload(spark, awkward_dir, out_dir)
    monkeypatch.setattr(scans.datasources, "job_sources", raise_timeout)
    with pytest.raises(PySparkException, match="SocketTimeout"):
        scans.harvest_reload(spark, awkward_dir, out_dir)
    sources_df = TableStore(spark, out_dir).read("refresh_job_sources")
    assert_matches_reference_sql(sources_df, "job_sources_load", awkward_dir)


def test_empty_harvest_preserves_published_catalog(spark, awkward_dir, empty_dir):
    spark.sql("CREATE DATABASE harvested")
    for _ in range(2):
        scans.catalog_publish(spark, awkward_dir, database="harvested")
    sources_df = spark.sql("SELECT * FROM harvested.item_sources")
    assert_matches_reference_sql(sources_df, "job_sources_load", awkward_dir)

    scans.catalog_publish(spark, empty_dir, database="harvested")
    assert_matches_reference_sql(
        spark.table("harvested.item_catalog"), "catalog_load", awkward_dir
    )
    assert_matches_reference_sql(
        spark.table("harvested.item_sources"), "job_sources_load", empty_dir
    )


def test_reload_does_not_start_after_failed_step(spark, awkward_dir, out_dir):
    store = TableStore(spark, out_dir)
    with stop_before_commit("job_sources"):
        scans.harvest_reload(spark, awkward_dir, out_dir)
    assert store.exists("item_catalog") and not store.folder.exists(
        "refresh_job_sources"
    )
    scans.harvest_reload(spark, awkward_dir, out_dir)
    assert_matches_reference_sql(
        store.read("refresh_job_sources"), "job_sources_load", awkward_dir
    )


def test_initial_harvest_does_not_require_existing_sources(spark, awkward, tmp_path):
    for name in ("listing_pages", "scan_results"):
        write_feed_file(tmp_path, name, awkward[name])
    changes_df = scans.harvest_reload(spark, str(tmp_path))
    assert set(
        collect_sorted_rows(changes_df, "sources_before", "throttled_before")
    ) == {(0, False)}


def test_columns_differing_only_in_case_get_unique_names(spark):
    df = normalize_columns(
        spark.sql("SELECT 1 AS `Sales %`, 2 AS `SALES %`, 3 AS `2024`")
    )
    assert df.first().asDict() == {"sales_pct": 1, "sales_pct_2": 2, "c_2024": 3}


def test_pivot_settings_without_grouping_keys_returns_one_row(spark):
    df = spark.createDataFrame(
        [("zone", "UTC"), ("other", "x")], "key string, value string"
    )
    assert collect_sorted_rows(pivot_settings(df, [], ["zone", "absent"])) == [
        ("UTC", None, 2)
    ]
