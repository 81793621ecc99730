import pytest

from refreshops.plans.runlog.logging_calls import log_executions
from refreshops.plans.warehouse.loads import sales_load
from refreshops.sources import Tables, TableStore
from tests.support import (
    assert_matches_reference_sql,
    write_feed_file,
    collect_sorted_rows,
    stop_before_commit,
    write_tables,
)


def assert_loaded_once(spark, sales_df, data_dir, out_dir):
    assert_matches_reference_sql(sales_df.drop("sale_id"), "converted_sales", data_dir)
    ids = [sale_id for (sale_id,) in collect_sorted_rows(sales_df, "sale_id")]
    assert len(set(ids)) == len(ids) and all(0 < len(sale_id) <= 50 for sale_id in ids)
    rejected_df = TableStore(spark, out_dir).read("rejected_sales")
    assert (
        len(ids) + rejected_df.count()
        == Tables(spark, data_dir)["sales_staging"].count()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_staged_row_is_loaded_or_rejected(spark, request, tables, out_dir):
    data_dir = request.getfixturevalue(tables)
    assert_loaded_once(spark, sales_load(spark, data_dir, out_dir), data_dir, out_dir)


def test_restart_loads_only_missing_rows_and_logs_both_runs(
    spark, awkward, empty_dir, tmp_path, out_dir
):
    data_dir = write_feed_file(tmp_path, "sales_staging", awkward["sales_staging"])
    with stop_before_commit("rejected_sales"):
        sales_load(spark, data_dir, out_dir)
    write_feed_file(tmp_path, "sales_staging", awkward["sales_staging"])
    assert_loaded_once(spark, sales_load(spark, data_dir, out_dir), data_dir, out_dir)

    run_log_df = log_executions(spark, [out_dir, empty_dir])
    assert collect_sorted_rows(run_log_df, "job_name", "result", "error_message") == [
        ("sales_load", "Failed", "stopped for the test"),
        ("sales_load", "Success", None),
    ]


def test_files_are_deduplicated_by_name_and_content(spark, awkward, tmp_path, out_dir):
    staged_rows = [
        sale for sale in awkward["sales_staging"] if abs(sale["amount"] or 0) < 1000
    ]
    for folder in ("first", "first", "moved"):
        data_dir = write_tables(tmp_path / folder, sales_staging=staged_rows)
        assert sales_load(spark, data_dir, out_dir).count() == len(staged_rows)
    data_dir = write_tables(tmp_path / "moved", sales_staging=staged_rows[::-1])
    assert sales_load(spark, data_dir, out_dir).count() == 2 * len(staged_rows)
