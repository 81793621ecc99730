"""Test chaining jobs through a shared directory, including retries after failures."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from itertools import pairwise
from pathlib import Path

from pyspark.sql import functions as F

from refreshops.jobs import all_jobs
from refreshops.sources import Tables, TableStore
from tests.support import (
    assert_matches_reference_sql,
    collect_sorted_rows,
    stop_before_commit,
)

JOBS = all_jobs()
# Jobs whose output is used downstream, each mapped to a table in its main commit.
CHAIN = {
    "stream_register_runs": "live_executions",
    "harvest_reload": "refresh_job_sources",
    "config_apply_precedence": "refresh_job_precedence",
    "config_apply_job_types": "jobs",
    "config_commit_history": "config_history",
    "config_apply_jobs": "refresh_jobs",
    "register_executions": "executions",
    "log_executions": "executions_receipts",
    "log_jobs": "jobs",
    "stream_latest_state": "live_jobs",
    "register_jobs": "jobs_receipts",
    "log_calls_apply": "executions",
    "attempt_log_append": "refresh_attempt_log",
    "item_poll_decisions": "jobs",
    "on_demand_results": "executions",
    "executions_compaction": "compaction_report",
    "job_rename_migration": "refresh_jobs",
    "refresh_cycle_run": "waves",
    "cycle_cutoffs": "refresh_cutoff",
    "control_store_case_blind": "executions",
    "daily_operations_run": "ready_queue",
}
# The remaining writer jobs run afterwards, with a failure injected at their first commit.
WRITERS = [name for name, job in JOBS.items() if "out_dir" in signature(job).parameters]
CHAIN |= {name: "" for name in WRITERS if name not in CHAIN}


def drop_nondeterministic_values(df):
    """Drop generated IDs and sketches and round doubles, since these depend on row order."""
    rounded_columns = {
        name: F.round(name, 6) for name, dtype in df.dtypes if dtype == "double"
    }
    sketch_columns = (name for name, dtype in df.dtypes if dtype == "binary")
    return df.withColumns(rounded_columns).drop("attempt_log_id", *sketch_columns)


def snapshot_tables(spark, store_dir):
    """Collect all tables except run metadata, which is expected to differ after a failure."""
    store = TableStore(spark, store_dir)
    names = set(filter(store.exists, store.folder.children())) - {
        "compaction_report",
        "own_calls",
    }
    return {
        name: collect_sorted_rows(drop_nondeterministic_values(store.read(name)))
        for name in names
    }


def test_retrying_each_job_after_failure_matches_clean_run(
    spark, awkward_dir, tmp_path
):
    clean_dir = str(tmp_path / "clean")
    retry_dir = str(tmp_path / "stopped")

    def run_job(name, store_dir):
        options = (
            {"database": Path(store_dir).name} if name == "catalog_publish" else {}
        )
        JOBS[name](spark, [store_dir, awkward_dir], store_dir, **options)

    for database in ("clean", "stopped"):
        spark.sql(f"CREATE DATABASE {database}")
    with ThreadPoolExecutor(1) as pool:
        clean_runs = pool.map(run_job, CHAIN, [clean_dir] * len(CHAIN))
        for name, table in CHAIN.items():
            with stop_before_commit(table, under=retry_dir):
                run_job(name, retry_dir)
            run_job(name, retry_dir)
        list(clean_runs)
    assert snapshot_tables(spark, retry_dir) == snapshot_tables(spark, clean_dir)


def test_daily_run_resumes_from_own_output_after_failure_at_each_step(
    spark, awkward_dir, tmp_path
):
    clean_dir = str(tmp_path / "clean")
    retry_dir = str(tmp_path / "stopped")
    run_daily = JOBS["daily_operations_run"]
    with ThreadPoolExecutor(1) as pool:
        clean_run = pool.submit(run_daily, spark, awkward_dir, clean_dir)
        for table, next_table in pairwise(
            ["job_sources", "refresh_jobs", "executions", "ready_queue"]
        ):
            with stop_before_commit(table, under=retry_dir):
                run_daily(spark, awkward_dir, retry_dir)
            assert not TableStore(spark, retry_dir).folder.exists(next_table)
        result_df = run_daily(spark, [retry_dir, awkward_dir], retry_dir)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(clean_run.result())
    assert snapshot_tables(spark, retry_dir) == snapshot_tables(spark, clean_dir)


def test_partial_output_tables_do_not_shadow_inputs(spark, awkward_dir, out_dir):
    data_dirs = [out_dir, awkward_dir]
    for name in ("sales_load", "stream_register_runs", "stream_latest_state"):
        JOBS[name](spark, data_dirs, out_dir)
    for name in ("register_executions", "log_jobs", "stream_latest_state"):
        other_jobs_df = JOBS[name](spark, data_dirs, out_dir).filter(
            "job_name != 'sales_load'"
        )
        assert_matches_reference_sql(other_jobs_df, name, awkward_dir)
    assert ("sales_load", "Success") in collect_sorted_rows(
        Tables(spark, data_dirs)["jobs"], "job_name", "result"
    )


def test_receipts_are_copied_with_their_table(spark, awkward_dir, tmp_path):
    source_dir = str(tmp_path / "first")
    target_dir = str(tmp_path / "second")
    JOBS["log_executions"](spark, awkward_dir, source_dir)
    compacted = collect_sorted_rows(
        JOBS["executions_compaction"](spark, source_dir, target_dir)
    )
    assert (
        collect_sorted_rows(
            JOBS["log_executions"](spark, [target_dir, awkward_dir], target_dir)
        )
        == compacted
    )

    # A table rebuilt from the original input has no calls applied, regardless of its prior state.
    rebuilt_count = JOBS["executions_compaction"](
        spark, awkward_dir, target_dir
    ).count()
    JOBS["log_executions"](spark, [target_dir, awkward_dir], target_dir)
    assert Tables(spark, target_dir)["executions"].count() > rebuilt_count
