"""Run log compaction and consistency checks across related tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import runs
from refreshops.sources import DataDir, Tables, WorkingCopies
from refreshops.sources.tables import select_declared_columns, create_single_row_df

log = logging.getLogger(__name__)


def executions_compaction(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write a working copy of ``executions`` without duplicates or stale NeverRun placeholders.

    Like all working copies of the log, it is partitioned by start date (see ``sources.run_log``),
    so current-cycle jobs can prune old partitions. ``compaction_report`` counts the rows removed.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    rows_before = copies.tables["executions"].count()
    copies.update_log(runs.compact)
    compacted = select_declared_columns(
        copies.commit().read("executions"), "executions"
    )
    rows_after = compacted.count()
    report = create_single_row_df(
        spark,
        rows_before=rows_before,
        rows_after=rows_after,
        rows_removed=rows_before - rows_after,
    )
    copies.store.replace("compaction_report", report)
    log.info("compaction removed %d of %d rows", rows_before - rows_after, rows_before)
    return compacted


def jobs_state_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stored job states that do not match the latest run, e.g. after a late write."""
    tables = Tables(spark, data_dir)
    return runs.find_state_drift(tables["jobs"], tables["executions"])


def job_name_collisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find distinct job names that would collide in a case-insensitive database."""
    tables = Tables(spark, data_dir)
    return runs.find_name_collisions(
        tables["refresh_jobs"],
        tables["executions"],
        tables["refresh_job_precedence"],
        tables["refresh_job_sources"],
    )
