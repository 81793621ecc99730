"""Status reports for the current cycle.

The cycle starts at the cutoff, resolved in this order: the ``cutoff`` argument, the stored
override, then 22:00 UTC on the day before ``as_of``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import readiness
from refreshops.operators.readiness import JOB_COLUMNS
from refreshops.settings import AS_OF
from refreshops.sources import DataDir, Tables


def completed_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """List jobs that succeeded in this cycle, with the end time of their latest success."""
    tables = Tables(spark, data_dir)
    cutoff = tables.cutoff(as_of, cutoff)
    success_summary = readiness.summarize_ended_since(
        tables.runs_since(cutoff), "OK", cutoff
    )
    return success_summary.toDF(
        "job_name", "last_success_end_time", "successful_executions_since_cutoff"
    )


def error_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """List jobs with a run that ended in error in this cycle, even if they later recovered."""
    tables = Tables(spark, data_dir)
    cutoff = tables.cutoff(as_of, cutoff)
    error_summary = readiness.summarize_ended_since(
        tables.runs_since(cutoff), "Error", cutoff
    )
    return error_summary.toDF("job_name", "last_error_end_time", "errors_since_cutoff")


def failed_attempts(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Count the runs started in this cycle per job name, and how many of them failed."""
    tables = Tables(spark, data_dir)
    cutoff = tables.cutoff(as_of, cutoff)
    return readiness.count_attempts_since(tables.runs_since(cutoff), cutoff)


def pending_refreshes(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """List configured jobs that have not yet succeeded, with their failed attempt counts."""
    tables = Tables(spark, data_dir)
    cutoff = tables.cutoff(as_of, cutoff)
    progress = readiness.compute_cycle_progress(tables.runs_since(cutoff), cutoff)
    pending = readiness.get_pending_jobs(tables["refresh_jobs"], progress)
    return pending.select(*JOB_COLUMNS, "attempt_count")


def blocked_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """List pending jobs that cannot start yet, with the direct precedents blocking them."""
    tables = Tables(spark, data_dir)
    completed = completed_jobs(spark, data_dir, as_of, cutoff)
    blocked = readiness.blocked_jobs(
        tables["refresh_jobs"], tables["refresh_job_precedence"], completed
    )
    return blocked.select(*JOB_COLUMNS, "blocker_count", "blockers")


def cycle_status(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Count completed, blocked and ready jobs per workspace and in total, to track progress."""
    tables = Tables(spark, data_dir)
    cutoff = tables.cutoff(as_of, cutoff)
    progress = readiness.compute_cycle_progress(tables.runs_since(cutoff), cutoff)
    return readiness.count_states_by_workspace(
        readiness.compute_job_states(
            tables["refresh_jobs"], tables["refresh_job_precedence"], progress
        )
    )


def backlog_by_priority(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Count configured and pending jobs per priority level, including levels with no jobs."""
    completed = completed_jobs(spark, data_dir, as_of, cutoff)
    return readiness.backlog_by_priority(
        Tables(spark, data_dir)["refresh_jobs"], completed
    )


def daily_backlog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the backlog at the end of each logged cycle, using the current job configuration."""
    tables = Tables(spark, data_dir)
    return readiness.compute_backlog_per_cycle(
        tables["refresh_jobs"], tables["refresh_job_precedence"], tables["executions"]
    )
