"""Analyze how dependencies affect a cycle: blocked jobs, wave planning and the critical path."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import dependencies, readiness, runs
from refreshops.operators.ordering import compute_lower_medians
from refreshops.plans.cycle.status import completed_jobs
from refreshops.session import stage
from refreshops.settings import AS_OF
from refreshops.sources import DataDir, Tables


def failure_impact(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Count the pending jobs downstream of each failed job, to help prioritize fixes."""
    tables = Tables(spark, data_dir)
    cycle_start = tables.cutoff(as_of, cutoff)
    results = stage(
        readiness.get_results_since(
            tables.runs_since(cycle_start), ("OK", "Error"), cycle_start
        )
    )
    pending = tables["refresh_jobs"].join(
        results.filter("result = 'OK'"), "job_name", "left_anti"
    )
    return dependencies.count_blocked_jobs(
        results.filter("result = 'Error'"), pending, tables["refresh_job_precedence"]
    )


def source_outage_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the jobs and workspaces that would go stale during an outage of each data source.

    A source is identified by its type and connection. An outage affects the configured jobs that
    read it and all jobs downstream of them. ``top_priority`` is the most urgent priority among the
    affected jobs and ``depth`` is their maximum depth.
    """
    tables = Tables(spark, data_dir)
    return dependencies.compute_source_impact(
        tables["refresh_job_sources"],
        tables["refresh_jobs"],
        tables["refresh_job_precedence"],
    )


def cycle_wave_plan(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Compute each pending job's earliest dispatch wave, or null if it is permanently blocked."""
    tables = Tables(spark, data_dir)
    return dependencies.compute_earliest_waves(
        tables["refresh_jobs"],
        tables["refresh_job_precedence"],
        completed_jobs(spark, data_dir, as_of, cutoff),
    )


def critical_path(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each job's earliest finish time, assuming every job takes its median duration.

    Follow ``critical_precedent`` back from the last job to find the critical path to optimize.
    """
    tables = Tables(spark, data_dir)
    medians = compute_lower_medians(
        runs.get_timed_rows(tables["executions"]), "job_name", "duration_micros"
    )
    # There is one median per job; a sort-merge join avoids broadcasting them via the driver.
    jobs = tables["refresh_jobs"].join(medians.hint("merge"), "job_name", "left")
    return dependencies.compute_finish_times(
        jobs.selectExpr("job_name", "coalesce(median, 0) AS own_micros"),
        tables["refresh_job_precedence"],
    )
