"""Audits that detect refresh rule violations and other issues that need attention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refreshops.functions.times import HOUR, MINUTE, as_utc
from refreshops.operators import attempts, audits
from refreshops.settings import AS_OF, THROTTLE_LIMIT
from refreshops.sources import DataDir, Tables


def stale_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    stale_hours: int = 48,
    stuck_hours: int = 12,
) -> DataFrame:
    """Find active jobs with stale data or a run that appears to be stuck."""
    tables = Tables(spark, data_dir)
    active_jobs = tables["refresh_jobs"].filter("deleted IS NULL")
    return audits.find_overdue_jobs(
        active_jobs,
        tables["executions"],
        as_utc(as_of),
        stale_hours * HOUR,
        stuck_hours * HOUR,
    )


def precedence_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find runs that read stale data because they did not wait for an upstream job."""
    tables = Tables(spark, data_dir)
    return audits.find_early_starts(
        tables["executions"], tables["refresh_job_precedence"]
    )


def throttle_peaks(
    spark: SparkSession, data_dir: DataDir, throttle_limit: int = THROTTLE_LIMIT
) -> DataFrame:
    """Compare run concurrency on each SharePoint site against the throttle limit."""
    tables = Tables(spark, data_dir)
    return audits.compute_site_concurrency(
        tables["executions"], tables["refresh_job_sources"], throttle_limit
    )


def duration_outliers(
    spark: SparkSession, data_dir: DataDir, factor: int = 3, min_runs: int = 10
) -> DataFrame:
    """Find successful runs that took much longer than their job's typical duration."""
    return audits.find_slow_runs(
        Tables(spark, data_dir)["executions"], factor, min_runs
    )


def attempt_log_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count daily service calls by request type and response."""
    return attempts.count_calls_per_day(Tables(spark, data_dir)["refresh_attempt_log"])


def trigger_latency(
    spark: SparkSession, data_dir: DataDir, within_minutes: int = 60
) -> DataFrame:
    """Measure the latency from each accepted trigger to its run start; null if no run followed."""
    tables = Tables(spark, data_dir)
    return attempts.match_triggers(
        tables["refresh_attempt_log"], tables["executions"], within_minutes * MINUTE
    )
