"""Refresh failure and reliability reports."""

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import reliability
from refreshops.sources import DataDir, Tables


def reliability_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up error rates and durations by workspace, item type and day, with a grand total."""
    tables = Tables(spark, data_dir)
    return reliability.summarize_by_workspace_type_and_day(
        tables["executions"], tables["refresh_jobs"]
    )


def cycle_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each past cycle's duration and its successful, retried and failed job counts."""
    return reliability.summarize_by_cycle(Tables(spark, data_dir)["executions"])


def failure_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each job's streaks of consecutive failures, with the time to recovery."""
    return reliability.find_failure_streaks(Tables(spark, data_dir)["executions"])


def source_failure_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the error rate of the jobs reading each data source, to find unreliable sources."""
    tables = Tables(spark, data_dir)
    return reliability.summarize_by_source(
        tables["executions"], tables["refresh_job_sources"]
    )


def error_patterns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count failures by the first line of the error message, ignoring numbers and IDs."""
    return reliability.count_failures_by_pattern(Tables(spark, data_dir)["executions"])
