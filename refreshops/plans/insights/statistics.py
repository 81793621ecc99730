"""Scalable statistics over the full run log."""

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import estimates
from refreshops.sources import DataDir, Tables, TableStore


def duration_percentiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate duration percentiles per item type and day, with a rank error of at most 0.05%."""
    return estimates.estimate_duration_quantiles(Tables(spark, data_dir)["executions"])


def active_jobs_estimate(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct job count for each day and trailing week.

    ``daily_job_sketches`` stores one sketch per day. These can be merged later for any date range
    without rescanning the log.
    """
    sketches = estimates.daily_job_sketches(Tables(spark, data_dir)["executions"])
    return estimates.estimate_active_jobs(
        TableStore(spark, out_dir).replace("daily_job_sketches", sketches)
    )


def frequent_errors(
    spark: SparkSession, data_dir: DataDir, min_share: float = 0.01
) -> DataFrame:
    """List the error messages that each account for at least ``min_share`` of all failures."""
    return estimates.find_frequent_errors(
        Tables(spark, data_dir)["executions"], min_share
    )
