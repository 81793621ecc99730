"""Run history reports and the timeline of the last 24 hours.

The timeline can be filtered to runs that started in a given ``start_hour`` (local time), and to
jobs that read from SharePoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, spark_partition_id

from refreshops.operators import listings, timeline
from refreshops.operators.joins import skew_join
from refreshops.operators.readiness import get_sharepoint_jobs
from refreshops.operators.timeline import TimeAxis
from refreshops.settings import AS_OF, SCREEN_ZONE, TIMELINE_ZONE
from refreshops.sources import DataDir, Tables, TableStore


def executions_report(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    zone: str = TIMELINE_ZONE,
) -> DataFrame:
    """Overwrite ``executions_report`` with the run log in local time, plus filter columns."""
    tables = Tables(spark, data_dir)
    report = listings.build_run_listing(
        tables["executions"], tables["jobs"], tables["refresh_job_sources"], zone
    )
    return TableStore(spark, out_dir).replace("executions_report", report)


def jobs_report(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    zone: str = SCREEN_ZONE,
) -> DataFrame:
    """Overwrite ``jobs_report``: latest state and duration per job, in local time, newest first."""
    sorted_jobs = Tables(spark, data_dir)["jobs"].orderBy(
        desc("created_at"), "job_name"
    )
    report = listings.build_state_listing(sorted_jobs, zone)
    return TableStore(spark, out_dir).replace("jobs_report", report)


def recent_executions(
    spark: SparkSession, data_dir: DataDir, count: int = 20
) -> DataFrame:
    """Return the most recently started runs with their durations."""
    return listings.get_most_recent_runs(Tables(spark, data_dir)["executions"], count)


def failed_executions(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``failed_executions`` with all failed runs of self-logging flows, newest first."""
    failed_runs = listings.rank_failed_flows(Tables(spark, data_dir)["executions"])
    # The partition ID salts the sort key, so heavily duplicated rows can be split across tasks.
    sorted_runs = failed_runs.orderBy(
        "recency", "job_name", "execution_id", spark_partition_id()
    )
    return TableStore(spark, out_dir).replace("failed_executions", sorted_runs)


def active_refreshes(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    zone: str = TIMELINE_ZONE,
    start_hour: int | None = None,
    sharepoint_only: bool = False,
) -> DataFrame:
    """Count active runs per job for each minute up to ``as_of``."""
    axis = TimeAxis(as_of, zone)
    runs = _select_runs(Tables(spark, data_dir), axis, start_hour, sharepoint_only)
    return timeline.count_active_per_job(runs, axis)


def active_refreshes_failed(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    zone: str = TIMELINE_ZONE,
    start_hour: int | None = None,
    sharepoint_only: bool = False,
) -> DataFrame:
    """Count active runs, and how many eventually failed, for each minute up to ``as_of``."""
    axis = TimeAxis(as_of, zone)
    runs = _select_runs(Tables(spark, data_dir), axis, start_hour, sharepoint_only)
    return timeline.count_total_active(runs, axis)


def active_refreshes_matrix(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    zone: str = TIMELINE_ZONE,
    start_hour: int | None = None,
) -> DataFrame:
    """Build a per-minute activity matrix of SharePoint jobs, oldest first, to show overlaps."""
    tables = Tables(spark, data_dir)
    axis = TimeAxis(as_of, zone)
    runs = _select_runs(tables, axis, start_hour, sharepoint_only=False)
    sharepoint_jobs = get_sharepoint_jobs(tables["refresh_job_sources"])
    return timeline.build_activity_grid(runs, sharepoint_jobs, axis)


def _select_runs(
    tables: Tables, axis: TimeAxis, start_hour: int | None, sharepoint_only: bool
) -> DataFrame:
    runs = timeline.filter_by_start_hour(
        tables.runs_since(axis.first), axis.zone, start_hour
    )
    if not sharepoint_only:
        return runs
    sharepoint_jobs = get_sharepoint_jobs(tables["refresh_job_sources"])
    return skew_join(runs, sharepoint_jobs, "job_name", "left_semi")
