"""Reports for the configuration screens."""

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import configuration
from refreshops.settings import SCREEN_ZONE
from refreshops.sources import DataDir, Tables, TableStore


def job_config_report(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    zone: str = SCREEN_ZONE,
) -> DataFrame:
    """Overwrite ``job_config_report`` with each job and its precedents, deleted jobs last."""
    precedence = Tables(spark, data_dir)["refresh_job_precedence"]
    overview = configuration.build_job_overview(
        refresh_jobs_report(spark, data_dir, zone), precedence
    )
    store = TableStore(spark, out_dir)
    return store.replace(
        "job_config_report", overview.orderBy("deleted_on", "job_name")
    )


def refresh_jobs_report(
    spark: SparkSession, data_dir: DataDir, zone: str = SCREEN_ZONE
) -> DataFrame:
    """Return each job's full definition, with its last-modified timestamp in local time."""
    return configuration.localize_modified_time(
        Tables(spark, data_dir)["refresh_jobs"], zone
    )


def workspace_job_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize jobs per workspace, reporting a value only if all of its jobs share it."""
    return configuration.build_workspace_overview(
        Tables(spark, data_dir)["refresh_jobs"]
    )


def precedence_integrity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the data quality card for dependencies that reference unconfigured jobs."""
    tables = Tables(spark, data_dir)
    return configuration.build_integrity_card(
        tables["refresh_job_precedence"], tables["refresh_jobs"]
    )


def normalize_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive a label usable as a column name from each job's item, numbering any duplicates."""
    return configuration.build_item_labels(Tables(spark, data_dir)["refresh_jobs"])
