"""Row-level reporting views of the run log and job states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from refreshops.functions.times import (
    MINUTE,
    SECOND,
    boundaries_crossed,
    extract_date,
    to_local_time,
)
from refreshops.operators.joins import skew_join
from refreshops.operators.ordering import running, total
from refreshops.operators.readiness import get_sharepoint_jobs

_TIMESTAMP_COLUMNS = ("start_time", "end_time", "created_at")


def build_run_listing(
    executions: DataFrame, jobs: DataFrame, sources: DataFrame, timezone: str
) -> DataFrame:
    """List every log row in local time, with its start date and hour, object type and data source.

    The two lookup tables are joined first so that the log itself is joined only once.
    """
    sharepoint_jobs = get_sharepoint_jobs(sources).withColumn(
        "datasource", lit("Sharepoint")
    )
    job_lookup = jobs.select("job_name", "object_type").join(
        sharepoint_jobs, "job_name", "full"
    )
    enriched = skew_join(executions.drop("object_type"), job_lookup, "job_name", "left")
    return _to_local_time(enriched.fillna({"datasource": "Other"}), timezone).select(
        "execution_id",
        "job_name",
        *_TIMESTAMP_COLUMNS,
        extract_date("start_time").alias("start_date"),
        expr("concat(lpad(hour(start_time), 2, '0'), ':00:00') AS start_hour"),
        "object_type",
        "datasource",
        "result",
        "error_message",
    )


def build_state_listing(jobs: DataFrame, timezone: str) -> DataFrame:
    """List every job state in local time, with its run duration as minute boundaries crossed."""
    duration_minutes = boundaries_crossed("start_time", "end_time", MINUTE)
    return _to_local_time(
        jobs.withColumn("duration_minutes", duration_minutes), timezone
    ).select(
        "job_name",
        "execution_id",
        "job_type",
        "object_type",
        *_TIMESTAMP_COLUMNS,
        "result",
        "error_message",
        "duration_minutes",
    )


def get_most_recent_runs(executions: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently started runs with row numbers and durations.

    Duration is the number of second boundaries crossed.
    """
    tiebreakers = ("job_name", "execution_id", "end_time", "result", "error_message")
    sort_cols = (desc("start_time"), *tiebreakers)
    # Each task keeps its local top rows, so the window processes at most ``limit`` rows.
    return (
        executions.orderBy(*sort_cols)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_cols)).alias("position"),
            "execution_id",
            "job_name",
            "start_time",
            "end_time",
            "result",
            boundaries_crossed("start_time", "end_time", SECOND).alias(
                "duration_seconds"
            ),
            "error_message",
        )
    )


def rank_failed_flows(executions: DataFrame) -> DataFrame:
    """Rank rows with result Failed by start time, newest first. Ties share a rank."""
    output_cols = ("execution_id", "job_name", "start_time", "error_message")
    failed = executions.filter("result = 'Failed'").select(*output_cols)
    start_counts = running(
        failed.groupBy("start_time").count(),
        [],
        ["start_time"],
        ahead={"later": total("count")},
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = "struct(start_time) AS start"
    ranks = start_counts.selectExpr(join_key, "later + 1 AS recency")
    return skew_join(failed.selectExpr("*", join_key), ranks, "start").select(
        *output_cols, "recency"
    )


def _to_local_time(df: DataFrame, timezone: str) -> DataFrame:
    return df.withColumns(
        {name: to_local_time(name, timezone) for name in _TIMESTAMP_COLUMNS}
    )
