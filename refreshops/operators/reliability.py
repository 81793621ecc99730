"""Refresh failure metrics by workspace, cycle, data source and error message."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from refreshops.functions.messages import description, mask_first_line
from refreshops.functions.statuses import FAILURE_RESULTS, SUCCESS_RESULTS
from refreshops.functions.times import (
    SECOND,
    extract_date,
    micros_between,
    units_between,
)
from refreshops.operators import runs
from refreshops.operators.joins import skew_join
from refreshops.operators.ordering import least, running


def summarize_by_workspace_type_and_day(
    executions: DataFrame, refresh_jobs: DataFrame
) -> DataFrame:
    """Roll up runs, errors and mean duration of configured jobs; ``level`` 0 is the grand total."""
    finished = runs.filter_by_result(executions, ("OK", "Error")).dropna(
        subset="start_time"
    )
    duration_micros = when(
        expr(runs.IS_TIMED_SUCCESS), micros_between("start_time", "end_time")
    )
    daily_job_stats = finished.groupBy(
        "job_name", extract_date("start_time").alias("start_date")
    ).agg(
        count("*").alias("runs"),
        expr("count_if(result = 'Error') AS errors"),
        count(duration_micros).alias("timed"),
        F.sum(duration_micros.cast("double")).alias("micros"),
    )
    # Subtotals count each job only on its first day, which avoids a distinct count. Each window
    # partition holds one row per day.
    first_day = F.min("start_date").over(Window.partitionBy("job_name"))
    summary = (
        daily_job_stats.withColumn("is_first_day", col("start_date") == first_day)
        .join(refresh_jobs, "job_name")
        .rollup("workspace_id", "object_type", "start_date")
        .agg(
            expr("3 - bit_count(grouping_id()) AS level"),
            F.sum("runs").alias("runs"),
            F.sum("errors").alias("errors"),
            expr("if(grouping_id() = 0, count(*), count_if(is_first_day)) AS jobs"),
            expr("sum(errors) / sum(runs) AS error_rate"),
            expr("try_divide(sum(micros), sum(timed)) / 1000000 AS mean_seconds"),
        )
    )
    return summary.select("level", *summary.drop("level").columns)


def summarize_by_cycle(executions: DataFrame) -> DataFrame:
    """Return the time span and job outcome counts for each ``execution_id`` with multiple jobs."""
    job_outcomes = executions.groupBy("execution_id", "job_name").agg(
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        (count_if(col("result").isin(*SUCCESS_RESULTS)) > 0).alias("good"),
        (count_if(col("result").isin(*FAILURE_RESULTS)) > 0).alias("bad"),
    )
    cycles = job_outcomes.groupBy("execution_id").agg(
        count("*").alias("jobs"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        expr("count_if(good AND NOT bad) AS clean_jobs"),
        expr("count_if(good AND bad) AS retried_jobs"),
        expr("count_if(bad AND NOT good) AS failed_jobs"),
        expr("count_if(NOT good AND NOT bad) AS other_jobs"),
    )
    return cycles.filter("jobs > 1")


def summarize_by_source(executions: DataFrame, sources: DataFrame) -> DataFrame:
    """Aggregate the run and error counts of the jobs that read each data source."""
    source_cols = ("datasource_type", "datasource_connection")
    job_stats = (
        runs.filter_by_result(executions, ("OK", "Error"))
        .groupBy("job_name")
        .agg(count("*").alias("runs"), expr("count_if(result = 'Error') AS errors"))
    )
    source_jobs = skew_join(
        sources.select(*source_cols, "job_name").distinct(),
        job_stats,
        "job_name",
        "left",
    )
    return source_jobs.groupBy(*source_cols).agg(
        count("job_name").alias("jobs"),
        expr("zeroifnull(sum(runs)) AS runs"),
        expr("zeroifnull(sum(errors)) AS errors"),
        expr("sum(errors) / sum(runs) AS error_rate"),
        expr("count_if(errors > 0) AS failing_jobs"),
    )


def count_failures_by_pattern(executions: DataFrame) -> DataFrame:
    """Count failures by the first line of their error message, with numbers and IDs masked."""
    failures = runs.filter_by_result(executions, FAILURE_RESULTS)
    return failures.groupBy(
        mask_first_line(description("error_message")).alias("pattern")
    ).agg(
        count("*").alias("failures"),
        count_distinct("job_name").alias("jobs"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )


def find_failure_streaks(executions: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failures, grouped by the next successful run."""
    success_start_time = expr("if(failed, NULL, start_time)")
    with_recovery_time = running(
        runs.get_finished_runs(executions),
        ["job_name"],
        ["start_time"],
        ahead={"recovered_at": least(success_start_time)},
    )
    streaks = (
        with_recovery_time.filter("failed")
        .groupBy("job_name", "recovered_at")
        .agg(
            F.min("start_time").alias("first_failure"),
            F.max("start_time").alias("last_failure"),
            count("*").alias("failures"),
        )
    )
    return streaks.select(
        "job_name",
        "first_failure",
        "last_failure",
        "failures",
        "recovered_at",
        units_between("first_failure", "recovered_at", SECOND).alias(
            "recovery_seconds"
        ),
    )
