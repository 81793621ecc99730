"""Extract runs from the run log, compact it and check its consistency.

A *run* is identified by ``job_name`` and a non-null ``start_time``. The log may hold several rows
per run: exact duplicates, or the same run in different states.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, lit, struct, when

from refreshops.functions.aggregates import collect_sorted_names
from refreshops.functions.text import name_key
from refreshops.functions.times import MINUTE, floor_time, micros_between

RUN_KEY = ("job_name", "start_time")

# SQL predicates on log rows: a success with a known duration, and a started run with any outcome.
IS_TIMED_SUCCESS = "result = 'OK' AND end_time >= start_time"
HAS_STARTED = "start_time IS NOT NULL AND result IS DISTINCT FROM 'NeverRun'"

# The row that sorts highest by these columns is the most complete record of its run.
_COMPLETENESS_ORDER = (
    "end_time",
    "created_at",
    "result",
    "execution_id",
    "error_message",
    "object_type",
    "job_type",
)


def filter_by_result(executions: DataFrame, results: Sequence[str]) -> DataFrame:
    """Return the rows whose ``result`` is in ``results``."""
    return executions.filter(col("result").isin(*results))


def get_timed_rows(executions: DataFrame) -> DataFrame:
    """Return the successful rows, including duplicates, with their ``duration_micros``."""
    successes = executions.filter(IS_TIMED_SUCCESS)
    return successes.withColumn(
        "duration_micros", micros_between("start_time", "end_time")
    )


def get_timed_runs(executions: DataFrame) -> DataFrame:
    """Return one row per successful run, with its maximum ``duration_micros``."""
    runs = get_timed_rows(executions).groupBy(*RUN_KEY)
    return runs.agg(F.max("duration_micros").alias("duration_micros"))


def get_finished_runs(executions: DataFrame) -> DataFrame:
    """Return one row per OK or Error refresh run, marked ``failed`` if any row is an Error."""
    finished = filter_by_result(executions, ("OK", "Error")).dropna(subset="start_time")
    return finished.groupBy(*RUN_KEY).agg(expr("bool_or(result = 'Error') AS failed"))


def count_starts_per_minute(executions: DataFrame) -> DataFrame:
    """Count the runs that ``started`` in each minute, and how many of them ``failed``.

    Each run emits a start event and, if it failed, a failure event. Counting distinct events
    avoids chained aggregations, so this also works on a streaming DataFrame.
    """
    events = executions.filter(HAS_STARTED).selectExpr(
        *RUN_KEY,
        "explode(if(result IN ('Error', 'Failed'), array(false, true), array(false))) AS failure",
    )
    return (
        events.distinct()
        .groupBy(floor_time("start_time", MINUTE).alias("minute_start"))
        .agg(
            expr("count_if(NOT failure) AS started"),
            expr("count_if(failure) AS failed"),
        )
    )


def compact(executions: DataFrame) -> DataFrame:
    """Deduplicate the log by run, keeping a NeverRun placeholder only as a job's latest run.

    Rows with a null start belong to no run; each distinct one is kept. Each job's latest start is
    unioned in as an otherwise null marker row, so the full rows are read and shuffled only once.
    """
    latest_starts = executions.groupBy("job_name").agg(
        F.max("start_time").alias("start_time"), lit(True).alias("is_latest")
    )
    row_struct = struct(*_COMPLETENESS_ORDER)
    deduplicated = (
        executions.unionByName(latest_starts.dropna(), allowMissingColumns=True)
        .groupBy(*RUN_KEY, when(isnull("start_time"), row_struct))
        .agg(F.max(row_struct).alias("kept"), bool_or("is_latest").alias("is_latest"))
    )
    keep_condition = (
        "start_time IS NULL OR is_latest OR kept.result IS DISTINCT FROM 'NeverRun'"
    )
    return (
        deduplicated.filter(keep_condition)
        .select(*RUN_KEY, "kept.*")
        .select(*executions.columns)
    )


def find_state_drift(jobs: DataFrame, executions: DataFrame) -> DataFrame:
    """Find jobs whose stored state differs from their latest logged run, with the ``problem``."""
    state_struct = "struct(start_time, end_time, result)"
    started = executions.dropna(subset="start_time")
    latest_runs = started.groupBy("job_name").agg(
        expr(f"max({state_struct}) AS logged")
    )
    joined = jobs.selectExpr("job_name", f"{state_struct} AS stored").join(
        latest_runs, "job_name", "full"
    )
    return joined.selectExpr(
        "job_name",
        """CASE WHEN stored IS NULL THEN 'missing_state'
                WHEN logged IS NULL THEN if(stored.start_time IS NULL, NULL, 'missing_run')
                WHEN stored.start_time IS DISTINCT FROM logged.start_time THEN 'other_run'
                WHEN stored != logged THEN 'other_outcome' END AS problem""",
        "stored.start_time AS state_start",
        "stored.result AS state_result",
        "logged.start_time AS log_start",
        "logged.result AS log_result",
    ).dropna(subset="problem")


def find_name_collisions(
    refresh_jobs: DataFrame,
    executions: DataFrame,
    precedence: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Find job names with multiple spellings that differ only in case or trailing spaces."""
    occurrences = (
        executions.selectExpr("job_name", "1 AS runs", "false AS configured")
        .union(refresh_jobs.selectExpr("job_name", "0", "true"))
        .union(sources.selectExpr("job_name", "0", "false"))
        .union(
            precedence.selectExpr(
                "explode(array(job_name, precedent_job_name))", "0", "false"
            )
        )
    )
    name_stats = occurrences.groupBy("job_name").agg(
        F.sum("runs").alias("runs"), bool_or("configured").alias("configured")
    )
    spellings_by_key = name_stats.groupBy(name_key("job_name").alias("name_key")).agg(
        collect_sorted_names("job_name").alias("spellings"),
        expr("min(if(configured, job_name, NULL)) AS configured_name"),
        expr("sum(if(configured, 0, runs)) AS stray_runs"),
    )
    return spellings_by_key.filter("size(spellings) > 1")
