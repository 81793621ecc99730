"""Classify a cycle's jobs as completed, pending, blocked or ready, and select those to dispatch.

A job name is *completed* once one of its runs succeeds at or after the cycle's cutoff. A configured
job that is not completed is *pending*, even if it is soft-deleted. A pending job is *blocked*
while any of its precedents, configured or not, is not completed; otherwise it is *ready*.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, count_if, expr, lit

from refreshops.functions import ColumnOrName, column
from refreshops.functions.aggregates import collect_sorted_names
from refreshops.functions.connections import is_sharepoint
from refreshops.functions.text import Comparison
from refreshops.functions.times import cycle_start, timestamp_ntz_lit
from refreshops.operators.joins import skew_join
from refreshops.operators.ordering import running, total

JOB_COLUMNS = (
    "job_name",
    "workspace_id",
    "workspace_name",
    "object_type",
    "object_id",
    "object_name",
    "priority",
)
# Jobs that have failed in this cycle sort last, so that they cannot hold a slot indefinitely.
QUEUE_ORDER = ("attempt_count", "priority", "job_name")
PRIORITY_SCALE = range(1, 11)


def summarize_ended_since(
    executions: DataFrame, result: str, cutoff: datetime
) -> DataFrame:
    """Return each job's ``last_end`` and count of ``runs`` ending in ``result`` since the cutoff."""
    ended = executions.filter(
        (col("result") == result) & (col("end_time") >= timestamp_ntz_lit(cutoff))
    )
    return ended.groupBy("job_name").agg(
        F.max("end_time").alias("last_end"), count("*").alias("runs")
    )


def get_results_since(
    executions: DataFrame, results: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Return distinct job and result pairs for runs ending in ``results`` since the cutoff."""
    ended = executions.filter(
        col("result").isin(*results) & (col("end_time") >= timestamp_ntz_lit(cutoff))
    )
    return ended.select("job_name", "result").distinct()


def count_attempts_since(executions: DataFrame, cutoff: datetime) -> DataFrame:
    """Count each job's ``attempts`` and ``failed_attempts`` that started since the cutoff."""
    started = executions.filter(col("start_time") >= timestamp_ntz_lit(cutoff))
    return started.groupBy("job_name").agg(
        count("*").alias("attempts"),
        expr("count_if(result = 'Error') AS failed_attempts"),
    )


def build_outcome_conditions(
    cutoff: datetime,
    success_results: Sequence[str] = ("OK",),
    compare: Comparison = column,
) -> tuple[Column, Column]:
    """Build the predicates that identify successful runs and failed attempts in the run log.

    A success counts if it ends in the cycle; a failure counts if it starts in the cycle.
    """
    success_values = [compare(lit(result)) for result in success_results]
    result = compare("result")
    cutoff_ts = timestamp_ntz_lit(cutoff)
    succeeded = result.isin(*success_values) & (col("end_time") >= cutoff_ts)
    failed = (result == compare(lit("Error"))) & (col("start_time") >= cutoff_ts)
    return succeeded, failed


def compute_cycle_progress(
    executions: DataFrame,
    cutoff: datetime,
    *,
    success_results: Sequence[str] = ("OK",),
    compare: Comparison = column,
) -> DataFrame:
    """Return ``completed`` and ``attempt_count`` for each ``name`` with an outcome in the cycle."""
    succeeded, failed = build_outcome_conditions(cutoff, success_results, compare)
    outcomes = executions.filter(succeeded | failed).groupBy(
        compare("job_name").alias("name")
    )
    return outcomes.agg(
        (count_if(succeeded) > 0).alias("completed"),
        count_if(failed).alias("attempt_count"),
    )


def compute_job_states(
    refresh_jobs: DataFrame,
    precedence: DataFrame,
    progress: DataFrame,
    compare: Comparison = column,
) -> DataFrame:
    """Add ``attempt_count`` and ``state`` (completed, blocked or ready) to each configured job.

    A job's state depends on its own progress and that of its precedents. Looking up both in one
    join references ``progress`` once, so the underlying run log is scanned only once.
    """
    job_key = compare("job_name")
    self_lookups = refresh_jobs.select(job_key, job_key, lit(True)).toDF(
        "watcher", "name", "own"
    )
    precedent_lookups = precedence.select(
        job_key, compare("precedent_job_name"), lit(False)
    )
    states = (
        skew_join(self_lookups.union(precedent_lookups), progress, "name", "left")
        .groupBy("watcher")
        .agg(
            expr("coalesce(max(if(own, attempt_count, NULL)), 0) AS attempt_count"),
            expr("""CASE WHEN bool_or(own AND completed) THEN 'completed'
                        WHEN bool_and(own OR completed IS TRUE) THEN 'ready'
                        ELSE 'blocked' END AS state"""),
        )
    )
    return refresh_jobs.join(states, job_key == col("watcher")).drop("watcher")


def get_pending_jobs(refresh_jobs: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the configured jobs that are not completed, with their ``attempt_count``."""
    joined = refresh_jobs.join(
        progress.withColumnRenamed("name", "job_name"), "job_name", "left"
    )
    return (
        joined.filter("completed IS NOT TRUE")
        .drop("completed")
        .fillna({"attempt_count": 0})
    )


def blocked_jobs(
    refresh_jobs: DataFrame, precedence: DataFrame, completed: DataFrame
) -> DataFrame:
    """Return the blocked jobs with their ``blocker_count`` and pipe-delimited ``blockers``."""
    completed_precedents = completed.selectExpr("job_name AS precedent_job_name")
    blockers = (
        skew_join(precedence, completed_precedents, "precedent_job_name", "left_anti")
        .groupBy("job_name")
        .agg(
            count("*").alias("blocker_count"),
            array_join(collect_sorted_names("precedent_job_name"), "|").alias(
                "blockers"
            ),
        )
    )
    return refresh_jobs.join(completed, "job_name", "left_anti").join(
        blockers, "job_name"
    )


def get_sharepoint_jobs(sources: DataFrame) -> DataFrame:
    """Return the distinct ``job_name`` values of jobs that read from SharePoint."""
    return (
        sources.filter(is_sharepoint("datasource_type")).select("job_name").distinct()
    )


def get_sharepoint_sites(sources: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``job_name`` and SharePoint ``datasource_connection``."""
    sharepoint_sources = sources.filter(is_sharepoint("datasource_type"))
    return sharepoint_sources.select("job_name", "datasource_connection").distinct()


def flag_throttled(
    jobs: DataFrame, sources: DataFrame, compare: Comparison = column
) -> DataFrame:
    """Add a ``throttled`` flag, true for jobs that read from SharePoint, to a table keyed by job."""
    job_names = sources.filter(is_sharepoint("datasource_type")).select(
        compare("job_name")
    )
    sharepoint_jobs = job_names.toDF("reader").distinct()
    joined = jobs.join(sharepoint_jobs, compare("job_name") == col("reader"), "left")
    return joined.selectExpr(*jobs.columns, "reader IS NOT NULL AS throttled")


def apply_throttle(
    ready_jobs: DataFrame, limit: int, order_by: Sequence[ColumnOrName] = QUEUE_ORDER
) -> DataFrame:
    """Return all unthrottled ready jobs plus the first ``limit`` jobs flagged as ``throttled``.

    Reads ``ready_jobs`` twice, so stage it first. Each task keeps only its top ``limit`` rows.
    """
    top_throttled = ready_jobs.filter("throttled").orderBy(*order_by).limit(limit)
    return ready_jobs.filter("NOT throttled").union(top_throttled)


def rank_per_site(ready_jobs: DataFrame, sources: DataFrame, limit: int) -> DataFrame:
    """Add each ready job's ``worst_rank`` across its site queues, and a ``released`` flag."""
    queued = skew_join(
        get_sharepoint_sites(sources), ready_jobs.select(*QUEUE_ORDER), "job_name"
    )
    ranked = running(
        queued, ["datasource_connection"], QUEUE_ORDER, so_far={"rank": total(lit(1))}
    )
    worst_ranks = ranked.groupBy("job_name").agg(F.max("rank").alias("worst_rank"))
    is_released = coalesce(col("worst_rank") <= limit, lit(True))
    return ready_jobs.join(worst_ranks, "job_name", "left").withColumn(
        "released", is_released
    )


def count_states_by_workspace(states: DataFrame) -> DataFrame:
    """Count jobs by state per workspace, with a grand total under a null ``workspace_id``."""
    exploded = states.selectExpr(
        "explode(array(workspace_id, NULL)) AS workspace_id", "state"
    )
    # A placeholder with a null state ensures the total row exists even if no job is configured.
    total_placeholder = states.sparkSession.sql(
        "SELECT NULL AS workspace_id, NULL AS state"
    )
    counts = (
        exploded.union(total_placeholder)
        .groupBy("workspace_id")
        .agg(
            expr("count(state) AS jobs"),
            expr("count_if(state = 'completed') AS completed"),
            expr("count_if(state != 'completed') AS pending"),
            expr("count_if(state = 'blocked') AS blocked"),
            expr("count_if(state = 'ready') AS ready"),
        )
    )
    return counts.selectExpr("*", "pending = 0 AS finished")


def backlog_by_priority(refresh_jobs: DataFrame, completed: DataFrame) -> DataFrame:
    """Count configured, deleted and pending jobs per priority, including unused priority levels."""
    jobs = refresh_jobs.join(
        completed.selectExpr("job_name", "true AS done"), "job_name", "left"
    )
    priority_range = refresh_jobs.sparkSession.range(
        PRIORITY_SCALE.start, PRIORITY_SCALE.stop, 1, 1
    )
    priorities = priority_range.selectExpr("int(id) AS priority")
    return (
        jobs.unionByName(priorities, allowMissingColumns=True)
        .groupBy("priority")
        .agg(
            col("priority").isin(*PRIORITY_SCALE).alias("on_scale"),
            count("job_name").alias("jobs"),
            count("deleted").alias("deleted_jobs"),
            expr("count(job_name) - count(done) AS pending"),
        )
    )


def compute_backlog_per_cycle(
    refresh_jobs: DataFrame, precedence: DataFrame, executions: DataFrame
) -> DataFrame:
    """Count configured jobs that ended completed, blocked or ready in each cycle with a success.

    Avoids a cross join of jobs and cycles. By default, a job is ready if it has no precedents and
    blocked otherwise. Only jobs that succeeded or had a precedent succeed in a cycle are
    evaluated, and their counts adjust those two baseline totals.
    """
    precedent_counts = precedence.groupBy("job_name").agg(
        count("*").alias("precedents")
    )
    jobs = (
        refresh_jobs.select("job_name")
        .join(precedent_counts, "job_name", "left")
        .fillna(0)
    )
    successes = executions.filter(
        "result = 'OK' AND end_time IS NOT NULL AND job_name IS NOT NULL"
    )
    completed = successes.select(
        "job_name", cycle_start("end_time").alias("cycle_start")
    ).distinct()
    completed_precedents = completed.withColumnRenamed("job_name", "precedent_job_name")
    satisfied_dependencies = skew_join(
        precedence, completed_precedents, "precedent_job_name"
    )
    affected_jobs = (
        completed.selectExpr("job_name", "cycle_start", "true AS own")
        .union(satisfied_dependencies.selectExpr("job_name", "cycle_start", "false"))
        .groupBy("job_name", "cycle_start")
        .agg(expr("bool_or(own) AS done"), expr("count_if(NOT own) AS served"))
    )
    counts = (
        affected_jobs.join(jobs, "job_name", "left")
        .groupBy("cycle_start")
        .agg(
            expr("count_if(done AND precedents IS NOT NULL) AS completed"),
            expr("count_if(done AND precedents = 0) AS roots_completed"),
            expr("count_if(NOT done AND served = precedents) AS released"),
        )
    )
    job_count = refresh_jobs.agg(count("*")).scalar()
    root_count = jobs.agg(expr("count_if(precedents = 0)")).scalar()
    ready_count = root_count - col("roots_completed") + col("released")
    blocked_count = job_count - col("completed") - ready_count
    return counts.select(
        "cycle_start",
        "completed",
        blocked_count.alias("blocked"),
        ready_count.alias("ready"),
    )
