"""Audits of the run log: overdue jobs, early starts, site concurrency and slow runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from refreshops.functions.times import cycle_start, micros_between, timestamp_ntz_lit
from refreshops.operators import runs
from refreshops.operators.joins import skew_join
from refreshops.operators.ordering import (
    max_aggregate,
    least,
    compute_lower_medians,
    running,
    total,
)
from refreshops.operators.readiness import get_sharepoint_sites
from refreshops.operators.runs import RUN_KEY
from refreshops.session import checkpoint, stage


def find_overdue_jobs(
    jobs: DataFrame,
    executions: DataFrame,
    as_of: datetime,
    stale_threshold: timedelta,
    stuck_threshold: timedelta,
) -> DataFrame:
    """Return jobs that are stale (no recent success) or have stuck runs (open for too long)."""
    is_success = (col("result") == "OK") & (col("end_time") <= timestamp_ntz_lit(as_of))
    is_overdue = (col("result") == "Ongoing") & (
        col("start_time") < timestamp_ntz_lit(as_of - stuck_threshold)
    )
    last_successes = (
        executions.filter(is_success).groupBy("job_name").agg(F.max("end_time"))
    )
    # Few runs are overdue. Staging gives Spark their actual size, so they can be broadcast.
    candidates = stage(executions.filter(is_overdue).select(*RUN_KEY).distinct())
    ended_runs = skew_join(
        executions.dropna(subset="end_time").select(*RUN_KEY),
        candidates,
        RUN_KEY,
        "left_semi",
    )
    stuck_counts = (
        candidates.join(ended_runs.distinct(), list(RUN_KEY), "left_anti")
        .groupBy("job_name")
        .count()
    )
    job_stats = last_successes.join(stuck_counts, "job_name", "full").toDF(
        "job_name", "last_ok_end", "stuck_runs"
    )
    is_stale = isnull("last_ok_end") | (
        col("last_ok_end") < timestamp_ntz_lit(as_of - stale_threshold)
    )
    jobs_with_stats = jobs.join(job_stats, "job_name", "left").fillna({"stuck_runs": 0})
    return jobs_with_stats.select(
        "job_name",
        "workspace_name",
        "last_ok_end",
        is_stale.alias("stale"),
        "stuck_runs",
    ).filter("stale OR stuck_runs > 0")


def find_early_starts(executions: DataFrame, precedence: DataFrame) -> DataFrame:
    """Return (run, precedent) pairs where the precedent had not yet succeeded in the run's cycle.

    A precedent's successes and its dependants' starts are merged into one timeline, where a running
    maximum gives the last success at each start. A join would pair every start with every success.

    Start events are shuffled with a numeric dependency ID, ``edge``, instead of the job name.
    Only the early starts are deduplicated and joined back to their names.
    """
    # Staging materializes the generated IDs so that every consumer sees the same values.
    edges = stage(precedence.withColumn("edge", monotonically_increasing_id()))
    # A success has a null edge, so it sorts before a start with the same timestamp. The partition
    # ID breaks ties between duplicates, so that a heavily duplicated row can span slices.
    timeline = running(
        _get_start_and_success_events(executions, edges).withColumn(
            "part", spark_partition_id()
        ),
        ["precedent_job_name"],
        ["at", "edge", "part"],
        so_far={"last_ok_end": max_aggregate(expr("if(edge IS NULL, at, NULL)"))},
    )
    is_early = isnull("last_ok_end") | (col("last_ok_end") < cycle_start("at"))
    starts = timeline.dropna(subset="edge").select("edge", "at", "last_ok_end")
    # Rebalance before deduplicating, so that no task holds both a sorted slice and a hash table.
    early_starts = starts.filter(is_early).hint("rebalance", "edge").distinct()
    return skew_join(early_starts, edges, "edge", may_broadcast=False).select(
        "job_name",
        col("at").alias("start_time"),
        "precedent_job_name",
        cycle_start("at").alias("cycle_start"),
        "last_ok_end",
    )


def compute_site_concurrency(
    executions: DataFrame, sources: DataFrame, limit: int
) -> DataFrame:
    """Compute each SharePoint site's peak concurrency, peak time and time spent above ``limit``."""
    site_col = "datasource_connection"
    site_runs = skew_join(
        executions.filter("end_time > start_time"),
        get_sharepoint_sites(sources).dropna(),
        "job_name",
    )
    deltas = (
        site_runs.groupBy(site_col, *RUN_KEY)
        .agg(F.max("end_time").alias("end_time"))
        .selectExpr(
            site_col,
            "stack(2, start_time, 1, end_time, -1) AS (at, change)",
            "xxhash64(job_name, start_time) AS run",
        )
    )
    # On timestamp ties, ends sort before starts, so back-to-back runs never count as overlapping.
    order_cols = ["at", "change", "run"]
    concurrency = running(
        deltas,
        [site_col],
        order_cols,
        so_far={"level": total("change")},
        ahead={"until": least("at")},
    )
    micros_over_limit = when(
        col("level") > limit, micros_between("at", "until")
    ).otherwise(0)
    return concurrency.groupBy(site_col).agg(
        expr("count_if(change > 0) AS runs"),
        F.max("level").alias("peak"),
        expr("min(struct(-level, at)).at AS peak_at"),
        F.sum(micros_over_limit).alias("micros_over_cap"),
    )


def find_slow_runs(executions: DataFrame, factor: int, min_runs: int) -> DataFrame:
    """Return successful runs that took more than ``factor`` times their job's exact median.

    Jobs with fewer than ``min_runs`` timed runs are excluded.
    """
    timed_runs = checkpoint(runs.get_timed_runs(executions))
    medians = compute_lower_medians(timed_runs, "job_name", "duration_micros").filter(
        col("size") >= min_runs
    )
    runs_with_median = skew_join(
        timed_runs, medians.toDF("job_name", "median_micros", "job_runs"), "job_name"
    )
    return runs_with_median.filter(
        col("duration_micros") > factor * col("median_micros")
    )


def _get_start_and_success_events(executions: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each precedent's success events (null ``edge``) and its dependants' start events.

    A single join against the run log finds both and drops successes of jobs with no dependants.
    """
    logged_runs = runs.filter_by_result(
        executions, ("OK", "Error", "Ongoing")
    ).selectExpr(*RUN_KEY, "if(result = 'OK', end_time, NULL) AS ok_end")
    precedents = edges.select("precedent_job_name").distinct()
    event_lookup = edges.unionByName(
        precedents.selectExpr("*", "precedent_job_name AS job_name"),
        allowMissingColumns=True,
    )
    events = skew_join(logged_runs, event_lookup, "job_name").selectExpr(
        "precedent_job_name", "if(edge IS NULL, ok_end, start_time) AS at", "edge"
    )
    return events.dropna(subset="at")
