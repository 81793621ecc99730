"""Approximate run log statistics from fixed-size sketches that merge across tasks and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
)

from refreshops.functions.statuses import FAILURE_RESULTS
from refreshops.functions.times import extract_date
from refreshops.operators import runs

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers take 8 KB and count distinct values with a standard error of 0.8 percent.
HLL_PRECISION = 14
DAYS_PER_WEEK = 7


def estimate_duration_quantiles(executions: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 duration of successful runs per item type and day."""
    timed_rows = runs.get_timed_rows(executions)
    summaries = timed_rows.groupBy(
        "object_type", extract_date("start_time").alias("start_date")
    ).agg(
        count("*").alias("runs"),
        percentile_approx(
            "duration_micros", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
        ).alias("at"),
    )
    return summaries.selectExpr(
        "* EXCEPT (at)",
        "at[0] AS p50_micros",
        "at[1] AS p95_micros",
        "at[2] AS p99_micros",
    )


def daily_job_sketches(executions: DataFrame) -> DataFrame:
    """Return each day's run count and a HyperLogLog ``sketch`` of the jobs that ran."""
    runs_by_day = executions.filter(runs.HAS_STARTED).groupBy(
        extract_date("start_time").alias("start_date")
    )
    # Hash the job name first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("job_name"), HLL_PRECISION)
    return runs_by_day.agg(count("*").alias("runs"), sketch.alias("sketch"))


def estimate_active_jobs(sketches: DataFrame) -> DataFrame:
    """Estimate distinct jobs per day and trailing 7-day window, using only the daily sketches."""
    windowed_sketches = sketches.selectExpr(
        "*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS days_on"
    )
    estimates = windowed_sketches.groupBy(
        date_add("start_date", "days_on").alias("start_date")
    ).agg(
        expr("sum(if(days_on = 0, runs, NULL)) AS runs"),
        expr(
            "hll_sketch_estimate(hll_union_agg(if(days_on = 0, sketch, NULL))) AS jobs_day"
        ),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS jobs_week"),
    )
    return estimates.dropna(subset="runs")


def find_frequent_errors(executions: DataFrame, min_share: float) -> DataFrame:
    """Return failure messages that make up at least ``min_share`` of the total, with their counts.

    Most messages are long and occur once. Counting 64-bit fingerprints first keeps their text out
    of the shuffle; only the few frequent ones are then joined back and counted by their full text.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    failures = runs.filter_by_result(executions, FAILURE_RESULTS).filter(
        "error_message != ''"
    )
    messages = failures.select(
        "error_message", xxhash64("error_message").alias("fingerprint")
    )
    fingerprint_counts = messages.groupBy("fingerprint").count()
    total_failures = fingerprint_counts.agg(F.sum("count")).scalar()
    frequent_fingerprints = fingerprint_counts.withColumn(
        "total_failures", total_failures
    ).filter(col("count") / col("total_failures") >= min_share)
    # At most 1 / min_share fingerprints can meet the threshold, which bounds the broadcast size.
    message_counts = (
        messages.join(broadcast(frequent_fingerprints), "fingerprint")
        .groupBy("error_message")
        .agg(
            count("*").alias("estimated_count"),
            F.max("total_failures").alias("total_failures"),
        )
    )
    return message_counts.filter(
        col("estimated_count") / col("total_failures") >= min_share
    )
