"""Compute job readiness at every wave of a cycle from its recorded registrations.

Dispatching does not modify the inputs, so waves need not be computed sequentially. Each state is
valid over ``[wave, until)``, and only state changes are propagated along dependencies. A single
pass over the calls, dependencies and jobs therefore covers any number of waves.
"""

from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from refreshops.functions.times import HOUR, timestamp_ntz_lit, next_tick_index
from refreshops.operators.joins import skew_join
from refreshops.operators.log_updates import build_registered_runs
from refreshops.operators.readiness import QUEUE_ORDER, build_outcome_conditions
from refreshops.operators.runs import RUN_KEY

_INTERVAL_DELTAS_SQL = "stack(2, wave, 1, until, -1) AS (wave, change)"


@dataclass(frozen=True)
class WaveSchedule:
    """An hourly schedule of waves 0 through ``last_wave``, starting at ``cutoff``.

    Each window partition (a run or a job) contains at most one row per wave.
    """

    cutoff: datetime
    last_wave: int

    def __post_init__(self) -> None:
        if self.last_wave < 0:
            raise ValueError("a cycle has at least one wave")

    def run_versions(self, registrations: DataFrame) -> DataFrame:
        """Return one log row per run and wave with a registration, valid over ``[wave, until)``."""
        eligible = registrations.dropna(subset="start_time").filter(
            col("called_at") <= timestamp_ntz_lit(self.cutoff + self.last_wave * HOUR)
        )
        with_wave = eligible.withColumn(
            "wave", next_tick_index(self.cutoff, "called_at", HOUR).cast("int")
        )
        run_window = Window.partitionBy(*RUN_KEY).orderBy("wave")
        return build_registered_runs(with_wave, per=["wave"]).withColumns(
            {
                "created_at": F.min("created_at").over(run_window),
                "until": lead("wave", default=self.last_wave + 1).over(run_window),
            }
        )

    def pending_spells(
        self, jobs: DataFrame, precedence: DataFrame, runs: DataFrame
    ) -> DataFrame:
        """Return each job's pending intervals, with ``attempt_count`` and a ``ready`` flag."""
        job_window = Window.partitionBy("job_name").orderBy("wave")
        succeeded, failed = build_outcome_conditions(self.cutoff)
        outcome_deltas = (
            runs.filter(succeeded | failed)
            .withColumn("succeeded", succeeded)
            .selectExpr("job_name", "succeeded", _INTERVAL_DELTAS_SQL)
            .groupBy("job_name", "wave")
            .agg(
                expr("sum(if(succeeded, change, 0)) AS successes"),
                expr("sum(if(succeeded, 0, change)) AS attempts"),
            )
        )
        success_count = F.sum("successes").over(job_window)
        completion_delta = (success_count > 0).cast("int") - (
            success_count > col("successes")
        ).cast("int")
        job_deltas = outcome_deltas.select(
            "job_name", "wave", completion_delta.alias("done"), "attempts"
        )
        precedent_deltas = job_deltas.filter("done != 0").withColumnRenamed(
            "job_name", "precedent_job_name"
        )
        propagated_deltas = skew_join(
            precedence, precedent_deltas, "precedent_job_name"
        )
        all_deltas = (
            job_deltas.selectExpr("*", "0 AS waiting")
            .union(propagated_deltas.selectExpr("job_name", "wave", "0", "0", "-done"))
            .union(precedence.selectExpr("job_name", "0", "0", "0", "1"))
            .union(jobs.selectExpr("job_name", "0", "0", "0", "0"))
        )
        intervals = all_deltas.groupBy("job_name", "wave").agg(
            lead("wave", default=self.last_wave + 1).over(job_window).alias("until"),
            (F.sum(F.sum("done")).over(job_window) == 0).alias("pending"),
            (F.sum(F.sum("waiting")).over(job_window) == 0).alias("ready"),
            F.sum(F.sum("attempts")).over(job_window).alias("attempt_count"),
        )
        return jobs.join(
            intervals.filter("pending AND wave < until").drop("pending"), "job_name"
        )

    def pending_counts(self, intervals: DataFrame) -> list[int]:
        """Return the pending job count per wave, up to and including the first zero."""
        deltas = dict(
            intervals.selectExpr(_INTERVAL_DELTAS_SQL)
            .groupBy("wave")
            .sum("change")
            .collect()
        )
        counts = list(
            accumulate(deltas.get(wave, 0) for wave in range(self.last_wave + 1))
        )
        return counts[: counts.index(0) + 1] if 0 in counts else counts


def build_dispatch_lists(
    intervals: DataFrame, waves: range, throttle_limit: int
) -> DataFrame:
    """Return the ready jobs per wave, keeping only the first ``throttle_limit`` throttled jobs."""
    start = greatest("wave", lit(waves.start))
    end = least("until", lit(waves.stop))
    ready_intervals = intervals.filter(col("ready") & (start < end))
    ready = ready_intervals.withColumn("wave", explode(sequence(start, end - 1)))
    # Spark pushes the rank limit down, so each task shuffles only its top rows per wave.
    queue_position = row_number().over(Window.partitionBy("wave").orderBy(*QUEUE_ORDER))
    ranked = ready.filter("throttled").withColumn("place", queue_position)
    released = ranked.filter(col("place") <= throttle_limit).drop("place")
    return ready.filter("NOT throttled").union(released)
