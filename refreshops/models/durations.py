"""Predict refresh durations.

Log duration is modeled as a per-job level plus an effect for the cycle's weekday. Both are medians,
which makes them robust to a few very slow runs. Jobs with no run history fall back to the level of
their item type.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    get,
    greatest,
    least,
    lit,
    log1p,
    rint,
    zeroifnull,
)

from refreshops.functions import ColumnOrName
from refreshops.functions.times import cycle_start
from refreshops.operators.joins import skew_join
from refreshops.session import stage

# An effect estimated from this many jobs is halved; with fewer it shrinks further towards zero.
_SHRINKAGE_STRENGTH = 10
# Quantization steps per unit of ln(1 + seconds) in levels and effects. One step is about 0.1%.
_STEPS_PER_UNIT = 1000


@dataclass(frozen=True)
class DurationModel:
    """Duration model with a per-job ``level`` in ``jobs`` and global parameters in ``overall``.

    ``overall`` has one row. Both include a ``baseline`` for comparison: the median training run.
    """

    jobs: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame, refresh_jobs: DataFrame) -> "DurationModel":
        """Fit the model on runs with ``job_name``, ``start_time`` and ``actual_seconds``."""
        log_duration = log1p("actual_seconds") * _STEPS_PER_UNIT
        training = runs.select("job_name", _weekday(), log_duration.alias("size"))
        effects = lit(_estimate_weekday_effects(training))
        job_stats = stage(
            training.groupBy("job_name").agg(
                _quantized_median(col("size") - get(effects, "weekday")).alias("level"),
                _quantized_median("size").alias("baseline"),
            )
        )
        with_type = job_stats.join(
            refresh_jobs.select("job_name", "object_type"), "job_name", "full"
        )
        type_levels = with_type.groupBy("object_type").agg(
            _quantized_median("level").alias("type_level")
        )
        jobs = skew_join(with_type, type_levels, "object_type", "left").selectExpr(
            "job_name", "coalesce(level, type_level) AS level", "baseline"
        )
        overall = training.agg(
            zeroifnull(_quantized_median("size")).alias("baseline")
        ).select(
            zeroifnull(job_stats.agg(_quantized_median("level")).scalar()).alias(
                "level"
            ),
            "baseline",
            effects.alias("weekday_effects"),
        )
        return cls(jobs, overall)

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` and ``baseline_seconds`` based on job name and start time."""
        overall = self.overall.first()
        level = coalesce("level", lit(overall.level))
        log_duration = level + get(lit(overall.weekday_effects), _weekday())
        return skew_join(runs, self.jobs, "job_name", "left").select(
            *runs.columns,
            _log_duration_to_seconds(log_duration).alias("predicted_seconds"),
            _log_duration_to_seconds(coalesce("baseline", lit(overall.baseline))).alias(
                "baseline_seconds"
            ),
        )


def score(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ln(1 + seconds) for the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS runs",
        "avg(abs(log1p(predicted_seconds) - log1p(actual_seconds))) AS model_error",
        "avg(abs(log1p(baseline_seconds) - log1p(actual_seconds))) AS baseline_error",
    )


def _weekday() -> Column:
    return F.weekday(cycle_start("start_time")).alias("weekday")


def _log_duration_to_seconds(log_duration: Column) -> Column:
    return greatest(expm1(log_duration / _STEPS_PER_UNIT), lit(0.0))


def _quantized_median(column: ColumnOrName) -> Column:
    """Return the median of the rounded values, clamped to the input range, regardless of row order.

    Spark keeps one counter per distinct value, and 10,000 years span fewer than 27,000 steps,
    so memory stays bounded even for a job with billions of runs.
    """
    median = F.median(rint(column).cast("int"))
    return least(greatest(median, F.min(column)), F.max(column))


def _estimate_weekday_effects(training: DataFrame) -> list[float]:
    """Return seven offsets, Monday first. Jobs are weighted equally, regardless of run count."""
    job_window = Window.partitionBy("job_name")
    job_offsets = (
        training.groupBy("job_name", "weekday")
        .agg(avg(rint("size")).alias("size"))
        .select(
            "weekday",
            (col("size") - avg("size").over(job_window)).alias("offset"),
            count("*").over(job_window).alias("days"),
        )
        .filter("days > 3")
    )
    shrinkage = count("*") / (count("*") + _SHRINKAGE_STRENGTH)
    effects = dict(
        job_offsets.groupBy("weekday")
        .agg(_quantized_median("offset") * shrinkage)
        .collect()
    )
    return [effects.get(weekday, 0.0) for weekday in range(7)]
