"""Count active runs at each minute of a time axis.

A run is active from its start (inclusive) to its end (exclusive), or indefinitely if it has no
end. To avoid a range join between runs and points, each run emits +1 at its first point and -1
after its last. These deltas are partially aggregated before the shuffle, so all later steps,
including windows, see at most one row per job and point, regardless of the number of runs.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lead,
    least,
    lit,
    nullifzero,
)

from refreshops.functions.times import (
    MINUTE,
    as_utc,
    timestamp_ntz_lit,
    next_tick_index,
    to_local_time,
)
from refreshops.operators.joins import skew_join

MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class TimeAxis:
    """An axis of ``size`` zero-indexed points, one minute apart, displayed in ``zone`` time."""

    last: datetime
    zone: str = "UTC"
    size: int = MINUTES_PER_DAY

    @property
    def first(self) -> datetime:
        """The UTC time of point 0."""
        return as_utc(self.last) - (self.size - 1) * MINUTE

    def points(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``point`` with its local ``axis_datetime``."""
        local_time = to_local_time(
            timestamp_ntz_lit(self.first) + col("id") * lit(MINUTE), self.zone
        )
        indices = spark.range(self.size, numPartitions=1)
        return indices.select(
            col("id").alias("point"), local_time.alias("axis_datetime")
        )

    def next_point(self, time_col: str) -> Column:
        """Return the first point at or after ``time_col``, or ``size`` if null or past the axis."""
        return least(next_tick_index(self.first, time_col, MINUTE), lit(self.size))


def filter_by_start_hour(
    executions: DataFrame, zone: str, hour: int | None
) -> DataFrame:
    """Return runs that started in the given local hour on any day, or all runs if it is None."""
    if hour is None:
        return executions
    return executions.filter(F.hour(to_local_time("start_time", zone)) == hour)


def count_active_per_job(executions: DataFrame, axis: TimeAxis) -> DataFrame:
    """Count ``active`` runs per point and job, omitting zero counts."""
    intervals = _build_active_intervals(
        _compute_deltas_per_job(executions, axis), axis
    ).filter("active > 0")
    points = intervals.selectExpr(
        "explode(sequence(point, until - 1)) AS point", "job_name", "active"
    )
    timestamped = points.join(broadcast(axis.points(executions.sparkSession)), "point")
    return timestamped.select("axis_datetime", "job_name", "active")


def count_total_active(executions: DataFrame, axis: TimeAxis) -> DataFrame:
    """Count ``active`` runs and those that end in error at each point; zero counts become null."""
    deltas_by_point = _changes(executions, axis).groupBy("point")
    net_deltas = deltas_by_point.agg(
        F.sum("change").alias("active"),
        expr("sum(if(result = 'Error', change, 0)) AS active_failed"),
    )
    # An unpartitioned window is safe here: there is only one row per axis point.
    axis_window = Window.orderBy("point")
    running_totals = (
        nullifzero(F.sum(name).over(axis_window)).alias(name)
        for name in ("active", "active_failed")
    )
    all_points = axis.points(executions.sparkSession).join(net_deltas, "point", "left")
    return all_points.select("axis_datetime", *running_totals)


def build_activity_grid(
    executions: DataFrame, jobs: DataFrame, axis: TimeAxis
) -> DataFrame:
    """Build an array of per-point active run counts for each job in ``jobs`` with any activity."""
    deltas = skew_join(
        _compute_deltas_per_job(executions, axis), jobs, "job_name", "left_semi"
    )
    intervals_by_job = _build_active_intervals(deltas, axis).groupBy("job_name")
    return intervals_by_job.agg(
        expr("""concat(
                   array_repeat(0L, int(min(point))),
                   flatten(transform(
                       sort_array(collect_list(struct(point, until, active))),
                       s -> array_repeat(s.active, int(s.until - s.point))))
               ) AS active"""),
        expr("sum(if(active > 0, until - point, 0)) AS active_minutes"),
    )


def _changes(executions: DataFrame, axis: TimeAxis) -> DataFrame:
    overlapping_runs = executions.filter(
        (col("start_time") <= timestamp_ntz_lit(axis.last))
        & (isnull("end_time") | (col("end_time") > timestamp_ntz_lit(axis.first)))
    )
    intervals = overlapping_runs.withColumns(
        {"opens": axis.next_point("start_time"), "closes": axis.next_point("end_time")}
    )
    return intervals.filter("opens < closes").selectExpr(
        "job_name", "result", "stack(2, opens, 1, closes, -1) AS (point, change)"
    )


def _compute_deltas_per_job(executions: DataFrame, axis: TimeAxis) -> DataFrame:
    grouped_deltas = _changes(executions, axis).groupBy("job_name", "point")
    return grouped_deltas.agg(F.sum("change").alias("change"))


def _build_active_intervals(deltas: DataFrame, axis: TimeAxis) -> DataFrame:
    """Convert deltas into per-job ``[point, until)`` intervals with an ``active`` run count."""
    job_window = Window.partitionBy("job_name").orderBy("point")
    return deltas.select(
        "job_name",
        "point",
        lead("point", default=axis.size).over(job_window).alias("until"),
        F.sum("change").over(job_window).alias("active"),
    )
