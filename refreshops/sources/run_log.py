"""Partitioning for working copies of the run log, so readers and writers can prune old dates.

Spark does no data skipping for filters on a ``timestamp_ntz`` column. The log is therefore
partitioned by ``start_date`` and then by ``lingers``, which flags runs that have no start or end
time, or that end more than one calendar day after they start. For old dates, only these runs can
still affect a later cycle.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from refreshops.functions.times import DAY, as_utc, extract_date
from refreshops.sources.store import TableChange

PARTITION_COLUMNS = ("start_date", "lingers")
# Minimum average rows per output file for the log to be written without a shuffle.
ROWS_PER_FILE = 10_000

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_partitioned(stored_log: DataFrame) -> bool:
    """Return whether the log was read from a partitioned copy."""
    return set(PARTITION_COLUMNS) <= set(stored_log.columns)


def since(stored_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Prune the partitions in which all runs started and ended before ``cutoff``."""
    if not is_partitioned(stored_log):
        return stored_log
    return stored_log.filter(
        col("lingers") | (col("start_date") >= as_utc(cutoff).date() - DAY)
    )


def collect_start_dates(rows: DataFrame) -> set[str]:
    """Collect the distinct start dates. The result is small: at most one value per calendar day."""
    return {
        day
        for (day,) in rows.select(_to_partition_value("start_time"))
        .distinct()
        .collect()
    }


def filter_by_start_dates(stored_log: DataFrame, days: Collection[str]) -> DataFrame:
    """Filter a partitioned log to the given start dates."""
    return stored_log.filter(_to_partition_value("start_date").isin([*days]))


def watched(executions: DataFrame, layout: Observation) -> DataFrame:
    """Attach the ``layout`` observation to record the row count and estimated output file count."""
    file_id = xxhash64(spark_partition_id(), *PARTITION_COLUMNS)
    metrics = expr("count(*) AS rows"), expr("approx_count_distinct(_file) AS files")
    observed = (
        _add_partition_columns(executions)
        .withColumn("_file", file_id)
        .observe(layout, *metrics)
    )
    return observed.select(*executions.columns)


def is_clustered_by_day(layout: Observation) -> bool:
    """Return whether a partitioned write can skip the shuffle without creating many small files.

    This is typical of a log that was appended to over time. Call only after an action has run on
    the DataFrame returned by ``watched``.
    """
    metrics = layout.get
    return metrics["rows"] >= ROWS_PER_FILE * max(metrics["files"], 1)


def rebalance_by_day(executions: DataFrame) -> DataFrame:
    """Rebalance each day's rows into few tasks, splitting days that are too large for one task."""
    return (
        _add_partition_columns(executions)
        .hint("rebalance", *PARTITION_COLUMNS)
        .select(*executions.columns)
    )


def writing(executions: DataFrame, days: Collection[str] | None = None) -> TableChange:
    """Build a change that overwrites the whole log, or only the partitions for ``days``."""
    return writing_in_place(rebalance_by_day(executions), days)


def writing_in_place(
    executions: DataFrame, days: Collection[str] | None = None
) -> TableChange:
    """Like ``writing``, but without the shuffle: each task writes files for the days it contains."""
    sorted_log = _add_partition_columns(executions).sortWithinPartitions(
        *PARTITION_COLUMNS, "start_time"
    )
    should_keep = (
        None if days is None else lambda part: part.rpartition("=")[2] not in days
    )
    return TableChange(sorted_log, should_keep, partition_by=PARTITION_COLUMNS)


def _add_partition_columns(executions: DataFrame) -> DataFrame:
    start_date = extract_date("start_time")
    is_long_or_incomplete = coalesce(
        datediff(extract_date("end_time"), start_date) > 1, lit(True)
    )
    return executions.withColumns(
        {"start_date": start_date, "lingers": is_long_or_incomplete}
    )


def _to_partition_value(time_column: str) -> Column:
    return coalesce(extract_date(time_column).cast("string"), lit(_NULL_PARTITION))
