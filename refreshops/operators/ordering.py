"""Row numbering, running totals and exact medians for groups of any size.

A window function processes each group in a single task, or the whole table if unpartitioned.
These operators range-partition the rows into slices of similar size instead, so a large group
spans many tasks. Each slice is processed independently, then merged with partial aggregates from
the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    count,
    desc,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from refreshops.functions import ColumnOrName
from refreshops.session import checkpoint, is_local_session, get_shuffle_partitions

_LOCAL_SLICE_COUNT = 32


class MergeableAggregate(NamedTuple):
    """An aggregate over a value, with a function that merges two partial results."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    value: ColumnOrName


def total(col: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(
        F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), col
    )


def least(col: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum that ignores nulls."""
    return MergeableAggregate(F.min, F.least, col)


def max_aggregate(col: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum that ignores nulls."""
    return MergeableAggregate(F.max, greatest, col)


def running(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    so_far: Mapping[str, MergeableAggregate] | None = None,
    ahead: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over each group in ascending ``order``, nulls first.

    ``so_far`` covers the preceding rows and the current row; ``ahead`` covers the following rows.
    Ties cannot be split across slices, so ``group`` and ``order`` should form a unique key.
    """
    slice_count = _get_slice_count(rows.sparkSession)
    sliced = _assign_slice_ids(rows.repartitionByRange(slice_count, *group, *order))

    # Each aggregate is used three times: for a group's partial result per slice, to accumulate
    # those results across the group's other slices, and for the running value within a slice.
    partial_aggs = []
    carry_exprs = {}
    output_exprs = {}
    for aggregates, direction, frame_end in ((so_far, asc, 0), (ahead, desc, -1)):
        across_slices = Window.partitionBy(*group).orderBy(direction("_slice"))
        within_slice = Window.partitionBy("_slice", *group).orderBy(
            *map(direction, order)
        )
        for name, (aggregate, merge, value) in (aggregates or {}).items():
            partial_aggs.append(aggregate(value).alias(name))
            carry_exprs[name] = aggregate(name).over(
                across_slices.rowsBetween(Window.unboundedPreceding, -1)
            )
            local_agg = aggregate(value).over(
                within_slice.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            output_exprs[name] = merge(local_agg, F.col(name))

    # Only the first and last groups of a slice can span other slices, so at most two rows per
    # shuffle partition are broadcast, regardless of data size.
    join_key = struct("_slice", *group).alias("_place")
    carryovers = (
        sliced.groupBy("_slice", *group)
        .agg(*partial_aggs)
        .select(join_key, *(expr.alias(name) for name, expr in carry_exprs.items()))
        .dropna(how="all", subset=list(carry_exprs))
    )
    # By default the window would hash-partition the slices, assigning several to some tasks.
    repartitioned = sliced.repartitionById(slice_count, "_slice")
    joined = repartitioned.select("*", join_key).join(
        broadcast(carryovers), "_place", "left"
    )
    return joined.withColumns(output_exprs).drop("_place", "_slice")


def add_row_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort the rows and prepend ``output_col`` with consecutive row numbers starting at 1."""
    with_ids = rows.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    sliced = _assign_slice_ids(with_ids)
    # One offset row per shuffle partition, since IDs are consecutive within a partition.
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_slice"))
    offsets = sliced.groupBy("_slice").agg(
        (cumulative_count - F.max("_place")).alias("_shift")
    )
    with_offsets = sliced.join(broadcast(offsets), "_slice")
    return with_offsets.select(
        F.expr("_place + _shift").alias(output_col), *rows.columns
    )


def compute_lower_medians(rows: DataFrame, group: str, value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` (the lower of two middle values) and its ``size``."""
    counts = rows.groupBy(group, value_col).count()
    running_counts = running(
        counts,
        [group],
        [value_col],
        so_far={"up_to": total("count")},
        ahead={"above": total("count")},
    )
    median_rows = running_counts.filter(
        "up_to >= above AND up_to - count < above + count"
    )
    return median_rows.selectExpr(
        group, f"{value_col} AS median", "up_to + above AS size"
    )


def get_last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), using map-side aggregation."""
    return _pick_row_per_key(rows, key, order, F.max)


def get_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), using map-side aggregation."""
    return _pick_row_per_key(rows, key, order, F.min)


def _get_slice_count(spark: SparkSession) -> int:
    """Return an explicit partition count for range partitioning.

    Without one, Spark would coalesce slices by compressed size and recombine a large group.
    """
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, _LOCAL_SLICE_COUNT)
        if is_local_session(spark)
        else num_partitions
    )


def _assign_slice_ids(range_partitioned: DataFrame) -> DataFrame:
    """Add each row's partition ID as ``_slice``.

    Spark samples the data to choose range boundaries; the checkpoint fixes them for all consumers.
    """
    return checkpoint(range_partitioned.withColumn("_slice", spark_partition_id()))


def _pick_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order)]
    aggregated = rows.groupBy(*key).agg(
        agg_fn(struct(*order, *other_cols)).alias("_row")
    )
    return aggregated.select(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )
