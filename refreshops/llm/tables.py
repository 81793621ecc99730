"""Helpers for reading corpus tables and joining results back onto their wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from refreshops.files import Folder
from refreshops.operators.joins import skew_join
from refreshops.session import BYTES_PER_TASK, get_shuffle_partitions, stage_and_count

# A join side is broadcast only if its size, estimated after materializing it, is within this limit.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a single file too small for Spark to split."""
    folder = Folder(spark, data_dir)
    filename = f"{name}.parquet"
    df = spark.read.parquet(folder.path(filename))
    if folder.is_file(filename):
        parallelism = spark.sparkContext.defaultParallelism
        task_count = folder.size(filename) // BYTES_PER_TASK
        if 1 < task_count <= 4 * parallelism:
            return df.repartition(min(task_count, parallelism))
    return df


def size_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Materialize and join ``right``, broadcasting it if small to avoid shuffling ``left``.

    Otherwise both sides are shuffled and hot keys are split. ``extra_bytes`` is the per-row size of
    any string and array columns in ``right``.
    """
    right, row_count = stage_and_count(right)
    estimated_bytes = row_count * _BYTES_PER_ROW
    if extra_bytes is not None and 0 < estimated_bytes <= BROADCAST_BYTES:
        estimated_bytes += right.agg(F.sum(extra_bytes)).first()[0] or 0
    if estimated_bytes <= BROADCAST_BYTES:
        return left.join(broadcast(right), on, how)
    if estimated_bytes <= BROADCAST_BYTES * get_shuffle_partitions(left.sparkSession):
        # Each partition fits in a hash table, so a shuffle hash join avoids sorting the wide rows.
        right = right.hint("shuffle_hash")
    return skew_join(left, right, on, how)


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return rows whose ``key`` is not in ``ids``, using null-safe equality."""
    return _null_safe_join_ids(df, ids, key, "left_anti")


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return rows whose ``key`` is in ``ids``, using null-safe equality."""
    return _null_safe_join_ids(df, ids, key, "left_semi")


def _null_safe_join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    # Wrapping in structs makes nulls compare equal and avoids collisions with the caller's columns.
    join_key = struct(key).alias("id")
    wrapped = df.select(join_key, struct("*").alias("row"))
    return size_aware_join(wrapped, ids.select(join_key), "id", how).select("row.*")
