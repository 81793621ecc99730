"""Spark session setup and reliable checkpoints that survive executor loss."""

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from refreshops.files import Folder

T = TypeVar("T")

# Below these thresholds, the overhead of an extra task or shuffle outweighs the benefit.
ROWS_PER_TASK = 100_000
BYTES_PER_TASK = 1 << 20

SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Detect skew at any partition count, and split skewed partitions at lower thresholds.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse generated code; the default codegen cache is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STAGED_TABLES: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = WeakKeyDictionary()


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs, which also run in any caller-provided one."""
    settings = {**SESSION_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_fanout_partitions(spark: SparkSession) -> int:
    """Return the partition count to use when repartitioning before a fan-out."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores if is_local_session(spark) else max(cores, get_shuffle_partitions(spark))
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not is_local_session(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="refreshops-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in the checkpoint directory.

    Iterative jobs use this instead of ``checkpoint``. A checkpoint inherits its plan's size
    estimate, which multiplies with every join until query planning stalls. A table has an accurate
    size for join selection and task sizing. The table is deleted when the application exits.
    """
    return stage_and_count(df)[0]


def stage_and_count(df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Stage ``df`` and count the rows matching a SQL condition in the same pass."""
    spark = df.sparkSession
    folder = Folder(spark, get_checkpoint_dir(spark))
    scratch = folder.new_scratch()
    observation = Observation()
    count_exprs = expr("count(*) AS size"), expr(f"count_if({condition}) AS matches")
    df.observe(observation, *count_exprs).write.parquet(folder.path(scratch))
    metrics = observation.get
    num_partitions = 1 + max(
        metrics["size"] // ROWS_PER_TASK, folder.size(scratch) // BYTES_PER_TASK
    )
    staged_df = (
        spark.read.schema(df.schema)
        .parquet(folder.path(scratch))
        .coalesce(num_partitions)
    )
    _STAGED_TABLES[staged_df] = folder, scratch
    return staged_df, metrics["matches"]


def unstage(staged_df: DataFrame) -> None:
    """Delete a scratch table created by ``stage``. Call only once nothing will read it again."""
    folder, scratch = _STAGED_TABLES.pop(staged_df)
    folder.drop_scratch(scratch)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    row = lit(None).cast(schema.toNullable()).alias("row")
    return spark.range(1).select(row).select("row.*").limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
