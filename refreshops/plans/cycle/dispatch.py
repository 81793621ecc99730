"""Build the dispatch list for a single wave, using the default or alternative rules.

The cycle starts at the cutoff, resolved in this order: the ``cutoff`` argument, the stored
override, then 22:00 UTC on the day before ``as_of``.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from refreshops.functions import column
from refreshops.functions.statuses import SUCCESS_RESULTS
from refreshops.functions.text import Comparison, name_key
from refreshops.functions.times import timestamp_ntz_lit
from refreshops.operators import readiness
from refreshops.operators.ordering import add_row_numbers
from refreshops.operators.readiness import JOB_COLUMNS, QUEUE_ORDER
from refreshops.session import stage, stage_and_count
from refreshops.settings import AS_OF, THROTTLE_LIMIT
from refreshops.sources import DataDir, Tables, TableStore
from refreshops.sources.tables import create_single_row_df

log = logging.getLogger(__name__)


def ready_queue(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
    throttle_limit: int = THROTTLE_LIMIT,
) -> DataFrame:
    """Build the wave's dispatch list of ready jobs, throttling those that read from SharePoint.

    Jobs are ordered by failed attempts, priority and name. Overwrites ``ready_queue`` and
    ``wave_status``; the latter holds the pending job count, and the cycle ends when it reaches 0.
    """
    tables = Tables(spark, data_dir)
    cutoff = tables.cutoff(as_of, cutoff)
    pending = compute_dispatch_states(tables, cutoff).filter("state != 'completed'")
    return write_queue(TableStore(spark, out_dir), pending, cutoff, throttle_limit)[1]


def ready_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """List all ready jobs before throttling, flagging those subject to the throttle."""
    tables = Tables(spark, data_dir)
    states = compute_dispatch_states(tables, tables.cutoff(as_of, cutoff))
    return states.filter("state = 'ready'").drop("state")


def ready_queue_case_blind(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
    throttle_limit: int = THROTTLE_LIMIT,
) -> DataFrame:
    """Build the dispatch list, ignoring case and trailing spaces in string comparisons."""
    tables = Tables(spark, data_dir)
    ready = compute_dispatch_states(
        tables, tables.cutoff(as_of, cutoff), name_key
    ).filter("state = 'ready'")
    return readiness.apply_throttle(
        stage(ready.select("job_name", "priority", "attempt_count", "throttled")),
        throttle_limit,
        ["attempt_count", "priority", name_key("job_name"), "job_name"],
    )


def ready_queue_guarded(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """List ready jobs, with safeguards that allow the cycle to terminate.

    Deleted jobs are excluded, a job is marked exhausted after ``max_attempts`` failures, and a
    flow's ``Success`` result counts as completion so its dependants are not blocked indefinitely.
    """
    tables = Tables(spark, data_dir)
    cutoff = tables.cutoff(as_of, cutoff)
    recent_runs = tables.runs_since(cutoff)
    progress = readiness.compute_cycle_progress(
        recent_runs, cutoff, success_results=SUCCESS_RESULTS
    )
    active_jobs = tables["refresh_jobs"].filter("deleted IS NULL")
    states = readiness.compute_job_states(
        active_jobs, tables["refresh_job_precedence"], progress
    )
    state = when(col("attempt_count") >= max_attempts, "exhausted").otherwise("ready")
    ready = states.filter("state = 'ready'")
    return ready.select("job_name", "priority", "attempt_count", state.alias("state"))


def ready_per_source_cap(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: datetime = AS_OF,
    cutoff: datetime | None = None,
    throttle_limit: int = THROTTLE_LIMIT,
) -> DataFrame:
    """Throttle per SharePoint site, releasing jobs within the limit for every site they read."""
    ready = ready_jobs(spark, data_dir, as_of, cutoff)
    queue = stage(ready.select("job_name", "priority", "attempt_count"))
    sources = Tables(spark, data_dir)["refresh_job_sources"]
    return readiness.rank_per_site(queue, sources, throttle_limit)


def write_queue(
    store: TableStore, states: DataFrame, cutoff: datetime, throttle_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Commit ``ready_queue`` and ``wave_status``, and return the staged states and the queue."""
    states, pending_count = stage_and_count(states, "state != 'completed'")
    released = readiness.apply_throttle(
        states.filter("state = 'ready'"), throttle_limit
    )
    store.commit(
        ready_queue=add_row_numbers(
            released.drop("state", "throttled"), QUEUE_ORDER, "position"
        ),
        wave_status=create_single_row_df(
            store.spark, cutoff_utc=timestamp_ntz_lit(cutoff), pending=pending_count
        ),
    )
    log.info("%d jobs are pending in the cycle that began at %s", pending_count, cutoff)
    return states, store.read("ready_queue")


def compute_dispatch_states(
    tables: Tables, cutoff: datetime, compare: Comparison = column
) -> DataFrame:
    """Return each configured job with its ``state``, ``attempt_count`` and ``throttled`` flag."""
    progress = readiness.compute_cycle_progress(
        tables.runs_since(cutoff), cutoff, compare=compare
    )
    jobs = tables["refresh_jobs"].select(*JOB_COLUMNS)
    states = readiness.compute_job_states(
        jobs, tables["refresh_job_precedence"], progress, compare
    )
    return readiness.flag_throttled(states, tables["refresh_job_sources"], compare)
