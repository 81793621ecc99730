"""Run all waves of a cycle and manage its cutoff override."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from refreshops.functions.times import as_utc, timestamp_ntz_lit
from refreshops.operators import calls, readiness
from refreshops.operators.runs import RUN_KEY
from refreshops.operators.waves import WaveSchedule, build_dispatch_lists
from refreshops.session import stage
from refreshops.settings import NEXT_CYCLE, THROTTLE_LIMIT
from refreshops.sources import DataDir, Tables, TableStore
from refreshops.sources.store import append_or_upsert
from refreshops.sources.tables import create_empty_table, create_single_row_df

log = logging.getLogger(__name__)

_DISPATCH_COLUMNS = ("wave", "job_name", "priority", "attempt_count", "pending")


def refresh_cycle_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    cutoff: datetime = NEXT_CYCLE,
    max_hours: int = 12,
    throttle_limit: int = THROTTLE_LIMIT,
) -> DataFrame:
    """Run a cycle over the recorded registrations, one wave per hour until no jobs are pending.

    ``refresh_cutoff`` holds the cutoff while the cycle runs and is cleared on success or failure.
    Each wave makes one commit in the cycle's subdirectory, upserting its new registrations into
    ``executions`` and appending its dispatch list to ``dispatch`` and its pending count to
    ``waves``. An interrupted cycle resumes from the next wave.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, out_dir)
    cycle_store = TableStore(
        spark, store.folder.path(f"cycle-{as_utc(cutoff):%Y%m%dT%H%M%S}")
    )
    schedule = WaveSchedule(as_utc(cutoff), last_wave=max_hours)
    store.replace(
        "refresh_cutoff",
        create_single_row_df(spark, cutoff_utc=timestamp_ntz_lit(cutoff)),
    )
    try:
        if (
            first_wave := _find_first_unfinished_wave(cycle_store, schedule)
        ) is not None:
            _run_waves(tables, cycle_store, schedule, first_wave, throttle_limit)
    finally:
        store.replace("refresh_cutoff", create_empty_table(spark, "refresh_cutoff"))
    return cycle_store.read("dispatch")


def cycle_cutoffs(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return each cutoff's effective period and write the current cutoff to ``refresh_cutoff``."""
    tables = Tables(spark, data_dir)
    current_cutoff = calls.get_current_cutoff(
        tables["log_calls"], tables.stored_cutoff()
    )
    TableStore(spark, out_dir).replace("refresh_cutoff", current_cutoff)
    return calls.build_cutoff_periods(tables["log_calls"])


def _find_first_unfinished_wave(
    cycle_store: TableStore, schedule: WaveSchedule
) -> int | None:
    if not cycle_store.exists("waves"):
        return 0
    latest = cycle_store.read("waves").orderBy(desc("wave")).first()
    return (
        latest.wave + 1 if latest.pending and latest.wave < schedule.last_wave else None
    )


def _run_waves(
    tables: Tables,
    cycle_store: TableStore,
    schedule: WaveSchedule,
    first_wave: int,
    throttle_limit: int,
) -> None:
    versions = stage(
        schedule.run_versions(
            calls.filter_valid_calls(tables["log_calls"], ["register"])
        )
    )
    jobs = tables["refresh_jobs"].select("job_name", "priority")
    jobs = readiness.flag_throttled(jobs, tables["refresh_job_sources"])
    intervals = stage(
        schedule.pending_spells(jobs, tables["refresh_job_precedence"], versions)
    )
    pending_counts = schedule.pending_counts(intervals)
    remaining_waves = range(first_wave, len(pending_counts))

    pending_col = lit(pending_counts).cast("array<bigint>")[col("wave")]
    released = build_dispatch_lists(
        intervals, remaining_waves, throttle_limit
    ).withColumn("pending", pending_col)
    wave_ids = cycle_store.spark.range(
        remaining_waves.start, remaining_waves.stop, numPartitions=1
    ).selectExpr("int(id) AS wave")
    cycle_store.commit_in_turn(
        "wave",
        remaining_waves,
        executions=append_or_upsert(
            versions.filter(col("wave").isin(*remaining_waves)).drop("until"), RUN_KEY
        ),
        dispatch=append_or_upsert(
            released.select(*_DISPATCH_COLUMNS).hint("rebalance", "wave")
        ),
        waves=append_or_upsert(wave_ids.withColumn("pending", pending_col)),
    )
    log.info(
        "jobs pending from wave %d on: %s", first_wave, pending_counts[first_wave:]
    )
