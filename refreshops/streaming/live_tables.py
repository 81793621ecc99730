"""Streaming jobs. Each returns a snapshot of its table after processing the available files.

The jobs apply the batch operators to a stream, so late data, duplicate deliveries and micro-batch
boundaries do not affect the result. See ``StreamRun`` for ``out_dir`` and ``every``.

A streaming table reflects only the data received from its feed. If a batch job has an equivalent
table, the streaming one is named ``live_...`` so that it never shadows or overwrites it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refreshops.functions.times import MINUTE
from refreshops.operators import attempts, calls, configuration, polls, readiness, runs
from refreshops.operators.joins import skew_join
from refreshops.operators.log_updates import build_registered_runs
from refreshops.operators.ordering import get_last_per_key
from refreshops.operators.runs import RUN_KEY
from refreshops.operators.state_updates import merge_states, compute_state_changes
from refreshops.session import checkpoint, stage
from refreshops.settings import NEXT_CYCLE
from refreshops.sources import DataDir
from refreshops.sources.store import TOMBSTONE_COLUMN
from refreshops.sources.tables import create_empty_table
from refreshops.streaming.runner import StreamRun


def stream_register_runs(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``live_executions`` run log from the latest run in each history response.

    Unparseable responses are written to ``live_unreadable_polls``.
    """
    stream = StreamRun(spark, data_dir, out_dir, every)
    responses = polls.parse_history_responses(stream.feed("run_polls"))
    latest_runs = polls.extract_latest_runs(responses).filter(
        "has_run AND start_time IS NOT NULL"
    )
    stream.keep(
        "live_executions",
        build_registered_runs(polls.to_registrations(latest_runs)),
        RUN_KEY,
    )
    stream.keep("live_unreadable_polls", polls.unreadable(responses), ["poll_id"])
    run_log = stream.run().read("live_executions")
    return run_log.select(
        *RUN_KEY, "execution_id", "end_time", "result", "error_message", "created_at"
    )


def stream_latest_state(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each job's state in ``live_jobs`` from flow calls and registrations in any order."""
    stream = StreamRun(spark, data_dir, out_dir, every)

    def process_batch(changes: DataFrame) -> None:
        states = merge_states(create_empty_table(changes.sparkSession, "jobs"), changes)
        stream.store.upsert("live_jobs", states, ["job_name"])

    valid_calls = calls.filter_valid_calls(stream.feed("log_calls"), calls.RUN_ACTIONS)
    stream.on_changes("live_jobs", compute_state_changes(valid_calls), process_batch)
    return stream.run().read("live_jobs")


def stream_run_counts(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``run_counts``: the number of runs started per minute and how many of them failed."""
    stream = StreamRun(spark, data_dir, out_dir, every)
    stream.keep(
        "run_counts",
        runs.count_starts_per_minute(stream.feed("executions")),
        ["minute_start"],
    )
    return stream.run().read("run_counts")


def stream_run_pairing(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``paired_runs`` by matching flow start and end events, retaining unmatched ones."""
    stream = StreamRun(spark, data_dir, out_dir, every)
    valid_calls = calls.filter_valid_calls(stream.feed("log_calls"), calls.FLOW_ACTIONS)
    stream.keep(
        "paired_runs", calls.paired_runs(valid_calls), ["execution_id", "job_name"]
    )
    return stream.run().read("paired_runs")


def stream_config_changes(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``workspace_changes``, the latest modification per workspace.

    When that timestamp advances, a row is added to ``change_notices`` to tell the UI to reload.
    """
    stream = StreamRun(spark, data_dir, out_dir, every)
    store = stream.store
    notice_key = ["workspace_id", "last_modified_on"]

    def process_batch(changes: DataFrame) -> None:
        new_notices = updates = checkpoint(changes)
        if store.exists("workspace_changes"):
            existing_rows = store.read(
                "workspace_changes", among=updates.select("workspace_id")
            )
            new_notices = updates.join(existing_rows, notice_key, "left_anti")
        # Write notices first so they are not lost on retry if the job fails between the upserts.
        store.upsert("change_notices", new_notices, notice_key)
        store.upsert("workspace_changes", updates, ["workspace_id"])

    latest_changes = configuration.get_latest_changes(stream.feed("refresh_jobs"))
    stream.on_changes("workspace_changes", latest_changes, process_batch)
    return stream.run().read("workspace_changes")


def stream_pending_refreshes(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    every: str | None = None,
    cutoff: datetime = NEXT_CYCLE,
) -> DataFrame:
    """Maintain ``live_pending`` for the cycle starting at ``cutoff`` as its runs are registered.

    A later update can override a run's success, making the job pending again. The first batch
    covers all jobs. Later batches write only the jobs they contain and their direct dependants,
    so use a new ``out_dir`` after a configuration change.
    """
    stream = StreamRun(spark, data_dir, out_dir, every)
    tables, store = stream.tables, stream.store

    def process_batch(changes: DataFrame) -> None:
        changed_jobs = (
            store.upsert("registered_runs", changes, RUN_KEY)
            .select("job_name")
            .distinct()
        )
        jobs = tables["refresh_jobs"]
        precedence = tables["refresh_job_precedence"]
        jobs_to_read = None
        if store.exists("live_pending"):
            precedent_column = "precedent_job_name"
            dependants = skew_join(
                precedence,
                changed_jobs.toDF(precedent_column),
                precedent_column,
                "left_semi",
            )
            affected_jobs = stage(
                changed_jobs.union(dependants.select("job_name")).distinct()
            )
            jobs = jobs.join(affected_jobs, "job_name", "left_semi")
            precedence = skew_join(precedence, affected_jobs, "job_name", "left_semi")
            jobs_to_read = stage(
                affected_jobs.union(precedence.select(precedent_column)).distinct()
            )
        progress = readiness.compute_cycle_progress(
            store.read("registered_runs", among=jobs_to_read), cutoff
        )
        states = readiness.compute_job_states(jobs, precedence, progress).selectExpr(
            "job_name",
            "attempt_count",
            "state = 'blocked' AS blocked",
            f"state = 'completed' AS {TOMBSTONE_COLUMN}",
        )
        store.upsert("live_pending", states, ["job_name"])

    registrations = calls.filter_valid_calls(stream.feed("log_calls"), ["register"])
    order_columns = ("called_at", "call_id")
    outcomes = registrations.dropna(subset="start_time").select(
        *RUN_KEY, "result", "end_time", *order_columns
    )
    stream.on_changes(
        "live_pending",
        get_last_per_key(outcomes, RUN_KEY, order_columns),
        process_batch,
    )
    return stream.run().read("live_pending")


def stream_attempt_sessions(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    every: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain ``attempt_sessions`` by sessionizing each job's service calls to reveal retry storms.

    A late-arriving call can merge two sessions, so each batch replaces all sessions for its jobs.
    """
    stream = StreamRun(spark, data_dir, out_dir, every)
    store, gap = stream.store, gap_minutes * MINUTE

    def process_batch(changes: DataFrame) -> None:
        updated_slots = store.upsert("attempt_slots", changes, ["job_name", "slot"])
        slots = store.read(
            "attempt_slots", among=updated_slots.select("job_name").distinct()
        )
        store.upsert("attempt_sessions", attempts.sessionize(slots, gap), ["job_name"])

    slots = attempts.aggregate_calls_by_slot(stream.feed("refresh_attempt_log"), gap)
    stream.on_changes("attempt_sessions", slots, process_batch)
    return stream.run().read("attempt_sessions")
