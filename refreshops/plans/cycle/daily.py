"""The daily pipeline for the whole control store, from harvest to the next dispatch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from refreshops.functions.times import DAY, timestamp_ntz_lit
from refreshops.operators import attempts, calls, polls
from refreshops.plans.config.edits import config_apply_jobs
from refreshops.plans.cycle.dispatch import compute_dispatch_states, write_queue
from refreshops.plans.harvest.scans import reload_sources
from refreshops.plans.runlog import replies
from refreshops.plans.runlog.logging_calls import apply_calls
from refreshops.session import run_concurrently, stage
from refreshops.settings import AS_OF, THROTTLE_LIMIT
from refreshops.sources import DataDir, Tables, TableStore, WorkingCopies
from refreshops.sources.store import append_or_upsert
from refreshops.sources.tables import build_search_path


def daily_operations_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    as_of: datetime = AS_OF + DAY,
    throttle_limit: int = THROTTLE_LIMIT,
) -> DataFrame:
    """Update the control store from all feeds and return each job's resulting state.

    Harvest, configuration, logging and dispatch run in order. Each step reads what earlier steps
    wrote to ``out_dir``, and a failure aborts the rest. Receipts let a rerun skip input that was
    already applied. A job is completed, blocked, held by the throttle, or dispatched with a queue
    position.
    """
    store = TableStore(spark, out_dir)
    search_path = build_search_path(store, data_dir)
    out_dir = store.folder.path()
    tables = Tables(spark, search_path)
    reload_sources(tables, store)
    config_apply_jobs(spark, search_path, out_dir)
    _apply_calls_and_polls(WorkingCopies(spark, search_path, out_dir))

    cutoff = tables.cutoff(as_of)
    states, queue = write_queue(
        store, compute_dispatch_states(tables, cutoff), cutoff, throttle_limit
    )
    run_counts = tables["executions"].groupBy("job_name").agg(count("*").alias("runs"))
    last_results = tables["jobs"].selectExpr("job_name", "result AS last_result")
    for lookup in (queue.select("job_name", "position"), run_counts, last_results):
        states = states.join(lookup, "job_name", "left")
    return states.withColumn("cutoff_utc", timestamp_ntz_lit(cutoff)).selectExpr(
        *("job_name", "priority"),
        "if(state = 'ready', if(position IS NULL, 'held', 'dispatched'), state) AS state",
        *("position", "attempt_count", "throttled", "coalesce(runs, 0) AS runs"),
        *("last_result", "cutoff_utc"),
    )


def _apply_calls_and_polls(copies: WorkingCopies) -> None:
    """Apply both call feeds and the polled runs as a single ordered batch, in one commit."""
    tables = copies.tables
    history_polls, on_demand_polls, attempt_log = run_concurrently(
        copies.store.spark,
        lambda: stage(replies.load_poll_decisions(tables)),
        lambda: stage(replies.load_on_demand_polls(tables)),
        lambda: replies.get_or_create_attempt_log(copies),
    )
    call_feed = tables.calls(with_mixed=True)
    decisions = history_polls.filter("readable")
    batch = (
        calls.filter_valid_calls(call_feed, calls.RUN_ACTIONS)
        .unionByName(polls.to_registrations(decisions))
        .unionByName(polls.to_registrations(on_demand_polls.filter("readable")))
    )
    apply_calls(copies, stage(batch))
    copies.commit(
        refresh_attempt_log=append_or_upsert(
            attempts.build_new_log_entries(attempt_log, decisions)
        ),
        refresh_cutoff=calls.get_current_cutoff(
            tables["log_calls"], tables.stored_cutoff()
        ),
        refreshes_to_start=polls.refreshes_to_start(decisions),
        skipped_calls=calls.skipped_calls(call_feed, calls.RUN_ACTIONS),
        unreadable_polls=polls.unreadable(history_polls).union(
            polls.unreadable(on_demand_polls)
        ),
    )
