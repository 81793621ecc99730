"""Process the service's run poll responses. Unreadable responses go to ``unreadable_polls``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from refreshops.functions.times import timestamp_ntz_lit
from refreshops.operators import attempts, polls
from refreshops.operators.joins import deduplicate_by_key
from refreshops.plans.runlog.logging_calls import apply_calls
from refreshops.session import run_concurrently, stage
from refreshops.sources import DataDir, Tables, TableStore, WorkingCopies
from refreshops.sources.store import append_or_upsert

ATTEMPT_LOG = "refresh_attempt_log"

_RUN_COLUMNS = ("item_status", "start_time", "end_time", "error_message", "result")


def item_poll_decisions(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    cutoff: datetime | None = None,
    drop_never_run: bool = False,
) -> DataFrame:
    """Find each polled item's latest run, record it, and decide whether to refresh the item.

    A single commit merges runs into working copies of ``executions`` and ``jobs``, logs polls to a
    working copy of ``refresh_attempt_log``, and writes pending triggers to ``refreshes_to_start``.
    Each poll of an item with no runs logs a placeholder row, unless ``drop_never_run`` is set.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    all_decisions = load_poll_decisions(
        copies.tables, cutoff or copies.tables.stored_cutoff()
    )
    staged_polls, attempt_log = run_concurrently(
        spark, lambda: stage(all_decisions), lambda: get_or_create_attempt_log(copies)
    )
    decisions = staged_polls.filter("readable")
    runs_to_register = decisions.filter("has_run") if drop_never_run else decisions
    apply_calls(copies, polls.to_registrations(runs_to_register), ["register"])
    copies.commit(
        refresh_attempt_log=append_or_upsert(
            attempts.build_new_log_entries(attempt_log, decisions)
        ),
        refreshes_to_start=polls.refreshes_to_start(decisions),
        unreadable_polls=polls.unreadable(staged_polls),
    )
    return decisions.select("poll_id", "job_name", *_RUN_COLUMNS, "should_trigger")


def attempt_log_append(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Append history polls to a working copy of ``refresh_attempt_log`` and return the new rows.

    The copy stores and propagates each row's ``poll_id``, so no poll is appended twice.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    decisions = load_poll_decisions(
        copies.tables, cutoff or copies.tables.stored_cutoff()
    )
    entries = attempts.build_new_log_entries(
        get_or_create_attempt_log(copies), decisions.filter("readable")
    )
    return copies.store.append(ATTEMPT_LOG, entries)


def on_demand_results(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Merge on-demand refresh results into working copies of ``executions`` and ``jobs``."""
    copies = WorkingCopies(spark, data_dir, out_dir)
    staged_polls = stage(load_on_demand_polls(copies.tables))
    runs = staged_polls.filter("readable")
    flagged_runs = polls.flag_known_runs(runs, copies.tables.runs_on_days_of(runs))
    apply_calls(copies, polls.to_registrations(runs), ["register"])
    copies.commit(unreadable_polls=polls.unreadable(staged_polls))
    return flagged_runs.select(
        "poll_id", "execution_id", "job_name", "object_type", *_RUN_COLUMNS, "known_run"
    )


def run_history_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write ``run_history`` with the latest record for each run across overlapping responses."""
    responses = polls.parse_history_responses(Tables(spark, data_dir)["run_polls"])
    store = TableStore(spark, out_dir)
    store.commit(
        run_history=polls.run_history(responses),
        unreadable_polls=polls.unreadable(responses),
    )
    return store.read("run_history")


def load_poll_decisions(tables: Tables, cutoff: datetime | None = None) -> DataFrame:
    """Return deduplicated history polls, each with its latest run and trigger decision."""
    history_polls = deduplicate_by_key(
        tables["run_polls"].filter("kind = 'history'"), "poll_id"
    )
    latest_runs = polls.extract_latest_runs(
        polls.parse_history_responses(history_polls)
    )
    return polls.flag_should_trigger(
        latest_runs, timestamp_ntz_lit(cutoff) if cutoff else None
    )


def load_on_demand_polls(tables: Tables) -> DataFrame:
    """Return deduplicated on-demand polls, each with its parsed run."""
    on_demand_polls = tables["run_polls"].filter("kind = 'on_demand'")
    return polls.parse_on_demand_runs(deduplicate_by_key(on_demand_polls, "poll_id"))


def get_or_create_attempt_log(copies: WorkingCopies) -> DataFrame:
    """Return the store's copy of the attempt log, initializing it from the input if missing."""
    if copies.store.exists(ATTEMPT_LOG):
        return copies.store.read(ATTEMPT_LOG)
    input_log = copies.tables.place_of(ATTEMPT_LOG).stored(ATTEMPT_LOG)
    poll_id = (
        col("poll_id") if "poll_id" in input_log.columns else lit(None).cast("bigint")
    )
    columns = *copies.tables[ATTEMPT_LOG].columns, poll_id.alias("poll_id")
    return copies.store.replace(ATTEMPT_LOG, input_log.select(*columns))
