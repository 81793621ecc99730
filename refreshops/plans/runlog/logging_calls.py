"""Apply the feed of logging calls to working copies of ``executions`` and ``jobs``.

Each job commits the table together with its receipts (one per applied call) and ``skipped_calls``
(calls missing a run ID or job name). Jobs are idempotent: each call is applied to a table exactly
once, and the result does not depend on delivery order within a batch.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refreshops.functions import column
from refreshops.functions.text import Comparison, get_comparison_key
from refreshops.operators import calls, log_updates
from refreshops.operators.calls import FLOW_ACTIONS, RUN_ACTIONS
from refreshops.operators.state_updates import update_states, drop_stale_registrations
from refreshops.sources import DataDir, WorkingCopies
from refreshops.sources.tables import select_declared_columns

_LOG_AND_STATE_TABLES = ("executions", "jobs")


def log_executions(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Insert a run into the log for each flow start, and close it on success or failure."""
    return _apply_feed(
        WorkingCopies(spark, data_dir, out_dir), FLOW_ACTIONS, ["executions"]
    )


def log_jobs(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Update each flow's state from its latest start, success or failure call."""
    return _apply_feed(WorkingCopies(spark, data_dir, out_dir), FLOW_ACTIONS, ["jobs"])


def register_executions(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert observed refresh runs into the run log."""
    return _apply_feed(
        WorkingCopies(spark, data_dir, out_dir), ["register"], ["executions"]
    )


def register_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    monotonic: bool = False,
) -> DataFrame:
    """Update each job's state from its most recently registered run.

    With ``monotonic``, a late-arriving registration does not overwrite a run that started later.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    return _apply_feed(copies, ["register"], ["jobs"], monotonic=monotonic)


def log_calls_apply(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    with_mixed_calls: bool = False,
    case_blind: bool = False,
    monotonic: bool = False,
) -> DataFrame:
    """Apply flow calls and registrations together to both tables, and return the run log.

    ``with_mixed_calls`` merges the mixed-call feed into the same sequence. With ``case_blind``, job
    names and run IDs are matched ignoring case and trailing spaces. With ``monotonic``, registering
    an older run updates the log but leaves the job's state unchanged.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    compare = get_comparison_key(case_blind)
    return _apply_feed(
        copies, RUN_ACTIONS, _LOG_AND_STATE_TABLES, with_mixed_calls, compare, monotonic
    )


def apply_calls(
    copies: WorkingCopies,
    valid_calls: DataFrame,
    actions: Sequence[str] = RUN_ACTIONS,
    targets: Sequence[str] = _LOG_AND_STATE_TABLES,
    compare: Comparison = column,
    monotonic: bool = False,
) -> None:
    """Queue valid calls for ``actions`` to be applied to the target tables on the next commit."""
    pending = copies.take(targets, valid_calls, calls.build_receipt())

    def update_job_states(jobs: DataFrame) -> DataFrame:
        job_calls = (
            drop_stale_registrations(jobs, pending["jobs"], compare)
            if monotonic
            else pending["jobs"]
        )
        return update_states(jobs, job_calls, compare)

    if "executions" in targets:
        batch_kwargs = {
            "calls": pending["executions"],
            "actions": actions,
            "compare": compare,
        }
        copies.update_log(
            partial(log_updates.update_log, **batch_kwargs),
            partial(log_updates.touched_starts, **batch_kwargs),
            sparse=True,
        )
    if "jobs" in targets:
        copies.update("jobs", update_job_states)


def _apply_feed(
    copies: WorkingCopies,
    actions: Sequence[str],
    targets: Sequence[str],
    with_mixed_calls: bool = False,
    compare: Comparison = column,
    monotonic: bool = False,
) -> DataFrame:
    feed = copies.tables.calls(with_mixed_calls)
    apply_calls(
        copies,
        calls.filter_valid_calls(feed, actions),
        actions,
        targets,
        compare,
        monotonic,
    )
    store = copies.commit(skipped_calls=calls.skipped_calls(feed, actions))
    return select_declared_columns(store.read(targets[0]), targets[0])
