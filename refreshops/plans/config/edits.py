"""Process user requests to save, delete, restore and trigger jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refreshops.functions.text import get_comparison_key
from refreshops.operators import request_history, requests
from refreshops.session import checkpoint
from refreshops.sources import DataDir, Tables, TableStore, WorkingCopies

_TABLE_TRANSFORMS = {
    "refresh_jobs": requests.apply_to_configuration,
    "refresh_job_precedence": requests.apply_to_precedence,
    "jobs": requests.apply_to_states,
}


def request_validation(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Split requests into ``accepted_requests`` and ``refused_requests``, and report any errors."""
    validated = checkpoint(
        requests.validate_requests(Tables(spark, data_dir)["config_requests"])
    )
    TableStore(spark, out_dir).commit(
        accepted_requests=requests.accepted(validated),
        refused_requests=requests.refused(validated),
    )
    return validated.selectExpr(
        "request_id", "action", "job_name", "error IS NULL AS accepted", "error"
    )


def config_apply_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    case_blind: bool = False,
) -> DataFrame:
    """Apply all save, delete and restore requests, and return the configured jobs.

    A save affects ``refresh_jobs``, ``refresh_job_precedence`` and ``jobs``, whose working copies
    are updated in one commit. With ``case_blind``, name matching ignores case and trailing spaces.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    return _apply_edit_requests(
        copies, list(_TABLE_TRANSFORMS), case_blind=case_blind
    ).read("refresh_jobs")


def config_commit_history(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply edits as ``config_apply_jobs`` does, recording each job version in the same commit.

    Returns ``config_history``. A later batch closes a job's latest version and continues the
    version numbering from it.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    return _apply_edit_requests(
        copies, list(_TABLE_TRANSFORMS), with_history=True
    ).read("config_history")


def config_apply_precedence(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Replace each saved job's precedents with those of its latest valid save, in one commit."""
    table_name = "refresh_job_precedence"
    return _apply_edit_requests(
        WorkingCopies(spark, data_dir, out_dir), [table_name]
    ).read(table_name)


def config_apply_job_types(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert saved jobs into ``jobs`` so they can be used as precedents before their first run."""
    return _apply_edit_requests(WorkingCopies(spark, data_dir, out_dir), ["jobs"]).read(
        "jobs"
    )


def on_demand_dispatch(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Route on-demand refresh requests to ``on_demand_calls`` or ``refused_triggers``."""
    tables = Tables(spark, data_dir)
    outcomes = checkpoint(
        requests.dispatch_triggers(tables["config_requests"], tables["refresh_jobs"])
    )
    refused = outcomes.filter("outcome != 'dispatched'")
    TableStore(spark, out_dir).commit(
        on_demand_calls=outcomes.filter("outcome = 'dispatched'").drop("outcome"),
        refused_triggers=refused.select("request_id", "job_name", "outcome"),
    )
    return outcomes


def precedent_edit_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the precedents and priority each proposed edit would set, without applying it."""
    tables = Tables(spark, data_dir)
    return requests.preview_edits(
        tables["config_requests"],
        tables["refresh_jobs"],
        tables["refresh_job_precedence"],
    )


def _apply_edit_requests(
    copies: WorkingCopies,
    target_tables: Sequence[str],
    case_blind: bool = False,
    with_history: bool = False,
) -> TableStore:
    tables = copies.tables
    compare = get_comparison_key(case_blind)
    # Checkpoint to force validation of every request before anything is written.
    validated = checkpoint(
        requests.validate_requests(tables["config_requests"], compare)
    )
    valid_edits = requests.accepted(validated).filter(
        validated["action"].isin(*requests.EDIT_ACTIONS)
    )
    pending_edits = copies.take(target_tables, valid_edits, requests.build_receipt())
    for name in target_tables:
        copies.update(
            name,
            partial(
                _TABLE_TRANSFORMS[name], valid=pending_edits[name], compare=compare
            ),
        )
    if with_history:
        location = tables.place_of("refresh_jobs")
        original_tables = (tables[name] for name in _TABLE_TRANSFORMS)
        versions = request_history.build_job_versions(
            pending_edits["refresh_jobs"], *original_tables
        )
        if (history := location.stored("config_history")) is not None:
            versions = request_history.build_history_upserts(history, versions)
        copies.extend("config_history", versions, location, key=["request_id"])
    return copies.commit(refused_requests=requests.refused(validated))
