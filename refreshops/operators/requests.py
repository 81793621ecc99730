"""Validate and apply the requests that users submit from the configuration UI.

Applying a batch is equivalent to applying its valid requests sequentially by ``requested_at`` and
``request_id``. As with logging calls, the result is computed by aggregation rather than replay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nvl2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from refreshops.functions import column
from refreshops.functions.aggregates import collect_sorted_names
from refreshops.functions.statuses import REFRESH_JOB_TYPE, run_type_of
from refreshops.functions.text import Comparison, split_names, trimmed, whole_number
from refreshops.functions.times import extract_date, iso_date, nearest_second
from refreshops.operators.configuration import NO_PRECEDENTS
from refreshops.operators.joins import skew_join

EDIT_ACTIONS = ("save", "delete", "restore")
ITEM_FIELDS = (
    "workspace_id",
    "workspace_name",
    "object_type",
    "object_id",
    "object_name",
)

# Required fields for each action, in validation order. The UI populates active_marker only for
# jobs that it shows as active.
REQUIRED_FIELDS = {
    "save": ("job_name", *ITEM_FIELDS, "modified_by"),
    "delete": ("active_marker", "job_name", "modified_by"),
    "restore": ("job_name", "modified_by"),
    "trigger": ("job_name", "modified_by", "active_marker"),
}

# Edit modes in UI order, each mapped to a function combining the current and selected precedents.
EDIT_MODES = {
    "No Change": lambda current, selected: current,
    "Append": array_union,
    "Remove": array_except,
    "Replace": lambda current, selected: selected,
    "Clear": lambda current, selected: array(),
}

_TYPED_FIELDS = (
    "job_name",
    *ITEM_FIELDS,
    "priority",
    "precedent_job_names",
    "modified_by",
    "active_marker",
    "deleted",
    "mode",
)
_REQUEST_ORDER = "struct(requested_at, request_id)"


def validate_requests(requests: DataFrame, compare: Comparison = column) -> DataFrame:
    """Deduplicate and trim non-preview requests, and add the first validation ``error`` or null.

    If names are normalized for comparison, a save must not list two spellings of one precedent.
    """
    deduplicated = requests.filter("action != 'preview'").distinct()
    cleaned = deduplicated.withColumns({name: trimmed(name) for name in _TYPED_FIELDS})
    has_self_dependency = array_contains(
        split_names("precedent_job_names"), col("job_name")
    )
    action_checks = {
        "save": [
            when(whole_number("priority").isNull(), "bad_priority"),
            when(has_self_dependency, "self_dependency"),
        ],
        "restore": [when(iso_date("deleted").isNull(), "not_deleted")],
    }
    if compare is not column:
        precedents = split_names("precedent_job_names")
        has_duplicates = size(array_distinct(transform(precedents, compare))) < size(
            precedents
        )
        action_checks["save"].append(when(has_duplicates, "repeated_precedent"))
    error = lit("unknown_action")
    for action, fields in REQUIRED_FIELDS.items():
        null_checks = (
            expr(f"if({name} IS NULL, 'missing_{name}', NULL)") for name in fields
        )
        first_error = coalesce(*null_checks, *action_checks.get(action, ()))
        error = when(col("action") == action, first_error).otherwise(error)
    return cleaned.withColumn("error", error)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter("error IS NULL").drop("error")


def refused(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their ``error``."""
    return validated.filter("error IS NOT NULL")


def build_receipt() -> Column:
    """Build the receipt struct that acknowledges an applied request."""
    return expr(
        """struct('requests' AS feed, request_id AS entry_id, requested_at AS logged_at,
                  action, job_name)"""
    )


def extract_edits(valid: DataFrame) -> DataFrame:
    """Return valid saves, deletes and restores with a sort key (``turn``) and values to write."""
    is_deletion = col("action") == "delete"
    modified_at = when(is_deletion, col("requested_at")).otherwise(
        nearest_second("requested_at")
    )
    return valid.filter(col("action").isin(*EDIT_ACTIONS)).withColumns(
        {
            "turn": expr(_REQUEST_ORDER),
            "priority": whole_number("priority"),
            "deleted": when(is_deletion, extract_date("requested_at")),
            "stamp": modified_at,
        }
    )


def apply_to_configuration(
    refresh_jobs: DataFrame, valid: DataFrame, compare: Comparison = column
) -> DataFrame:
    """Apply valid save, delete and restore requests to the configured jobs.

    A save upserts the full definition but preserves ``deleted`` and the name's existing spelling.
    A delete is a soft delete that sets the ``deleted`` date. Deleting or restoring a job that does
    not exist at that point is a no-op.
    """
    job_key = compare("job_name").alias("name")
    definition_cols = (*ITEM_FIELDS, "priority")
    changes = (
        extract_edits(valid)
        .groupBy(job_key)
        .agg(
            expr(
                f"max(if(action = 'save', struct(turn, {', '.join(definition_cols)}), NULL)) AS saved"
            ),
            expr("min(if(action = 'save', struct(turn, job_name), NULL)) AS opening"),
            expr("max(if(action != 'save', struct(turn, deleted), NULL)) AS switched"),
            expr("max(struct(turn, modified_by, stamp)) AS touched"),
        )
    )
    merged = refresh_jobs.select("*", job_key, expr("true AS known")).join(
        changes, "name", "full"
    )
    should_update_deleted = (
        "switched IS NOT NULL AND (known OR switched.turn > opening.turn)"
    )
    return merged.filter("known OR saved IS NOT NULL").selectExpr(
        "coalesce(job_name, opening.job_name) AS job_name",
        *(f"coalesce(saved.{field}, {field}) AS {field}" for field in definition_cols),
        f"if({should_update_deleted}, switched.deleted, deleted) AS deleted",
        "coalesce(touched.modified_by, last_modified_by) AS last_modified_by",
        "coalesce(touched.stamp, last_modified_on) AS last_modified_on",
    )


def apply_to_precedence(
    precedence: DataFrame, valid: DataFrame, compare: Comparison = column
) -> DataFrame:
    """Replace each saved job's dependencies with those listed in its latest save."""
    saves = _aggregate_saves(valid, compare, "job_name", "precedent_job_names")
    new_dependencies = saves.select(
        "last.job_name", explode(split_names("last.precedent_job_names"))
    )
    existing_dependencies = precedence.withColumn("name", compare("job_name"))
    return (
        skew_join(existing_dependencies, saves, "name", "left_anti")
        .drop("name")
        .union(new_dependencies)
    )


def apply_to_states(
    jobs: DataFrame, valid: DataFrame, compare: Comparison = column
) -> DataFrame:
    """Upsert each saved job into the job states as a refresh job with its item's object type."""
    saves = _aggregate_saves(valid, compare, "object_type")
    updates = {
        "job_name": coalesce("job_name", "first.job_name"),
        "job_type": nvl2("last", lit(REFRESH_JOB_TYPE), "job_type"),
        "object_type": coalesce("last.object_type", "object_type"),
    }
    merged = jobs.withColumn("name", compare("job_name")).join(saves, "name", "full")
    return merged.withColumns(updates).select(*jobs.columns)


def dispatch_triggers(requests: DataFrame, refresh_jobs: DataFrame) -> DataFrame:
    """Return each on-demand refresh request's ``outcome`` and, if dispatched, call parameters."""
    triggers = validate_requests(requests.filter("action = 'trigger'")).select(
        "request_id", "job_name", "error"
    )
    joined = skew_join(
        triggers, refresh_jobs.filter("deleted IS NULL"), "job_name", "left"
    )
    target_cols = ("workspace_id", "object_id", "object_type")
    return joined.selectExpr(
        "request_id",
        "job_name",
        "coalesce(error, if(object_id IS NULL, 'not_found', 'dispatched')) AS outcome",
        *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in target_cols),
    ).withColumn("run_type", run_type_of("object_type"))


def preview_edits(
    requests: DataFrame, refresh_jobs: DataFrame, precedence: DataFrame
) -> DataFrame:
    """Return the resulting priority and precedents for each preview of a configured job.

    Precedents are formatted as ``display_text`` for the UI and ``value_text`` for a save request.
    """
    previews = requests.filter("action = 'preview'").select(
        "request_id",
        trimmed("job_name").alias("job_name"),
        whole_number(trimmed("priority")).alias("wanted_priority"),
        "precedent_job_names",
        "mode",
    )
    previewed_jobs = previews.select("job_name").distinct()
    current_precedents = (
        skew_join(precedence, previewed_jobs, "job_name", "left_semi")
        .groupBy("job_name")
        .agg(collect_sorted_names("precedent_job_name").alias("current"))
    )
    jobs = refresh_jobs.select("job_name", "priority").join(
        current_precedents, "job_name", "left"
    )
    edited = skew_join(previews.distinct(), jobs, "job_name").withColumn(
        "names",
        _apply_edit_mode(
            coalesce("current", array()), split_names("precedent_job_names")
        ),
    )
    display_text = when(size("names") > 0, array_join("names", "\n")).when(
        col("mode").isin("No Change", "Clear"), NO_PRECEDENTS
    )
    return edited.select(
        "request_id",
        "job_name",
        coalesce("wanted_priority", "priority").alias("new_priority"),
        display_text.alias("display_text"),
        array_join("names", "|").alias("value_text"),
    )


def _apply_edit_mode(current: Column, selected: Column) -> Column:
    mode_cases = (
        when(col("mode") == mode, edit_fn(current, selected))
        for mode, edit_fn in EDIT_MODES.items()
    )
    return sort_array(coalesce(*mode_cases, array()))


def _aggregate_saves(
    valid: DataFrame, compare: Comparison, *value_cols: str
) -> DataFrame:
    """Return the ``first`` save's spelling and the ``last`` save's ``value_cols`` per ``name``."""
    saves = valid.filter("action = 'save'").groupBy(compare("job_name").alias("name"))
    return saves.agg(
        F.min(struct(expr(_REQUEST_ORDER), "job_name")).alias("first"),
        F.max(struct(expr(_REQUEST_ORDER), *value_cols)).alias("last"),
    )
