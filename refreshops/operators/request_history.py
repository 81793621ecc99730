"""Build each job's version history (SCD Type 2) from configuration requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, sort_array, struct, when

from refreshops.functions.aggregates import collect_sorted_names
from refreshops.functions.statuses import REFRESH_JOB_TYPE
from refreshops.functions.text import split_names
from refreshops.operators import requests
from refreshops.operators.joins import skew_join
from refreshops.operators.ordering import max_aggregate, least, running, total

_DEFINITION_COLUMNS = ("workspace_id", "object_id", "priority")


def build_job_versions(
    valid: DataFrame, refresh_jobs: DataFrame, precedence: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return the job's state across the three tables after each valid request that takes effect.

    A job's versions are numbered from 1, and each is valid from its request until the next.
    """
    edits = requests.extract_edits(valid)
    first_save = expr("min(if(action = 'save', turn, NULL)) AS opening")
    edited_jobs = edits.groupBy("job_name").agg(first_save)
    precedents_by_job = skew_join(
        precedence, edited_jobs, "job_name", "left_semi"
    ).groupBy("job_name")
    initial_states = (
        edited_jobs.join(
            refresh_jobs.selectExpr("*", "true AS known"), "job_name", "left"
        )
        .drop("object_type")
        .join(
            precedents_by_job.agg(
                collect_sorted_names("precedent_job_name").alias("precedents")
            ),
            "job_name",
            "left",
        )
        .join(jobs.select("job_name", "job_type", "object_type"), "job_name", "left")
    )
    state = struct(
        *_DEFINITION_COLUMNS, "deleted", "precedents", "job_type", "object_type"
    )
    initial_states = initial_states.select(
        "job_name", "known", "opening", state.alias("before")
    )

    precedents = sort_array(split_names("precedent_job_names")).alias("precedents")
    is_save = col("action") == "save"
    changes = edits.select(
        *("request_id", "requested_at", "turn", "action", "job_name", "modified_by"),
        when(
            is_save, struct("turn", *_DEFINITION_COLUMNS, precedents, "object_type")
        ).alias("save"),
        when(~is_save, struct("turn", "deleted")).alias("switch"),
    )
    versions = running(
        skew_join(changes, initial_states, "job_name").filter(
            "known OR turn >= opening"
        ),
        ["job_name"],
        ["requested_at", "request_id"],
        so_far={
            "version": total(lit(1)),
            "saved": max_aggregate("save"),
            "switched": max_aggregate("switch"),
        },
        ahead={"valid_to": least("requested_at")},
    )
    return versions.selectExpr(
        *(
            "request_id",
            "action",
            "job_name",
            "version",
            "requested_at AS valid_from",
            "valid_to",
        ),
        *(
            f"coalesce(saved.{name}, before.{name}) AS {name}"
            for name in _DEFINITION_COLUMNS
        ),
        "if(switched IS NULL, before.deleted, switched.deleted) AS deleted",
        "modified_by AS last_modified_by",
        "coalesce(saved.precedents, before.precedents, array()) AS precedents",
        f"if(saved IS NULL, before.job_type, '{REFRESH_JOB_TYPE}') AS job_type",
        "coalesce(saved.object_type, before.object_type) AS object_type",
    )


def build_history_upserts(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a later batch's versions, renumbered to follow the history, and those they close."""
    current_versions = history.filter("valid_to IS NULL")
    version_offsets = current_versions.selectExpr("job_name", "version AS earlier")
    new_versions = skew_join(batch, version_offsets, "job_name", "left").withColumn(
        "version", expr("version + coalesce(earlier, 0)")
    )
    end_times = batch.filter("version = 1").selectExpr(
        "job_name", "valid_from AS valid_to"
    )
    closed_versions = current_versions.drop("valid_to").join(end_times, "job_name")
    return new_versions.select(*batch.columns).unionByName(closed_versions)
