"""Views of the job configuration for the UI that displays and edits it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    expr,
    format_number,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from refreshops.functions.aggregates import (
    unique_value_or_default,
    collect_sorted_names,
)
from refreshops.functions.labels import label_of
from refreshops.functions.times import to_local_time
from refreshops.operators.ordering import running, total

# UI display strings.
NO_PRECEDENTS = "No precedents"
ACTIVE_MARKER = "Can be deleted"
UNMAPPED_TITLE = " job_name not mapped in refresh_job_precedence"
UNMAPPED_SUBTITLE = " values missing in refresh_jobs"


def localize_modified_time(refresh_jobs: DataFrame, time_zone: str) -> DataFrame:
    """Convert each job's ``last_modified_on`` to local time in ``time_zone``."""
    return refresh_jobs.withColumn(
        "last_modified_on", to_local_time("last_modified_on", time_zone)
    )


def build_job_overview(refresh_jobs: DataFrame, precedence: DataFrame) -> DataFrame:
    """Return each configured job with its precedent count, precedent names and deletion state."""
    precedent_summary = precedence.groupBy("job_name").agg(
        count("*").alias("precedents"),
        array_join(collect_sorted_names("precedent_job_name"), "\n").alias(
            "precedent_names"
        ),
    )
    joined = refresh_jobs.join(precedent_summary, "job_name", "left")
    return joined.fillna({"precedents": 0, "precedent_names": NO_PRECEDENTS}).select(
        "job_name",
        "workspace_name",
        "object_type",
        "object_name",
        "priority",
        "precedents",
        "precedent_names",
        col("deleted").cast("string").alias("deleted_on"),
        when(isnull("deleted"), ACTIVE_MARKER).alias("active_marker"),
        "last_modified_by",
        "last_modified_on",
    )


def build_workspace_overview(refresh_jobs: DataFrame) -> DataFrame:
    """Summarize each workspace: job count, last change, values its jobs share and deleted jobs."""
    single_value_cols = (
        "workspace_name",
        "object_type",
        "priority",
        "last_modified_by",
    )
    deleted_job_names = collect_sorted_names(
        when(isnotnull("deleted"), col("job_name"))
    )
    return refresh_jobs.groupBy("workspace_id").agg(
        count("*").alias("job_count"),
        F.max("last_modified_on").alias("last_modified_on"),
        *(unique_value_or_default(name).alias(name) for name in single_value_cols),
        array_join(deleted_job_names, "|").alias("deleted_jobs"),
    )


def get_latest_changes(refresh_jobs: DataFrame) -> DataFrame:
    """Return the latest modification per workspace, breaking ties by ascending job name."""
    modified_jobs = refresh_jobs.dropna(subset="last_modified_on").selectExpr(
        "*", "TIMESTAMP_NTZ '1970-01-01' - last_modified_on AS newest_first"
    )
    change_cols = ("last_modified_on", "job_name", "last_modified_by")
    latest = modified_jobs.groupBy("workspace_id").agg(
        F.min(struct("newest_first", *change_cols)).alias("change")
    )
    return latest.select("workspace_id", *(f"change.{name}" for name in change_cols))


def build_integrity_card(precedence: DataFrame, refresh_jobs: DataFrame) -> DataFrame:
    """Return one row counting the dependants and precedents missing from ``refresh_jobs``."""
    referenced_jobs = precedence.selectExpr(
        "stack(2, job_name, true, precedent_job_name, false) AS (job_name, waits)"
    )
    counts = (
        referenced_jobs.distinct()
        .join(refresh_jobs.selectExpr("job_name", "true AS known"), "job_name", "left")
        .agg(
            expr("count_if(known IS NULL AND waits) AS dependants"),
            expr("count_if(known IS NULL AND NOT waits) AS unknown_precedents"),
        )
    )
    formatted_count = format_number("dependants", 0)
    title = concat(formatted_count, lit(UNMAPPED_TITLE))
    has_unmapped = col("dependants") > 0
    return counts.select(
        when(has_unmapped, col("dependants")).alias("unmapped"),
        title.alias("title"),
        concat(formatted_count, lit(UNMAPPED_SUBTITLE)).alias("subtitle"),
        when(has_unmapped, concat(title, lit("\n")))
        .otherwise("")
        .alias("data_problems"),
        "unknown_precedents",
    )


def build_item_labels(refresh_jobs: DataFrame) -> DataFrame:
    """Build a snake_case ``label`` for each job's item.

    ``unique_label`` adds a numeric suffix to duplicate labels within a workspace.
    """
    labels = refresh_jobs.select(
        "job_name", "workspace_id", label_of("object_name").alias("label")
    )
    numbered = running(
        labels,
        ["workspace_id", "label"],
        ["job_name"],
        so_far={"number": total(lit(1))},
    )
    return numbered.selectExpr(
        *labels.columns,
        "if(number = 1, label, concat(label, '_', number)) AS unique_label",
    )
