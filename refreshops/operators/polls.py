"""Parse the service's responses about an item's runs and decide whether to refresh the item.

A *history* poll lists an item's runs, newest first. An *on-demand* poll returns the single run
that a user requested. Semantic models use different run field names from all other item types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    nvl2,
    struct,
    when,
)

from refreshops.functions.documents import once, parse_json_object
from refreshops.functions.statuses import REFRESH_JOB_TYPE, result_of, run_type_of
from refreshops.functions.times import HOUR, default_cutoff, service_time
from refreshops.operators.joins import flag_matches, skew_join
from refreshops.operators.runs import RUN_KEY

# Delay before retrying an item, measured from the end of an unsuccessful run in the current cycle.
RETRY_AFTER = HOUR

_POLL_COLUMNS = (
    "poll_id",
    "polled_at",
    "execution_id",
    "pipeline_run_id",
    "job_name",
    "workspace_id",
    "object_id",
    "object_type",
    "body",
)
_RUN_FIELDS = """id:string, requestId:string, jobType:string, status:string,
    startTime:string, startTimeUtc:string, endTime:string, endTimeUtc:string,
    serviceExceptionJson:string, failureReason:struct<message:string>"""
_RUN_LIST_SCHEMA = f"value:array<struct<{_RUN_FIELDS}>>"
_IS_MODEL = "object_type = 'SemanticModel'"

# Whether ``run`` counts towards the item's data freshness. Publishing a dataflow also starts a run.
_ELIGIBLE = f"""{_IS_MODEL} OR (run.status IS DISTINCT FROM 'Cancelled'
    AND (object_type != 'Dataflow' OR run.jobType <=> 'Refresh'))"""


def parse_history_responses(polls: DataFrame) -> DataFrame:
    """Parse history polls into ``runs`` and ``http_status``, flagging valid ones as ``readable``."""
    response = parse_json_object(
        "body", f"struct<{_RUN_LIST_SCHEMA}, statusCode:string>"
    )
    parsed = polls.filter("kind = 'history'").select("*", once(response).alias("reply"))
    return parsed.selectExpr(
        *_POLL_COLUMNS,
        "reply.value IS NOT NULL AS readable",
        "array_compact(reply.value) AS runs",
        "reply.statusCode AS http_status",
    )


def unreadable(polls: DataFrame) -> DataFrame:
    """Return the distinct polls whose body is missing, truncated or an error response."""
    return polls.filter("NOT readable").select(*_POLL_COLUMNS).distinct()


def extract_latest_runs(responses: DataFrame) -> DataFrame:
    """Replace each response's ``runs`` with the latest eligible run's fields and ``has_run``.

    An item with no eligible run gets the status NeverRun, with the poll time as its start and end.
    """
    latest_eligible = expr(f"get(filter(runs, run -> {_ELIGIBLE}), 0)")
    with_run = responses.select("*", once(latest_eligible).alias("run"))
    has_run = isnotnull("run")
    run_cols = _build_run_columns("run", "run")
    never_run_defaults = {
        "item_status": lit("NeverRun"),
        "start_time": col("polled_at"),
        "end_time": col("polled_at"),
    }
    for name, default in never_run_defaults.items():
        run_cols[name] = when(has_run, run_cols[name]).otherwise(default)
    latest_runs = with_run.withColumns({"has_run": has_run, **run_cols}).drop(
        "runs", "run"
    )
    return latest_runs.withColumn("result", result_of("item_status"))


def flag_should_trigger(
    latest_runs: DataFrame, cutoff: Column | None = None
) -> DataFrame:
    """Add ``should_trigger``. Without a ``cutoff``, each poll uses the default for its date.

    An item is skipped if it is running, has succeeded in the current cycle, or ended with any
    other result in the current cycle less than ``RETRY_AFTER`` before the poll.
    """
    result = col("result")
    end_time = col("end_time")
    in_cycle = end_time >= (default_cutoff("polled_at") if cutoff is None else cutoff)
    in_cooldown = end_time > col("polled_at") - RETRY_AFTER
    should_skip = (result == "Ongoing") | (in_cycle & ((result == "OK") | in_cooldown))
    should_trigger = (
        when(result == "NeverRun", True).when(should_skip, False).otherwise(True)
    )
    return latest_runs.withColumn("should_trigger", should_trigger)


def refreshes_to_start(decisions: DataFrame) -> DataFrame:
    """Return a refresh request for each poll flagged ``should_trigger``."""
    return decisions.filter("should_trigger").select(
        "poll_id",
        "pipeline_run_id",
        "job_name",
        "workspace_id",
        "object_id",
        "object_type",
        run_type_of("object_type").alias("run_type"),
    )


def parse_on_demand_runs(polls: DataFrame) -> DataFrame:
    """Parse each on-demand poll's run, flagging it as ``readable`` if it has a status.

    On-demand runs belong to no cycle, so ``pipeline_run_id`` is used as their ``execution_id``.
    """
    response = parse_json_object("body", f"struct<{_RUN_LIST_SCHEMA}, {_RUN_FIELDS}>")
    parsed = polls.filter("kind = 'on_demand'").select(
        *_POLL_COLUMNS, once(response).alias("reply")
    )
    runs = parsed.withColumns(_build_run_columns("get(reply.value, 0)", "reply")).drop(
        "reply"
    )
    return runs.withColumns(
        {
            "execution_id": nvl2("item_status", "pipeline_run_id", "execution_id"),
            "readable": isnotnull("item_status"),
            "result": result_of("item_status"),
        }
    )


def flag_known_runs(runs: DataFrame, executions: DataFrame) -> DataFrame:
    """Add ``known_run``: whether the run log already has a row with the same job and start time."""
    matched = skew_join(
        executions, runs.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi"
    )
    return flag_matches(runs, matched, RUN_KEY, "known_run")


def to_registrations(runs: DataFrame) -> DataFrame:
    """Convert polled runs to ``register`` calls that record them in the run log and job states."""
    return runs.selectExpr(
        "poll_id AS call_id",
        "polled_at AS called_at",
        "true AS polled",
        "'register' AS action",
        "execution_id",
        "job_name",
        "start_time",
        "end_time",
        "result",
        "error_message",
        f"'{REFRESH_JOB_TYPE}' AS job_type",
        "object_type",
    )


def run_history(responses: DataFrame) -> DataFrame:
    """Return the latest polled state of each run and the number of ``polls`` that listed it."""
    exploded = responses.selectExpr("*", "posexplode(runs) AS (position, run)")
    run_cols = {
        "run_type": col("run.jobType"),
        **_build_run_columns("run", "run"),
        "eligible": expr(_ELIGIBLE),
    }
    run_id = expr(f"if({_IS_MODEL}, run.requestId, run.id)")
    runs = (
        exploded.withColumns({"run_id": run_id, **run_cols})
        .dropna(subset="run_id")
        .groupBy("job_name", "run_id")
        .agg(
            F.max(struct("polled_at", "poll_id", -col("position"), *run_cols)).alias(
                "seen"
            ),
            count_distinct("poll_id").alias("polls"),
        )
    )
    return runs.select(
        "job_name", "run_id", *(f"seen.{name}" for name in run_cols), "polls"
    )


def _build_run_columns(model_run: str, other_run: str) -> dict[str, Column]:
    """Build a run's columns from its SQL expressions for semantic models and other item types."""

    def select_field(model_field: str, other_field: str) -> Column:
        return expr(
            f"if({_IS_MODEL}, {model_run}.{model_field}, {other_run}.{other_field})"
        )

    return {
        "item_status": select_field("status", "status"),
        "start_time": service_time(select_field("startTime", "startTimeUtc")),
        "end_time": service_time(select_field("endTime", "endTimeUtc")),
        "error_message": select_field("serviceExceptionJson", "failureReason.message"),
    }
