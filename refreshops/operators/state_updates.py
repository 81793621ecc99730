"""Apply a batch of valid calls (see ``calls``) to the job state table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from refreshops.functions import column
from refreshops.functions.statuses import FLOW_TYPE
from refreshops.functions.text import Comparison
from refreshops.operators.calls import OUTCOME_COLUMNS, CALL_ORDER, last_call
from refreshops.operators.joins import skew_join


def update_states(
    jobs: DataFrame, calls: DataFrame, compare: Comparison = column
) -> DataFrame:
    """Return the job states after applying valid calls with any mix of actions."""
    return merge_states(jobs, compute_state_changes(calls, compare), compare)


def drop_stale_registrations(
    jobs: DataFrame, calls: DataFrame, compare: Comparison = column
) -> DataFrame:
    """Filter out registration calls that would revert a job's state to an earlier run.

    A job's latest run is the one with the greatest start time across the stored state and the
    batch. A run with a null start time is treated as older than any run that has one.
    """
    keyed_calls, keyed_jobs = (
        df.withColumn("name", compare("job_name")) for df in (calls, jobs)
    )
    start_times = keyed_calls.select("name", "start_time").union(
        keyed_jobs.select("name", "start_time")
    )
    latest_starts = start_times.groupBy("name").agg(F.max("start_time").alias("newest"))
    joined = skew_join(keyed_calls, latest_starts, "name")
    return joined.filter("action != 'register' OR start_time <=> newest").select(
        *calls.columns
    )


def compute_state_changes(calls: DataFrame, compare: Comparison = column) -> DataFrame:
    """Aggregate calls into one state change per job, in the schema ``merge_states`` expects."""
    return calls.groupBy(compare("job_name").alias("name")).agg(
        expr(f"min(struct({CALL_ORDER} AS turn, action, job_name)) AS opening"),
        last_call("true", *OUTCOME_COLUMNS).alias("outcome"),
        last_call("action IN ('start', 'register')", "start_time").alias("begun"),
        last_call("job_type IS NOT NULL", "job_type").alias("told_job_type"),
        last_call("object_type IS NOT NULL", "object_type").alias("told_object_type"),
        expr("max(if(action != 'register', called_at, NULL)) AS logged_at"),
    )


def merge_states(
    jobs: DataFrame, changes: DataFrame, compare: Comparison = column
) -> DataFrame:
    """Upsert ``changes`` into the job states.

    The last call takes precedence, even if it refers to an older run. Flow calls update
    ``created_at``; a registration sets it only for a new job. Types are preserved unless a
    registration overrides them, and a job inserted by a flow call defaults to the flow type.
    A new job's name uses the spelling from its first call.
    """

    def build_type_expr(name: str) -> str:
        is_new_flow = "known IS NULL AND opening.action != 'register'"
        return f"coalesce(told_{name}.{name}, if({is_new_flow}, '{FLOW_TYPE}', {name})) AS {name}"

    existing_jobs = jobs.withColumns({"name": compare("job_name"), "known": lit(True)})
    return (
        existing_jobs.join(changes, "name", "full")
        .selectExpr(
            "coalesce(job_name, opening.job_name) AS job_name",
            *(
                f"if(outcome IS NULL, {name}, outcome.{name}) AS {name}"
                for name in OUTCOME_COLUMNS
            ),
            "if(begun IS NULL, start_time, begun.start_time) AS start_time",
            "coalesce(logged_at, if(known, created_at, opening.turn.called_at)) AS created_at",
            build_type_expr("job_type"),
            build_type_expr("object_type"),
        )
        .select(*jobs.columns)
    )
