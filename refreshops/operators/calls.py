"""Process the calls that update the run log, the job states and the cutoff.

Flows call ``start``, then ``success`` or ``failure``; observed refresh runs arrive as
``register``. A batch is equivalent to applying its calls sequentially, ordered by ``called_at``,
``polled`` and ``call_id``, so polled runs follow other calls with the same timestamp. Calls are not
actually replayed. Each column is resolved by a last-write-wins aggregate, which allows partial
aggregation before the shuffle, tolerates duplicate and late deliveries, and also works on
streams.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, nvl2

from refreshops.functions.times import default_cutoff, timestamp_ntz_lit
from refreshops.operators.ordering import least, running

FLOW_ACTIONS = ("start", "success", "failure")
RUN_ACTIONS = (*FLOW_ACTIONS, "register")

# SQL for a call's sort key, and the columns that every run action writes.
CALL_ORDER = "struct(called_at, polled, call_id)"
CALL_ORDER_TYPE = "struct<called_at:timestamp_ntz,polled:boolean,call_id:bigint>"
OUTCOME_COLUMNS = ("execution_id", "end_time", "result", "error_message")

_HAS_REQUIRED_KEYS = "execution_id IS NOT NULL AND job_name IS NOT NULL"


def filter_valid_calls(log_calls: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return calls for ``actions`` with an execution ID and job name, and the values they write."""
    return log_calls.filter(
        col("action").isin(*actions) & expr(_HAS_REQUIRED_KEYS)
    ).selectExpr(
        "call_id",
        "called_at",
        "false AS polled",
        "action",
        "execution_id",
        "job_name",
        "CASE action WHEN 'register' THEN start_time WHEN 'start' THEN called_at END AS start_time",
        """CASE action WHEN 'register' THEN end_time WHEN 'start' THEN NULL
                       ELSE called_at END AS end_time""",
        """CASE action WHEN 'register' THEN result WHEN 'success' THEN 'Success'
                       WHEN 'failure' THEN 'Failed' END AS result""",
        "if(action IN ('register', 'failure'), error_message, NULL) AS error_message",
        "if(action = 'register', job_type, NULL) AS job_type",
        "if(action = 'register', object_type, NULL) AS object_type",
    )


def skipped_calls(log_calls: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return distinct calls for ``actions`` missing an execution ID or job name, with a reason."""
    invalid_calls = log_calls.filter(
        col("action").isin(*actions) & ~expr(_HAS_REQUIRED_KEYS)
    )
    return invalid_calls.distinct().selectExpr(
        "*",
        "if(execution_id IS NULL, 'missing_execution_id', 'missing_job_name') AS reason",
    )


def build_receipt() -> Column:
    """Build an applied call's receipt struct: IDs, job, timestamp, action and reported values."""
    return expr(
        """struct(if(polled, 'polls', 'calls') AS feed, call_id AS entry_id, called_at AS logged_at,
                  action, job_name, execution_id, start_time, error_message)"""
    )


def last_call(condition: str, *value_exprs: str) -> Column:
    """Return the sort key (``turn``) and values of a group's last call matching a SQL condition."""
    return expr(
        f"max(if({condition}, struct({CALL_ORDER} AS turn, {', '.join(value_exprs)}), NULL))"
    )


def paired_runs(calls: DataFrame) -> DataFrame:
    """Return the first start, last end and state (open, orphan or finished) per run ID and flow."""
    runs = calls.groupBy("execution_id", "job_name").agg(
        F.min("start_time").alias("start_time"),
        last_call("action != 'start'", "end_time", "result", "error_message").alias(
            "ending"
        ),
    )
    return runs.selectExpr(
        "execution_id",
        "job_name",
        "start_time",
        "ending.end_time",
        "ending.result",
        "ending.error_message",
        """CASE WHEN ending IS NULL THEN 'open' WHEN start_time IS NULL THEN 'orphan'
                ELSE 'finished' END AS state""",
    )


def build_cutoff_periods(log_calls: DataFrame) -> DataFrame:
    """Return the resulting cutoff and validity period per call that sets or clears the override."""
    calls = _filter_cutoff_calls(log_calls).distinct()
    periods = running(
        calls, [], ["valid_from", "call_id"], ahead={"valid_to": least("valid_from")}
    )
    return periods.select(
        "call_id",
        "valid_from",
        "valid_to",
        isnotnull("wanted").alias("overridden"),
        coalesce("wanted", default_cutoff("valid_from")).alias("cutoff_utc"),
    )


def get_current_cutoff(
    log_calls: DataFrame, previous_cutoff: datetime | None
) -> DataFrame:
    """Return the cutoff override as a single row, or no rows if none is set.

    The latest cutoff call determines the result. Without one, ``previous_cutoff`` applies.
    """
    latest_call = _filter_cutoff_calls(log_calls).agg(
        expr("max(struct(valid_from, call_id, wanted)) AS call")
    )
    current_cutoff = nvl2(
        "call",
        "call.wanted",
        timestamp_ntz_lit(previous_cutoff) if previous_cutoff else lit(None),
    )
    return latest_call.select(current_cutoff.alias("cutoff_utc")).dropna()


def _filter_cutoff_calls(log_calls: DataFrame) -> DataFrame:
    return log_calls.filter("action IN ('set_cutoff', 'clear_cutoff')").selectExpr(
        "call_id",
        "called_at AS valid_from",
        "if(action = 'set_cutoff', cutoff_utc, NULL) AS wanted",
    )
