"""Apply a batch of valid calls (see ``calls``) to the run log.

During the update, each log row has a ``since`` column: the ordering key of the call that last
inserted or registered it, or null if it predates the batch. Only later calls can update the row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from refreshops.functions import column
from refreshops.functions.text import Comparison
from refreshops.functions.times import extract_date
from refreshops.operators.calls import (
    OUTCOME_COLUMNS,
    RUN_ACTIONS,
    CALL_ORDER,
    CALL_ORDER_TYPE,
    last_call,
)
from refreshops.operators.joins import split_join_candidates, skew_join
from refreshops.session import stage

_END_ACTIONS = ("success", "failure")
# Identifies a run, with the job name normalised for comparison.
_RUN_KEY = ["name", "start_time"]
# The join key that matches each call type to log rows.
_JOIN_KEYS = {"registrations": _RUN_KEY, "ends": ["run_id"]}
_REGISTRATION_COLUMNS = (*OUTCOME_COLUMNS, "job_type", "object_type")
# Log columns for a new run built from registrations alone.
_NEW_RUN_COLUMNS = (
    "latest.execution_id",
    "opening.job_name",
    "start_time",
    "latest.end_time",
    "latest.result",
    "latest.error_message",
    "opening.turn.called_at AS created_at",
    "latest.object_type",
    "latest.job_type",
)


def update_log(
    executions: DataFrame,
    calls: DataFrame,
    actions: Sequence[str] = RUN_ACTIONS,
    compare: Comparison = column,
    gather: Callable[[DataFrame], DataFrame] | None = None,
    watch: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply any mix of valid calls to the run log, skipping the steps not needed for ``actions``.

    A start inserts a row. A registration is an upsert: it overwrites every row of its run, except
    for ``job_name`` and ``created_at``, or inserts the run. A success or failure ends every row
    that has its ``execution_id`` at that point, regardless of job; only a failure writes the error
    message. A registration overwrites everything earlier end calls wrote, so only later ones apply.

    A batch affects few rows of a large log. Those rows are staged eagerly in a single scan of the
    log, which ``watch`` can observe. All other rows bypass the joins and their shuffles.
    The joins spread their output over many partitions; ``gather`` can consolidate them.
    """
    updates = _stage_updates(calls, actions, compare)
    candidates, _ = _split_update_candidates(
        watch(executions) if watch else executions, updates, compare
    )
    _, unchanged = _split_update_candidates(executions, updates, compare)
    log = candidates.withColumn("since", lit(None).cast(CALL_ORDER_TYPE))
    log = stage(_start(log, calls) if "start" in actions else log)
    if "registrations" in updates:
        log = _upsert_registrations(log, updates["registrations"], compare)
    if "ends" in updates:
        log = _apply_end_calls(log, updates["ends"], compare)
    updated = log.select(*executions.columns)
    return unchanged.union(gather(updated) if gather else updated)


def touched_starts(
    executions: DataFrame,
    calls: DataFrame,
    actions: Sequence[str] = RUN_ACTIONS,
    compare: Comparison = column,
) -> DataFrame:
    """Return ``start_time`` values covering every date where ``update_log`` may write rows.

    Only end calls lack a start time, so theirs is looked up by reading two columns of the log.
    """
    known_starts = calls.filter(~col("action").isin(*_END_ACTIONS)).select("start_time")
    if not set(_END_ACTIONS) & set(actions):
        return known_starts
    run_id = compare("execution_id").alias("run_id")
    ended_ids = (
        calls.filter(col("action").isin(*_END_ACTIONS)).select(run_id).distinct()
    )
    run_dates = executions.select(
        run_id, extract_date("start_time").alias("start_time")
    )
    return known_starts.union(
        run_dates.distinct().join(ended_ids, "run_id", "left_semi").select("start_time")
    )


def build_registered_runs(
    registrations: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build one log row per run with its latest registered values, as if the log were empty.

    A null start time matches no run, so each such call becomes a separate run. The ``per`` columns
    are additional grouping keys.
    """
    return _aggregate_per_run(registrations, per).selectExpr(*_NEW_RUN_COLUMNS, *per)


def _stage_updates(
    calls: DataFrame, actions: Sequence[str], compare: Comparison
) -> dict[str, DataFrame]:
    """Aggregate the calls that update log rows by key, and stage one table per call type.

    Always returns at least one table, even if empty. Otherwise Spark would skip the scan that
    ``watch`` observes.
    """
    updates = {}
    if "register" in actions:
        updates["registrations"] = _aggregate_per_run(
            calls.filter("action = 'register'"), compare=compare
        )
    if set(_END_ACTIONS) & set(actions) or not updates:
        updates["ends"] = _get_latest_end_calls(calls, compare)
    return {call_type: stage(aggregated) for call_type, aggregated in updates.items()}


def _split_update_candidates(
    executions: DataFrame, updates: Mapping[str, DataFrame], compare: Comparison
) -> list[DataFrame]:
    """Split the log into rows that ``updates`` may affect and rows that stay unchanged."""
    keyed = executions.withColumns(
        {"name": compare("job_name"), "run_id": compare("execution_id")}
    )
    join_targets = [
        (calls, [*map(col, _JOIN_KEYS[call_type])])
        for call_type, calls in updates.items()
    ]
    return [
        df.select(*executions.columns)
        for df in split_join_candidates(keyed, join_targets)
    ]


def _start(executions: DataFrame, calls: DataFrame) -> DataFrame:
    started_runs = calls.filter("action = 'start'").selectExpr(
        "execution_id",
        "job_name",
        "start_time",
        "called_at AS created_at",
        f"{CALL_ORDER} AS since",
    )
    return executions.unionByName(started_runs.distinct(), allowMissingColumns=True)


def _upsert_registrations(
    log: DataFrame, runs: DataFrame, compare: Comparison
) -> DataFrame:
    keyed = log.withColumn("name", compare("job_name"))
    update_exprs = {
        name: _pick_latest_value("latest", name) for name in _REGISTRATION_COLUMNS
    }
    updated = skew_join(keyed, runs, _RUN_KEY, "left").withColumns(
        {**update_exprs, "since": _pick_latest_value("latest", "since", field="turn")}
    )
    existing_runs = keyed.groupBy(*_RUN_KEY).agg(expr("min(struct(since)) AS earliest"))
    # Large tables need this shuffle anyway. Without it, small tables would be sorted in a single
    # task for all joins.
    joined = runs.repartition(*_RUN_KEY).join(existing_runs, _RUN_KEY, "left")
    # Insert a run if it was not in the log when it was first registered.
    new_runs = joined.filter("earliest IS NULL OR opening.turn < earliest.since")
    return updated.select(*log.columns).unionByName(
        new_runs.selectExpr(*_NEW_RUN_COLUMNS, "latest.turn AS since")
    )


def _get_latest_end_calls(calls: DataFrame, compare: Comparison) -> DataFrame:
    end_calls = calls.filter(col("action").isin(*_END_ACTIONS))
    return end_calls.groupBy(compare("execution_id").alias("run_id")).agg(
        last_call("true", "end_time", "result").alias("ending"),
        last_call("action = 'failure'", "error_message").alias("failure"),
    )


def _apply_end_calls(
    log: DataFrame, latest_end_calls: DataFrame, compare: Comparison
) -> DataFrame:
    run_id = compare("execution_id").alias("run_id")
    return skew_join(
        log.select("*", run_id), latest_end_calls, "run_id", "left"
    ).withColumns(
        {
            "end_time": _pick_latest_value("ending", "end_time"),
            "result": _pick_latest_value("ending", "result"),
            "error_message": _pick_latest_value("failure", "error_message"),
        }
    )


def _aggregate_per_run(
    registrations: DataFrame, per: Sequence[str] = (), compare: Comparison = column
) -> DataFrame:
    name = compare("job_name")
    null_start_key = expr(f"if(start_time IS NULL, {CALL_ORDER}, NULL)")
    run_key = name.alias("name"), "start_time", null_start_key.alias("lone_call")
    return registrations.groupBy(*run_key, *per).agg(
        last_call("true", *_REGISTRATION_COLUMNS).alias("latest"),
        expr(f"min(struct({CALL_ORDER} AS turn, job_name)) AS opening"),
    )


def _pick_latest_value(
    call_col: str, target_col: str, field: str | None = None
) -> Column:
    """Return the joined call's value if the call is newer than the row, else the existing value."""
    is_newer = f"{call_col} IS NOT NULL AND (since IS NULL OR since < {call_col}.turn)"
    return expr(f"if({is_newer}, {call_col}.{field or target_col}, {target_col})")
