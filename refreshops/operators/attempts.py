"""The attempt log, which audits every call to the refresh service."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from refreshops.functions.documents import parse_json_object
from refreshops.functions.statuses import is_http_error
from refreshops.functions.text import unquoted
from refreshops.functions.times import extract_date, floor_time, micros_between
from refreshops.operators.ordering import least, running
from refreshops.operators.runs import HAS_STARTED
from refreshops.session import stage

# The phases of a visit to a job: its runs are fetched, then a refresh is started or is not.
FETCH_PHASE = "latest_refresh_get"
TRIGGER_PHASE = "trigger_refresh_post"
SKIP_PHASE = "trigger_skipped"

# What a skipped trigger records in place of a reply and a message.
SKIP_RESPONSE = '{"skipped":true}'
SKIP_MESSAGE = '{"reason":"trigger condition was false"}'

_COUNT_COLUMNS = ("calls", "triggers", "skips", "refused")


def build_audit_rows(decisions: DataFrame) -> DataFrame:
    """One row for each decided poll, and another if it skipped the trigger."""
    visit = (
        "poll_id",
        "polled_at AS logged_at",
        "pipeline_run_id",
        "job_name",
        "workspace_id",
        "object_id",
        "object_type",
    )
    phases = f"if(should_trigger, array('{FETCH_PHASE}'), array('{FETCH_PHASE}', '{SKIP_PHASE}'))"
    return decisions.selectExpr("*", f"explode({phases}) AS phase").selectExpr(
        *visit,
        "phase",
        "item_status",
        f"if(phase = '{FETCH_PHASE}', http_status, NULL) AS http_status",
        f"if(phase = '{FETCH_PHASE}', body, '{SKIP_RESPONSE}') AS api_response_json",
        f"if(phase = '{FETCH_PHASE}', error_message, '{SKIP_MESSAGE}') AS error_message",
    )


def build_new_log_entries(attempt_log: DataFrame, decisions: DataFrame) -> DataFrame:
    """The audit rows of the decided polls that the log lacks.

    Their ids lie above the log's and have gaps, so that no reply needs to be sorted for them.
    """
    so_far = zeroifnull(F.max("attempt_log_id")), count("poll_id")
    last_id, audited_count = attempt_log.agg(*so_far).first()
    if audited_count:
        # The polls that come again are few. Set down with their true size, they can be broadcast.
        again = attempt_log.select("poll_id").join(decisions, "poll_id", "left_semi")
        decisions = decisions.join(stage(again), "poll_id", "left_anti")
    rows = build_audit_rows(decisions)
    return rows.select(
        (monotonically_increasing_id() + last_id + 1).alias("attempt_log_id"), "*"
    )


def count_calls_per_day(attempt_log: DataFrame) -> DataFrame:
    """Count calls, visits and jobs by day, cleaned phase and HTTP status, and refusal code."""
    reply = parse_json_object("api_response_json", "struct<error:struct<code:string>>")
    cleaned = attempt_log.withColumns(
        {
            "log_date": extract_date("logged_at"),
            "phase": unquoted("phase"),
            "http_status": unquoted("http_status"),
            "error_code": reply["error"]["code"],
        }
    )
    return cleaned.groupBy("log_date", "phase", "http_status", "error_code").agg(
        count("*").alias("calls"),
        count_distinct("pipeline_run_id").alias("visits"),
        count_distinct("job_name").alias("jobs"),
    )


def match_triggers(
    attempt_log: DataFrame, executions: DataFrame, within: timedelta
) -> DataFrame:
    """Each accepted trigger with the first start of its job in the time ``within`` after it.

    Triggers and starts go onto one time line per job, on which each trigger looks ahead. Joining
    them instead would pair every trigger of a busy job with every one of its runs.
    """
    triggers = attempt_log.filter(
        (unquoted("phase") == TRIGGER_PHASE) & ~is_http_error("http_status")
    )
    # The run log reaches much further back than the attempt log.
    first_call = attempt_log.agg(F.min("logged_at")).scalar()
    starts = executions.filter(HAS_STARTED).filter(col("start_time") >= first_call)
    time_line = triggers.selectExpr(
        "job_name",
        "logged_at AS at",
        "CAST(NULL AS timestamp_ntz) AS started",
        "attempt_log_id",
    ).union(
        starts.selectExpr(
            "job_name", "start_time AS at", "start_time", "NULL"
        ).distinct()
    )
    # A trigger has no start of its own, which sorts it before a start at the same instant.
    order = ["at", "started", "attempt_log_id"]
    looked_ahead = running(
        time_line, ["job_name"], order, ahead={"next": least("started")}
    )
    start_time = when(col("next") <= col("at") + within, col("next"))
    return looked_ahead.dropna(subset="attempt_log_id").select(
        "attempt_log_id",
        "job_name",
        col("at").alias("logged_at"),
        start_time.alias("start_time"),
        micros_between("at", start_time).alias("latency_micros"),
    )


def aggregate_calls_by_slot(attempt_log: DataFrame, gap: timedelta) -> DataFrame:
    """Sum up each job's calls per time ``slot`` of length ``gap``. Also works on a stream.

    Two calls in one slot are less than ``gap`` apart, so no session ever divides a slot.
    """
    phase = unquoted("phase")
    return attempt_log.groupBy(
        "job_name", floor_time("logged_at", gap).alias("slot")
    ).agg(
        F.min("logged_at").alias("first_call"),
        F.max("logged_at").alias("last_call"),
        count("*").alias("calls"),
        count_if(phase == TRIGGER_PHASE).alias("triggers"),
        count_if(phase == SKIP_PHASE).alias("skips"),
        count_if(is_http_error("http_status")).alias("refused"),
    )


def sessionize(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Join each job's slots into sessions, which end at a pause of more than ``gap``.

    The window sees one row per slot of the calendar at most, however many calls a job makes.
    """
    in_order = Window.partitionBy("job_name").orderBy("slot")
    opens = col("first_call") > lag("last_call").over(in_order) + gap
    return (
        slots.withColumn("opens", opens)
        .withColumn("session", count_if("opens").over(in_order))
        .groupBy("job_name", "session")
        .agg(
            F.min("first_call").alias("session_start"),
            F.max("last_call").alias("session_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .drop("session")
    )
