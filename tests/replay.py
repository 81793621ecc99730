"""In-memory reference model of the control store that replays calls and requests sequentially."""

from collections import Counter
from datetime import timedelta

from tests.support import collect_sorted_rows, run_reference_sql

OUTCOME_COLUMNS = ("execution_id", "end_time", "result", "error_message")
TYPE_COLUMNS = ("job_type", "object_type")
ITEM_FIELDS = (
    "workspace_id",
    "workspace_name",
    "object_type",
    "object_id",
    "object_name",
)
CONTROL_TABLES = ("executions", "jobs", "refresh_jobs", "refresh_job_precedence")


def is_usable(call):
    return None not in (call["execution_id"], call["job_name"])


def case_blind(name):
    return name.lower().rstrip(" ")


def parse_precedents(request):
    return {
        name.strip() for name in (request["precedent_job_names"] or "").split("|")
    } - {""}


def load_valid_edits(tables, data_dir):
    """Return valid save, delete and restore requests, trimmed, deduplicated and sorted by time."""
    validation_rows = run_reference_sql("request_validation", data_dir).to_pylist()
    accepted_ids = {row["request_id"] for row in validation_rows if row["accepted"]}
    requests_by_id = {row["request_id"]: row for row in tables["config_requests"]}
    edits = (
        row
        for row in map(requests_by_id.get, accepted_ids)
        if row["action"] != "trigger"
    )
    sorted_edits = sorted(
        edits, key=lambda row: (row["requested_at"], row["request_id"])
    )
    return [
        {k: v.strip() if isinstance(v, str) else v for k, v in row.items()}
        for row in sorted_edits
    ]


def assert_table_equals(df, records):
    actual = Counter(collect_sorted_rows(df))
    expected = Counter(tuple(map(record.get, df.columns)) for record in records)
    assert (
        actual == expected
    ), f"too many: {actual - expected}; missing: {expected - actual}"


class ControlStore:
    """In-memory control tables. ``key`` normalizes job names and execution IDs for matching."""

    def __init__(self, tables, key=str):
        self.tables = {
            name: [*map(dict, tables.get(name, []))] for name in CONTROL_TABLES
        }
        self.key = key

    def rows(self, table, value, column="job_name"):
        return [
            row
            for row in self.tables[table]
            if self.key(row[column]) == self.key(value)
        ]

    def rows_or_new(self, table, name, **values):
        if not self.rows(table, name):
            self.tables[table].append({"job_name": name, **values})
        return self.rows(table, name)

    def apply_calls(self, calls):
        calls_by_sort_key = {
            (c["called_at"], c.get("polled", False), c["call_id"]): c for c in calls
        }
        for call in filter(
            is_usable, map(calls_by_sort_key.get, sorted(calls_by_sort_key))
        ):
            if call["action"] == "register":
                self.register(call)
            elif call["action"] in ("start", "success", "failure"):
                self.log_flow(call)

    def register(self, call):
        name = call["job_name"]
        start_time = call["start_time"]
        executions = self.rows("executions", name)
        matched = [
            row for row in executions if start_time and row["start_time"] == start_time
        ]
        for row in matched:
            row.update(
                {field: call[field] for field in (*OUTCOME_COLUMNS, *TYPE_COLUMNS)}
            )
        if not matched:
            self.tables["executions"].append({**call, "created_at": call["called_at"]})
        for state in self.rows_or_new("jobs", name, created_at=call["called_at"]):
            state.update(
                {field: call[field] for field in (*OUTCOME_COLUMNS, "start_time")}
            )
            state.update(
                {
                    field: call[field]
                    for field in TYPE_COLUMNS
                    if call[field] is not None
                }
            )

    def log_flow(self, call):
        name = call["job_name"]
        called_at = call["called_at"]
        base_fields = {"execution_id": call["execution_id"], "created_at": called_at}
        if call["action"] == "start":
            updates = {"start_time": called_at}
            executions = []
            self.tables["executions"].append(
                {**base_fields, **updates, "job_name": name}
            )
        else:
            updates = {"end_time": called_at, "result": "Success"}
            executions = self.rows("executions", call["execution_id"], "execution_id")
        if call["action"] == "failure":
            updates.update(result="Failed", error_message=call["error_message"])
        for state in self.rows_or_new(
            "jobs", name, **dict.fromkeys(TYPE_COLUMNS, "Pipeline")
        ):
            state.update(dict.fromkeys(OUTCOME_COLUMNS) | base_fields | updates)
        for row in executions:
            row.update(updates)

    def apply_request(self, request):
        """Apply a valid request and return whether it took effect."""
        name = request["job_name"]
        action = request["action"]
        modified_at = request["requested_at"]
        updates = {"deleted": modified_at.date() if action == "delete" else None}
        if action == "save":
            self.rows_or_new("refresh_jobs", name)
            updates = {field: request[field] for field in ITEM_FIELDS}
            updates["priority"] = int(request["priority"])
            dependencies = self.tables["refresh_job_precedence"]
            dependencies[:] = [
                row
                for row in dependencies
                if self.key(row["job_name"]) != self.key(name)
            ]
            dependencies += (
                {"job_name": name, "precedent_job_name": p}
                for p in parse_precedents(request)
            )
            for state in self.rows_or_new("jobs", name):
                state.update(job_type="Platform", object_type=request["object_type"])
        if action != "delete":
            modified_at = (modified_at + timedelta(seconds=0.5)).replace(microsecond=0)
        for job in self.rows("refresh_jobs", name):
            job.update(
                updates,
                last_modified_by=request["modified_by"],
                last_modified_on=modified_at,
            )
        return bool(self.rows("refresh_jobs", name))
