"""Small edge-case tables with ties, nulls, duplicates, boundary timestamps and malformed JSON.

All data is synthetic, including the corrupted strings. Values are sampled from low-cardinality
sets so that collisions that are rare in real data occur frequently.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import at

WORKSPACES = {"w1": "Hall", "w2": "Yard", "w3": "Loft"}
ITEM_TYPES = [
    "SemanticModel",
    "Dataflow",
    "DataPipeline",
    "Notebook",
    "CopyJob",
    "Other",
]
ITEM_NAMES = [
    "Sales %",
    "sales pct",
    "sales_pct_2",
    "2025 P&L",
    "#",
    "在庫",
    "Staging x",
    "Größe",
]
CONFIGURED_NAMES = [
    *("a", "A", "a ", "ab", "b", "b2", "%", "_", "", "é", "É", "ｚ", "😀", "x > y"),
    *(f"job {number}" for number in range(16)),
    *(f"{item} - Dataflow - Hall" for item in ITEM_NAMES[:4]),
]
NAMES = [*CONFIGURED_NAMES, "flow", "Flow  ", "ghost", "JOB 1"]
RUN_IDS = [f"run {number}" for number in range(25)]
RESULTS = ["OK"] * 4 + ["Error"] * 4
RESULTS += ["Success", "Failed", "Ongoing", "NeverRun", "ok ", "ERROR", "Unknown", None]
STATUSES = [
    "Completed",
    "Failed",
    "Cancelled",
    "InProgress",
    "NotStarted",
    "Deduped",
    "Odd",
    None,
]
MESSAGES = [
    *(
        None,
        "",
        "\nsecond line",
        "Row 12 of t34x failed\r\n  at step 5",
        "naïve9 é9é a_1 ٣",
    ),
    '{"errorCode":"A","errorDescription":"Step 7 \\"failed\\"\\nagain"}',
    ' {"errorDescription":""}',
    '{"errorDescription":null}',
    '{"errorDescription":42}',
    '{"errorDescription":{"text":"x"}}',
    '{"errorDescription":"cut off',
    '{"errorDescription":"more"} follows',
    '[{"errorDescription":"in a list"}]',
]
CONNECTION_DETAILS = [
    *(
        None,
        "",
        "{}",
        '{"url":',
        "{'url':'x'}",
        '{"url":"u1","path":"p"}',
        '{"URL":"u"}',
    ),
    '{"url":"","sharePointSiteUrl":"site"}',
    '{"server":"s","database":"d"}',
    '{"server":"t","database":""}',
    '{"server":"","database":"d"}',
    '{"url":null}',
    '{"z":"é😀\\n\\"\\\\n\\t/","É":"","a":null}',
    '{"extensionDataSourceKind":"","extensionDataSourcePath":""}',
    '{"extensionDataSourceKind":"SharePointish"}',
    '{"extensionDataSourcePath":"somewhere"}',
]
PADDING = [
    "",
    "",
    "",
    " ",
    "\t",
    "\n",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85\N{EM SPACE}",
]
SOURCE_TYPES = ["SharePointList", "sharepoint", " SharePoint", "Sql", None]

# Cutoffs, timeline bounds, alert thresholds and DST transitions, plus offsets around them.
PAST_TIMES = [
    "08 02:30",
    "22 23:00",
    "28 12:00",
    "28 22:00",
    "29 01:00",
    "29 12:01",
    "29 21:00",
]
PAST_TIMES = [
    at(text) for text in PAST_TIMES * 5 + ["29 22:00", "30 00:00", "30 12:00"]
]
FUTURE_TIMES = [
    at(text) for text in ("30 12:00", "30 22:00", "31 00:00", "31 03:00", "31 10:00")
]
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, 0, 1e-6, -1e-6, 0.5, -0.5, 60, -1800, 3600)
]
DURATIONS = [
    timedelta(seconds=s) for s in (0, 0.999999, 60, 60, 60, 180, 1800, 3600, -60)
]


class EdgeCaseTableGenerator:
    """Generate random rows for every input table, deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def all(self) -> dict[str, list[dict]]:
        edges = {(self.pick(*NAMES), self.pick(*NAMES)) for _ in range(22)}
        edges |= {
            tuple(sorted(self.random.sample(CONFIGURED_NAMES, 2))) for _ in range(22)
        }
        executions = self.repeated([self.execution() for _ in range(600)])
        return {
            "executions": executions,
            "jobs": list({row["job_name"]: row for row in executions[:70]}.values()),
            "refresh_jobs": [self.configured_job(name) for name in CONFIGURED_NAMES],
            "refresh_job_precedence": [
                {"job_name": job, "precedent_job_name": upstream}
                for job, upstream in sorted(edges)
            ],
            "refresh_job_sources": self.repeated([self.source() for _ in range(60)]),
            "refresh_attempt_log": [self.attempt(index) for index in range(200)],
            "listing_pages": [self.page(index) for index in range(60)],
            "scan_results": [self.scan(index) for index in range(25)],
            "run_polls": self.repeated([self.poll(index) for index in range(300)]),
            "log_calls": self.repeated([self.call(index) for index in range(500)]),
            "config_requests": self.repeated(
                [self.request(index) for index in range(400)]
            ),
            "sales_staging": self.repeated([self.sale() for _ in range(80)]),
            "mixed_calls": self.repeated(
                [self.mixed_call(index) for index in range(300)]
            ),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value, probability=0.85):
        return value if self.random.random() < probability else None

    def some(self, factory, max_size=3):
        return self.maybe([factory() for _ in range(self.random.randint(0, max_size))])

    def repeated(self, rows):
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(with_duplicates)
        return with_duplicates

    def name(self):
        return self.pick("a", self.pick(*NAMES), self.pick(*NAMES))

    def time(self, base_times=PAST_TIMES):
        return self.pick(*base_times) + self.pick(*TIME_OFFSETS)

    def body(self, payload):
        text = json.dumps(payload, ensure_ascii=self.pick(True, False))
        invalid = self.pick(
            None, "", text[:-1], text[: len(text) // 2], text + " x", '{"error":{}}'
        )
        return self.maybe(text, 0.8) or invalid

    def mixed_call(self, index):
        """Generate a call with a random action for one of a few runs.

        Job names and execution IDs vary in case and trailing whitespace.
        """
        start = self.pick(*FUTURE_TIMES[:2])
        run_id = self.pick(*RUN_IDS[18:22])
        call = self.call(10_000 + index) | {
            "action": self.pick("start", "success", "failure", "register", "register"),
            "called_at": self.pick(start, self.time(FUTURE_TIMES)),
            "execution_id": self.maybe(
                self.pick(run_id, run_id, run_id.upper(), f"{run_id} ")
            ),
            "job_name": self.pick("a", "A", "a ", "flow", "FLOW", "New", "new "),
            "start_time": self.maybe(start),
        }
        del call["cutoff_utc"]
        return call

    def execution(self):
        start = self.time()
        return {
            "execution_id": self.pick(*RUN_IDS[:20]),
            "job_name": self.name(),
            "start_time": self.maybe(start, 0.9),
            "end_time": self.maybe(start + self.pick(*DURATIONS), 0.8),
            "result": self.pick(*RESULTS),
            "error_message": self.pick(*MESSAGES),
            "created_at": self.maybe(self.time()),
            "object_type": self.pick(None, *ITEM_TYPES[:2]),
            "job_type": self.pick(None, "Platform", "'Platform'"),
        }

    def configured_job(self, name):
        workspace_id = self.pick("w1", "w1", *WORKSPACES, f"own {name}")
        return {
            "job_name": name,
            "workspace_id": workspace_id,
            "workspace_name": WORKSPACES.get(workspace_id, ""),
            "object_type": self.pick(*ITEM_TYPES),
            "object_id": self.item_id(),
            "object_name": self.pick(*ITEM_NAMES),
            "priority": self.pick(1, 1, 2, 2, 10, -(2**31), 2**31 - 1),
            "deleted": self.maybe(date(2026, 3, self.pick(1, 15)), 0.2),
            "last_modified_by": self.maybe("someone", 0.9),
            "last_modified_on": self.maybe(self.time([at("29 01:00")])),
        }

    def item_id(self):
        return f"item {self.random.randrange(14)}"

    def source(self):
        return {
            "job_name": self.maybe(self.name()),
            "datasource_type": self.pick(*SOURCE_TYPES),
            "datasource_connection": self.pick("site", "site", "Site", "", None),
        }

    def attempt(self, index):
        phase = self.pick(
            "trigger_refresh_post", "trigger_skipped", "latest_refresh_get", "null"
        )
        return {
            "attempt_log_id": 3 * index - 20,
            "logged_at": self.time(),
            "pipeline_run_id": self.pick(*RUN_IDS),
            "job_name": self.name(),
            "phase": self.pick(
                phase, phase, f"'{phase}'", f"'{phase}", f"''{phase}''", "'"
            ),
            "http_status": self.pick(
                "202", "429", "503", "'404'", "null", "'null'", "", None
            ),
            "api_response_json": self.body(
                {"error": self.maybe({"code": self.pick("A", "", None)})}
            ),
        }

    def page(self, index):
        endpoint = self.pick(
            "admin_workspaces", "admin_items", "member_workspaces", "member_items"
        )
        is_workspace = endpoint.endswith("workspaces")

        def make_entry():
            entry_id = self.pick(*WORKSPACES, "") if is_workspace else self.item_id()
            name = WORKSPACES.get(entry_id) or self.pick(*ITEM_NAMES)
            types = (
                ("Workspace", "Personal")
                if is_workspace
                else ("App", "Dataflow", *ITEM_TYPES)
            )
            return {
                "id": self.maybe(entry_id),
                "name": self.pick(name, name, "", None),
                "displayName": self.pick(name, name, " shown ", "", None),
                "type": self.pick(None, *types),
                "state": self.maybe("Active"),
                "workspaceId": self.pick("w1", *WORKSPACES, "unlisted", None),
                "description": self.maybe("About it"),
            }

        keys = self.random.sample(
            ["workspaces", "itemEntities", "value"], self.pick(2, 3)
        )
        return {
            "page_id": index * 37 % 101,
            "endpoint": endpoint,
            "workspace_id": self.pick(*WORKSPACES, None),
            "fetched_at": self.time(FUTURE_TIMES),
            "body": self.body({key: self.some(make_entry, 14) for key in keys}),
        }

    def scan(self, index):
        def pick_source_id():
            return self.pick(None, "", *(f"source {n}" for n in range(6)))

        def make_usage():
            return self.maybe({"datasourceInstanceId": pick_source_id()})

        def make_artifact():
            fields = {
                "objectId": self.pick(self.item_id(), "", None),
                "id": self.pick(self.item_id(), f"scanned {index}", "", None),
                "name": self.pick("", None, *ITEM_NAMES),
                "datasourceUsages": self.some(make_usage),
                "misconfiguredDatasourceUsages": self.some(make_usage),
            }
            return self.maybe(fields)

        def make_workspace():
            artifacts = {
                key: self.some(make_artifact)
                for key in ("datasets", "dataflows", "Dataflow")
            }
            return self.maybe({"name": self.pick("Hall", "", None), **artifacts})

        def make_instance():
            fields = {
                "datasourceId": pick_source_id(),
                "datasourceType": self.pick("Extension", "SharePointList", "Sql", None),
                "connectionDetails": self.pick(*CONNECTION_DETAILS),
            }
            return self.maybe(fields)

        return {
            "scan_id": index * 7 % 29,
            "scanned_at": self.time(FUTURE_TIMES),
            "workspaces": self.some(make_workspace),
            "instances": self.some(make_instance, 12),
            "misconfigured_instances": self.some(make_instance),
        }

    def poll(self, index):
        def make_timestamp_string():
            text = self.time([*FUTURE_TIMES, at("29 22:00")]).isoformat()
            parseable = (
                text + self.pick("", "9" if "." in text else ".5") + self.pick("", "Z")
            )
            invalid_date = "2026-02-30T00:00:00"
            edge_case = self.pick(
                None, "soon", text[:10], text + "\n", invalid_date, text + "+01"
            )
            return self.maybe(parseable) or edge_case

        def make_run():
            timestamp_fields = ("startTime", "endTime", "startTimeUtc", "endTimeUtc")
            return {
                **{field: make_timestamp_string() for field in timestamp_fields},
                "id": self.pick("r1", "r2", None),
                "requestId": self.pick("r1", "r3", None),
                "jobType": self.pick("Refresh", "Refresh", "Publish", None),
                "status": self.pick(*STATUSES),
                "serviceExceptionJson": self.pick(*MESSAGES),
                "failureReason": self.maybe({"message": self.pick(*MESSAGES)}),
            }

        kind = self.pick("history", "history", "on_demand")
        object_type = self.pick(*ITEM_TYPES[:3])
        list_response = {"value": self.some(make_run), "statusCode": self.maybe(200)}
        is_single_run = kind == "on_demand" and object_type != "SemanticModel"
        return {
            "poll_id": index,
            "polled_at": self.time(FUTURE_TIMES),
            "kind": kind,
            "execution_id": self.pick(*RUN_IDS),
            "pipeline_run_id": f"visit {index}",
            "job_name": self.name(),
            "workspace_id": "w1",
            "object_id": self.item_id(),
            "object_type": object_type,
            "body": self.body(make_run() if is_single_run else list_response),
        }

    def call(self, index):
        start = self.time([*FUTURE_TIMES, at("29 21:00")])
        actions = ("start", "success", "failure", "set_cutoff", "clear_cutoff", "START")
        return {
            **self.execution(),
            "call_id": index,
            "called_at": self.time(FUTURE_TIMES),
            "action": self.pick("register", self.pick(*actions)),
            "execution_id": self.maybe(self.pick(*RUN_IDS[5:]), 0.9),
            "job_name": self.maybe(
                self.pick(self.name(), self.name(), f"new {index % 30}"), 0.9
            ),
            "start_time": self.maybe(start),
            "end_time": self.maybe(start + self.pick(*DURATIONS)),
            "cutoff_utc": self.maybe(self.time(FUTURE_TIMES), 0.7),
        }

    def request(self, index):
        def make_user_input(value):
            padded = f"{self.pick(*PADDING)}{value}{self.pick(*PADDING)}"
            return self.maybe(padded, 0.94) or self.pick(None, *PADDING)

        precedents = self.some(lambda: make_user_input(self.pick(*NAMES)) or "", 4)
        invalid_int = self.pick("2147483648", "1e1", "2.5", "٣", "- 1", "1_0", "3L")
        fields = (
            "workspace_id",
            "workspace_name",
            "object_type",
            "object_id",
            "object_name",
        )
        fields += ("modified_by", "active_marker")
        return {
            **{name: make_user_input(f"{name} {index}") for name in fields},
            "request_id": index,
            "requested_at": self.time(FUTURE_TIMES),
            "action": self.pick(
                "save", "delete", "restore", "trigger", "preview", "save "
            ),
            "job_name": make_user_input(
                self.pick(self.name(), self.name(), f"new {index % 12}")
            ),
            "priority": make_user_input(
                self.pick("1", "+07", "-2147483648", "000000000005", invalid_int)
            ),
            "precedent_job_names": None if precedents is None else "|".join(precedents),
            "deleted": make_user_input(
                self.pick("2024-02-29", "2026-03-01", "2026-02-29", "2026-3-1")
            ),
            "mode": self.pick(
                "No Change", "Append", "Remove", "Replace", "Clear", "clear", None
            ),
        }

    def sale(self):
        amount = self.pick(
            "0.005", "2.675", "1.0049", "99999999.9949", "99999999.995", "1e13"
        )
        return {
            "sale_date": self.maybe(self.time([at("08 02:30"), at("31 00:00")])),
            "amount": self.maybe(Decimal(amount) * self.pick(1, -1)),
            "created_at": self.maybe(self.time()),
        }
