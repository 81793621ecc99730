"""End-to-end test chaining job outputs, from a user's config request to the final dispatch."""

import json

from refreshops.plans.config.edits import config_apply_jobs
from refreshops.plans.cycle.dispatch import ready_queue
from refreshops.plans.runlog.replies import item_poll_decisions
from refreshops.plans.runlog.upkeep import executions_compaction
from tests.support import at, collect_sorted_rows, write_tables

ITEM = dict.fromkeys(
    ["workspace_id", "workspace_name", "object_id", "object_name"], "x"
)


def test_saved_job_is_queued_after_upstream_job_succeeds(spark, tmp_path, out_dir):
    save_request = {
        **ITEM,
        "action": "save",
        "object_type": "Notebook",
        "priority": "1",
    }
    save_request |= {"requested_at": at("29 20:00"), "modified_by": "someone"}
    run = {"status": "Completed"}
    run |= dict.fromkeys(["startTimeUtc", "endTimeUtc"], "2026-03-30T01:00:00")
    poll = {**ITEM, "poll_id": 1, "polled_at": at("30 02:00"), "kind": "history"}
    poll |= {"execution_id": "cycle", "job_name": "load", "object_type": "Notebook"}
    data_dir = write_tables(
        tmp_path,
        config_requests=[
            {**save_request, "request_id": 1, "job_name": "load"},
            {
                **save_request,
                "request_id": 2,
                "job_name": "model",
                "precedent_job_names": "load",
            },
        ],
        run_polls=[{**poll, "body": json.dumps({"value": [run]})}],
    )
    input_dirs = [out_dir, data_dir]

    config_apply_jobs(spark, data_dir, out_dir)
    assert collect_sorted_rows(ready_queue(spark, input_dirs, out_dir), "job_name") == [
        ("load",)
    ]
    item_poll_decisions(spark, input_dirs, out_dir)
    executions_compaction(spark, input_dirs, out_dir)
    assert collect_sorted_rows(ready_queue(spark, input_dirs, out_dir), "job_name") == [
        ("model",)
    ]
