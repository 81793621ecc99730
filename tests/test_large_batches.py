"""Test that receipts for a large batch of calls are written without shuffling the full batch."""

import pytest

from refreshops.operators import joins
from refreshops.plans.config.migrations import control_store_case_blind
from refreshops.sources import TableStore
from tests.replay import ITEM_FIELDS
from tests.support import at, bytes_shuffled, collect_sorted_rows, write_tables

# Synthetic message, long enough to be noticeable in the shuffle metrics.
ERROR_MESSAGE = "x" * 1000
FAILURE_CALL = {
    "action": "failure",
    "called_at": at("31 09:00"),
    "error_message": ERROR_MESSAGE,
}
CALLS = [
    FAILURE_CALL
    | {"call_id": n, "execution_id": f"run {n}", "job_name": f"job {n % 4}"}
    for n in range(2000)
]
SAVE_REQUEST = dict.fromkeys((*ITEM_FIELDS, "modified_by", "priority"), "1") | {
    "request_id": 7,
    "requested_at": at("31 09:00"),
    "action": "save",
    "job_name": "JOB 1",
}


def test_request_receipts_do_not_shuffle_all_calls(
    spark, tmp_path, out_dir, committed, as_if_large
):
    data_dir = write_tables(
        tmp_path, log_calls=CALLS + CALLS[:10], config_requests=[SAVE_REQUEST]
    )
    control_store_case_blind(spark, data_dir, out_dir)

    receipts = collect_sorted_rows(
        TableStore(spark, out_dir).read("jobs_receipts"), "feed", "entry_id"
    )
    assert receipts == [
        *(("calls", call["call_id"]) for call in CALLS),
        ("requests", 7),
    ]
    for name in ("jobs", "jobs_receipts", "executions_receipts"):
        assert (
            bytes_shuffled(committed[name]) < len(CALLS) * len(ERROR_MESSAGE) / 10
        ), name


@pytest.mark.parametrize("words", [1, 1024], ids=["overfull", "roomy"])
def test_deduplicate_rows_matches_distinct_with_null_and_duplicate_keys(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    edge_cases = [
        (1, "a"),
        (2, "b"),
        (None, "a"),
        (None, "a"),
        (None, None),
        (None, None),
    ]
    df = spark.createDataFrame(
        [(n, "a") for n in range(100)] + edge_cases, "key long, value string"
    )
    assert collect_sorted_rows(
        joins.deduplicate_rows(df, ["key"])
    ) == collect_sorted_rows(df.distinct())
