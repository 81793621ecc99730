"""Test that unaffected rows in a large run log bypass the joins that apply logging calls."""

import pytest
from pyspark.sql.functions import col

from refreshops.jobs import all_jobs
from refreshops.operators import joins
from refreshops.sources import Tables, run_log
from tests import replay
from tests.support import (
    at,
    configured,
    collect_sorted_rows,
    count_shuffled_rows,
    write_tables,
)

LOG = [
    {
        "execution_id": f"run {n}",
        "job_name": f"job {n // 4}",
        "start_time": at(f"1{n % 4} 03:00"),
    }
    for n in range(2000)
]


def make_calls_with_id_format(format_id):
    """Build calls that end a logged run, re-key and end another, and insert two new runs."""
    base_call = dict.fromkeys((*replay.OUTCOME_COLUMNS, *replay.TYPE_COLUMNS)) | {
        "called_at": at("31 09:00")
    }
    call_specs = [
        ("failure", "run 5", "job 1", None),
        ("register", "again", "job 2", at("11 03:00")),
        ("success", "again", "job 2", None),
        ("register", "unseen", "job 2", None),
        ("start", "new", "flow", None),
    ]
    return [
        base_call
        | {"call_id": call_id, "action": action, "start_time": start}
        | {"execution_id": format_id(run_id), "job_name": format_id(name)}
        for call_id, (action, run_id, name, start) in enumerate(call_specs)
    ]


@pytest.fixture
def shuffled_by(spark, tmp_path, out_dir, monkeypatch):
    """Run a job, verify its run log, and count the rows shuffled to update the log."""
    captured_dfs = []
    original_writing = run_log.writing

    def capture_and_write(log, days):
        captured_dfs.append(log)
        return original_writing(log, days)

    monkeypatch.setattr(run_log, "writing", capture_and_write)

    def measure_shuffle(job_name, calls, normalize_key=str, **extra_tables):
        data_dir = write_tables(
            tmp_path, executions=LOG, log_calls=calls, **extra_tables
        )
        expected = replay.ControlStore({"executions": LOG}, normalize_key)
        expected.apply_calls(calls)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            all_jobs()[job_name](spark, data_dir, out_dir)
            replay.assert_table_equals(
                Tables(spark, out_dir)["executions"], expected.tables["executions"]
            )
            return count_shuffled_rows(*captured_dfs)

    return measure_shuffle


@pytest.mark.parametrize(
    "words, most", [(1, 2001), (1024, 500)], ids=["overfull", "roomy"]
)
def test_join_prefilter_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(2001).selectExpr(
        "int(nullif(id div 2, 1000)) AS key", "string(id) AS name"
    )
    by_key = spark.range(0, 1000, 5).toDF("key"), [col("key")]
    by_name = spark.range(1999, 2001).selectExpr("string(id) AS name"), [col("name")]
    candidates_df, unmatched_df = joins.split_join_candidates(df, [by_key, by_name])
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert unmatched_df.filter("key % 5 = 0 OR name IN ('1999', '2000')").isEmpty()
    assert candidates_df.count() <= most


def test_daily_run_joins_only_affected_runs(shuffled_by, awkward):
    pages = awkward["listing_pages"]
    assert (
        shuffled_by(
            "daily_operations_run", make_calls_with_id_format(str), listing_pages=pages
        )
        < 50
    )


def test_case_insensitive_calls_join_only_affected_runs(shuffled_by):
    calls = make_calls_with_id_format(lambda text: f"{text.upper()}  ")
    assert shuffled_by("control_store_case_blind", calls, replay.case_blind) < 50


def test_duplicate_calls_join_only_affected_runs(shuffled_by):
    assert shuffled_by("log_calls_apply", 2 * make_calls_with_id_format(str)) < 50
