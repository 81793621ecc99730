"""Test that graphs above the broadcast limit are never collected to the driver."""

from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from refreshops.jobs import all_jobs
from refreshops.operators import dependencies
from tests.support import assert_matches_reference_sql, at, write_tables

NODES = list("abcdefg")
# A chain that needs multiple passes, a transitive edge, and a downstream cycle.
EDGES = [*pairwise("abcde"), ("a", "d"), ("b", "f"), ("f", "g"), ("g", "f")]


@pytest.fixture
def broadcasts_of(spark, tmp_path, monkeypatch, capsys):
    """Run a job, verify its output, and count broadcast exchanges across its physical plans."""
    run = {"result": "OK", "start_time": at("01 00:00"), "end_time": at("01 00:10")}
    data_dir = write_tables(
        tmp_path,
        refresh_jobs=[
            {"job_name": name, "priority": 9 - n} for n, name in enumerate(NODES)
        ],
        refresh_job_precedence=[
            {"precedent_job_name": a, "job_name": b} for a, b in EDGES
        ],
        executions=[{"job_name": name, **run} for name in NODES[1:]],
    )
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(dependencies, "BROADCAST_LIMIT", 0)

    def count_broadcasts(job_name):
        result_df = all_jobs()[job_name](spark, data_dir)
        assert_matches_reference_sql(result_df, job_name, data_dir)
        result_df.explain()
        return capsys.readouterr().out.count("BroadcastExchange")

    return count_broadcasts


def test_inherited_priority_does_not_broadcast(broadcasts_of):
    assert broadcasts_of("inherited_priority") == 0


def test_dependency_levels_does_not_broadcast(broadcasts_of):
    assert broadcasts_of("dependency_levels") == 0


def test_critical_path_broadcasts_only_partition_totals_for_medians(broadcasts_of):
    assert broadcasts_of("critical_path") == 1


def test_redundant_precedents_does_not_broadcast(broadcasts_of):
    assert broadcasts_of("redundant_precedents") == 0
