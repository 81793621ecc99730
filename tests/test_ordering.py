"""Test that distributed windows match standard ones without sending a skewed key to one task."""

from collections import Counter, defaultdict
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from refreshops.operators.ordering import (
    get_first_per_key,
    max_aggregate,
    get_last_per_key,
    least,
    compute_lower_medians,
    add_row_numbers,
    running,
    total,
)
from tests.support import configured, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def records():
    """Return skewed records: about half share one hot key, and null keys form their own group."""
    rng = Random(5)
    keys = ["hot"] * 12 + [None, None, None, *"abcdefxyz"]
    return [
        (rng.choice(keys), n, rng.choice([None, None, *range(-5, 9)]))
        for n in range(600)
    ]


@pytest.fixture
def rows(spark, records):
    return spark.createDataFrame(records, "key string, at int, value int")


def test_running_aggregates_carry_across_partitions(rows, records):
    result_df = running(
        rows,
        ["key"],
        ["at"],
        so_far={"sum": total("value"), "top": max_aggregate("value")},
        ahead={"rest": total("value"), "next": least("at")},
    )
    expected = []
    for key, at, value in records:
        values = {pos: amount for group, pos, amount in records if group == key}
        prefix = [
            amount for pos, amount in values.items() if pos <= at and amount is not None
        ]
        suffix_sum = sum(amount or 0 for pos, amount in values.items() if pos > at)
        next_at = min((pos for pos in values if pos > at), default=None)
        expected.append(
            (
                key,
                at,
                value,
                sum(prefix),
                max(prefix, default=None),
                suffix_sum,
                next_at,
            )
        )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_skewed_key_stays_distributed_with_aqe_coalescing(spark, rows, records):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        result_df = running(rows, ["key"], ["at"], so_far={"sum": total("value")})
        row_counts = Counter(
            partition
            for partition, _ in result_df.select(spark_partition_id(), "sum").collect()
        )
    assert max(row_counts.values()) < len(records) / 5


def test_row_numbers_are_consecutive_and_ordered(rows, records):
    numbered = (
        add_row_numbers(rows, [desc("at")], "number").select("number", "at").collect()
    )
    assert numbered == list(enumerate(reversed(range(len(records))), start=1))


def test_computes_exact_lower_medians(rows, records):
    values = defaultdict(list)
    for key, _, value in records:
        if value is not None:
            values[key].append(value)
    medians_df = compute_lower_medians(rows.dropna(subset="value"), "key", "value")
    assert set(collect_sorted_rows(medians_df)) == {
        (k, median_low(v), len(v)) for k, v in values.items()
    }


def test_first_and_last_per_key_preserve_all_columns(rows, records):
    last = {record[0]: record for record in records}
    first = {record[0]: record for record in reversed(records)}
    assert set(collect_sorted_rows(get_last_per_key(rows, ["key"], ["at"]))) == set(
        last.values()
    )
    assert set(collect_sorted_rows(get_first_per_key(rows, ["key"], ["at"]))) == set(
        first.values()
    )
