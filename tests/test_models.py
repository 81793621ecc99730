"""Evaluate models on held-out runs against baselines computed in plain Python."""

import json
from collections import defaultdict
from datetime import timedelta
from math import isfinite, log1p
from random import Random
from statistics import mean, median
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from refreshops.models.families import FamilyModel, with_words
from refreshops.plans.insights.predictions import (
    duration_forecast,
    error_families,
    failure_risk,
)
from refreshops.settings import TRAINING_END
from refreshops.sources import TableStore
from tests.support import at, collect_sorted_rows, write_tables


def split_runs(data_dir, get_label):
    """Return training labels by job and holdout labels by run, using each run's maximum label."""
    runs = defaultdict(int)
    training = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/executions.parquet").to_pylist():
        if row["start_time"] and (label := get_label(row)) is not None:
            key = row["job_name"], row["start_time"]
            runs[key] = max(runs[key], label)
    for (name, start), label in runs.items():
        if start < TRAINING_END:
            training[name].append(label)
    return training, {
        key: label for key, label in runs.items() if key[1] >= TRAINING_END
    }


def seconds_of(row):
    if (
        row["result"] == "OK"
        and row["end_time"]
        and row["end_time"] >= row["start_time"]
    ):
        return (row["end_time"] - row["start_time"]).total_seconds()
    return None


@pytest.mark.parametrize(
    ("tables", "allowance"), [("sample_dir", 1.0), ("awkward_dir", 1.1)]
)
def test_duration_forecast_against_job_median_baseline(
    spark, request, out_dir, tables, allowance
):
    data_dir = request.getfixturevalue(tables)
    training, holdout = split_runs(data_dir, seconds_of)
    all_durations = [seconds for values in training.values() for seconds in values]
    baseline = mean(
        abs(log1p(median(training[name] or all_durations)) - log1p(seconds))
        for (name, _), seconds in holdout.items()
    )
    predicted = duration_forecast(spark, data_dir, out_dir).collect()
    assert {tuple(row[:2]): row.actual_seconds for row in predicted} == pytest.approx(
        holdout
    )
    assert all(
        isfinite(row.predicted_seconds) and row.predicted_seconds >= 0
        for row in predicted
    )
    error = mean(
        abs(log1p(row.predicted_seconds) - log1p(row.actual_seconds))
        for row in predicted
    )
    assert error <= allowance * baseline
    (metrics,) = collect_sorted_rows(
        TableStore(spark, out_dir).read("duration_model_score")
    )
    assert metrics == pytest.approx((len(holdout), error, baseline), rel=0.001)


@pytest.mark.parametrize(
    ("tables", "allowance"), [("sample_dir", 1.02), ("awkward_dir", 1.1)]
)
def test_failure_risk_against_smoothed_rate_baseline(
    spark, request, out_dir, tables, allowance
):
    data_dir = request.getfixturevalue(tables)
    training, holdout = split_runs(
        data_dir, lambda row: {"OK": 0, "Error": 1}.get(row["result"])
    )
    base_rate = mean(failed for values in training.values() for failed in values)
    baseline = mean(
        ((sum(training[name]) + 5 * base_rate) / (len(training[name]) + 5) - failed)
        ** 2
        for (name, _), failed in holdout.items()
    )
    scored = failure_risk(spark, data_dir, out_dir).collect()
    assert {tuple(row[:2]): row.failed for row in scored} == holdout
    assert all(0 <= row.probability <= 1 for row in scored)
    brier_score = mean((row.probability - row.failed) ** 2 for row in scored)
    assert brier_score <= allowance * baseline
    (metrics,) = collect_sorted_rows(
        TableStore(spark, out_dir).read("failure_model_score")
    )
    assert metrics == pytest.approx((len(holdout), brier_score, baseline))


@pytest.mark.parametrize(
    ("job", "prediction", "change"),
    [
        (duration_forecast, "predicted_seconds", {"end_time": at("31 00:00")}),
        (failure_risk, "probability", {"result": "Error"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward, awkward_dir, tmp_path, job, prediction, change
):
    def is_holdout_success(row):
        return (
            row["start_time"] and row["start_time"] >= TRAINING_END and seconds_of(row)
        )

    altered = [
        row | change if is_holdout_success(row) else row
        for row in awkward["executions"]
    ]
    original_predictions, altered_predictions = (
        {tuple(row[:2]): row[prediction] for row in job(spark, data_dir).collect()}
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, **awkward | {"executions": altered}),
        )
    )
    assert original_predictions == pytest.approx(altered_predictions)


def test_constant_duration_is_predicted_exactly(spark, tmp_path):
    starts = (at(f"{day} 12:00") for day in range(10, 25))
    log = [
        {
            "job_name": "a",
            "result": "OK",
            "start_time": start,
            "end_time": start + timedelta(0, 77),
        }
        for start in starts
    ]
    predicted = duration_forecast(
        spark, write_tables(tmp_path, executions=log)
    ).collect()
    assert [row.predicted_seconds for row in predicted] == pytest.approx(
        [77, 77], rel=1e-12
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    run = {
        "job_name": "a",
        "start_time": TRAINING_END,
        "end_time": TRAINING_END + timedelta(1),
    }
    log = [
        {**run, "result": "OK"},
        {**run, "result": "Error", "error_message": "No luck"},
    ]
    data_dir = write_tables(tmp_path, executions=log)
    assert collect_sorted_rows(
        duration_forecast(spark, data_dir), "predicted_seconds"
    ) == [(0.0,)]
    assert collect_sorted_rows(failure_risk(spark, data_dir), "probability") == [(0.0,)]
    assert collect_sorted_rows(
        error_families(spark, data_dir), "family", "new_family"
    ) == [("no luck", True)]


def test_families_match_error_codes_excluded_from_features(spark, sample_dir):
    pairs = {
        (json.loads(message)["errorCode"], family)
        for message, family in collect_sorted_rows(
            error_families(spark, sample_dir), "error_message", "family"
        )
        if message.startswith('{"errorCode"') and message.endswith("}")
    }
    codes, families = map(set, zip(*pairs))
    assert len(pairs) == len(codes) == len(families) > 5


def test_saved_model_matches_variants_and_flags_new_causes(spark, tmp_path, out_dir):
    # Synthetic error messages.
    training = [
        f"The disk of node {name} is full"
        for name in ("north", "north", "south", "east")
    ]
    training += [
        "Password of account 12 has expired",
        '{"errorDescription":"Password has expired"}',
    ]
    log = [
        {"result": "Error", "start_time": at("01 00:00"), "error_message": m}
        for m in training
    ]
    error_families(spark, write_tables(tmp_path, executions=log), out_dir)
    store = TableStore(spark, out_dir)
    assert collect_sorted_rows(store.read("error_families"), "earlier_failures") == [
        (2,),
        (4,),
    ]

    model = FamilyModel(store.read("family_model"))
    new_rows = [
        ("The disk of node west is full\n  at write(line 3)",),
        ("Quota 9 exceeded",),
    ]
    assigned_df = model.assign(
        with_words(spark.createDataFrame(new_rows, "error_message string"))
    )
    expected = [("quota exceeded", True), ("the disk of node north is full", False)]
    assert collect_sorted_rows(assigned_df, "family", "new_family") == expected


@pytest.mark.parametrize("known", [200, 1000])
def test_family_count_matches_cause_count(spark, tmp_path, known):
    # Synthetic messages built from random words, with five variants per cause.
    rng, log, cause_by_message = Random(known), [], {}

    def generate_words(count):
        return ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(count)]

    for cause in range(known + 20):
        base_words = generate_words(6)
        day = at("01 00:00" if cause < known else "28 00:00")
        for _ in range(5):
            cause_by_message[
                message := " ".join(
                    ["refresh", "failed", *base_words, *generate_words(1)]
                )
            ] = cause
            log.append({"result": "Error", "start_time": day, "error_message": message})
    assigned = error_families(spark, write_tables(tmp_path, executions=log)).collect()
    pairs = {(cause_by_message[row.error_message], row.family) for row in assigned}
    assert len(pairs) == len({family for _, family in pairs}) == known + 20
    assert all(
        row.new_family == (cause_by_message[row.error_message] >= known)
        for row in assigned
    )


def test_families_match_brute_force_pairwise_clustering(spark):
    # Synthetic word lists: three variants per cause, with common words shared across causes.
    rng, failures = Random(1), {}
    vocabulary, weights = zip(*((f"w{rank}", 1 / (rank + 3)) for rank in range(300)))
    for _ in range(600):
        base_words = rng.choices(vocabulary, weights, k=rng.randint(2, 9))
        for _ in range(3):
            words = base_words + rng.choices(vocabulary, weights, k=rng.randint(0, 5))
            failures[tuple(dict.fromkeys(words))] = rng.randint(1, 50)
    training = [words for i, words in enumerate(failures) if i % 3]

    def dice_similarity(left, right):
        return 2 * len(set(left).intersection(right)) / (len(left) + len(right))

    def compute_expected_families(word_lists):
        unvisited, families = set(word_lists), set()
        while unvisited:
            family = [unvisited.pop()]
            for words in family:
                neighbors = {
                    other for other in unvisited if dice_similarity(words, other) >= 0.6
                }
                unvisited -= neighbors
                family += neighbors
            families.add(frozenset(family))
        return families

    def group_by_assigned_family(word_lists):
        members = defaultdict(set)
        for words in word_lists:
            members[assigned[words].family].add(words)
        return set(map(frozenset, members.values()))

    def make_words_df(word_lists):
        rows = [(list(words), failures[words]) for words in word_lists]
        return spark.createDataFrame(rows, "words array<string>, failures long")

    rows = (
        FamilyModel.fit(make_words_df(training))
        .assign(make_words_df(failures))
        .collect()
    )
    assigned = {tuple(row.words): row for row in rows}
    expected = compute_expected_families(training)
    assert len(rows) == len(failures)
    assert len(group_by_assigned_family(training)) == len(expected)
    assert group_by_assigned_family(training) == expected
    for words in failures.keys() - training:
        row, scores = assigned[words], {
            (dice_similarity(words, k), assigned[k].family) for k in training
        }
        best_score, _ = max(scores)
        assert row.new_family == (best_score < 0.6)
        assert (
            row.new_family
            or row.similarity == best_score
            and (best_score, row.family) in scores
        )
    unmatched = [words for words, row in assigned.items() if row.new_family]
    assert unmatched and group_by_assigned_family(
        unmatched
    ) == compute_expected_families(unmatched)
