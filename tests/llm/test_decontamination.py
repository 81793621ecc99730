import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from refreshops.llm import decontamination, queries
from refreshops.session import get_checkpoint_dir
from tests.llm.support import (
    assert_matches_sql,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_matches(text, item):
    """Yield (match length, text offset, item offset) for every pair of start offsets."""
    for start in range(len(text)):
        for item_start in range(len(item)):
            pairs = zip([*text[start:], 0], [*item[item_start:], 1])
            yield next(n for n, (a, b) in enumerate(pairs) if a != b), start, item_start


def reference_overlap(text, items, window):
    hits = set()
    item_ids = set()
    longest_match = 0
    words = words_of(text)
    for item_id, item in enumerate(map(words_of, items)):
        for length, start, _ in reference_matches(words, item):
            if length >= min(window, len(item)):
                hits.update(range(start, start + length))
                item_ids.add(str(item_id))
                longest_match = max(longest_match, length)
    starts = sorted(hits - {n + 1 for n in hits})
    ends = sorted({n + 1 for n in hits} - hits)
    return (
        len(words),
        len(hits),
        longest_match,
        sorted(item_ids),
        list(zip(starts, ends)),
    )


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@pytest.fixture(scope="module")
def tangled():
    """Generate texts and benchmark items from a tiny vocabulary so matches overlap and repeat."""
    rng = random.Random(5)

    def make_text(max_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    texts = [
        make_text(40) + rng.choice(["", "other"]) + " " + make_text(9)
        for _ in range(60)
    ]
    items = [make_text(12) for _ in range(14)]
    return [*texts, None, "", "?!", "a " * 50], [*items, None, "", "a " * 9, "b é"]


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_is_sorted_up_to_separator(symbols):
    symbols.append(0)
    suffix_array = decontamination.build_suffix_array(
        np.array(symbols, np.uint8)
    ).tolist()
    suffixes = [symbols[start : symbols.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and suffixes == sorted(
        suffixes
    )


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    overlap_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_matches_sql(overlap_df, "benchmark_overlap", corpus_dir)
    assert not overlap_df.filter("contaminated").isEmpty()


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_overlaps_match_brute_force_across_shard_and_block_sizes(spark, tangled, sizes):
    texts, items = tangled
    docs_df = with_conflicting_columns(documents(spark, texts).coalesce(2))
    benchmark_df = with_conflicting_columns(benchmark(spark, items).coalesce(1))
    expected = [(i, *reference_overlap(text, items, 5)) for i, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            decontamination.find_overlaps(docs_df, benchmark_df, 5, **sizes)
        )
        == expected
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df, 5, **sizes)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (row[0],) for row in expected if not row[2]
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_finds_longest_match_and_first_location_per_item(spark, tangled, sizes):
    texts, items = tangled
    expected = []
    for item_id, item in enumerate(map(words_of, items)):
        matches = [
            (-length, doc_id, start, item_start)
            for doc_id, text in enumerate(texts)
            for length, start, item_start in reference_matches(words_of(text), item)
        ]
        if matches and (best := min(matches))[0]:
            expected.append((str(item_id), -best[0], *best[1:]))
    docs_df = documents(spark, texts).coalesce(2)
    benchmark_df = benchmark(spark, items).coalesce(1)
    assert collect_sorted_rows(
        decontamination.find_longest_matches(docs_df, benchmark_df, **sizes)
    ) == sorted(expected)


@pytest.mark.parametrize("shard_pairs", [0, 50])
def test_splitting_shards_over_pair_limit_preserves_results(
    spark, tangled, shard_pairs
):
    texts, items = tangled
    docs_df = documents(spark, texts).coalesce(1)
    benchmark_df = benchmark(spark, items).coalesce(1)
    expected = [(i, *reference_overlap(text, items, 5)) for i, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            decontamination.find_overlaps(
                docs_df, benchmark_df, 5, shard_pairs=shard_pairs
            )
        )
        == expected
    )


def test_shared_instruction_prefix_does_not_cause_pair_explosion(spark):
    prefix = "the following are questions with four answers of which one is right"
    benchmark_df = benchmark(spark, [f"{prefix} q{n}" for n in range(40_000)]).coalesce(
        1
    )
    docs_df = documents(spark, ["clean", *[prefix] * 50_000]).coalesce(1)
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == [(0, "clean")]


def test_multiple_blocks_leave_only_one_checkpoint(spark):
    def list_checkpoints():
        return set(Path(get_checkpoint_dir(spark)).glob("*/rows/_SUCCESS"))

    initial_checkpoints = list_checkpoints()
    benchmark_df = benchmark(spark, "abcd").coalesce(1)
    clean_df = decontamination.drop_contaminated(
        documents(spark, "adz"), benchmark_df, block_bytes=1
    )
    assert (
        collect_sorted_rows(clean_df, "text") == [("z",)]
        and len(list_checkpoints() - initial_checkpoints) == 1
    )


def test_finds_passage_at_end_of_long_document(spark):
    passage = " ".join(f"w{n}" for n in range(12))
    texts = [
        f"{prose(1, 300_000)} {passage}",
        passage[: passage.index(" w9")],
        "x " * 100_000,
    ]
    benchmark_df = benchmark(spark, [passage, "x " * 30])
    overlap_df = decontamination.find_overlaps(documents(spark, texts), benchmark_df)
    assert collect_sorted_rows(overlap_df, "n_hit", "longest_match") == [
        (0, 0),
        (12, 12),
        (100_000, 30),
    ]


def test_finds_full_and_partial_copies_of_long_item(spark):
    item = prose(3, 20_000)
    docs_df = documents(
        spark, [item, f"before {item} after", item[: len(item) // 2] + "cut"]
    )
    overlap_df = decontamination.find_overlaps(
        docs_df.coalesce(1), benchmark(spark, [item])
    )
    prefix_words = item[: len(item) // 2].count(" ")
    assert collect_sorted_rows(overlap_df, "n_hit", "longest_match") == [
        (prefix_words, prefix_words),
        *[(20_000, 20_000)] * 2,
    ]


def test_null_ids_and_duplicate_rows(spark):
    docs_df = spark.createDataFrame(
        [(None, "a b"), (1, "c d"), (1, "c d")], ["doc_id", "text"]
    )
    benchmark_df = spark.createDataFrame(
        [(None, "a"), ("q", "d"), ("q", "d")], ["item_id", "text"]
    )
    overlap_df = decontamination.find_overlaps(docs_df, benchmark_df)
    assert collect_sorted_rows(overlap_df, "doc_id", "n_hit", "item_ids") == [
        (None, 1, []),
        (1, 1, ["q"]),
    ]


def test_empty_tables(spark):
    docs_df = documents(spark, ["a b"])
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        decontamination.find_overlaps(docs_df, benchmark(spark, []))
    ) == [(0, 2, 0, 0, [], [])]
    assert decontamination.drop_contaminated(docs_df, benchmark(spark, [])).count() == 1
    assert decontamination.find_longest_matches(docs_df, benchmark(spark, [])).isEmpty()
    assert decontamination.find_overlaps(empty_df, benchmark(spark, ["a"])).isEmpty()


def test_drop_contaminated_does_not_shuffle(spark):
    clean_df = decontamination.drop_contaminated(
        documents(spark, ["a"]), benchmark(spark, ["a"])
    )
    assert "Exchange" not in get_physical_plan(clean_df)
