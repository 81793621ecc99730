"""Tests for chat transcript formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from refreshops.llm import chat, queries
from tests.llm.support import read_records, with_conflicting_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_transcripts(rows):
    """Build the expected transcripts, dropping duplicates and prefixes by pairwise comparison."""
    turns_by_id = defaultdict(set)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].add((turn is None, turn or 0, role or "", text or ""))
    conversations = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }
    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns
            and (len(other) > len(turns) or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def collect_transcripts(df):
    transcripts = defaultdict(str)
    for conv_id, _, text in collect_sorted_rows(df, "conv_id", "part", "text"):
        transcripts[conv_id] += text
    return transcripts


def test_corpus_transcripts_match_reference(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_records(corpus_dir, "conversations")]
    assert collect_transcripts(
        queries.chat_transcripts(spark, corpus_dir)
    ) == reference_transcripts(rows)


@pytest.mark.parametrize("turns_per_row", [1024, 3, 1])
def test_removes_duplicate_and_prefix_conversations(
    spark, without_broadcasts, turns_per_row
):
    rng, rows = random.Random(turns_per_row), []
    for conv_id in range(150):
        first_turn = rng.randrange(3)
        for turn in range(rng.randint(1, 8)):
            rows.append(
                (
                    conv_id,
                    first_turn + 2 * turn,
                    "user",
                    rng.choice(["yes"] * 3 + ["no"]),
                )
            )
    rows += rng.sample(rows, 100) + [
        (7, None, "user", "no"),
        (8, 1, None, None),
        (9, 2, "a", ""),
    ]
    rng.shuffle(rows)
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    result_df = chat.format_conversations(turns_df, turns_per_row=turns_per_row)
    assert collect_transcripts(result_df) == reference_transcripts(rows)
    assert max(collect_sorted_rows(result_df, "n_turns")) <= (turns_per_row,)


def test_deduplication_respects_boundary_between_role_and_text(spark):
    rows = [
        (1, 0, "ab", "c"),
        (2, 0, "a", "bc"),
        (None, 0, "x", "y"),
        (None, 1, "x", "z"),
    ]
    result_df = chat.format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert collect_sorted_rows(result_df, "conv_id", "n_turns") == [
        (None, 2),
        (1, 1),
        (2, 1),
    ]


def test_trained_spans_cover_assistant_responses(spark):
    responses = ["😀 é", "", "long " * 200_000, *map(str, range(300))]
    turns = [
        turn
        for response in responses
        for turn in (("human", "why?"), ("bot", response))
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    (row,) = chat.format_conversations(
        turns_df, chat.ChatTemplate("<", ">", "</s>", "bot")
    ).collect()
    assert row.text.startswith("<human>why?</s><bot>😀 é</s>")
    span_texts = [row.text[start:end] for start, end in row.trained_spans]
    assert span_texts == [response + "</s>" for response in responses]


def test_empty_input_produces_no_rows(spark):
    assert chat.format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
