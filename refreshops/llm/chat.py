"""Deduplicate logged conversations by prefix and render them as training text.

A chat service logs the whole conversation with every request, so most logged conversations are a
prefix of a longer one. A rolling hash over the turns identifies each prefix. An anti-join of each
conversation's final hash against all proper-prefix hashes leaves the maximal conversations, and
only those are rendered.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    isnull,
    lead,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from refreshops.llm.expressions import let, empty_if_null, running
from refreshops.llm.tables import semi_join_ids, anti_join_ids
from refreshops.operators import ordering
from refreshops.session import stage, stage_and_count

TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for each turn's role and text, and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each conversation that is not a prefix of another.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``part``, ``n_turns``, ``text`` and ``trained_spans``: the half-open code point ranges of the
    trained role's texts, including their closing delimiters. Each conversation produces one row
    (part 0) unless it exceeds ``turns_per_row`` turns, in which case it is split into parts that
    concatenate to its full text. This avoids collecting a long conversation in a single task.

    Conversations are compared by their ordered roles and texts, regardless of turn numbering. Among
    identical conversations, the lowest id is kept. Duplicate rows count once. Turn number ties are
    broken by role and text, and null turn numbers sort last. A null role or text is treated as
    empty, and null is a valid id. Other columns are ignored. Empty input produces empty output.
    """
    chunks = stage(_chunk_conversations(turns, turns_per_row))
    deduplicated = anti_join_ids(chunks, _find_prefix_duplicates(chunks), "conv_id")

    def render_turn(turn: Column) -> Column:
        header = lit(template.before_role), turn["role"], lit(template.after_role)
        return concat(*header, turn["text"], lit(template.after_text))

    def build_trained_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            end = offsets[index + 1]
            start = end - length(turn["text"]) - len(template.after_text)
            span = struct(start.alias("start"), end.alias("end"))
            return when(turn["role"] == template.trained_role, span)

        return array_compact(transform("turns", build_span))

    lengths = transform("turns", lambda turn: length(render_turn(turn)))
    return deduplicated.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        let(running(lengths, lit(0), operator.add), build_trained_spans).alias(
            "trained_spans"
        ),
    )


def _chunk_conversations(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Return one row of ordered ``turns`` for each ``part`` of a conversation."""
    fields = {
        "unnumbered": isnull("turn"),
        "turn": col("turn"),
        "role": empty_if_null("role"),
        "text": empty_if_null("text"),
    }
    turns = turns.select(
        "conv_id", *(column.alias(name) for name, column in fields.items())
    )
    turn_counts = turns.groupBy("conv_id").count()
    oversized, oversized_count = stage_and_count(
        turn_counts.filter(col("count") > turns_per_row)
    )
    turns_with_part = turns.withColumn("part", expr("0L"))
    if oversized_count:
        distinct_turns = semi_join_ids(turns, oversized, "conv_id").distinct()
        running_count = {"place": ordering.total(lit(1))}
        numbered = ordering.running(
            distinct_turns, ["conv_id"], list(fields), so_far=running_count
        )
        chunked = numbered.withColumn("part", expr(f"(place - 1) div {turns_per_row}"))
        turns_with_part = anti_join_ids(
            turns_with_part, oversized, "conv_id"
        ).unionByName(chunked.drop("place"))
    sorted_turns = sort_array(collect_set(struct(*fields)))
    return turns_with_part.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


def _find_prefix_duplicates(chunks: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is a proper prefix or a redundant copy."""

    def update_hash(prev_hash: Column, turn: Column) -> Column:
        role = concat(length(turn["role"]).cast("string"), lit(":"), turn["role"])
        return sha2(concat(prev_hash, role, turn["text"]), 256)

    hashes = running(col("turns"), sha2(col("part").cast("string"), 256), update_hash)
    hashed = stage(chunks.select("conv_id", "part", hashes.alias("hashes")))

    # The rolling hash restarts in each part. Preceding parts are summarized by their final hashes.
    chunk_key = struct("conv_id", "part").alias("place")
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    final_hash = element_at("hashes", -1)
    preceding_hashes = (
        bit_xor(xxhash64(lit(seed), final_hash)).over(preceding_window)
        for seed in (0, 1)
    )
    is_last = lead("part").over(conv_window).isNull()
    context = hashed.select(
        chunk_key, array(*preceding_hashes).alias("before"), is_last.alias("is_last")
    )
    with_context = hashed.select(chunk_key, "hashes").join(context, "place")

    proper_prefix_hashes = F.slice(
        "hashes", 2, size("hashes") - 1 - col("is_last").cast("int")
    )
    prefixes = with_context.select(
        "before", explode(proper_prefix_hashes).alias("hash")
    ).distinct()
    conv_hashes = with_context.filter("is_last").select(
        "place.conv_id", "before", final_hash.alias("hash")
    )
    deduplicated = conv_hashes.groupBy("before", "hash").agg(
        F.min("conv_id").alias("conv_id")
    )
    maximal = deduplicated.join(prefixes, ["before", "hash"], "left_anti")
    return hashed.select("conv_id").subtract(maximal.select("conv_id"))
