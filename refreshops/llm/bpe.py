"""Byte-pair encoding and decoding with a contiguous rank array.

A short word is stored as a row of tokens, with a parallel row of merge ranks for adjacent pairs.
Each step finds the lowest rank, merges that pair, and recomputes the two neighboring ranks. Steps
are vectorized across all distinct words in a batch that have the same token count.
"""

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from refreshops.llm import batches
from refreshops.llm.vocabulary import Vocabulary
from refreshops.llm.workers import prepare_workers

# Scanning is quadratic in word length, so words longer than this many bytes use a heap instead.
MAX_SHORT_WORD_LENGTH = 64
SLICE_BYTES = 4 << 20

_VISIBLE_ASCII = batches.byte_set(range(0x21, 0x7F))


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, without truncating or adding special tokens.

    Special tokens that appear literally in the text map to their ids. Rank ties merge leftmost
    first. Null and empty texts produce no tokens. All rows and columns are preserved, except that
    an existing ``token_ids`` column is replaced. Does not shuffle.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    encode_udf = batches.batched_text_udf(
        lambda texts: _encode(broadcast_vocab.value, texts), "array<int>", SLICE_BYTES
    )
    return df.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the ``decoded`` column.

    A byte-level vocabulary restores the original text. A vocabulary without a decoder joins tokens
    with spaces. Null arrays are treated as empty, and null or unknown ids are skipped.
    """
    prepare_workers()
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode(broadcast_vocab.value, token_ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(df))`` in one Python round trip instead of two."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode_batch(texts: pa.Array) -> pa.StructArray:
        token_ids = _encode(broadcast_vocab.value, texts)
        return batches.struct_array(
            ids=token_ids, text=_decode(broadcast_vocab.value, token_ids)
        )

    result = batches.batched_text_udf(
        encode_and_decode_batch, "ids array<int>, text string", SLICE_BYTES
    )("text")
    output_columns = {
        "token_ids": col("token_ids.ids"),
        "decoded": col("token_ids.text"),
    }
    return df.withColumn("token_ids", result).withColumns(output_columns)


def _encode(vocabulary: Vocabulary, batch: pa.Array) -> pa.ListArray:
    """Split texts at guaranteed word boundaries and encode each distinct segment once."""
    texts = batches.Texts.of(batch)
    split_mask = texts.among(batches.WHITESPACE).copy()
    line_feeds = texts.bounds[1:] - 1
    if vocabulary.keeps_spaces:
        split_mask[1:] &= texts.among(_VISIBLE_ASCII)[:-1]
    split_mask[texts.bounds[:-1]] = True
    data = np.delete(texts.data, line_feeds)
    starts = np.flatnonzero(np.delete(split_mask, line_feeds))
    segments = batches.binary_array(data, np.append(starts, len(data)))
    offsets = np.searchsorted(starts, texts.bounds - np.arange(len(texts.bounds)))

    def encode_segments(distinct_segments: pa.Array) -> pa.ListArray:
        words = vocabulary.words(distinct_segments.to_numpy(zero_copy_only=False))
        return _encode_distinct(
            words, lambda distinct_words: _encode_words(vocabulary, distinct_words)
        )

    return _encode_distinct(batches.list_array(segments, offsets), encode_segments)


def _encode_distinct(
    lists: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct element once and concatenate the token ids for each list."""
    elements = lists.flatten().dictionary_encode()
    token_ids = encode_fn(elements.dictionary).take(elements.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(lists.offsets), token_ids.values
    )


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    tokens, starts, lengths = vocabulary.first_parts(words)
    for i in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
        merged = _merge_long_word(
            vocabulary, tokens[starts[i] : starts[i] + lengths[i]].tolist()
        )
        tokens[starts[i] : starts[i] + len(merged)], lengths[i] = merged, len(merged)
    _merge_short_words(vocabulary, tokens, starts, lengths)
    return batches.list_array(
        tokens[batches.concat_ranges(starts, lengths)],
        batches.lengths_to_offsets(lengths),
    )


def _merge_short_words(
    vocabulary: Vocabulary,
    flat_tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Apply BPE merges to all short words in place, in descending order of token count."""
    max_width = int(lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=0))
    word_idx, (tokens, ranks) = np.empty(0, np.int64), np.empty(
        (2, 0, max_width), np.int32
    )
    for width in range(max_width, 0, -1):
        new_word_idx = np.flatnonzero(lengths == width)
        new_tokens = flat_tokens[starts[new_word_idx, None] + np.arange(width)]
        # The last column marks the end of the word and is never merged.
        new_ranks = np.full(new_tokens.shape, vocabulary.no_rank, np.int32)
        new_ranks[:, :-1] = vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])
        word_idx = np.concatenate([word_idx, new_word_idx])
        tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack([ranks, new_ranks])

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        done = min_ranks == vocabulary.no_rank
        (
            flat_tokens[starts[word_idx[done], None] + np.arange(width)],
            lengths[word_idx[done]],
        ) = (tokens[done], width)

        keep_mask = ~done[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
        word_idx, merge_pos, merged = (
            word_idx[~done],
            merge_pos[~done],
            vocabulary.merged[min_ranks[~done]],
        )
        tokens, ranks = (
            matrix[keep_mask].reshape(len(word_idx), width - 1)
            for matrix in (tokens, ranks)
        )
        rows = np.arange(len(word_idx))
        tokens[rows, merge_pos], ranks[rows, merge_pos] = merged, vocabulary.no_rank
        for boundary in (merge_pos - 1, merge_pos):
            in_bounds = (boundary >= 0) & (boundary < width - 2)
            left = (rows[in_bounds], boundary[in_bounds])
            right = (rows[in_bounds], boundary[in_bounds] + 1)
            ranks[left] = vocabulary.ranks(tokens[left], tokens[right])


def _merge_long_word(vocabulary: Vocabulary, tokens: list) -> list[int]:
    """Apply BPE merges in the same order as for short words, using a linked list and a min-heap."""
    rank_by_pair = vocabulary.rank_by_pair
    length = len(tokens)
    tokens.append(None)
    prev_idx = list(range(-1, length))
    next_idx = list(range(1, length + 2))
    heap = []

    def get_pair_rank(left: int) -> int | None:
        return (
            rank_by_pair.get((tokens[left], tokens[next_idx[left]]))
            if left >= 0
            else None
        )

    def push_pair(left: int) -> None:
        if (rank := get_pair_rank(left)) is not None:
            heapq.heappush(heap, (rank, left))

    for left in range(length):
        push_pair(left)
    while heap:
        rank, left = heapq.heappop(heap)
        if get_pair_rank(left) == rank:
            right = next_idx[left]
            tokens[left], tokens[right] = int(vocabulary.merged[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_pair(prev_idx[left])
            push_pair(left)
    return [token for token in tokens if token is not None]


def _decode(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    token_ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = batches.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    unknown_idx = np.flatnonzero(
        (token_ids < 0) | (token_ids >= len(vocabulary.spellings))
    )
    tokens = vocabulary.spellings.take(np.delete(token_ids, unknown_idx))
    token_lists = batches.list_array(
        tokens, offsets - np.searchsorted(unknown_idx, offsets)
    )
    joined = pc.binary_join(token_lists, pa.scalar(vocabulary.joiner)).to_numpy(
        zero_copy_only=False
    )
    return pa.array([text.decode(errors="replace") for text in joined], pa.string())
