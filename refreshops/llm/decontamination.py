"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and looks up
every suffix of every benchmark item by binary search. Documents are processed in their existing
partitions and never shuffled. The benchmark is broadcast in size-bounded blocks, one per pass.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    collect_set,
    expr,
    flatten,
    sort_array,
    xxhash64,
)

from refreshops.llm import batches
from refreshops.llm.expressions import merge_spans
from refreshops.llm.workers import prepare_workers
from refreshops.session import stage, unstage

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
# Many items can share a passage, such as their instructions, and many documents can quote it. A
# shard that produces more document-item pairs than this is split in half and searched again.
SHARD_PAIRS = 1 << 21

_SEPARATORS = batches.byte_set(byte for byte in range(128) if not chr(byte).isalnum())
# Terminates each text and replaces words absent from the benchmark items. Matches never cross it.
_SENTINEL = 0
_BYTES_PER_ITEM = 32
_OVERLAP_SCHEMA = (
    "n_words long, longest_match long, item_ids array<string>, "
    "spans array<struct<start: int, end: int>>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_pairs: int = SHARD_PAIRS,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    A match qualifies if it has at least ``window`` words or covers a whole item. The result has
    ``doc_id``, ``n_words``, ``spans`` (half-open ranges of matched word indices), ``n_hit`` (the
    number of words in those spans), ``longest_match`` (in words) and ``item_ids`` (as sorted
    strings). The three size limits bound memory use and do not affect the result.

    Null and empty texts have no words and never match; other texts are searched in full. Duplicate
    items count once. An item with a null id still matches but is omitted from ``item_ids``. Rows
    are deduplicated by id (which may be null) and text. Other columns are ignored. If the benchmark
    is empty, all documents are reported as clean.
    """
    key_columns = "doc_id", xxhash64("text").alias("version")

    def search_block(block: Broadcast) -> DataFrame:
        search = partial(_compute_shard_overlap, block, window, shard_pairs)
        overlap = batches.batched_text_udf(search, _OVERLAP_SCHEMA, shard_bytes)("text")
        return docs.select(*key_columns, overlap.alias("found"))

    def collect_sorted(field: str) -> Column:
        return sort_array(flatten(collect_set(f"found.{field}")))

    block_results = map(
        search_block, _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    grouped = reduce(DataFrame.union, block_results).groupBy("doc_id", "version")
    merged = grouped.agg(
        F.max("found.n_words").alias("n_words"),
        F.max("found.longest_match").alias("longest_match"),
        array_distinct(array_compact(collect_sorted("item_ids"))).alias("item_ids"),
        merge_spans(collect_sorted("spans")).alias("spans"),
    )
    n_hit = expr(
        "aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start) AS n_hit"
    )
    return merged.select(
        "doc_id", "n_words", n_hit, "longest_match", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_overlaps`` match, preserving all columns and duplicates.

    Matching items are not identified, so a passage costs the same however many items contain it.
    """
    input_docs = docs
    for block_idx, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        if block_idx:
            # Materialize the remaining rows between passes so a task holds one block at a time.
            previous_docs = input_docs
            input_docs = stage(docs)
            if block_idx > 1:
                unstage(previous_docs)
        max_match_udf = batches.batched_text_udf(
            partial(_compute_max_match_lengths, block, window), "long", shard_bytes
        )
        docs = input_docs.filter(max_match_udf("text") == 0)
    return docs


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each item's longest verbatim match across all documents, with no minimum length.

    A match has ``length`` words, starting at word ``item_start`` of the item and word ``start`` of
    ``doc_id``. Ties are broken by lowest document id, then earliest start in the document, then in
    the item. Items that share no word with the documents are omitted.
    """
    prepare_workers()
    texts = docs.select("doc_id", "text")
    id_type = dict(docs.dtypes)["doc_id"]
    output_schema = (
        f"item_id string, length long, doc_id {id_type}, start long, item_start long"
    )
    block_results = (
        texts.mapInArrow(
            partial(_find_longest_matches_by_shard, block, shard_bytes), output_schema
        )
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    best_match = expr(
        "min(struct(-length AS rank, length, doc_id, start, item_start)) AS best"
    )
    matches = reduce(DataFrame.union, block_results).groupBy("item_id").agg(best_match)
    return matches.select("item_id", "best.*").drop("rank")


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, comparing each suffix up to its first sentinel.

    Uses prefix doubling, re-sorting only tied suffixes. The last symbol must be a sentinel.
    """
    suffix_array = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    active_idx = np.arange(len(symbols))
    keys = symbols[suffix_array]
    prefix_length = 1
    is_group_start = np.concatenate(([True], keys[1:] != keys[:-1])) | (
        keys == _SENTINEL
    )
    while True:
        rank[suffix_array[active_idx]] = np.maximum.accumulate(
            active_idx * is_group_start
        )
        active_idx = active_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(active_idx):
            return suffix_array
        tied = suffix_array[active_idx]
        keys = rank[tied] * len(symbols) + rank[tied + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[active_idx], is_group_start = (
            tied[sort_order],
            np.diff(keys[sort_order], prepend=-1) != 0,
        )
        prefix_length *= 2


@dataclass(frozen=True)
class _Sequence:
    """Texts encoded as one sequence of word ids, with a sentinel after each text."""

    symbols: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> "_Sequence":
        words = batches.Texts.of(pc.ascii_lower(texts)).words(_SEPARATORS)
        word_strings = words.spellings()
        vocabulary = word_strings.unique() if vocabulary is None else vocabulary
        word_ids = pc.index_in(word_strings, vocabulary).fill_null(-1).to_numpy() + 1
        word_ids = word_ids.astype(np.min_scalar_type(len(vocabulary)))
        symbols = np.insert(word_ids, words.bounds[1:], _SENTINEL)
        return cls(symbols, batches.lengths_to_offsets(words.counts + 1), vocabulary)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast item ids and encoded words in blocks.

    Always yields at least one block. Each block exceeds ``block_bytes`` by at most one item.
    """

    def broadcast_block(items: list) -> Broadcast:
        item_ids, texts = (
            pa.array([item[i] for item in items], pa.string()) for i in (0, 1)
        )
        return benchmark.sparkSession.sparkContext.broadcast(
            (item_ids, _Sequence.of(texts))
        )

    items, total_bytes = [], 0
    columns = (
        "string(item_id)",
        "text",
        f"{_BYTES_PER_ITEM} + nvl(octet_length(text), 0) AS size",
    )
    for item in benchmark.selectExpr(*columns).toLocalIterator():
        if total_bytes >= block_bytes:
            yield broadcast_block(items)
            items, total_bytes = [], 0
        items.append(item)
        total_bytes += item.size
    yield broadcast_block(items)


def _search_suffix_array(
    shard: _Sequence, suffix_array: np.ndarray, items: _Sequence
) -> Iterator[tuple]:
    """Narrow the range of the suffix array for all item suffixes at once, word by word.

    Yields each match length, the item positions that match to that length, and their ranges in
    ``suffix_array``. A suffix is pruned once all its matches are contained in longer ones, so a
    long quotation is scanned once rather than from each of its words.
    """
    suffixes = np.flatnonzero(items.symbols)
    # Cumulative word counts give the range for the first word of each suffix.
    bucket_offsets = batches.lengths_to_offsets(
        np.bincount(shard.symbols, minlength=len(items.vocabulary) + 1)
    )
    low, high, length = (
        bucket_offsets[:-1][items.symbols[suffixes]],
        bucket_offsets[1:][items.symbols[suffixes]],
        1,
    )

    def bisect_left(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high, active_idx = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active_idx):
            middle = (low[active_idx] + high[active_idx]) // 2
            is_less = shard.symbols[suffix_array[middle] + length] < targets[active_idx]
            low[active_idx[is_less]], high[active_idx[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active_idx = active_idx[low[active_idx] < high[active_idx]]
        return low

    while (has_match := low < high).any():
        suffixes, low, high = suffixes[has_match], low[has_match], high[has_match]
        yield length, suffixes, low, high
        next_symbols = items.symbols[suffixes + length].astype(np.int64)
        done = (next_symbols == _SENTINEL) | _is_subsumed_by_previous(
            suffix_array, suffixes, low, high, length
        )
        high = np.where(done, low, high)
        low = bisect_left(next_symbols, low, high)
        high = bisect_left(next_symbols + 1, low, high)
        length += 1


def _is_subsumed_by_previous(
    suffix_array: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag suffixes whose matches are exactly the continuations of the previous suffix's."""
    gaps, counts = np.diff(suffixes), high - low
    is_subsumed = (
        (gaps < length) & (np.diff(counts) == 0) & (np.diff(suffix_array[low]) == gaps)
    )
    # Items that share a passage produce the same pair of ranges, so compare each pair only once.
    candidates = np.flatnonzero(is_subsumed)
    pair_keys = low[candidates] << 32 | low[candidates + 1]
    _, unique_idx, inverse_idx = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    pairs = candidates[unique_idx]
    prev_positions, positions = (
        suffix_array[batches.concat_ranges(low[pairs + side], counts[pairs])]
        for side in (0, 1)
    )
    pair_idx = np.repeat(pairs, counts[pairs])
    is_subsumed[pair_idx[positions - prev_positions != gaps[pair_idx]]] = False
    is_subsumed[candidates] = is_subsumed[pairs][inverse_idx]
    return np.concatenate(([False], is_subsumed))


def _find_shard_matches(
    shard: _Sequence, suffix_array: np.ndarray, items: _Sequence, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest qualifying match at each shard position, or zero if none.

    Also returns the matched windows as three rows: item index, range start and range size.
    """
    min_lengths = np.minimum(items.lengths, window)
    match_lengths = np.zeros(len(suffix_array), np.int64)
    windows = [np.empty((3, 0), np.int64)]
    for length, suffixes, low, high in _search_suffix_array(shard, suffix_array, items):
        item_idx = items.owners(suffixes)
        counts = high - low
        qualifies = min_lengths[item_idx] <= length
        # Suffixes with a common prefix share a range, so process each range only once.
        lows, unique_idx = np.unique(low[qualifies], return_index=True)
        match_lengths[
            suffix_array[batches.concat_ranges(lows, counts[qualifies][unique_idx])]
        ] = length
        at_threshold = min_lengths[item_idx] == length
        windows.append(
            np.array([item_idx[at_threshold], low[at_threshold], counts[at_threshold]])
        )
    return match_lengths, np.hstack(windows)


def _compute_max_match_lengths(
    block: Broadcast, window: int, texts: pa.Array
) -> pa.Array:
    _, items = block.value
    shard = _Sequence.of(texts, items.vocabulary)
    match_lengths, _ = _find_shard_matches(
        shard, build_suffix_array(shard.symbols), items, window
    )
    return pa.array(np.maximum.reduceat(match_lengths, shard.bounds[:-1]))


def _compute_shard_overlap(
    block: Broadcast, window: int, max_pairs: int, texts: pa.Array
) -> pa.StructArray | None:
    item_ids, items = block.value
    shard = _Sequence.of(texts, items.vocabulary)
    suffix_array = build_suffix_array(shard.symbols)
    match_lengths, windows = _find_shard_matches(shard, suffix_array, items, window)
    pairs = _find_doc_item_pairs(
        shard, suffix_array, windows, max_pairs if len(texts) > 1 else np.inf
    )
    if pairs is None:
        return None

    doc_range = np.arange(len(texts) + 1)
    item_offsets = np.searchsorted(pairs >> 32, doc_range)
    match_starts = np.flatnonzero(match_lengths)
    match_mask = batches.interval_mask(
        len(suffix_array), match_starts, match_starts + match_lengths[match_starts]
    )
    span_bounds = np.flatnonzero(np.diff(match_mask, prepend=False)).reshape(-1, 2)
    doc_idx = shard.owners(span_bounds[:, 0])
    start, end = (span_bounds - shard.bounds[doc_idx, None]).astype(np.int32).T
    spans = batches.struct_array(start=start, end=end)
    return batches.struct_array(
        n_words=shard.lengths,
        longest_match=np.maximum.reduceat(match_lengths, shard.bounds[:-1]),
        item_ids=batches.list_array(item_ids.take(pairs & 0xFFFFFFFF), item_offsets),
        spans=batches.list_array(spans, np.searchsorted(doc_idx, doc_range)),
    )


def _find_doc_item_pairs(
    shard: _Sequence, suffix_array: np.ndarray, windows: np.ndarray, max_pairs: float
) -> np.ndarray | None:
    """Return sorted document-item pairs sharing a window, packed as ``doc_idx << 32 | item_idx``.

    Returns None if there are more than ``max_pairs`` pairs before deduplication.
    """
    item_idx, low, counts = windows
    _, unique_idx, ngram_ids = np.unique(
        low << 32 | counts, return_index=True, return_inverse=True
    )
    doc_idx = shard.owners(
        suffix_array[batches.concat_ranges(low[unique_idx], counts[unique_idx])]
    )
    ngram_docs = np.unique(
        np.repeat(ngram_ids[unique_idx], counts[unique_idx]) << 32 | doc_idx
    )
    ngram_items = np.unique(ngram_ids << 32 | item_idx)
    starts, ends = (
        np.searchsorted(ngram_docs >> 32, ngram_items >> 32, side)
        for side in ("left", "right")
    )
    if (ends - starts).sum() > max_pairs:
        return None
    matched_docs = ngram_docs[batches.concat_ranges(starts, ends - starts)]
    return np.unique(
        matched_docs << 32 | np.repeat(ngram_items & 0xFFFFFFFF, ends - starts)
    )


def _find_longest_matches_by_shard(
    block: Broadcast, shard_bytes: int, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, items = block.value
    for batch in docs:
        for row_slice in batches.slice_by_bytes(batch["text"], shard_bytes):
            sorted_docs = batch[row_slice].sort_by("doc_id")
            shard = _Sequence.of(sorted_docs["text"], items.vocabulary)
            suffix_array = build_suffix_array(shard.symbols)
            lengths, lows, highs = np.zeros((3, len(items.symbols)), np.int64)
            for length, suffixes, low, high in _search_suffix_array(
                shard, suffix_array, items
            ):
                lengths[suffixes], lows[suffixes], highs[suffixes] = length, low, high
            max_lengths = np.repeat(
                np.maximum.reduceat(lengths, items.bounds[:-1]), items.lengths + 1
            )
            best_suffixes = np.flatnonzero((lengths == max_lengths) & (lengths > 0))
            match_starts = np.array(
                [
                    suffix_array[lows[suffix] : highs[suffix]].min()
                    for suffix in best_suffixes
                ],
                np.int64,
            )
            item_idx = items.owners(best_suffixes)
            doc_idx = shard.owners(match_starts)
            matches = batches.struct_array(
                item_id=item_ids.take(item_idx),
                length=lengths[best_suffixes],
                doc_id=sorted_docs["doc_id"].take(doc_idx),
                start=match_starts - shard.bounds[doc_idx],
                item_start=best_suffixes - items.bounds[item_idx],
            )
            yield pa.RecordBatch.from_struct_array(matches)
