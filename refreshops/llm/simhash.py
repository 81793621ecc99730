"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Covering masks (Pagh, 2016) guarantee that any set of up to ``radius`` bits is masked out by at
least one mask. Two fingerprints within that Hamming distance therefore share a bucket in some hash
table, so there are no false negatives. Fingerprints are deduplicated first, and oversized buckets
are split recursively on their masked-out bits, which bounds the bucket size in every task.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from xxhash import xxh64_intdigest

from refreshops.llm import batches
from refreshops.llm.tables import size_aware_join, semi_join_ids, anti_join_ids
from refreshops.llm.workers import prepare_workers
from refreshops.operators.graph import Graph, connected_components
from refreshops.operators.joins import skew_join
from refreshops.session import stage, stage_and_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_SEED = 42
_MAX_BROADCAST_EDGES = 500_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    Text is ASCII-lowercased and split on whitespace. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, counting duplicates, so a tie leaves it unset. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has a fingerprint of zero.
    """
    fingerprint_udf = batches.batched_text_udf(
        partial(_compute_fingerprints, shingle_words), "long"
    )
    return docs.select("doc_id", fingerprint_udf("text").alias("fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row; see ``group_fingerprints``.

    Text is not truncated, and documents with no words form one group. Each input row produces one
    output row, so empty input produces empty output. Other columns are ignored.
    """
    return group_fingerprints(
        stage(fingerprints(docs, shingle_words)), max_distance, max_bucket
    )


def group_fingerprints(
    doc_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id``, the minimum document ID in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component
    ID is null only if all IDs in the component are null. ``max_bucket`` limits how many
    fingerprints are compared pairwise; it affects the query plan but not the result.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(
            f"masks cannot split a bucket below {2**max_distance} fingerprints"
        )
    min_ids = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = stage(_links(min_ids.select("fingerprint"), max_distance, max_bucket))
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    components = connected_components(Graph(nodes, edges, _MAX_BROADCAST_EDGES))
    members = stage(
        size_aware_join(min_ids, components.toDF("fingerprint", "group"), "fingerprint")
    )
    representatives = members.groupBy("group").agg(F.min("first_id").alias("first_id"))
    relabeled = size_aware_join(
        members.drop("first_id"), representatives, "group"
    ).drop("group")
    component_ids = (
        min_ids.unionByName(relabeled)
        .groupBy("fingerprint")
        .agg(F.min("first_id").alias("least"))
    )
    grouped = skew_join(doc_fingerprints, component_ids, "fingerprint")
    return grouped.selectExpr("doc_id", "fingerprint", "least AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, with all its columns.

    Rows that share an ID are kept if any of them represents a group, and are deduplicated by text.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id <=> component_id) AS leads"), expr("count(*) AS copies")
    )
    duplicate_ids, repeated_representative_count = stage_and_count(
        id_stats.filter("NOT leads OR copies > 1"), "leads"
    )
    unique_docs = anti_join_ids(docs, duplicate_ids)
    if not repeated_representative_count:
        return unique_docs
    return unique_docs.union(
        semi_join_ids(docs, duplicate_ids.filter("leads")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


@lru_cache(maxsize=1 << 12)
def covering_masks(shown: int, radius: int) -> np.ndarray:
    """Build masks that extend ``shown`` so any ``radius`` other bits are unset in at least one.

    Each bit unset in ``shown`` is assigned a nonzero binary vector of length ``radius + 1``. Each
    vector defines a mask that sets the bits whose vectors are not orthogonal to it. For any
    ``radius`` vectors, some nonzero vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    unset_bits = [bit for bit in range(64) if not shown >> bit & 1]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(unset_bits)]
    extensions = [
        sum((assigned & vector).bit_count() % 2 << bit for bit, assigned in assignments)
        for vector in vectors
    ]
    return np.unique(np.array(extensions, np.uint64).view(np.int64) | shown)


def _links(distinct_fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``radius``."""
    prepare_workers()
    bucket_keys = ["mask", "key"]
    pending = distinct_fingerprints.withColumn("mask", expr("0L"))
    entry_dfs = []
    while True:
        entries = pending.select("fingerprint", "mask").mapInArrow(
            partial(_expand_to_covering_tables, radius),
            "fingerprint long, mask long, key long",
        )
        bucket_sizes = entries.groupBy(*bucket_keys).count()
        oversized, oversized_count = stage_and_count(
            bucket_sizes.filter(col("count") > max_bucket)
        )
        if oversized_count:
            flagged = stage(size_aware_join(entries, oversized, bucket_keys, "left"))
            entries = flagged.filter("count IS NULL")
            pending = flagged.filter("count IS NOT NULL")
        entry_dfs.append(entries.select("fingerprint", *bucket_keys))
        if not oversized_count:
            break
    members = collect_set("fingerprint").alias("members")
    buckets = (
        reduce(DataFrame.union, entry_dfs)
        .groupBy(*bucket_keys)
        .agg(members)
        .select("members")
    )
    candidate_buckets = buckets.filter("size(members) > 1")
    return candidate_buckets.mapInArrow(
        partial(_find_spanning_edges, radius), "src long, dst long"
    )


def _expand_to_covering_tables(
    radius: int, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an entry per fingerprint for each covering mask that extends its current mask."""
    for batch in entries:
        simhashes, parent_masks = (column.to_numpy() for column in batch.columns)
        for parent_mask in np.unique(parent_masks).tolist():
            members = simhashes[parent_masks == parent_mask]
            masks = covering_masks(parent_mask, radius)
            members, masks = np.repeat(members, len(masks)), np.tile(
                masks, len(members)
            )
            yield pa.record_batch(
                {"fingerprint": members, "mask": masks, "key": members & masks}
            )


def _find_spanning_edges(
    radius: int, buckets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within each bucket and emit one edge from each non-root node to its root."""
    for batch in buckets:
        members = batch[0].flatten().to_numpy()
        sizes = batch[0].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(differing_bits) <= radius]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair using union-find and return every node's root."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_fingerprints(shingle_words: int, batch: pa.Array) -> pa.Array:
    words = batches.Texts.of(pc.ascii_lower(batch)).words()
    # Normalize to one space after each word so that every shingle is a slice of the same buffer.
    data = words.data.copy()
    keep_mask = words.inside.copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = data[keep_mask].tobytes()
    offsets = batches.lengths_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = batches.concat_ranges(words.bounds[:-1], shingle_counts)
    spans = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], _SEED) for start, end in spans], "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(batch)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))
