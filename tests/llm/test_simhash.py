import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from refreshops.llm import queries, simhash
from tests.llm.support import documents, prose, read_records, with_conflicting_columns
from tests.support import collect_sorted_rows


def reference_fingerprint(text, width=3):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    bits = [2 * column.count("1") > len(hashes) for column in zip(*hashes)]
    return sum(bit << position for position, bit in enumerate(reversed(bits)))


def reference_components(fingerprints, radius):
    """Find connected components by comparing all pairs and propagating the minimum ID."""
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted(component_ids.items())


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    corpus = read_records(corpus_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in corpus}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, 2)
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_edge_case_fingerprints_match_reference(spark, width):
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "One\vTWO",
        "a b c d",
        "É é\xa0x \x1f 😀",
        "a a a a b",
    ]
    texts.append(prose(1, 200_000))
    actual = collect_sorted_rows(
        simhash.fingerprints(documents(spark, texts).coalesce(1), width)
    )
    assert actual == [
        (i, signed(reference_fingerprint(text, width))) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = simhash.covering_masks(0, radius).tolist()
    for parent_mask in (0, masks[0]):
        child_masks = simhash.covering_masks(parent_mask, radius).tolist()
        unset_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
        for differing_bits in map(sum, combinations(unset_bits, radius)):
            assert any(not mask & differing_bits for mask in child_masks)
        assert not unset_bits or parent_mask not in child_masks


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 256), (2, 4), (3, 16), (0, 1)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, max_bucket):
    rng = random.Random(radius)
    cluster_centre = rng.getrandbits(64)
    random_walk_value = rng.getrandbits(64)
    values = [
        cluster_centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 4))
        for _ in range(500)
    ]
    for _ in range(150):
        random_walk_value ^= 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        values.append(random_walk_value)
    rng.shuffle(values)
    fingerprints = dict(enumerate(values))
    fingerprints_df = spark.createDataFrame(
        enumerate(map(signed, values)), "doc_id long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, radius, max_bucket)
    assert collect_sorted_rows(
        groups_df, "doc_id", "component_id"
    ) == reference_components(fingerprints, radius)


def test_rejects_unachievable_bucket_size_limit(spark):
    with pytest.raises(ValueError, match="cannot split"):
        simhash.find_near_duplicates(documents(spark, []), max_bucket=3)


def test_deduplication_keeps_one_row_with_min_id_per_group(spark, without_broadcasts):
    text = prose(1, 3000)
    other_text = prose(2, 300)
    unique_text = prose(3, 50)
    rows = [
        (5, text),
        (3, text + " end"),
        (4, text.upper()),
        (7, other_text),
        (7, other_text),
        (None, unique_text),
    ]
    rows += [(9, None), (8, ""), (10, " ")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "count") == [
        (doc_id, "mine") for doc_id in (None, 3, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
