import hashlib
import json
import random

import pytest
from tokenizers import Tokenizer

from refreshops.llm import bpe, queries
from refreshops.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    get_physical_plan,
    prose,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"ab 1'\n\t.<|",
    *(
        "'s",
        "'LL",
        "  ",
        "\r\n",
        "the",
        "ing",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
    *(
        "<|ENDOFTEXT|>",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u200b",
        "\u180e",
        "\ufeff",
    ),
    *("é", "̣̇", "É", "ß", "İ", "ΟΣ", "ǅ", "Å", "ﬁ", "½", "٣", "漢字"),
    *("가", "😀", "👩‍🔬", "\U0001d7d8", "</w>", "̸"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabularies(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return Vocabulary.load(path), Tokenizer.from_file(str(path))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_corpus_round_trip_matches_tokenizers_library(spark, corpus_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.VOCABULARY_FILE))
    expected = []
    for row in read_records(corpus_dir, "documents"):
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        hash_inputs = " ".join(map(str, ids)), decoded
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.token_digests(spark, corpus_dir)) == sorted(
        expected
    )


def test_edge_case_round_trip_matches_tokenizers_library(spark, vocabularies):
    vocabulary, tokenizer = vocabularies
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    texts += [None, "", " ", "same", "same", prose(1, 50_000)]
    texts.append("".join(rng.choices("ethan", k=50_000)))
    texts += [
        unit * count
        for unit in ("a", "ab", "!", "é")
        for count in (31, 32, 63, 64, 65, 500)
    ]
    expected = [
        (i, *reference_round_trip(tokenizer, text)) for i, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(documents(spark, texts).coalesce(2))
    two_step_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    for result_df in (two_step_df, bpe.encode_and_decode(docs_df, vocabulary)):
        assert result_df.columns == docs_df.columns
        assert (
            collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected
        )


def test_matches_tokenizers_library_across_unicode_versions(spark, vocabularies):
    vocabulary, tokenizer = vocabularies
    code_points = [*range(0x2100), *range(0xA700, 0xA800), *range(0x10000, 0x34000, 37)]
    texts = [f"a{c}b 1{c}! a{c}\u0301 e\u0315{c}" for c in map(chr, code_points)]
    result_df = bpe.encode_and_decode(documents(spark, texts).coalesce(2), vocabulary)
    expected = [
        (i, *reference_round_trip(tokenizer, text)) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected


def test_byte_level_round_trip_is_lossless(spark, tokenizer_dir):
    texts = [
        "".join(TEXT_FRAGMENTS),
        " ".join(TEXT_FRAGMENTS),
        "  two  spaces \n",
        prose(2, 500),
    ]
    vocabulary = Vocabulary.load(tokenizer_dir / "byte_bpe_50k.json")
    result_df = bpe.encode_and_decode(documents(spark, texts), vocabulary)
    assert collect_sorted_rows(result_df, "doc_id", "decoded") == list(enumerate(texts))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabularies):
    vocabulary, tokenizer = vocabularies
    rows = [(0, None), (1, []), (2, [400, None, -1, 10**6, 500])]
    tokens_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded = collect_sorted_rows(
        bpe.decode(tokens_df, vocabulary), "doc_id", "decoded"
    )
    assert decoded == [(0, ""), (1, ""), (2, tokenizer.decode([400, 500]))]


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_handles_batches_with_no_tokens(spark, vocabularies, texts):
    result_df = bpe.encode_and_decode(documents(spark, texts), vocabularies[0])
    assert collect_sorted_rows(result_df, "token_ids", "decoded") == [([], "")] * len(
        texts
    )


@pytest.mark.parametrize("step", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_vocabulary_with_unsupported_pipeline_step(tmp_path, step):
    spec = {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
    spec |= {"normalizer": None, "decoder": None}
    spec["pre_tokenizer"] = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {step: {"type": "Metaspace"}})
    )
    with pytest.raises(ValueError):
        Vocabulary.load(tmp_path / "other.json")
