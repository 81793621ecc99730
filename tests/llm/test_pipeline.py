"""The injected passages and PII are synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.support import read_records, with_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def make_documents_df(spark, texts):
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def test_each_stage_removes_only_its_injected_content(spark, sample_dir):
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample_dir), "doc_id"
        )
    }
    corpus = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    low_quality_ids = [
        row["doc_id"]
        for row in read_records(sample_dir, "labels")
        if not row["quality"]
    ]
    assert 0.7 * len(corpus) < len(retained_ids) and len(
        retained_ids.intersection(low_quality_ids)
    ) < 0.05 * len(low_quality_ids)

    retained_texts = (corpus[doc_id] for doc_id in sorted(retained_ids))
    clean_texts = [
        text
        for text in retained_texts
        if len(text) > 900 and not any(map(str.isdigit, text))
    ][:40]
    question = read_records(sample_dir, "benchmark")[0]["text"]
    injected_by_stage = {
        "quality_classifier": " ".join(f"{word}%%%" for word in clean_texts[0].split()),
        "simhash_near_dedup": clean_texts[1].replace(" ", "  ", 3),
        "benchmark_decontamination": f"{clean_texts[2][:400]} {question}",
        "pii": clean_texts[3][:400] + " write to jo@example.com",
    }
    texts = dict(enumerate([*clean_texts, *injected_by_stage.values()]))
    docs_df = make_documents_df(spark, texts.items())
    for doc_id, name in enumerate(injected_by_stage, start=len(clean_texts)):
        docs_df = spark.createDataFrame(
            STAGES[name](spark, docs_df, sample_dir).toArrow()
        )
        injected_text = texts.pop(doc_id)
        if name == "pii":
            texts[doc_id] = injected_text.replace("jo@example.com", "[EMAIL]")
        assert collect_sorted_rows(docs_df) == collect_sorted_rows(
            make_documents_df(spark, texts.items())
        )
    tokenized_df = STAGES["bpe"](spark, docs_df, sample_dir)
    assert tokenized_df.filter(
        "n_tokens = size(token_ids) AND n_tokens > 0"
    ).count() == len(texts)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name):
    long_text = (
        " ".join(row["text"] for row in read_records(small_dir, "documents")[:3]) * 100
    )
    rows = [(None,) * 5, (1, None, None, None, None)]
    rows += [(2, "", "", "", 0), (3, long_text, "en", "web", len(long_text))]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[2:], DOCUMENTS_SCHEMA)
    )
    result_df = STAGES[name](spark, docs_df, small_dir)
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    short_doc_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id") if doc_id != 3
    ]
    assert short_doc_ids == ([1] if name == "simhash_near_dedup" else [None, 1, 2, 2])
    assert STAGES[name](spark, docs_df.limit(0), small_dir).isEmpty()
