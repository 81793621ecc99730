import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from refreshops.llm import ngram_model, quality_rules, queries, site_quality
from refreshops.llm.quality_rules import QualityThresholds
from tests.llm.support import (
    documents,
    get_physical_plan,
    prose,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABELS_SCHEMA = "doc_id long, quality int"
SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"


def reference_counts(text):
    text = text or ""
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        *(len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def junk(seed, words, share=1.0):
    """Generate low-quality text by appending symbols to a fraction of the words."""
    clean_words = prose(seed, words).split()
    return " ".join(
        w + "$$$" if i < share * words else w for i, w in enumerate(clean_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(n, 80) if n % 2 else prose(n, 80) for n in range(200)]
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA
    )
    return ngram_model.train(documents(spark, texts), labels_df)


def test_corpus_counts_match_reference(spark, corpus_dir):
    corpus = read_records(corpus_dir, "documents")
    expected = [(row["doc_id"], *reference_counts(row["text"])) for row in corpus]
    verdicts_df = queries.rule_verdicts(spark, corpus_dir)
    assert collect_sorted_rows(verdicts_df, *COUNT_COLUMNS, "base_failed") == sorted(
        expected
    )
    assert verdicts_df.filter(
        "kept != (NOT base_failed AND probability >= 0.5)"
    ).isEmpty()


def test_edge_case_counts_match_reference(spark, model):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "\n",
        " \r\n",
        "é#\t",
        "😀\xa0<>",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(500)]
    texts += [None, "", "a " * 8, "a " * 8, "a " * 9, prose(1, 150_000) * 2]
    scored_df = quality_rules.evaluate_quality(
        with_conflicting_columns(documents(spark, texts).coalesce(1)), model
    )
    expected = [(i, *reference_counts(text)) for i, text in enumerate(texts)]
    assert collect_sorted_rows(scored_df, *COUNT_COLUMNS, "base_failed") == expected
    assert "Exchange" not in get_physical_plan(scored_df)


def test_thresholds_are_inclusive(spark, model):
    repeated_phrase = "a b c d e f g h i " * 2
    texts = [" ".join(map(str, range(count))) for count in (19, 20)]
    texts += [repeated_phrase + " ".join(map(str, range(count))) for count in (41, 42)]
    scored_df = quality_rules.evaluate_quality(
        documents(spark, texts), model, QualityThresholds(min_probability=0)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_scores_are_independent_of_batching(spark, model):
    docs_df = documents(
        spark, ["", junk(1, 30, 0.4), None, " x", prose(2, 5), "y ", "y y"]
    )
    coalesced_df, partitioned_df = (
        quality_rules.evaluate_quality(df, model)
        for df in (docs_df.coalesce(1), docs_df)
    )
    assert collect_sorted_rows(coalesced_df) == collect_sorted_rows(partitioned_df)


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    trained_model = ngram_model.train(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1000
    )
    scored_df = site_quality.classify(docs_df, trained_model, "source", "lang")
    holdout_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    y_pred, y_prob, y_true = np.array(
        collect_sorted_rows(holdout_df, "kept", "probability", "quality")
    ).T
    assert y_pred[y_true == 1].mean() > 0.995 and y_pred[y_true == 0].mean() < 0.03
    assert abs(y_prob.mean() - y_true.mean()) < 0.01
    assert np.mean((y_prob - y_true) ** 2) < 0.01


@pytest.mark.parametrize(
    ("labels", "is_kept"),
    [
        ([], True),
        ([(None, 0), (0, None), (99, 0)], True),
        ([(0, 1), (1, 1)], True),
        ([(0, 0), (0, 1), (1, 0)], False),
    ],
)
def test_training_with_fewer_than_two_classes(spark, labels, is_kept):
    docs_df = documents(spark, [prose(1, 50), junk(2, 50)])
    trained_model = ngram_model.train(
        docs_df, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert (
        collect_sorted_rows(
            quality_rules.evaluate_quality(docs_df, trained_model), "kept"
        )
        == [(is_kept,)] * 2
    )
    single_site_df = site_quality.classify(docs_df, trained_model, lit(""), lit(""))
    assert collect_sorted_rows(single_site_df, "kept") == [(is_kept,)] * 2


def test_site_prior_decides_borderline_text_and_sparse_sites_shrink_to_corpus_mean(
    spark, model
):
    candidates = [junk(7, 100, n / 100) for n in range(100)]
    scores = collect_sorted_rows(
        quality_rules.evaluate_quality(documents(spark, candidates), model),
        "probability",
        "doc_id",
    )
    borderline_text = candidates[min(scores, key=lambda score: abs(score[0] - 0.5))[1]]

    sites = [
        ("good", "a", 0.95),
        ("bad", "a", 0.05),
        ("mixed", "news", 0.9),
        ("mixed", "ads", 0.1),
    ]
    rows = [
        (prose(n, 60) if n < 100 * clean_fraction else junk(n, 60), host, path)
        for host, path, clean_fraction in sites
        for n in range(100)
    ]
    test_rows = [(borderline_text, host, path) for host, path, _ in sites] + [
        (borderline_text, "new", "a")
    ]
    test_rows += [
        (junk(1, 60), "good", "a"),
        (prose(1, 60), "bad", "a"),
        (borderline_text, "good", "new"),
    ]
    docs_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(test_rows + rows)], SOURCED_DOCUMENTS_SCHEMA
    )
    scored_df = site_quality.classify(docs_df, model, "source", "lang").orderBy(
        "doc_id"
    )
    good, bad, news, ads, new_host, junk_on_good, prose_on_bad, new_path = (
        scored_df.take(len(test_rows))
    )

    assert [row.kept for row in (good, bad, news, ads)] == [True, False, True, False]
    assert (
        news.host_quality == pytest.approx(0.5, abs=0.05) and news.path_quality > 0.85
    )
    assert new_host.path_quality == pytest.approx(0.5, abs=0.05)
    assert (
        new_path.path_quality == pytest.approx(new_path.host_quality) and new_path.kept
    )
    assert prose_on_bad.kept and not junk_on_good.kept


def test_pools_sites_that_differ_only_by_sampling_noise(spark, model):
    rng = random.Random(4)
    rows = [
        (n, rng.choice([prose, prose, junk])(n, 40), str(n % 100), "")
        for n in range(1000)
    ]
    scored_df = site_quality.classify(
        spark.createDataFrame(rows, SOURCED_DOCUMENTS_SCHEMA), model, "source", "lang"
    )
    assert np.std(collect_sorted_rows(scored_df, "host_quality")) < 0.04


def test_filtering_preserves_columns_and_handles_nulls_and_duplicates(
    spark, model, without_broadcasts
):
    rows = [(n, prose(n, 50), None, None) for n in range(4)] + [
        (9, prose(9, 200_000), "s", "en")
    ]
    rows += [rows[0], (None, junk(1, 50), "s", None), (5, junk(2, 50), None, "en")] * 2
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCED_DOCUMENTS_SCHEMA)
    )
    filtered_df = site_quality.drop_low_quality(docs_df, model, "source", "lang")
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "host") == [
        (n, "mine") for n in (0, 0, 0, 1, 2, 3, 9)
    ]


def test_null_text_is_treated_as_empty_and_empty_input_returns_no_rows(spark, model):
    docs_df = spark.createDataFrame(
        [(0, None, None, None), (1, "", "", "")], SOURCED_DOCUMENTS_SCHEMA
    )
    null_row, empty_row = collect_sorted_rows(
        site_quality.classify(docs_df, model, "source", "lang")
    )
    assert null_row[1:] == empty_row[1:]
    assert site_quality.classify(docs_df.limit(0), model, "source", "lang").isEmpty()
    assert quality_rules.evaluate_quality(docs_df.limit(0), model).isEmpty()
