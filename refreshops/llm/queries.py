"""Queries that run operators on a corpus directory, each a function of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text). Long outputs are reduced to SHA-256 digests so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from refreshops.llm import (
    bpe,
    chat,
    decontamination,
    ngram_model,
    pii,
    quality_rules,
    simhash,
    site_quality,
    templates,
    urls,
)
from refreshops.llm.pii_labelers import STRICT_PATTERNS
from refreshops.llm.tables import read_table
from refreshops.llm.vocabulary import Vocabulary

VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
# Documents have no URL, so use the source as the host and the language as the path.
DOCUMENT_SITE = {"host": "source", "path": "lang"}


def quality_model(spark: SparkSession, data_dir: str) -> ngram_model.NgramModel:
    """Train the n-gram quality model on the labeled documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return ngram_model.train(docs, labels)


def default_vocabulary() -> Vocabulary:
    """Load ``VOCABULARY_FILE`` from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document using its text and quality priors for its source and language."""
    docs = read_table(spark, data_dir, "documents")
    return site_quality.classify(docs, quality_model(spark, data_dir), **DOCUMENT_SITE)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII spans flagged ``certain`` by kind, and list all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii_spans(docs, pii.train(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *map(count_spans, STRICT_PATTERNS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, default_vocabulary()).select(
        "doc_id", *token_summary_columns()
    )


def token_summary_columns() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as transcripts, dropping any that are a prefix of another."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rule_literals = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_literals))
        .toDF("action", "host", "path")
    )
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return templates.extract_text(read_table(spark, data_dir, "pages"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality(docs, quality_model(spark, data_dir))
