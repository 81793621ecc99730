"""Corpus pipeline from raw documents to token IDs: filter, dedup, decontaminate, redact, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the labels and the benchmark. Every stage except the
last preserves its input columns. Null text is treated as empty, and empty input produces empty
output. See the individual operators for how ties and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from refreshops.llm import bpe, decontamination, pii, queries, simhash, site_quality
from refreshops.llm.tables import read_table
from refreshops.session import build_session, stage, unstage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the corpus labels and drop the documents it rejects."""
    model = queries.quality_model(spark, sf_dir)
    return site_quality.drop_low_quality(docs, model, **queries.DOCUMENT_SITE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the corpus benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    redacted_df = pii.redact(docs, pii.train(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and encode and decode digests."""
    text_df = docs.select("doc_id", "lang", "source", "text")
    encoded_df = bpe.encode_and_decode(text_df, queries.default_vocabulary())
    return encoded_df.select(
        "doc_id", *queries.token_summary_columns(), "token_ids", "lang", "source"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate Parquet in the shared directory."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, transform) in enumerate(preprocessing_stages):
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir))
        if stage_index:
            unstage(previous_docs)
    return encode(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "corpus_dir", help="folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
