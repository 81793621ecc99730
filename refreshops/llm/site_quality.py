"""A quality classifier that combines a document's text score with a site-level prior.

Uses hierarchical empirical Bayes: a path's rate of high-quality documents is distributed around its
host's rate, and a host's around the corpus rate. The variances are estimated from the corpus. Small
sites are therefore shrunk toward the parent level, while large sites rely mostly on their own data.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    octet_length,
    try_divide,
)

from refreshops.llm.batches import Texts, batched_text_udf
from refreshops.llm.expressions import empty_if_null
from refreshops.llm.ngram_model import NgramModel
from refreshops.llm.tables import size_aware_join, anti_join_ids
from refreshops.operators.joins import skew_join
from refreshops.session import stage

# Bounds on prior strength, expressed as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
# Clip priors away from 0 and 1 so that strong text evidence can override even a uniform site.
_PROBABILITY_EPSILON = 0.01


def classify(
    docs: DataFrame,
    model: NgramModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``probability`` of being high quality and a ``kept`` flag.

    ``host`` and ``path`` identify a document's source, such as a URL's host and first path segment.
    The result also includes ``doc_id``, ``host``, ``path``, the model's ``text_probability``, and
    the posterior high-quality rates ``host_quality`` and ``path_quality``. These are leave-one-out
    estimates, to avoid counting the document's evidence twice. The path rate replaces the base rate
    that the model was calibrated for. The threshold is inclusive.

    A null text, host or path is treated as empty, and text is not truncated. Each input row
    contributes to the estimates and produces one output row, even with a null or duplicate ID.
    Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_log_odds(batch: pa.Array) -> pa.Array:
        texts = Texts.of(batch)
        return pa.array(broadcast_model.value.log_odds(texts, texts.words()))

    site_columns = empty_if_null(host).alias("host"), empty_if_null(path).alias("path")
    scored = stage(
        docs.select(
            "doc_id",
            *site_columns,
            batched_text_udf(predict_log_odds, "double")("text").alias("odds"),
        )
    )
    text_probability = _sigmoid(col("odds"))
    path_totals = stage(
        scored.groupBy("host", "path").agg(
            *_group_total_columns("path", lit(1), text_probability)
        )
    )
    host_totals = path_totals.groupBy("host").agg(
        *_group_total_columns("host", "path_docs", "path_good")
    )
    site_totals = skew_join(path_totals, host_totals, "host")

    corpus_totals = (
        path_totals.agg(*_group_total_columns("corpus", "path_docs", "path_good"))
        .fillna(0)
        .first()
    )
    corpus_quality = (corpus_totals.corpus_good + model.base_rate) / (
        corpus_totals.corpus_docs + 1
    )
    host_and_corpus_totals = host_totals.withColumns(
        {name: lit(total) for name, total in corpus_totals.asDict().items()}
    )
    host_strength = _estimate_prior_strength(host_and_corpus_totals, "host", "corpus")
    path_strength = _estimate_prior_strength(site_totals, "path", "host")

    def compute_posterior(level: str, prior: Column, strength: float) -> Column:
        other_good = col(f"{level}_good") - text_probability
        other_docs = col(f"{level}_docs") - 1
        return (other_good + strength * prior) / (other_docs + strength)

    host_quality = compute_posterior("host", lit(corpus_quality), host_strength)
    path_quality = compute_posterior("path", host_quality, path_strength)
    probability = _sigmoid(
        col("odds") + _logit(path_quality) - _logit(lit(model.base_rate))
    )
    join_key_bytes = octet_length("host") + octet_length("path")
    return size_aware_join(
        scored, site_totals, ["host", "path"], extra_bytes=join_key_bytes
    ).select(
        "doc_id",
        (probability >= threshold).alias("kept"),
        probability.alias("probability"),
        text_probability.alias("text_probability"),
        "host",
        host_quality.alias("host_quality"),
        "path",
        path_quality.alias("path_quality"),
    )


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that ``classify`` rejects, and any rows sharing their IDs, keeping all columns."""
    return anti_join_ids(
        docs, classify(docs, model, host, path, threshold).filter("NOT kept")
    )


def _group_total_columns(
    level: str, doc_count: Column | str, good_count: Column | str
) -> list[Column]:
    """Return aggregates for a group's document count and expected high-quality count."""
    return [
        F.sum(doc_count).alias(f"{level}_docs"),
        F.sum(good_count).alias(f"{level}_good"),
    ]


def _estimate_prior_strength(
    group_totals: DataFrame, level: str, parent_level: str
) -> float:
    """Estimate the parent prior's strength, as a document pseudo-count, by the method of moments.

    The overdispersion of group rates around their parent rates estimates the intraclass correlation
    (Kleinman, 1973). A beta prior of strength ``k`` implies a correlation of ``1 / (k + 1)``.
    """
    doc_count = col(f"{level}_docs")
    parent_count = col(f"{parent_level}_docs")
    parent_rate = try_divide(col(f"{parent_level}_good"), parent_count)
    variance = parent_rate * (1 - parent_rate)
    dof = 1 - try_divide(doc_count, parent_count)
    dispersion = doc_count * (col(f"{level}_good") / doc_count - parent_rate) ** 2
    overdispersion = F.sum(dispersion - variance * dof)
    max_overdispersion = F.sum(variance * dof * (doc_count - 1))
    correlation = (
        group_totals.agg(try_divide(overdispersion, max_overdispersion)).first()[0] or 0
    )
    return max(1 / max(correlation, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return log(clipped / (1 - clipped))
