"""Detect and redact PII with weak supervision, using only native Spark expressions.

No spans are hand-labeled. Regex, gazetteer and context labelers vote on every candidate (see
``pii_labelers``). Spark counts each vote pattern across the corpus, producing a table of bounded
size from which expectation-maximization estimates each labeler's reliability. The resulting soft
labels train a logistic classifier on a span's word, shape and context features. The final model
uses the weighted votes where there are any, and falls back to the classifier for spans that no
labeler covers. It is applied as a per-row expression, so texts are never shuffled.
"""

import operator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from refreshops.llm.expressions import (
    TEXT_BLOCK_SIZE,
    excerpt,
    let,
    merge_spans,
    empty_if_null,
    running,
    split_text_blocks,
)
from refreshops.llm.logistic import fit_sparse, logit, sigmoid
from refreshops.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    announced,
    find_candidates,
    passes_test,
)
from refreshops.session import stage

MAX_TRAINING_SPANS = 20_000

# A labeler's prior reliability counts as this many votes, regardless of corpus size.
_PRIOR_VOTES = 20
_EM_STEPS = 200
# Soft label and sample weight for candidates with no votes.
_UNVOTED_LABEL, _UNVOTED_IMPORTANCE = 0.05, 0.25
_TRAITS, _BUCKETS_PER_KIND, _RIDGE = 6, 4096, 0.5


@dataclass(frozen=True)
class SpanModel:
    """Labeler ``reliabilities`` and the classifier weight of each hashed span feature."""

    reliabilities: dict[str, float]
    trait_weights: np.ndarray

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        vote_weights = lit(
            _vote_weights(np.array([*self.reliabilities.values()])).tolist()
        )
        # Serialize the weights as a single string literal, which Spark converts to an array once.
        weights_csv = lit(",".join(f"{weight:.3g}" for weight in self.trait_weights))
        feature_weights = split(weights_csv, ",").cast("array<double>")
        bias = lit(float(logit(_UNVOTED_LABEL)))
        feature_score = aggregate(
            _hash_features(candidate),
            bias,
            lambda acc, bucket: acc + feature_weights[bucket],
        )

        def log_odds(votes: Column) -> Column:
            vote_score = aggregate(votes, lit(0.0), operator.add)
            return when(exists(votes, lambda vote: vote != 0), vote_score).otherwise(
                feature_score
            )

        weighted_votes = zip_with(
            _apply_labelers(candidate), vote_weights, operator.mul
        )
        return 1 / (1 + exp(-let(weighted_votes, log_odds)))


def train(docs: DataFrame, max_spans: int = MAX_TRAINING_SPANS) -> SpanModel:
    """Fit the model on the candidates in ``text``. If there are none, labelers keep their priors.

    Reliabilities are estimated from all candidates. The classifier is fitted on at most
    ``max_spans`` distinct candidates that are not ``certain``, sampled by smallest hash.
    """
    candidates = docs.select(
        explode(find_candidates(empty_if_null("text"))).alias("candidate")
    )
    group_cols = _apply_labelers(candidates.candidate).alias("votes"), _hash_features(
        candidates.candidate
    ).alias("traits")
    candidate_counts = stage(
        candidates.groupBy("candidate.certain", *group_cols).count()
    )

    # Safe to collect: at most two rows per vote pattern, regardless of corpus size.
    vote_patterns = sorted(
        candidate_counts.groupBy("votes", "certain").sum("count").collect()
    )
    matrix = np.reshape(
        [[*votes, *rest] for votes, *rest in vote_patterns], (-1, len(LABELERS) + 2)
    )
    votes = matrix[:, :-2]
    is_certain = matrix[:, -2]
    counts = matrix[:, -1]
    priors = np.array(list(LABELERS.values()))
    votes_by_labeler = dict(zip(LABELERS, votes.T))
    # The format and issuer labelers make correlated errors on card-like numbers and would reinforce
    # each other, so treat candidates that fail validation and have no context cue as negatives.
    is_negative = (votes_by_labeler[passes_test] < 0) & (
        votes_by_labeler[announced] == 0
    )
    reliabilities, _ = estimate_reliabilities(
        votes, is_certain, counts, priors, is_negative
    )

    examples = candidate_counts.filter("NOT certain").select(
        concat("votes", "traits").alias("all")
    )
    sample = examples.orderBy(xxhash64("all"), "all").take(max_spans)
    matrix = np.array(sample, np.int64).reshape(-1, len(LABELERS) + _TRAITS)
    weights = _fit_feature_weights(*np.hsplit(matrix, [len(LABELERS)]), reliabilities)
    names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(dict(zip(names, reliabilities.tolist())), weights)


def estimate_reliabilities(
    votes: np.ndarray,
    is_certain: np.ndarray,
    counts: np.ndarray,
    priors: np.ndarray,
    is_negative: np.ndarray | bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each vote pattern.

    Labeler errors are assumed independent (Dawid and Skene, 1979). Known positives (``is_certain``)
    and negatives (``is_negative``) anchor the estimate, and ``priors`` regularize it where labelers
    rarely overlap.
    """
    # Ignore votes that nothing confirms or contradicts: they are uninformative and slow convergence.
    counts = counts * (
        (np.abs(votes).sum(axis=1) > 1) | np.logical_or(is_certain, is_negative)
    )
    n_votes = counts @ np.abs(votes)
    reliabilities = priors
    for _ in range(_EM_STEPS):
        vote_probs = np.where(
            is_negative, 0, sigmoid(votes @ _vote_weights(reliabilities))
        )
        pii_probs = np.where(is_certain, 1, vote_probs)
        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        reliabilities = (n_correct + _PRIOR_VOTES * priors) / (n_votes + _PRIOR_VOTES)
    return reliabilities, pii_probs


def detect_pii_spans(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` found in its full ``text``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``certain`` and
    ``probability``. Spans marked ``certain`` are always included, even if they overlap. Any other
    span is included if its probability meets the threshold and no earlier span contains it. Spans
    are sorted by start, with ties broken by ``PII_KINDS`` order.

    Null or empty texts have no spans. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored.
    """
    return docs.select(
        "doc_id", _extract_spans(empty_if_null("text"), model, threshold).alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Adjacent or overlapping spans are merged and take the kind of the first. Null texts stay null,
    and all other columns are unchanged.
    """
    text = col("text")

    def redact_text(spans: Column) -> Column:
        blocks = split_text_blocks(text)
        redacted = let(
            merge_spans(spans), lambda merged: let(blocks, partial(_masked, merged))
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", let(_extract_spans(empty_if_null(text), model, threshold), redact_text)
    )


def _apply_labelers(candidate: Column) -> Column:
    return array(*(labeler(candidate) for labeler in LABELERS))


def _vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return log-odds weights, clipped so that below-chance labelers are ignored, not inverted."""
    return np.maximum(logit(reliabilities), 0)


def _hash_features(candidate: Column) -> Column:
    """Return the hash buckets of a candidate's shape, first and last words, and context words."""
    value, before, after = (
        lower(candidate[field]) for field in ("value", "before", "after")
    )
    features = (
        regexp_replace(regexp_replace(value, r"\p{L}[\p{L}0-9]*+", "a"), "[0-9]", "0"),
        substring_index(value, " ", 1),
        substring_index(value, " ", -1),
        regexp_extract(before, r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1),
        regexp_extract(before, r"(?<!\p{L})(\p{L}++)\P{L}++\p{L}++\P{L}*+\z", 1),
        regexp_extract(after, r"(\p{L}++)", 1),
    )
    bucket_offset = (_place(candidate) - 1) * _BUCKETS_PER_KIND
    hashes = (F.hash(lit(i), feature) for i, feature in enumerate(features))
    return array(
        *(
            bucket_offset + pmod(feature_hash, _BUCKETS_PER_KIND)
            for feature_hash in hashes
        )
    )


def _place(candidate: Column) -> Column:
    return array_position(lit(list(PII_KINDS)), candidate["kind"]).cast("int")


def _fit_feature_weights(
    votes: np.ndarray, features: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    weighted_votes = votes * _vote_weights(reliabilities)
    has_votes = weighted_votes.any(axis=1)
    soft_labels = np.where(
        has_votes, sigmoid(weighted_votes.sum(axis=1)), _UNVOTED_LABEL
    )
    sample_weights = np.where(has_votes, 1, _UNVOTED_IMPORTANCE)
    weights = fit_sparse(
        features, soft_labels, sample_weights, logit(_UNVOTED_LABEL), _RIDGE
    )
    return np.pad(weights, (0, len(PII_KINDS) * _BUCKETS_PER_KIND - len(weights)))


def _extract_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    def score_candidate(candidate: Column) -> Column:
        probability = when(candidate["certain"], 1.0).otherwise(
            model.probability(candidate)
        )
        return struct(
            candidate["start"].alias("start"),
            _place(candidate).alias("place"),
            *(candidate[field].alias(field) for field in ("end", "kind", "certain")),
            probability.alias("probability"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            )

        filtered_spans = let(running(spans["end"], lit(0), greatest), filter_spans)
        return transform(filtered_spans, lambda span: span.dropFields("place"))

    scored_spans = transform(find_candidates(text), score_candidate)
    return let(
        sort_array(F.filter(scored_spans, lambda s: s["probability"] >= threshold)),
        drop_nested_spans,
    )


def _masked(spans: Column, blocks: Column) -> Column:
    """Rebuild the text from ``blocks``, replacing each of the disjoint ``spans`` with its kind."""
    slice_text = partial(excerpt, blocks)

    def build_segment(span: Column, index: Column) -> Column:
        gap_end = coalesce(
            get(spans, index + 1)["start"], size(blocks) * TEXT_BLOCK_SIZE
        )
        return concat(
            lit("["), upper(span["kind"]), lit("]"), slice_text(span["end"], gap_end)
        )

    prefix = slice_text(lit(0), spans[0]["start"])
    return concat(prefix, array_join(transform(spans, build_segment), ""))
