"""A calibrated logistic regression on hashed word and character n-grams.

The features of a text are the relative frequencies of its character trigrams (over UTF-8 bytes),
word unigrams, word bigrams and word shapes. A shape encodes the character classes at the start and
end of a word, and all words that repeat the previous word share a single feature. Both help the
model generalize to words that are not in the training data.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from refreshops.llm.batches import (
    Texts,
    WordOffsets,
    list_array,
    batched_text_udf,
    row_sums,
    struct_array,
)
from refreshops.llm.logistic import fit_dense, logit, sigmoid

MAX_TRAINING_ROWS = 4_000
BUCKET_BITS = 18

# Smoothing term added to each text's n-gram count, so very short texts provide little evidence.
_PADDING = 8
_NUM_FOLDS = 3
_EPOCHS, _FEWEST_STEPS = 4, 4_000
# Relative frequencies are small, so the learning rate must be large.
_LEARNING_RATE = 4.0
# Character classes for word shapes; unlisted bytes are symbols. The zero byte represents whitespace.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    b"\0",
)
_BYTE_CLASSES += (b"0123456789", b".,", b"!?", b":;-'\"()")
_BYTE_TO_CLASS = sum(
    np.isin(range(256), [*members]) * n for n, members in enumerate(_BYTE_CLASSES, 1)
).astype("u4")
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class NgramModel:
    """Calibrated weights and the ``base_rate`` of high-quality texts in the training data."""

    weights: np.ndarray
    bias: float
    base_rate: float

    def log_odds(self, texts: Texts, words: WordOffsets) -> np.ndarray:
        """Return the log-odds that each text is high quality."""
        scores = np.full(len(words.counts), self.bias)
        for buckets, bounds in _hash_ngrams(texts, words):
            scores += row_sums(self.weights.take(buckets), bounds) / (
                np.diff(bounds) + _PADDING
            )
        return scores


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> NgramModel:
    """Fit the model on the full text of at most ``max_rows`` labeled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The ids with the smallest
    hashes are sampled. Each fold is scored with weights fitted on the other folds, the out-of-fold
    scores calibrate the probabilities (Platt, 1999), and the weights are averaged across folds.

    Labels with a null or no matching document are ignored. Duplicate ids are deduplicated to their
    minimum label and lexicographically smallest text. With no labels, every text gets probability
    0.5; with labels of only one class, every text is assigned that class.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_docs = labeled_docs.groupBy("doc_id", "good").agg(
        F.min("text").alias("text")
    )
    vector = batched_text_udf(_vectorize, "buckets array<int>, values array<float>")(
        "text"
    )
    table = deduped_docs.select("doc_id", "good", vector.alias("vector")).toArrow()

    order = np.argsort(table["doc_id"].to_numpy())
    targets = table["good"].to_numpy()[order].astype(float)
    vectors = [
        [field.values.to_numpy() for field in table["vector"][i].values()]
        for i in order
    ]
    return _cross_fit(vectors, targets)


def _cross_fit(vectors: list, targets: np.ndarray) -> NgramModel:
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    base_rate = float(n_positive + 1) / (len(targets) + 2)
    # Keep the bias fixed so that texts with little evidence score near the base rate.
    bias = float(logit(base_rate))
    mean_weights = np.zeros(1 << BUCKET_BITS)
    folds = np.argsort(np.argsort(targets, kind="stable")) % _NUM_FOLDS
    oof_scores = np.full(len(targets), bias)
    # A class with a single example cannot be both held out and trained on.
    can_hold_out = min(n_positive, n_negative) > 1
    for fold in range(_NUM_FOLDS if n_positive and n_negative else 0):
        train_rows = (
            np.flatnonzero(folds != fold) if can_hold_out else np.arange(len(targets))
        )
        weights = _fit_sgd(vectors, targets, train_rows, bias)
        for row in np.flatnonzero(folds == fold):
            buckets, values = vectors[row]
            oof_scores[row] += weights[buckets] @ values
        mean_weights += weights / _NUM_FOLDS

    smoothed_targets = np.where(
        targets, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = fit_dense(
        np.column_stack([oof_scores, np.ones(len(targets))]),
        smoothed_targets,
        ridge=1e-4,
    )
    calibrated_weights = (slope * mean_weights).astype(np.float32)
    return NgramModel(calibrated_weights, float(slope * bias + intercept), base_rate)


def _fit_sgd(
    vectors: list, targets: np.ndarray, train_rows: np.ndarray, bias: float
) -> np.ndarray:
    """Minimize log loss by stochastic gradient descent, decaying the learning rate to zero."""
    rng = np.random.default_rng(0)
    epochs = max(_EPOCHS, _FEWEST_STEPS // len(train_rows))
    shuffled_rows = np.concatenate([rng.permutation(train_rows) for _ in range(epochs)])
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    for step, row in enumerate(shuffled_rows):
        buckets, values = vectors[row]
        active_weights = weights.take(buckets)
        error = float(sigmoid(active_weights @ values + bias) - targets[row])
        weights.put(
            buckets,
            active_weights
            - _LEARNING_RATE * (1 - step / len(shuffled_rows)) * error * values,
        )
    return weights


def _hash_ngrams(
    texts: Texts, words: WordOffsets
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's trigram, unigram, bigram and word shape hash buckets as ragged arrays."""
    padded_bytes = np.pad(texts.data * words.inside, 1).astype(np.uint32)
    trigrams = _mix_hash(
        padded_bytes[:-2] << 16 | padded_bytes[1:-1] << 8 | padded_bytes[2:]
    )
    # The trigram centered on a text's trailing newline would cross into the next text.
    trigrams[texts.bounds[1:] - 1] = 0
    unigrams = _mix_hash(
        np.add.reduceat(trigrams * words.inside, words.starts, dtype=np.uint32)
    )
    prev_unigrams = np.roll(unigrams, 1)
    prev_unigrams[words.bounds[:-1][words.counts > 0]] = 0
    bigrams = _mix_hash(~(unigrams - prev_unigrams))
    positions = words.starts + 1, words.ends - 1, words.ends
    shapes = _mix_hash(
        ~sum(
            _BYTE_TO_CLASS[padded_bytes[pos]] << 3 * n
            for n, pos in enumerate(positions)
        )
        >> 1
    )
    is_non_repeat = unigrams != prev_unigrams
    word_features = (
        (hashes * is_non_repeat, words.bounds) for hashes in (unigrams, bigrams, shapes)
    )
    feature_groups = (trigrams, texts.bounds), *word_features
    return [(hashes >> (32 - BUCKET_BITS), bounds) for hashes, bounds in feature_groups]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[0]
    values ^= values >> 15
    values *= _HASH_MULTIPLIERS[1]
    return values


def _vectorize(batch: pa.Array) -> pa.StructArray:
    """Return the sparse feature vector of each text."""
    texts, keys, increments = Texts.of(batch), [], []
    for buckets, bounds in _hash_ngrams(texts, texts.words()):
        counts = np.diff(bounds)
        keys.append(np.repeat(np.arange(len(batch)) << BUCKET_BITS, counts) | buckets)
        increments.append(np.repeat(1 / (counts + _PADDING), counts))
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.bincount(inverse, np.concatenate(increments)).astype(np.float32)
    bounds = np.searchsorted(unique_keys >> BUCKET_BITS, np.arange(len(batch) + 1))
    buckets = (unique_keys % (1 << BUCKET_BITS)).astype(np.int32)
    return struct_array(
        buckets=list_array(buckets, bounds), values=list_array(values, bounds)
    )
