"""Quality rules: fixed thresholds on text metrics and the calibrated n-gram score.

Each text is measured and scored independently, in one pass over Arrow batches with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from refreshops.llm import batches
from refreshops.llm.batches import Texts, WordOffsets
from refreshops.llm.logistic import sigmoid
from refreshops.llm.ngram_model import NgramModel

REPEAT_WINDOW = 8

_SYMBOLS = batches.byte_set(b"#*$%&|<>")
_CONTINUATION_BYTES = batches.byte_set(range(0x80, 0xC0))
_LINE_ENDS = batches.byte_set(b"\n")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a score for each row's ``text``, splitting words on whitespace.

    The result has ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in an 8-gram that occurs more than once in the text). ``base_failed`` flags texts that are too
    short or too repetitive. ``kept`` flags texts that pass those checks and whose ``probability``
    of being high quality meets the threshold. Values exactly at a threshold pass.

    Null and empty texts have all-zero counts and fail. Texts are never truncated. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(batch: pa.Array) -> pa.StructArray:
        texts = Texts.of(batch)
        words = texts.words()
        word_bytes = batches.row_sums(words.ends - words.starts, words.bounds)
        return batches.struct_array(
            n_words=words.counts,
            word_chars=word_bytes - texts.count(texts.among(_CONTINUATION_BYTES)),
            n_symbols=texts.count(texts.among(_SYMBOLS)),
            n_dup_lines=_count_duplicate_lines(texts, words),
            n_repeat_words=_count_repeated_words(words),
            probability=sigmoid(broadcast_model.value.log_odds(texts, words)),
        )

    metrics = docs.select(
        "doc_id",
        batches.batched_text_udf(compute_metrics, _METRICS_SCHEMA)("text").alias(
            "found"
        ),
    )
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | too_repetitive
    return metrics.select("doc_id", "found.*").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("probability") >= thresholds.min_probability)).alias(
            "kept"
        ),
        "probability",
    )


def _count_duplicate_lines(texts: Texts, words: WordOffsets) -> np.ndarray:
    lines = texts.words(_LINE_ENDS)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_ids = lines.spellings().dictionary_encode().indices.to_numpy()
    keys = np.sort((lines.owners << 32 | line_ids)[has_words])
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(duplicate_keys >> 32, minlength=len(words.counts))


def _count_repeated_words(words: WordOffsets) -> np.ndarray:
    """Count the words in each text that are covered by a repeated ``REPEAT_WINDOW``-gram.

    Uses prefix doubling: an n-gram can only repeat if both of its halves repeat.
    """
    word_ids = words.spellings().dictionary_encode().indices.to_numpy()
    n_words, row_indices = len(word_ids), words.owners
    starts = np.arange(n_words)
    keys = row_indices << 32 | word_ids
    width = 1
    while True:
        ngram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == REPEAT_WINDOW:
            repeat_mask = batches.interval_mask(n_words, starts, starts + width)
            return np.bincount(row_indices[repeat_mask], minlength=len(words.counts))
        # N-gram ids differ between texts, so an n-gram spanning two texts never counts as repeated.
        step = min(width, REPEAT_WINDOW - width)
        id_by_start = np.full(n_words + step, -1)
        id_by_start[starts] = ngram_ids
        next_ids = id_by_start[starts + step]
        starts = starts[next_ids >= 0]
        keys = (ngram_ids << 32 | next_ids)[next_ids >= 0]
        width = width + step
