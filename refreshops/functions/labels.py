"""Normalise free text to snake_case labels, for both column values and column headers."""

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from refreshops.functions import ColumnOrName

# Meaningful symbols and the words that replace them in a label.
SYMBOL_WORDS = {"%": " pct ", "&": " and ", "#": " num "}
# Fallback label for names with no letters or digits, and prefix for names starting with a digit.
BLANK_LABEL = "col"
DIGIT_PREFIX = "c_"

_WORD = "[a-z0-9]+"
_BEFORE_LEADING_DIGIT = "^(?=[0-9])"


def label_of(text: ColumnOrName) -> Column:
    """Convert to snake_case: ``Margin %`` -> ``margin_pct``, ``2025 P&L`` -> ``c_2025_p_and_l``."""
    normalized = lower(text)
    for symbol, word in SYMBOL_WORDS.items():
        normalized = replace(normalized, lit(symbol), lit(word))
    label = array_join(regexp_extract_all(normalized, lit(_WORD), 0), "_")
    prefixed = regexp_replace(label, _BEFORE_LEADING_DIGIT, DIGIT_PREFIX)
    return coalesce(nullif(prefixed, lit("")), lit(BLANK_LABEL))


def normalize_headers(headers: Iterable[str]) -> list[str]:
    """Normalise headers like ``label_of``; duplicates get the first unused ``_2``, ``_3``, etc."""
    labels: list[str] = []
    for header in headers:
        words = re.findall(_WORD, header.lower().translate(str.maketrans(SYMBOL_WORDS)))
        base_label = (
            re.sub(_BEFORE_LEADING_DIGIT, DIGIT_PREFIX, "_".join(words)) or BLANK_LABEL
        )
        candidates = chain(
            [base_label], (f"{base_label}_{suffix}" for suffix in count(2))
        )
        labels.append(
            next(candidate for candidate in candidates if candidate not in labels)
        )
    return labels
