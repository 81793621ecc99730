"""Normalise error messages by removing the details that vary between occurrences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substring_index,
)

from refreshops.functions import ColumnOrName
from refreshops.functions.documents import parse_json_object

# Every pattern is anchored or possessive to keep matching linear-time on long stack traces.
_WORD_WITH_DIGIT = r"(?<![A-Za-z])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
_STACK_FRAME = r"(?m:^[ \t]++at .*+)"
_QUOTED_VALUE = r"(?<![\p{L}\p{N}])'[^'\n]*+'|«[^«»\n]*+»"
_WORD = r"[\p{L}\p{N}_]++(?:[-./\\][\p{L}\p{N}_]++)*+"


def description(message: ColumnOrName) -> Column:
    """Return a JSON message's ``errorDescription`` string, else the raw message (empty if null)."""
    field = parse_json_object(message, "struct<errorDescription:variant>")[
        "errorDescription"
    ]
    string_values = F.filter(
        array(field), lambda value: schema_of_variant(value) == "STRING"
    )
    return coalesce(get(string_values, 0).cast("string"), message, lit(""))


def mask_first_line(text: ColumnOrName) -> Column:
    """Return the first line, replacing each word that contains a digit with ``#``."""
    return regexp_replace(substring_index(text, "\n", 1), _WORD_WITH_DIGIT, "#")


def extract_cause_text(message: ColumnOrName) -> Column:
    """Format a ``{code, message}`` API error as text, falling back to ``description``."""
    api_error = parse_json_object(message, "struct<code:string,message:string>")
    code = regexp_replace(api_error["code"], "(?<=[a-z])(?=[A-Z])", " ")
    return coalesce(concat(code, lit(": "), api_error["message"]), description(message))


def tokenize_cause(text: ColumnOrName) -> Column:
    """Split the full text into distinct lowercase words, in order of appearance.

    Stack frames, quoted values, numbers, IDs and file or host names are excluded because they
    identify where a failure occurred rather than its cause.
    """
    cleaned = regexp_replace(text, f"{_STACK_FRAME}|{_QUOTED_VALUE}", " ")
    words = array_distinct(regexp_extract_all(lower(cleaned), lit(_WORD), 0))
    return F.filter(words, lambda word: word.rlike(r"\A[\p{L}-]++\z"))
