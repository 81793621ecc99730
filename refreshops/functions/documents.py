"""Strict JSON parsing and canonical JSON serialisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    encode,
    explode,
    from_json,
    get,
    lit,
    lower,
    ltrim,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from refreshops.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Characters with a short JSON escape sequence, and the corresponding escape letters.
_ESCAPED_CHARS = '"\\\b\f\n\r\t'
_ESCAPE_LETTERS = '"\\bfnrt'


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object as the struct or map type ``schema``, returning null if malformed.

    Plain ``from_json`` returns partial results and ignores anything after the first object, so the
    text is wrapped in an envelope. It is exactly one JSON value only if the next key is the
    envelope's sentinel: a hash of the text, which the text itself cannot contain.
    Text that cannot be an object skips the parser, because parse failures are slow.
    """
    sentinel = xxhash64(text).cast("string")
    envelope = from_json(
        concat(
            lit('{"members":{"document":'), text, lit(',"'), sentinel, lit('":null}}')
        ),
        f"members map<string, {schema}>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed["members"]) == array(
            lit("document"), sentinel
        )
        return has_expected_keys & parsed["fault"].isNull()

    valid_envelopes = F.filter(array(envelope), is_valid)
    starts_with_brace = ltrim(text, lit(" \t\r\n")).startswith("{")
    return when(starts_with_brace, get(valid_envelopes, 0)["members"]["document"])


def once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Spark inlines projected expressions into every downstream filter, but not generator output.
    """
    return explode(array(value))


def to_canonical_json(string_map: Column) -> Column:
    """Serialise a string map as ASCII-only JSON with sorted keys: ``{"a": "x", "b": null}``."""
    members = transform(
        sort_array(map_entries(string_map)),
        lambda entry: concat(
            _quote_json_string(entry["key"]),
            lit(": "),
            coalesce(_quote_json_string(entry["value"]), lit("null")),
        ),
    )
    return concat(lit("{"), array_join(members, ", "), lit("}"))


def _quote_json_string(text: Column) -> Column:
    with_backslashes = regexp_replace(text, r'["\\\x08\f\n\r\t]', r"\\$0")
    escaped = translate(with_backslashes, _ESCAPED_CHARS, _ESCAPE_LETTERS)
    segments = regexp_extract_all(escaped, lit("[ -~]+|[^ -~]+"), 0)
    return concat(
        lit('"'), array_join(transform(segments, _escape_to_ascii), ""), lit('"')
    )


def _escape_to_ascii(stretch: Column) -> Column:
    code_units = lower(F.hex(encode(stretch, "UTF-16BE")))
    unicode_escapes = regexp_replace(code_units, "....", r"\\u$0")
    return when(stretch.rlike("[ -~]"), stretch).otherwise(unicode_escapes)
