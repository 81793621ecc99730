"""PII candidate span extraction and the labeling functions that vote on each candidate.

A candidate is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind``, the matched
``value``, the context ``before`` and ``after`` it, and a ``certain`` flag. A labeler takes one
candidate and votes 1 (PII), -1 (not PII) or 0 (abstain).
"""

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from refreshops.llm.expressions import (
    excerpt,
    case_when,
    let,
    running,
    split_text_blocks,
)

# PII kinds with a strict format. The possessive quantifiers and lookbehinds do not affect matches;
# they keep matching linear and avoid stack overflows on long runs of letters or digits.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# High-recall patterns, left to the labelers to confirm. At the same offset, the first listed wins.
LOOSE_PATTERNS = {
    "spelled_email": r"[\w.]{1,64}+ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "local_phone": r"(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ ./-])[0-9]{3,4}[ .-][0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
    "secret": r"[A-Za-z_-]{0,64}+[0-9][A-Za-z0-9_-]*+(?<=[A-Za-z0-9_-]{20})",
    "address": r"[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
    "name": r"\p{Lu}\p{Ll}++(?<!Dear|Dr|Frau|Herr|Mr|Mrs|Ms)(?: \p{Lu}\p{Ll}++){1,2}",
}
PII_KINDS = (*STRICT_PATTERNS, *LOOSE_PATTERNS)

# Gazetteers: common given names, place and organization words, street types, IBAN country codes,
# well-known access token prefixes, and payment card issuer prefixes.
GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Bob|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|"
    "Elizabeth|Emily|Emma|Fatima|François|Hans|Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|"
    "Juan|Julia|Klaus|Laura|Linda|Lucía|Luis|Manuel|Maria|María|Marie|Mary|Michael|Mohammed|"
    "Monika|Nathalie|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sabine|Sarah|Sophie|"
    "Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang"
)
IMPERSONAL_WORDS = (
    "Airport|Avenue|Bank|Church|City|College|Commons|Company|County|Foundation|Group|Hotel|Inc|"
    "Institute|License|Ltd|Museum|New|Park|Public|Republic|Road|Saint|School|Street|United|"
    "University"
)
STREET_WORDS = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Rue|Square|St|Street|Way"
)
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE"
TOKEN_PREFIXES = "AIza|AKIA|ghp_|github_pat_|glpat-|hf_|sk-|sk_live_|xox[abp]-"
CARD_ISSUER_PREFIXES = "2[2-7]|3[4-8]|4|5[1-5]|6011|62|65"

# Context cues that precede each kind of PII, and cues that precede non-PII identifiers.
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
PII_CUES = {
    "email": "contact|e-?mail|write to",
    "ip": "client|host|ip|logged in from",
    "card": "amex|card|carte|kreditkarte|mastercard|tarjeta|visa",
    "phone": _PHONE_CUES,
    "spelled_email": "contact|e-?mail|write to",
    "national_id": "social security|ssn|tax id",
    "local_phone": _PHONE_CUES,
    "iban": "account|compte|cuenta|iban|konto",
    "secret": "apikey|bearer|key|passwd|password|secret|token",
    "address": "address|deliver to|lives? at|ship to",
    "name": "dear|dr|frau|herr|madame|monsieur|mrs?|ms|name|patient|regards|señora?|signed",
}
NON_PII_CUES = (
    "build|checksum|commit|hash|invoice|isbn|md5|order|part|revision|serial|sha|sku|tracking|"
    "version"
)
UNITS = "bytes|dollars|eur|euros|items|kg|km|units|usd"

_CONTEXT_CHARS = 40
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Numbers with fewer digits are not considered card candidates.
_MIN_CARD_DIGITS = 13


def find_candidates(text: Column) -> Column:
    """Return all candidates in a non-null text, using leftmost non-overlapping matches.

    Each strict pattern is matched separately; the loose patterns are combined into one regex. A
    strict match is ``certain`` if it passes the validator for its kind.
    """
    loose_pattern = rf"(?<![\p{{L}}\p{{N}}_-])(?:{'|'.join(LOOSE_PATTERNS.values())})(?![\p{{L}}\p{{N}}])"

    def get_loose_kind(value: Column) -> Column:
        return case_when(
            (value.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in LOOSE_PATTERNS.items()
        )

    def find_strict(kind: str) -> Column:
        return _find_regex_matches(
            text, STRICT_PATTERNS[kind], lambda _: lit(kind), _VALIDATORS[kind]
        )

    def empty_unless(condition: Column, candidates: Column) -> Column:
        return when(condition, candidates).otherwise(array())

    cards = F.filter(
        find_strict("card"),
        lambda c: length(_extract_digits(c["value"])) >= _MIN_CARD_DIGITS,
    )
    return concat(
        empty_unless(text.contains("@"), find_strict("email")),
        empty_unless(
            text.rlike("[0-9]"), concat(find_strict("ip"), cards, find_strict("phone"))
        ),
        _find_regex_matches(text, loose_pattern, get_loose_kind, lambda _: lit(False)),
    )


def _find_regex_matches(
    text: Column,
    pattern: str,
    get_kind: Callable[[Column], Column],
    is_certain: Callable[[Column], Column],
) -> Column:
    """Return a candidate struct for each match of ``pattern``.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """

    def build_candidates(matches: Column, gaps: Column, blocks: Column) -> Column:
        def build_candidate(ends: Column, value: Column, index: Column) -> Column:
            start = ends[index + 1] - length(value)
            end = ends[index + 1]
            return struct(
                start.alias("start"),
                end.alias("end"),
                get_kind(value).alias("kind"),
                is_certain(value).alias("certain"),
                value.alias("value"),
                excerpt(blocks, greatest(start - _CONTEXT_CHARS, lit(0)), start).alias(
                    "before"
                ),
                excerpt(blocks, end, end + _CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(
            running(segment_lengths, lit(0), operator.add),
            lambda ends: transform(
                matches, lambda value, i: build_candidate(ends, value, i)
            ),
        )

    def locate_matches(matches: Column) -> Column:
        split_text = split(text, pattern)
        blocks = split_text_blocks(text)
        candidates = let(
            split_text,
            lambda gaps: let(blocks, partial(build_candidates, matches, gaps)),
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def to_luhn_term(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(digits), ""), to_luhn_term)
        has_valid_checksum = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        return when(length(digits).between(14, 19), has_valid_checksum).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    """Check that the IBAN, with its first four characters moved to the end, is 1 modulo 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10)
        return concat(remainder.cast("string"), char_value).cast("int") % 97

    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


_VALIDATORS = {
    "email": lambda value: lit(True),
    "ip": lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": _is_card,
    "phone": lambda value: length(_extract_digits(value)).between(10, 15),
}


def _to_vote(is_pii: Column) -> Column:
    return when(is_pii, 1).when(~is_pii, -1).otherwise(0)


def _matches_kind_pattern(
    candidate: Column, field: str, patterns: dict[str, str]
) -> Column:
    """Return whether ``field`` matches the pattern for the candidate's kind, or null if it has none."""
    kind, value = candidate["kind"], candidate[field]
    return case_when(
        (kind == name, value.rlike(pattern)) for name, pattern in patterns.items()
    )


def _build_cue_pattern(cues: str) -> str:
    """Build a regex matching a cue followed by at most two short words at the end of a string."""
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}{{1,7}}+){{0,2}}\P{{L}}*+$"


def usual_form(candidate: Column) -> Column:
    """Regex labeler: vote on whether the value has the standard format for its kind."""
    patterns = {
        "email": r"\.[A-Za-z]{2,}$",
        "ip": r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$",
        "card": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        "phone": r"^\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]){7,12}$",
        "spelled_email": r"[A-Za-z]{2}$",
        "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        "local_phone": r"^(?:\([0-9]{3}\) ?[0-9]{3}[ -]|[2-9][0-9]{2}([.-])[0-9]{3}\1)[0-9]{4}$",
        "iban": r"^[A-Z]{2}[0-9]{2}(?:[A-Z0-9]*+|(?: [A-Z0-9]{1,4})*+)$",
        "secret": r"[A-Za-z][0-9]++[A-Za-z]++[0-9]",
    }
    # Abstain on long hex strings, which are as likely to be digests as keys.
    is_informative = ~candidate["value"].rlike("^[0-9A-Fa-f-]{32,}+$")
    return _to_vote(
        when(is_informative, _matches_kind_pattern(candidate, "value", patterns))
    )


def passes_test(candidate: Column) -> Column:
    """Validation labeler: vote on whether the value passes its range, length and checksum checks."""
    strict_result = when(candidate["kind"].isin(*STRICT_PATTERNS), candidate["certain"])
    return _to_vote(
        strict_result.when(candidate["kind"] == "iban", _is_iban(candidate["value"]))
    )


def listed(candidate: Column) -> Column:
    """Gazetteer labeler: vote on whether the value has a known issuer, country or street type."""
    patterns = {
        "card": f"^(?:{CARD_ISSUER_PREFIXES})",
        "iban": f"^(?:{IBAN_COUNTRIES})",
        "address": f" (?:{STREET_WORDS})(?: |$)",
    }
    return _to_vote(_matches_kind_pattern(candidate, "value", patterns))


def given_name(candidate: Column) -> Column:
    """Gazetteer labeler: vote PII for a common given name, else abstain (most names are unlisted)."""
    has_given_name = _matches_kind_pattern(
        candidate, "value", {"name": f"(?:^| )(?:{GIVEN_NAMES}) "}
    )
    return when(has_given_name, 1).otherwise(0)


def known_token(candidate: Column) -> Column:
    """Gazetteer labeler: vote PII if a secret starts with a well-known access token prefix."""
    has_token_prefix = _matches_kind_pattern(
        candidate, "value", {"secret": f"^(?:{TOKEN_PREFIXES})"}
    )
    return when(has_token_prefix, 1).otherwise(0)


def impersonal(candidate: Column) -> Column:
    """Gazetteer labeler: vote not PII if a name contains a place, organization or license word."""
    has_non_pii_word = _matches_kind_pattern(
        candidate, "value", {"name": f"(?:^| )(?:{IMPERSONAL_WORDS})(?: |$)"}
    )
    return when(has_non_pii_word, -1).otherwise(0)


def announced(candidate: Column) -> Column:
    """Context labeler: vote PII if a cue for the candidate's kind appears shortly before it."""
    has_cue = _matches_kind_pattern(
        candidate,
        "before",
        {kind: _build_cue_pattern(cues) for kind, cues in PII_CUES.items()},
    )
    return when(has_cue, 1).otherwise(0)


def assigned(candidate: Column) -> Column:
    """Context labeler: vote PII if a secret is the quoted value in an assignment."""
    return when(
        _matches_kind_pattern(candidate, "before", {"secret": """[:=] ?["']$"""}), 1
    ).otherwise(0)


def explained_away(candidate: Column) -> Column:
    """Context labeler: vote not PII if a value with digits follows a non-PII cue or precedes a unit."""
    has_non_pii_cue = candidate["before"].rlike(_build_cue_pattern(NON_PII_CUES))
    has_unit = candidate["after"].rlike(rf"(?i)^ ?(?:{UNITS})\b")
    return when(
        candidate["value"].rlike("[0-9]") & (has_non_pii_cue | has_unit), -1
    ).otherwise(0)


# Each labeler and its prior reliability (expected accuracy before seeing any data).
LABELERS = {
    usual_form: 0.75,
    passes_test: 0.97,
    listed: 0.8,
    given_name: 0.8,
    known_token: 0.95,
    impersonal: 0.9,
    announced: 0.95,
    assigned: 0.65,
    explained_away: 0.9,
}
