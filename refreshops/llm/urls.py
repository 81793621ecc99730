"""URL filtering with allowlists and blocklists of any size.

A rule consists of a host and a path prefix. Each URL is expanded into lookup expressions, each a
host suffix followed by a path prefix. These are joined to the rules on a four-byte SHA-256 prefix,
matches are verified against the full digest, and the longest matching rule takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    greatest,
    left,
    lit,
    octet_length,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    url_decode,
    when,
)

from refreshops.llm.expressions import (
    ascii_lower,
    let,
    empty_if_null,
    running,
    url_host,
    url_path,
)
from refreshops.llm.tables import size_aware_join

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
    canonical: bool = False,
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has columns ``action`` (allow or block), ``host`` and ``path``. A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. Ties in rule length go to the
    longer host, and block overrides allow for otherwise identical rules. If no rule matches,
    ``default`` applies. ``prefix_bytes`` sets the join key size and does not affect the result.

    By default, URLs are compared as written. ``canonical`` normalizes them so that equivalent URLs
    cannot bypass a rule: percent escapes are decoded once, user info, port and extra dots are
    stripped from the host, and ``.``, ``..`` and repeated slashes are resolved in the path. Rules
    must then already be in canonical form.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path matches
    all paths, and rules without a host or a known action are ignored. Rows are deduplicated by ID
    (which may be null), host and path. Other columns are ignored.
    """
    host = ascii_lower(col("host"))
    path = empty_if_null("path")
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    strictest_rules = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("action")
    )
    unique_rules = strictest_rules.toDF("host", "path", "action")
    rule = concat("host", "path")
    rank = struct(F.length(rule), F.length("host"), rule.alias("rule"), "action")
    rule_index = unique_rules.select(
        _sha256_digest(rule).alias("listed"), rank.alias("rank")
    )

    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    if canonical:
        urls = urls.withColumns({"host": _canonical_host(), "path": _canonical_path()})
    expanded = urls.select(
        "*", explode_outer(_build_lookup_expressions(unique_rules)).alias("expression")
    )
    probes = expanded.select(
        *urls.columns, _sha256_digest(col("expression")).alias("digest")
    )
    candidates = size_aware_join(
        probes.withColumn("prefix", substring("digest", 1, prefix_bytes)),
        rule_index.withColumn("prefix", substring("listed", 1, prefix_bytes)),
        "prefix",
        "left",
        extra_bytes=octet_length("listed") + octet_length("rank.rule"),
    )
    verified_rank = when(col("digest") == col("listed"), col("rank"))
    best_matches = candidates.groupBy(*urls.columns).agg(
        F.max(verified_rank).alias("best")
    )
    verdict = coalesce("best.action", lit(default))
    return best_matches.select(*urls.columns, "best.rule", verdict.alias("verdict"))


def _build_lookup_expressions(rules: DataFrame) -> Column:
    """Combine a URL's ``host`` suffixes and ``path`` prefixes, using only sizes found in ``rules``.

    The number of distinct sizes is bounded by the longest rule's length, regardless of URL length.
    """
    host_depths, directory_lengths, other_lengths = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(when(col("path").endswith("/"), F.length("path"))),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
    ).first()
    host, path = col("host"), col("path")

    def to_sorted_array(values: list[int]) -> Column:
        return lit(sorted(values)).cast("array<int>")

    prefix_lengths = array_union(
        F.filter(
            to_sorted_array(directory_lengths),
            lambda length: substring(path, length, 1) == "/",
        ),
        F.filter(
            to_sorted_array(other_lengths), lambda length: length <= F.length(path)
        ),
    )

    def build_expressions_for_depth(depth: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -depth)
        return transform(
            prefix_lengths, lambda length: concat(host_suffix, left(path, length))
        )

    return array_distinct(
        flatten(transform(to_sorted_array(host_depths), build_expressions_for_depth))
    )


def _canonical_host() -> Column:
    hostname = regexp_replace(substring_index("host", "@", -1), r":[0-9]*+\z", "")
    return btrim(
        regexp_replace(ascii_lower(_percent_decode(hostname)), r"\.++", "."), lit(".")
    )


def _canonical_path() -> Column:
    """Percent-decode ``path``, resolve dot segments and collapse repeated slashes.

    Segments are scanned in reverse, with each ``..`` removing the next remaining named segment.
    """

    def update_skip_count(skip_count: Column, segment: Column) -> Column:
        return when(segment == "..", skip_count + 1).otherwise(
            greatest(skip_count - 1, lit(0))
        )

    def resolve_parent_segments(reversed_segments: Column) -> Column:
        def filter_segments(skip_counts: Column) -> Column:
            return F.filter(
                reversed_segments,
                lambda segment, i: (segment != "..") & (skip_counts[i] == 0),
            )

        return let(
            running(reversed_segments, lit(0), update_skip_count), filter_segments
        )

    path = _percent_decode(col("path"))
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved_segments = reverse(let(reverse(segments), resolve_parent_segments))
    trailing_segment = when(path.rlike(r"(?:\A|/\.{0,2})\z"), "")
    return concat(lit("/"), concat_ws("/", resolved_segments, trailing_segment))


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving ``+`` and any ``%`` that does not start a valid escape."""
    escaped = regexp_replace(
        regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), r"\+", "%2B"
    )
    return url_decode(escaped)


def _sha256_digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))
