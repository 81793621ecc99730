"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina (2003). A token is an element's role, or a text block within a
role. Tokens with the same occurrence vector (their count on each page of a host) form an
equivalence class and are assumed to be generated together by the template. The template consists of
the recurring roles, plus the consistently ordered texts of recurring classes with their own markup.
The remaining content fills the template's slots, one of which is the article. A role never appears
on more pages than its parent, so the roles always nest.

Classes are found by grouping tokens in Spark, so a host's pages are never collected in one place
and a host can have any number of layouts.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    posexplode,
    size,
    udf,
    xxhash64,
)

from refreshops.llm.articles import extract_main_text
from refreshops.llm.batches import batched_text_udf
from refreshops.llm.expressions import empty_if_null, url_host
from refreshops.llm.markup import Page, parse_html
from refreshops.llm.tables import size_aware_join
from refreshops.llm.workers import prepare_workers
from refreshops.operators.joins import skew_join
from refreshops.session import stage, stage_and_count

MIN_PAGES = 5
# Larger templates are not collected into one row; each page joins on its own tokens instead.
TOKENS_PER_ROW = 1024

# Minimum fraction of its pages on which a text must follow the most common order.
_MIN_AGREEMENT = 0.9
_EQUIVALENCE_CLASS_KEYS = ["site", "support", "vector"]
_TOKENS_SCHEMA = """array<struct<
    token: long, parent: long, is_role: boolean, count: long, chars: long, article_chars: long>>"""
_TOKEN_ARROW_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "is_role": pa.bool_(),
        "count": pa.int64(),
        "chars": pa.int64(),
        "article_chars": pa.int64(),
    }
)


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and ``n_chars``.

    If omitted, ``templates`` are inferred from ``pages``. Pages with no host template or a null URL
    fall back to single-page extraction (see ``articles``). Null or empty HTML produces empty text.
    Each input row produces one output row, including duplicates. Other columns are ignored.
    """
    prepare_workers()
    templates = stage(infer_templates(pages) if templates is None else templates)
    template_sizes = templates.groupBy("site").count()
    oversized, oversized_count = stage_and_count(
        template_sizes.filter(col("count") > TOKENS_PER_ROW).drop("count")
    )
    site_pages = pages.select("page_id", "url", "html", _site_hash())
    if not oversized_count:
        return _apply_templates(site_pages, templates, ["site"])

    by_site = (
        size_aware_join(df, oversized, "site", "left_anti")
        for df in (site_pages, templates)
    )
    by_page = size_aware_join(site_pages, oversized, "site", "left_semi").select(
        "*", _page_hash()
    )
    tokens = by_page.select(
        "site", "page", explode(_page_tokens()["token"]).alias("token")
    )
    page_templates = skew_join(tokens, templates, ["site", "token"])
    return _apply_templates(*by_site, ["site"]).union(
        _apply_templates(by_page, page_templates, ["site", "page"])
    )


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer a template for each ``site`` (host hash) and return one row per template ``token``.

    ``size`` is a slot's average content length in characters, or null for fixed text. An
    equivalence class must appear on at least ``min_pages`` pages, regardless of the host's size.
    """
    parsed = stage(
        pages.filter(url_host("url") != "").select(
            _site_hash(), _page_hash(), _page_tokens()
        )
    )
    exploded = parsed.select("site", "page", posexplode("tokens"))
    occurrences = exploded.select("site", "page", "pos", "col.*")

    # Represent the occurrence vector as a sum of hashes, which supports partial aggregation.
    vector_aggs = F.sum(F.hash("page", "count")).alias("vector"), expr(
        "count(*) AS support"
    )
    char_totals = (F.sum(name).alias(name) for name in ("chars", "article_chars"))
    token_stats = occurrences.groupBy("site", "token", "parent", "is_role").agg(
        *vector_aggs, *char_totals
    )
    recurring = stage(token_stats.filter(col("support") >= min_pages))

    roles = recurring.filter("is_role")
    fixed_texts = stage(
        _filter_ordered_texts(
            _filter_layout_texts(recurring.filter("NOT is_role"), roles), occurrences
        )
    )
    slots = _add_varying_chars(roles, fixed_texts).selectExpr(
        "site", "token", "varying / support AS size"
    )
    return slots.unionByName(
        fixed_texts.select("site", "token"), allowMissingColumns=True
    )


def _filter_layout_texts(texts: DataFrame, roles: DataFrame) -> DataFrame:
    """Keep texts whose equivalence class is part of a layout.

    A class must have its own markup, since texts alone can co-occur by chance or through copying.
    Even then, it is treated as duplicate content if it places most of its pages' article text in
    slots that otherwise vary.
    """
    texts = stage(
        skew_join(
            texts,
            roles.select(*_EQUIVALENCE_CLASS_KEYS).distinct(),
            _EQUIVALENCE_CLASS_KEYS,
            "left_semi",
        )
    )
    slots = _add_varying_chars(roles, texts).filter("2 * varying > chars")
    slot_texts = skew_join(
        texts, slots.selectExpr("site", "token AS parent"), ["site", "parent"]
    )
    duplicate_flags = slot_texts.groupBy(*_EQUIVALENCE_CLASS_KEYS).agg(
        expr("2 * sum(chars) > max(article_chars) AS is_copy")
    )
    return skew_join(
        texts, duplicate_flags.filter("is_copy"), _EQUIVALENCE_CLASS_KEYS, "left_anti"
    )


def _filter_ordered_texts(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Keep texts that are consistently ordered within their equivalence class and parent role.

    Order is relative to siblings, so moving a whole container within the page does not affect it.
    """
    sibling_keys = [*_EQUIVALENCE_CLASS_KEYS, "parent"]
    positions = size_aware_join(
        occurrences, texts.select("token", *_EQUIVALENCE_CLASS_KEYS), ["site", "token"]
    )
    sequence_agg = expr("sort_array(collect_set(struct(pos, token))).token AS sequence")
    sequences = (
        positions.groupBy(*sibling_keys, "page")
        .agg(sequence_agg)
        .filter("size(sequence) > 1")
    )
    sequence_counts = stage(sequences.groupBy(*sibling_keys, "sequence").count())
    most_common = sequence_counts.groupBy(*sibling_keys).agg(
        expr("max(struct(count, sequence)).sequence AS usual"),
        expr("sum(count) AS pages"),
    )
    mismatched = skew_join(sequence_counts, most_common, sibling_keys).filter(
        "sequence != usual"
    )
    out_of_order = udf(_find_out_of_order_tokens, "array<long>", useArrow=True)(
        "sequence", "usual"
    )
    violations = mismatched.withColumn("token", explode(out_of_order)).groupBy(
        "site", "token", "pages"
    )
    agreement_rates = violations.agg(expr("(pages - sum(count)) / pages AS agreement"))
    unstable_tokens = agreement_rates.filter(col("agreement") < _MIN_AGREEMENT)
    return skew_join(texts, unstable_tokens, ["site", "token"], "left_anti")


def _find_out_of_order_tokens(sequence: list[int], usual: list[int]) -> list[int]:
    """Return the fewest tokens to remove so that ``sequence`` follows the order of ``usual``.

    These are the tokens outside a longest increasing subsequence of ranks in ``usual``.
    """
    ranks = {token: rank for rank, token in enumerate(usual)}
    tails = []
    chains = [None]
    for token in sequence:
        length = bisect_left(tails, ranks[token])
        tails[length : length + 1] = [ranks[token]]
        chains[length + 1 : length + 2] = [(token, chains[length])]
    longest_chain = chains[-1]
    while longest_chain:
        token, longest_chain = longest_chain
        del ranks[token]
    return list(ranks)


def _add_varying_chars(roles: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``varying``, each role's character count excluding the given texts."""
    fixed_chars = texts.groupBy("site", col("parent").alias("token")).agg(
        expr("sum(chars) AS taken")
    )
    joined = skew_join(roles, fixed_chars, ["site", "token"], "left")
    return joined.withColumn("varying", expr("chars - coalesce(taken, 0)"))


def _apply_templates(
    pages: DataFrame, tokens: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join pages to their template tokens on ``join_keys`` and extract each page's main text."""
    aggregated = tokens.groupBy(*join_keys).agg(
        expr("collect_set(token) FILTER (WHERE size IS NULL) AS fixed"),
        expr(
            "collect_set(struct(token, size)) FILTER (WHERE size IS NOT NULL) AS slots"
        ),
    )
    templates = aggregated.selectExpr(
        *join_keys, "struct(fixed, slots.token slots, slots.size) AS template"
    )
    template_bytes = 8 * size("template.fixed") + 16 * size("template.slots")
    joined = size_aware_join(
        pages, templates, join_keys, "left", extra_bytes=template_bytes
    )
    text = arrow_udf(_extract_main_texts, "string").asNondeterministic()(
        empty_if_null("html"), "template"
    )
    extracted = joined.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _site_hash() -> Column:
    return xxhash64(url_host("url")).alias("site")


def _page_hash() -> Column:
    return xxhash64("page_id", "html").alias("page")


def _page_tokens() -> Column:
    return batched_text_udf(_tokenize_pages, _TOKENS_SCHEMA)(
        empty_if_null("html")
    ).alias("tokens")


def _parse_pages(pages: pa.Array) -> Iterator[Page]:
    """Parse each page's HTML, replacing invalid UTF-8.

    Spark does not validate string encoding, and crawled pages often contain invalid bytes.
    """
    return (
        parse_html(html.as_buffer().to_pybytes().decode(errors="replace"))
        for html in pages
    )


def _tokenize_pages(pages: pa.Array) -> pa.Array:
    """Return each page's role and text tokens with their occurrence and non-link character counts.

    Each token also includes the length of the page's article as extracted without a template.
    """
    tokens_per_page = []
    for page in _parse_pages(pages):
        text_stats, chars_by_role = {}, Counter()
        for block in page.blocks:
            stats = text_stats.setdefault(block.token, [block.role.token, False, 0, 0])
            stats[2] += 1
            stats[3] += block.chars
            chars_by_role[block.role] += block.chars
        role_tokens = [
            (r.token, (r.parent or r).token, True, r.count, chars_by_role[r])
            for r in page.roles
        ]
        tokens = role_tokens + [(token, *stats) for token, stats in text_stats.items()]
        article_chars = len(extract_main_text(page))
        tokens_per_page.append([(*token, article_chars) for token in tokens])
    return pa.array(tokens_per_page, pa.list_(_TOKEN_ARROW_TYPE))


def _extract_main_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    def extract(page: Page, template: pa.Scalar) -> str:
        if not template.is_valid:
            return extract_main_text(page)
        fixed_tokens, slots, sizes = (
            field.values.to_numpy().tolist() for field in template.values()
        )
        return extract_main_text(page, set(fixed_tokens), dict(zip(slots, sizes)))

    return pa.array(
        map(extract, _parse_pages(pages), templates), pa.string(), size=len(pages)
    )
