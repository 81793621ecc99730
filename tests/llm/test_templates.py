import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refreshops.llm import queries, templates
from refreshops.llm.articles import extract_main_text
from refreshops.llm.markup import parse_html
from tests.llm.support import prose, read_records, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def unmarked_page(number, words=80):
    """Return a page with no boilerplate hints in its markup, and its expected article text."""
    title, *paragraphs = (
        prose(10 * number + n, words if n else 5) for n in range(2 + number % 3)
    )
    page = f"""<body class="p{number}"><div class="a"><h1>The Daily Example</h1>
        <ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></div>
        <div class="b"><div class="c" id="post-{number}"><h1>{title}</h1>
        <p>{"<p>".join(paragraphs)}<p>Tell a friend about us.</p>
        {'<div class="f">Members read on for free.</div>' * (number % 2)}</div>
        <div class="d"><h3>Also read</h3>{prose(-number - 1, 25)}</div></div>
        <div class="e">All rights reserved.</div>"""
    return page, " ".join([title, *paragraphs])


def extract_page_texts(spark, pages, host="https://news.example/"):
    rows = [(i, host and f"{host}{i}", page) for i, page in enumerate(pages)]
    result_df = templates.extract_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    )
    return [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]


def test_extracts_article_text_from_corpus(spark, corpus_dir):
    expected = []
    for row in read_records(corpus_dir, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", row["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, corpus_dir)) == sorted(
        expected
    )


def test_template_removes_boilerplate_without_markup_hints(spark, without_broadcasts):
    pages, articles = zip(*(unmarked_page(n, words=80 if n else 3) for n in range(12)))
    assert extract_page_texts(spark, pages) == list(articles)
    assert all(
        "Tell a friend" in text for text in extract_page_texts(spark, pages, host=None)
    )


def make_pages_in_ten_layouts():
    """Return twelve pages for each of ten layouts, and their expected article texts."""
    pages, articles = zip(*map(unmarked_page, range(120)))
    class_prefixes = (f'class="{"klmnopqrst"[n // 12]} ' for n in range(120))
    return [
        page.replace('class="', prefix) for page, prefix in zip(pages, class_prefixes)
    ], list(articles)


def test_infers_template_for_each_layout_of_a_host(spark):
    pages, articles = make_pages_in_ten_layouts()
    assert extract_page_texts(spark, pages) == articles


def test_template_spanning_multiple_rows_is_fully_applied(spark, without_broadcasts):
    pages, articles = make_pages_in_ten_layouts()
    nav_links = "".join(f"<li><a>Section {n}</a>" for n in range(150))
    rows = [
        (n, "x://large/", page.replace("<ul>", f"<ul>{nav_links}"))
        for n, page in enumerate(pages)
    ]
    rows += [
        rows[-1],
        *((120 + n, "x://small/", page) for n, page in enumerate(pages[:12])),
    ]
    pages_df = spark.createDataFrame([*rows, (200, None, "<p>alone")], PAGES_SCHEMA)
    templates_df = templates.infer_templates(pages_df)
    texts = [
        text
        for _, text in collect_sorted_rows(
            templates.extract_text(pages_df, templates_df), "page_id", "text"
        )
    ]
    assert texts == [*articles, articles[-1], *articles[:12], "alone"]
    (small_site_count,), (large_site_count,) = collect_sorted_rows(
        templates_df.groupBy("site").count(), "count"
    )
    assert small_site_count < templates.TOKENS_PER_ROW < large_site_count


def test_duplicate_article_with_distinct_markup_is_not_treated_as_layout(spark):
    duplicate_article = f"<p>{prose(1, 60)}</p> <blockquote>{prose(2, 9)}</blockquote>"
    bodies = [f"{duplicate_article} <p>Version {n}" for n in range(6)]
    bodies += [f"<p>{prose(n, 90)}" for n in range(3, 50)]
    pages = [f"<nav>menu</nav><div class=x>{body}</div>" for body in bodies]
    assert extract_page_texts(spark, pages) == [
        re.sub("<[^>]*>", "", body) for body in bodies
    ]


def test_template_tolerates_block_with_varying_position(spark):
    pages, articles = zip(*map(unmarked_page, range(12)))
    promo_block = '<div class="g"><h4>Our offer</h4><p>Buy one now.</p></div>'
    insertion_tags = ['<div class="b">', '<div class="e">'] * 6
    modified_pages = [
        page.replace(tag, promo_block + tag) for page, tag in zip(pages, insertion_tags)
    ]
    assert extract_page_texts(spark, modified_pages) == list(articles)


def test_only_out_of_order_text_is_excluded_from_template(spark):
    pages, articles = zip(*map(unmarked_page, range(12)))
    lines = ["Moving.<p>One.<p>Two.<p>Three.", "One.<p>Two.<p>Three.<p>Moving."] * 6
    modified_pages = [
        page.replace("Tell a friend about us.", line)
        for page, line in zip(pages, lines)
    ]
    assert extract_page_texts(spark, modified_pages) == [
        f"{article} Moving." for article in articles
    ]


def test_templates_apply_to_unseen_pages(spark):
    training_rows = [
        (n, f"http://NEWS.example/{n}", unmarked_page(n)[0]) for n in range(10)
    ]
    templates_df = templates.infer_templates(
        spark.createDataFrame(training_rows, PAGES_SCHEMA)
    )
    page, article = unmarked_page(77)
    unseen_df = spark.createDataFrame(
        [(77, "https://news.example/", page)], PAGES_SCHEMA
    )
    assert collect_sorted_rows(
        templates.extract_text(unseen_df, templates_df), "text"
    ) == [(article,)]


def test_duplicate_articles_and_common_lines_are_not_treated_as_template(spark):
    def make_page(*paragraphs):
        return f"<nav>menu</nav><article><p>{'</p><p>'.join(paragraphs)}</p></article>"

    duplicate_article = [prose(1, 50), prose(2, 50)]
    common_line = "A line that many articles have."
    mixed_articles = (
        [duplicate_article] * 8
        + [[prose(n, 40), common_line] for n in range(3, 12)]
        + [[prose(99, 9)]]
    )
    versions = [[*duplicate_article, f"Version {n} {prose(n, 12)}"] for n in range(8)]
    for articles in (mixed_articles, [duplicate_article] * 8, versions):
        assert extract_page_texts(spark, [make_page(*a) for a in articles]) == [
            " ".join(a) for a in articles
        ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        ("<p>a<b>b</b>c<br>d</p><P>e\n\tf", "abc d e f"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; 1 < 2", "<b> &amp; é😀 1 < 2"),
        (
            '<script>"<p>no</p>"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<title>no</title><p>yes</p><!-- never closed <p>no", "yes"),
        ("<p>yes</div></p></p><p>too<a href='cut", "yes too"),
        (
            "<header>no</header><article><header><h1>T</h1></header>x<footer>no</footer>",
            "T x",
        ),
        (
            "<article><p>a<div class='ad-box'>no</div><aside>no</aside><form>no</form>b",
            "a b",
        ),
        (
            "<article><p>a</p><p hidden>no</p><p><a>link</a></p><ul><li>b<li>c</ul>",
            "a link b c",
        ),
        (
            "<article><h1>T</h1></article><div id=comments><article>a far longer reply",
            "T",
        ),
        (
            "<div class='has-sidebar'><h1>T</h1><p>a</p><div class=sidebar>no</div></div>",
            "T a",
        ),
        (
            "<form><main><p>a</p><table><tr><td>b c d e<td>f</table></main></form>",
            "a b c d e f",
        ),
        (
            "<div><a>Home</a> <a>News</a></div><h1>T</h1><div>the text</div>",
            "T the text",
        ),
        (
            "<div id=header>no</div><div class=post-header><h1>T</h1></div><div>a</div>",
            "T a",
        ),
        ("<div>a longer teaser</div><div id=content><h1>T</h1><p>a</div>", "T a"),
        ("<article><div class=header><h1>T</h1></div><p>a", "T a"),
        (
            "<nav>no</nav><div class=ad>no</div><article><h1></h1></article><footer>no",
            "",
        ),
    ],
)
def test_extracts_main_text_without_template(page, text):
    assert extract_main_text(parse_html(page)) == text


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post has-comments'><h2>T</h2><p>a b",
        "<article class='post tag-cookies category-social'><h2>T</h2><p>a b",
        "<div class='layout withSidebar'><article><h2>T</h2><p>a b</article><aside>no",
        "<form id=page><div class=content><h2>T</h2><p>a b</div><label>no</label></form>",
        "<article><h2 id=social-history>T</h2><p><span id=related>a</span> b",
        "<article><h2>T</h2><pre>a <span class='token comment'>b</span></pre>",
        "<sidebar-layout><h1>T</h1><p>a <relative-time>b</relative-time></sidebar-layout>",
        "<article><h2>T</h2><p><span class=ad />a <span class=share>never closed<p>b",
    ],
)
def test_preserves_content_with_boilerplate_like_names(page):
    assert extract_main_text(parse_html(page)) == "T a b"


@pytest.mark.parametrize(
    "furniture",
    [
        "<span class=ad>no <span>no</span> <a href=x>no</a></span>",
        "<span HIDDEN>no</span><small style='Display: None'>no</small>",
        "<ins class=adsbygoogle>no</ins><a class=share-link href=x>no</a><label>no</label>",
        "<amp-ad>no</amp-ad><cookie-banner><p>no</p></cookie-banner>",
        "<div class=commentList><p>no</div><div id=siteFooter>no</div><div class=ADS>no</div>",
    ],
)
def test_removes_inline_custom_element_and_camel_case_boilerplate(furniture):
    assert (
        extract_main_text(parse_html(f"<article><h1>T</h1><div>a {furniture} b</div>"))
        == "T a b"
    )


@pytest.mark.parametrize(
    ("section", "text"),
    [
        (
            "<section id=related-work><h2>2. Related Work</h2><p>b</section>",
            "2. Related Work b",
        ),
        (
            "<div id=cookie_dough><h3>Cookie dough</h3><p class=ad>no</p>b</div>",
            "Cookie dough b",
        ),
        (
            "<section><h2>3 responses to drought</h2><p>b</section>",
            "3 responses to drought b",
        ),
        (
            "<section><h2>Comments</h2><p>begin with #</section>",
            "Comments begin with #",
        ),
        ("<h4>3 comments</h4><p>b", "3 comments b"),
        ("<article><p>b</article>", "b"),
        (
            "<article><h2>9:00</h2><p>b</article><article><h2>9:30</h2></article>",
            "9:00 b 9:30",
        ),
    ],
)
def test_preserves_article_sections_regardless_of_topic(section, text):
    assert (
        extract_main_text(parse_html(f"<article><h1>T</h1><p>a</p>{section}<p>z"))
        == f"T a {text} z"
    )


@pytest.mark.parametrize(
    "section",
    [
        "<section><h2>3 Comments</h2><p>no</p><div><p>no</div></section>",
        "<section><h3>1 response to “T”</h3><p>no</section>",
        "<div><h3>Leave a Reply</h3>no</div><div><h2>Readers' comments (12)</h2>no</div>",
        "<div itemprop=comment><p>no</div>",
        "<article><footer>by a reader</footer><p>no</article>",
        "<section><article><p>no</article><article><p>no</article></section>",
        "<section id=related-posts><h2>Related posts</h2><p>no</section>",
        "<section id=comments><h2>Comments</h2><p>no</section>",
        "<section id=sidebar-weather><h2>Today</h2><p>no</section>",
        "<section id=cookie-dough class=promo><h2>Cookie dough</h2><p>no</section>",
    ],
)
def test_removes_comments_and_teasers_inside_article(section):
    page = f"<article><h1>T</h1><section><p>a</section>{section}<section><p>z</section>"
    assert extract_main_text(parse_html(page)) == "T a z"


def test_article_body_after_byline_is_not_treated_as_comment():
    page = (
        "<article><header><h1>T</h1><p>by me</header><article><p>a<footer>no</footer>"
    )
    assert extract_main_text(parse_html(page)) == "T by me a"


TAGS = "article div section h1 h2 p footer td".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += [
    "<section id=related-work>",
    " Related work ",
    " 3 comments ",
    " text ",
    "<b class=ad>",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40))
def test_malformed_html_yields_subsequence_of_input_words(fragments):
    words = iter(
        " ".join(fragment for fragment in fragments if "<" not in fragment).split()
    )
    assert all(
        word in words
        for word in extract_main_text(parse_html("".join(fragments))).split()
    )


def test_long_deeply_nested_and_malformed_pages(spark):
    long_text = prose(1, 300_000)
    pages = [
        f"<article><p>{long_text}",
        "<div>" * 20_000 + "deep",
        "x" + "<a " * 50_000,
        None,
        "",
    ]
    pages += ["y" + "</div>" * 50_000, "z" + "<script " * 20_000]
    assert extract_page_texts(spark, pages) == [
        long_text,
        "deep",
        "x",
        "",
        "",
        "y",
        "z",
    ]


def test_replaces_invalid_utf8_and_character_references(spark):
    # Synthetic test data, deliberately corrupted.
    corrupt_html_expr = "string(X'61FF') || '&#' || repeat('9', 5000)"
    pages_df = spark.sql(
        f"SELECT 1 AS page_id, 'x://a/' AS url, {corrupt_html_expr} AS html"
    )
    assert collect_sorted_rows(templates.extract_text(pages_df), "text") == [
        ("a\ufffd\ufffd",)
    ]


def test_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = spark.createDataFrame([(None, "x://a/", "<p>é😀")] * 6, PAGES_SCHEMA)
    assert (
        collect_sorted_rows(templates.extract_text(pages_df))
        == [(None, "x://a/", "é😀", 2)] * 6
    )
    assert templates.extract_text(pages_df.limit(0)).isEmpty()
