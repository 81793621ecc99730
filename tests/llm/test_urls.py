import posixpath
import random
import re
from urllib.parse import unquote

import pytest

from refreshops.llm import queries, urls
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES = "page_id long, url string"
RULES = "action string, host string, path string"


def reference_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, action)
        for action, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def assert_verdicts_match_reference(spark, page_urls, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(page_urls)), PAGES)
    )
    rules_df = with_conflicting_columns(spark.createDataFrame(rules, RULES))
    expected = [(i, *reference_verdict(url, rules)) for i, url in enumerate(page_urls)]
    assert (
        collect_sorted_rows(urls.apply_url_rules(pages_df, rules_df, **options))
        == expected
    )


def test_url_verdicts_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, corpus_dir), "url_verdicts", corpus_dir
    )


def test_edge_case_urls(spark):
    page_urls = [
        None,
        "",
        "example.net/",
        "://",
        "x://net",
        "x://net/",
        "http://internet/",
    ]
    page_urls += [
        "HTTP://É.Example.NET/en/",
        "http://example.net/EN/",
        "http://example.net/en",
    ]
    page_urls += [
        "http://a.net?x=/",
        "http://a.net:80/",
        "http://a.org/fr/#\n",
        "a://b://c.net/",
    ]
    page_urls += [
        "http://.net/",
        "http://a.net./",
        f"http://{'a.' * 50_000}net{'/b' * 50_000}",
    ]
    assert_verdicts_match_reference(spark, page_urls, queries.URL_RULES)


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_large_rule_list_with_hash_prefix_collisions(
    spark, without_broadcasts, prefix_bytes
):
    rng = random.Random(prefix_bytes)

    def make_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        path = "/" + "".join(rng.choices("xy/", k=rng.randrange(max_path_length)))
        return host, path if rng.randrange(9) else ""

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3, 5)) for _ in range(600)
    ]
    page_urls = ["https://" + "".join(make_host_and_path(4, 7)) for _ in range(600)]
    assert_verdicts_match_reference(spark, page_urls, rules, prefix_bytes=prefix_bytes)


def classify_canonical_urls(spark, page_urls, rules):
    pages_df = spark.createDataFrame(list(enumerate(page_urls)), PAGES)
    return urls.apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES), canonical=True
    )


def test_variants_of_canonical_url_cannot_bypass_rule(spark):
    hosts = [
        "bad.example:8080",
        "a@b:c@bad.example",
        "BAD..example.",
        "%42ad%2Eexample",
    ]
    paths = [
        "/%61ds/",
        "//ads/.",
        "/a/b/../../ads/x",
        "/../ads/",
        f"{'/a/..' * 50_000}/ads/",
    ]
    blocked = [f"x://{host}/ads/" for host in hosts] + [
        f"x://bad.example{p}" for p in paths
    ]
    allowed = [
        "x://bad.example@good.example/ads/",
        "x://bad.example/ads/../news",
        None,
        "",
    ]
    verdicts_df = classify_canonical_urls(
        spark, blocked + allowed, [("block", "bad.example", "/ads/")]
    )
    expected = ["block"] * len(blocked) + ["allow"] * len(allowed)
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == list(
        enumerate(expected)
    )


def test_canonical_paths_match_reference(spark):
    def normalize_path(path):
        trailing_slash = "/" if unquote(path).endswith(("/", "/.", "/..")) else ""
        return re.sub(
            "/+", "/", posixpath.normpath("/" + unquote(path)) + trailing_slash
        )

    rng = random.Random(1)
    path_tokens = [*"///..a+%é", "..", "%2e", "%2F", "%C3%A9", "%zz"]
    paths = [
        "",
        *(
            "/" + "".join(rng.choices(path_tokens, k=rng.randrange(12)))
            for _ in range(800)
        ),
    ]
    verdicts_df = classify_canonical_urls(spark, [f"x://a{path}" for path in paths], [])
    assert collect_sorted_rows(verdicts_df, "page_id", "path") == list(
        enumerate(map(normalize_path, paths))
    )


def test_incomplete_rules_and_duplicate_pages(spark):
    rules = [("allow", "A.com", None), (None, "b.com", "/")]
    rules += [("allow", None, "/"), ("allow", "", "")]
    pages = [(1, "x://a.com"), (1, "x://a.com"), (None, "x://b.com/")]
    verdicts_df = urls.apply_url_rules(
        spark.createDataFrame(pages, PAGES),
        spark.createDataFrame(rules, RULES),
        default="block",
    )
    assert collect_sorted_rows(verdicts_df) == [
        (None, "b.com", "/", None, "block"),
        (1, "a.com", "", "a.com", "allow"),
    ]


def test_empty_tables(spark):
    assert_verdicts_match_reference(spark, ["http://a.net/"], [])
    assert_verdicts_match_reference(spark, [], queries.URL_RULES)
