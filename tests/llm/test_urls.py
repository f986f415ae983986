"""Tests for URL rules and path templates. All hosts and paths are synthetic."""

import re

from optionledger.llm.queries import URL_RULES, url_verdicts
from optionledger.llm.urls import ALLOW, BLOCK, Rule, TemplateTree, classify_urls
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
)


def evaluate_pages(spark, pages, rules=(), tree=TemplateTree()) -> list[dict]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    df = table(spark, "page_id bigint, url string, quality int", rows)
    result_df = classify_urls(
        with_conflicting_columns(df, "host", "shape", "verdict"), rules, tree
    )
    return result_df.sort("page_id").toArrow().to_pylist()


def section(pattern: str, n_good: int, n_bad: int) -> list[tuple]:
    """Build (URL, label) pairs with sequentially numbered URLs. Page 0 is unlabelled."""
    return [
        (pattern.format(n), label)
        for n, label in enumerate([None, *[1] * n_good, *[0] * n_bad])
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://M.Example.NET/en/1?x=/de/": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/x": ("example.net:80", "/x", None, ALLOW),
        "http://É.example.com/de/#a": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        "x://internet/a://b.net/\n": ("internet", "/a://b.net/\n", None, ALLOW),
        "example.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result = evaluate_pages(spark, [(url, None) for url in expected] * 2, URL_RULES)
    assert [tuple(row.values())[1:5] for row in result] == list(expected.values()) * 2


def test_unlabelled_pages_inherit_template_verdict(spark):
    sections = {
        "http://a.example/news/{}.html": (60, 3, "/~news/~#.html", ALLOW),
        "http://a.example/sport/{}.html": (20, 2, "/~news/~#.html", ALLOW),
        "http://a.example/forum/{}": (24, 20, "/forum/~#", ALLOW),
        "http://a.example/tag/{}": (1, 40, "/~tag/~#", BLOCK),
        "http://a.example/search/{}": (0, 5, "/~tag/~#", BLOCK),
        "http://b.example/tag/{}": (90, 0, "/~tag/~#", ALLOW),
        "http://b.example/search/{}": (0, 5, "/~search/~#", ALLOW),
        "http://c.example/{}": (0, 1, "/*", ALLOW),
    }
    pages = [
        page
        for url, (n_good, n_bad, *_) in sections.items()
        for page in section(url, n_good, n_bad)
    ]
    with settings(spark, LARGE_DATA_CONFIG):
        result = dict(zip((url for url, _ in pages), evaluate_pages(spark, pages)))
    unlabelled = {url: result[url.format(0)] for url in sections}
    assert {
        url: (row["template"], row["verdict"]) for url, row in unlabelled.items()
    } == {url: expected[2:] for url, expected in sections.items()}


def test_rare_segments_become_wildcards_and_purity_is_smoothed_towards_host_prior(
    spark,
):
    names = [first + second for first in "ghij" for second in "klmno"]
    pages = [(f"http://a.example/user/{name}/ads", 0) for name in names]
    pages += [(f"http://a.example/user/{name}/posts", 1) for name in names]
    ads, *_, posts = evaluate_pages(spark, pages)
    host_prior = (20 + 4 * 20 / 44) / 44
    assert (ads["template"], ads["verdict"]) == ("/~user/*/~ads", BLOCK)
    assert (posts["template"], posts["verdict"]) == ("/~user/*/~posts", ALLOW)
    assert abs(ads["purity"] - (20 + 4 * host_prior) / 24) < 1e-12


def test_rules_override_templates_and_block_takes_precedence_on_ties(spark):
    rules = [
        *(Rule(ALLOW, "example", path) for path in ("/1", "/2")),
        Rule(BLOCK, "example", "/2"),
    ]
    result = evaluate_pages(spark, section("http://a.example/{}", 0, 9), rules)
    assert [row["verdict"] for row in result[:3]] == [BLOCK, ALLOW, BLOCK]


def test_last_tree_level_covers_remainder_of_long_path(spark):
    base_url = "http://a.example" + "/deep" * 20_000
    result = evaluate_pages(
        spark,
        [(f"{base_url}/x", 0), (f"{base_url}/y", 1)] * 20,
        tree=TemplateTree(levels=2),
    )
    assert [row["verdict"] for row in result[:2]] == [BLOCK, ALLOW]


def test_empty_input(spark):
    assert evaluate_pages(spark, [], URL_RULES) == []


def test_url_verdicts_match_reference_on_sample_pages(spark, data_dir):
    def reference_rule_match(page: dict) -> tuple:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host = host.lower()
        host_rules = [
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        return (
            page["page_id"],
            host,
            path,
            max(map(str, matching_rules), key=len, default=None),
        )

    result_df = url_verdicts(spark, data_dir)
    verdicts = {str(r): r.verdict for r in URL_RULES}
    expected = map(reference_rule_match, read_rows(data_dir, "pages"))
    assert_same_rows(
        collect_rows(result_df.select("page_id", "host", "path", "rule")), expected
    )
    for rule, verdict, purity in collect_rows(
        result_df.select("rule", "verdict", "purity")
    ):
        assert verdict == verdicts.get(
            rule, BLOCK if purity >= TemplateTree.reject_at else ALLOW
        )
