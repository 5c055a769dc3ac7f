"""All hosts and pages in these tests are synthetic."""

import random
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pytest

from tests.llm.samples import read_rows, with_conflicting_columns
from tripmosaic.llm import queries
from tripmosaic.llm.host_rank import host_scores
from tripmosaic.llm.url_filter import extract_host_links, classify_urls
from tripmosaic.sources.small import create_small_df


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(2)
    )


def make_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def reference_pagerank(
    adjacency: np.ndarray, seeds: list[int], damping: float
) -> np.ndarray:
    restart = np.isin(range(len(adjacency)), seeds) / len(seeds)
    transition = np.array(
        [row / row.sum() if row.any() else restart for row in adjacency]
    )
    return np.linalg.solve(
        np.eye(len(adjacency)) - damping * transition.T, (1 - damping) * restart
    )


def test_scores_match_personalised_pagerank_reference(spark, either_join):
    rng = random.Random(0)
    edges = [(rng.randrange(25), rng.randrange(30)) for _ in range(70)] + [
        (n, 7) for n in range(20)
    ]
    adjacency = np.zeros((30, 30))
    adjacency[tuple(np.transpose(edges))] = 1
    np.fill_diagonal(adjacency, 0)
    links = create_small_df(
        spark,
        [*(map(str, edge) for edge in edges), ("1", None)],
        "source string, target string",
    )
    seeds = create_small_df(
        spark,
        [("0", True), ("1", True), ("1", True), ("7", False)],
        "host string, is_trust boolean",
    )
    actual = np.zeros((30, 2))
    for host, *scores in host_scores(
        links, seeds, damping=0.4, tolerance=2e-3
    ).collect():
        actual[int(host)] = scores
    assert abs(actual[:, 0] - reference_pagerank(adjacency, [0, 1], 0.4)).sum() < 2e-3
    assert abs(actual[:, 1] - reference_pagerank(adjacency.T, [7], 0.4)).sum() < 2e-3


def test_distrust_propagates_to_link_farm_but_not_to_spam_link_targets(spark):
    sites = {
        "library.example.org": (make_links_html("news.example.net"), "allow"),
        "news.example.net": (
            make_links_html("blog.example.net", "casino-royal.example.net"),
            "allow",
        ),
        "blog.example.net": ("", "allow"),
        "casino-royal.example.net": (make_links_html("victim.example.net"), "block"),
        "farm1.example.net": (make_links_html("casino-royal.example.net"), "block"),
        "farm2.example.net": (make_links_html("casino-royal.example.net"), "block"),
        "feeder.example.net": (make_links_html("farm1.example.net"), "block"),
        "victim.example.net": ("", "allow"),
        "roads.example.net": (None, "allow"),
    }
    rows = [
        (n, f"http://{host}/en/2", html)
        for n, (host, (html, _)) in enumerate(sites.items())
    ]
    actual = classify_urls(pages(spark, rows), queries.URL_RULES).collect()
    assert {row.host: row.verdict for row in actual} == {
        host: verdict for host, (_, verdict) in sites.items()
    }


def test_extracts_only_followable_absolute_links(spark):
    html = (
        "<A class=x HREF=//One.example>1</a><a href='/local'>2</a><a href='mailto:x@two.example'>3</a>"
        f"<!-- {make_links_html('three.example')} --><script>{make_links_html('four.example')}</script>"
        "<a rel='external nofollow' href='http://five.example'>5</a>"
        + "<p>text " * 100_000
        + make_links_html("six.example")
    )
    actual = extract_host_links(
        pages(spark, [(1, "http://home.example", html), (2, None, html)])
    ).collect()
    assert sorted(actual) == [
        ("home.example", "one.example"),
        ("home.example", "six.example"),
    ]


def test_rule_matching_and_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/#top", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/x\ny", "com", "/de/x\ny", "com/de/", "block"),
        ("http://spam.example.com/fr/", "spam.example.com", "/fr/", "com/fr/", "allow"),
        ("http://spam.example.com/en/", "spam.example.com", "/en/", None, "block"),
        ("x://É.telecom:80/de/?u=http://org/", "É.telecom:80", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    actual = classify_urls(
        pages(spark, [(None, url, None) for url, *_ in cases]), queries.URL_RULES
    ).collect()
    assert Counter(row[1:5] for row in actual) == Counter(case[1:] for case in cases)


def test_sample_pages(spark, larger_data_dir):
    actual = {
        row.page_id: row
        for row in queries.url_verdicts(spark, larger_data_dir).collect()
    }
    for page_id, url in read_rows(larger_data_dir, "pages", "page_id", "url"):
        _, host, path, *_ = urlsplit(url)
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        assert actual[page_id][1:4] == (host, path, longest_rule and longest_rule.name)
        assert actual[page_id].verdict == (
            longest_rule.verdict
            if longest_rule
            else "block" if actual[page_id].distrust else "allow"
        )


def test_empty_table_and_no_rules(spark):
    assert classify_urls(pages(spark, []), [], []).collect() == []
    with pytest.raises(ValueError):
        host_scores(pages(spark, []), pages(spark, []), damping=1)
