"""All hosts and pages in these tests are synthetic."""

import numpy as np
import pytest

from aerostrata.llm.queries import URL_RULES
from aerostrata.llm.url_filter import (
    extract_host_links,
    classify_urls,
    propagate_trust,
    add_parent_domain_links,
)
from tests.llm.corpus import sorted_rows

PAGES_SCHEMA = "url string, html string"
SEEDS_SCHEMA = "host string, trusted boolean"
EDGES_SCHEMA = "source string, target string, weight long"


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_scores_match_exact_solution_within_tolerance(spark):
    rng = np.random.default_rng(15)
    weights = rng.integers(1, 5, (30, 30)) * (rng.uniform(size=(30, 30)) < 0.08)
    edges = [(str(a), str(b), int(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    seed_rows = [
        ("0", True),
        ("0", True),
        ("1", True),
        ("2", False),
        (None, True),
        ("3", None),
    ]
    seeds_df = spark.createDataFrame(seed_rows, SEEDS_SCHEMA)
    scores_df = propagate_trust(
        spark.createDataFrame(edges, EDGES_SCHEMA), seeds_df, tolerance=1e-7
    )
    score_matrix = np.zeros((2, 30))
    for host, *host_scores in scores_df.collect():
        score_matrix[:, int(host)] = host_scores
    for actual, adjacency, seed_nodes in zip(
        score_matrix, (weights, weights.T), ([0, 1], [2])
    ):
        transitions = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        expected = np.linalg.solve(
            np.eye(30) - transitions.T, np.isin(np.arange(30), seed_nodes)
        )
        assert np.abs(actual - expected).sum() <= 1e-7 * expected.sum()


def test_trust_propagates_to_end_of_long_chain(spark):
    edges_df = spark.createDataFrame(
        [(str(host), str(host + 1), 1) for host in range(22)], EDGES_SCHEMA
    )
    scores = propagate_trust(
        edges_df, spark.createDataFrame([("0", True)], SEEDS_SCHEMA)
    ).collect()
    assert {int(row.host): row.trust for row in scores} == pytest.approx(
        {host: 0.85**host for host in range(23)}
    )


def test_edges_count_linking_pages_and_connect_subdomains_to_parents(spark):
    anchors = """<A class=x HREF='//B.test'> <a href=http://c.test?q> <a href="/own"> <img src="http://d.test">"""
    pages = [
        (
            "a.test",
            anchors + " " * 100_000 + make_html_links("b.test", "a.test", "e.test"),
        )
    ]
    pages += [
        ("a.test", make_html_links("b.test")),
        ("www.f.test", None),
        ("10.0.0.1", ""),
        ("", make_html_links("b.test")),
    ]
    pages += [("m.shop.g.test", None), ("x." * 50_000 + "test", None)]
    pages = spark.createDataFrame(pages, "host string, html string")
    assert sorted_rows(
        add_parent_domain_links(extract_host_links(pages), pages).collect()
    ) == [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 1),
        ("a.test", "e.test", 1),
        ("f.test", "www.f.test", 1),
        ("g.test", "shop.g.test", 1),
        ("m.shop.g.test", "shop.g.test", 1),
        ("shop.g.test", "g.test", 1),
        ("shop.g.test", "m.shop.g.test", 1),
        ("www.f.test", "f.test", 1),
    ]


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_host(spark):
    links = {
        "casino.test": ["victim.test"],
        "poker.test": [],
        "farm.test": ["casino.test"],
        "news.test": ["poker.test"],
        "library.org": ["news.test"],
        "victim.test": [],
        "loner.test": [],
    }
    pages_df = spark.createDataFrame(
        [(f"http://{host}/fr/", make_html_links(*links[host])) for host in links],
        PAGES_SCHEMA,
    )
    classified_rows = classify_urls(pages_df, URL_RULES).collect()
    assert {row.host for row in classified_rows if row.verdict == "block"} == {
        "casino.test",
        "poker.test",
        "farm.test",
    }


def test_blocks_hosts_linking_to_uncrawled_blocked_hosts(spark):
    links = {
        "by-name.test": "casino.test",
        "by-rule.test": "some.net",
        "harmless.test": "other.test",
    }
    pages_df = spark.createDataFrame(
        [(f"http://{host}/", make_html_links(links[host])) for host in links],
        PAGES_SCHEMA,
    )
    verdicts = {
        row.host: row.verdict for row in classify_urls(pages_df, URL_RULES).collect()
    }
    assert verdicts == {
        "by-name.test": "block",
        "by-rule.test": "block",
        "harmless.test": "allow",
    }


def test_applies_longest_matching_rule_with_edge_case_urls_and_column_collisions(
    spark, clashing, untouched
):
    expected = [
        (
            "https://A.Example.NET/en/X?q=/de/",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "http://x.example.com/de/#a",
            "x.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "http://x.example.com/de/#a",
            "x.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("ftp://org/fr/\nmore", "org", "/fr/\nmore", "org/fr/", "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://É.test?to=http://b.net/", "É.test", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = clashing(
        spark.createDataFrame([(url, None) for url, *_ in expected], PAGES_SCHEMA),
        "host",
        "verdict",
        "score",
    )
    classified_rows = classify_urls(
        pages_df, URL_RULES, spark.createDataFrame([], SEEDS_SCHEMA)
    ).collect()
    assert sorted_rows(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified_rows
    ) == sorted_rows(expected)
    assert untouched(classified_rows)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(spark.createDataFrame([], PAGES_SCHEMA), []).collect() == []
