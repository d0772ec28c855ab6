"""Tests for URL rules and trust propagation, using a matrix reference implementation. All hosts are synthetic."""

import random

import numpy as np
import pytest

from salesmart.llm import jobs
from salesmart.llm.url_filter import (
    PropagationSettings,
    Rule,
    apply_rules,
    build_domain_edges,
    build_host_edges,
    classify_pages,
    propagate_trust,
)
from tests.llm.corpora import sort_rows


def pages(spark, rows):
    rows = [(*row, "extra", "extra") for row in rows]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string, host string, verdict string"
    )


def make_html_link(host):
    return f'<p><a class="x" href="https://{host}/page">text</a></p>'


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTPS://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, None),
        "x://É.com/de/\na#b": ("É.com", "/de/\na", "com/de/", "block"),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None, None),
        "http://a.com/FR/": ("a.com", "/FR/", None, None),
        "a.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        pages(spark, [(page_id, url, None) for page_id, url in enumerate(cases)]),
        jobs.URL_RULES,
    )
    assert [row[1:] for row in sorted(result_df.collect())] == list(cases.values())


def test_host_edges_count_pages_linking_to_other_hosts(spark):
    html = (
        make_html_link("B.test") * 3
        + make_html_link("a.test")
        + "<A HREF=//c.test>x</A> <a href='/own'> <img src='http://d.test/'>"
    )
    rows = [
        (1, "http://a.test/1", html),
        (2, "http://a.test/2", make_html_link("b.test")),
        (3, None, html),
    ]
    assert sort_rows(build_host_edges(pages(spark, rows)).collect()) == [
        ("a.test", "b.test", 2.0),
        ("a.test", "c.test", 1.0),
    ]


def test_domain_edges_use_registered_domain_not_public_suffix(spark):
    domain_by_host = {
        "a.b.one.test": "one.test",
        "www.shop.co.uk:80": "shop.co.uk",
        "a.co.test": "co.test",
    }
    hosts_df = spark.createDataFrame(
        [*domain_by_host, "shop.co.uk", "co.uk", "one.test", "10.0.0.1", ""], "string"
    ).toDF("host")
    assert {
        (row.source, row.target) for row in build_domain_edges(hosts_df, 1.0).collect()
    } == {
        edge
        for host, domain in domain_by_host.items()
        for edge in ((host, domain), (domain, host))
    }


def test_trust_propagation_matches_matrix_reference(spark, as_if_large):
    rng = random.Random(1)
    num_hosts = 30
    iterations = 4
    weights = np.zeros((num_hosts, num_hosts))
    seeds = np.zeros((num_hosts, 2))
    for _ in range(90):
        weights[
            rng.randrange(1, num_hosts), rng.choice([0, rng.randrange(num_hosts)])
        ] = rng.randint(1, 5)
    seeds[[0, 1, 2]] = [(0, 1), (1, 0), (0.5, 0.25)]
    expected = 0.15 * seeds
    for _ in range(iterations):
        for score_idx, matrix in enumerate([weights, weights.T]):
            transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
            expected[:, score_idx] = (
                0.15 * seeds[:, score_idx] + 0.85 * expected[:, score_idx] @ transition
            )

    edges = [
        (str(source), str(target), weights[source, target].item())
        for source, target in np.argwhere(weights)
    ]
    edges = spark.createDataFrame(edges, "source string, target string, weight double")
    seed_scores = [(str(host), *seeds[host].tolist()) for host in range(3)]
    seed_scores = spark.createDataFrame(
        seed_scores, "host string, trust double, distrust double"
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in propagate_trust(
        edges, seed_scores, PropagationSettings(iterations=iterations)
    ).collect():
        actual[int(host)] = scores
    assert actual == pytest.approx(expected)


def test_host_linking_to_blocked_host_is_blocked_unless_trusted(spark):
    rows = [
        (1, "http://bad.test/", make_html_link("victim.test")),
        (2, "http://good.test/", make_html_link("vouched.test")),
        (3, "http://farm.test/", make_html_link("bad.test") * 50_000),
        (3, "http://farm.test/", make_html_link("bad.test")),
        (4, "http://vouched.test/", make_html_link("bad.test")),
        (5, "http://victim.test/", None),
        (6, "http://feeder.test/", make_html_link("farm.test")),
        (None, None, ""),
    ]
    rules = [Rule("block", "bad.test", "/"), Rule("allow", "good.test", "/")]
    classified_df = classify_pages(
        pages(spark, rows), rules, PropagationSettings(iterations=3)
    )
    assert (
        "Python" not in classified_df._jdf.queryExecution().toString()
        and classified_df.count() == len(rows)
    )
    assert sorted(
        row.page_id for row in classified_df.filter("verdict != 'allow'").collect()
    ) == [1, 3, 3, 6]


def test_handles_empty_table_and_no_rules(spark):
    assert classify_pages(pages(spark, []), jobs.URL_RULES).count() == 0
    assert (
        classify_pages(pages(spark, [(1, "http://a.test/", "")]), []).first().verdict
        == "allow"
    )


def test_job_classifies_every_page_and_rules_take_precedence(spark, small_sample):
    classified_rows = jobs.filter_urls(spark, small_sample).collect()
    valid_verdicts = {
        rule.host + rule.path: {rule.verdict} for rule in jobs.URL_RULES
    } | {None: {"allow", "block"}}
    assert (
        len(classified_rows)
        == spark.read.parquet(f"{small_sample}/pages.parquet").count()
    )
    assert all(
        row.verdict in valid_verdicts[row.rule] for row in classified_rows
    ) and any(row.trust > 0 for row in classified_rows)
