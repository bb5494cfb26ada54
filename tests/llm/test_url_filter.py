"""Test URL rule edge cases, and score propagation against dense matrices. All sites are fictional."""

import random
import re

import numpy as np
import pytest

from tests.llm.writing import collect_sorted, table
from tillhouse.llm import queries
from tillhouse.llm.link_graph import PropagationConfig, extract_host_edges, propagate
from tillhouse.llm.url_filter import filter_urls, rule_table

PAGES_SCHEMA = "page_id long, url string, html string"
FEW_STEPS = PropagationConfig(steps=3)


def reference_rule_match(url: str | None) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", without_scheme).groups()
    host = host.encode().lower().decode()
    matches = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def make_anchor_tags(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def get_blocked_hosts(spark, sites: dict[str, str]) -> set[str]:
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(sites.items())
    ]
    rules = rule_table(spark, [("edu", "/", "allow")])
    result_df = filter_urls(
        table(spark, rows, PAGES_SCHEMA), rules, propagation=FEW_STEPS
    )
    return {row.host for row in result_df.collect() if row.verdict == "block"}


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        "http://example.com/en/a",
        "https://WWW.Example.COM/en/",
        "http://a.www.example.com/en/?q",
        "http://example.com/EN/",
        "http://notexample.com/en/",
        "http://example.com",
        "x://com/",
        "http://example.com?/en/",
        "http://example.com:80/en/",
        "http://É.net/es/#a?b",
        "",
        "http://a.net/es",
        "http://a.net/fr/?next=http://b.com/",
        "a.com/x",
        None,
        "://",
        "s:///x",
        "http://a..com/\nnext",
        "http://" + "a." * 20_000 + "net/fr/",
    ]
    rows = [(page_id, url, None, "x") for page_id, url in enumerate(urls)]
    pages = table(
        spark, rows + [(None, urls[0], "", None)] * 2, PAGES_SCHEMA + ", host string"
    )
    result_df = filter_urls(
        pages, rule_table(spark, queries.URL_RULES), propagation=FEW_STEPS
    )
    expected = [reference_rule_match(url) for url in urls + urls[:1] * 2]
    assert [row[1:5] for row in collect_sorted(result_df, "page_id")] == [
        (*match[:3], match[3] or "allow") for match in expected
    ]


def test_extracts_edges_from_anchors_and_parent_domains(spark):
    html = (
        "<A HREF=//B.org>, <a\nhref = 'http://c.org?x'>, <a href='/own'>,"
        " <a href='mailto:a@d.org'>,"
        " <img src='http://e.org/'>, <a data-href='http://f.org'>" + "<a " * 50_000
    )
    rows = [
        (1, "http://www.a.org/", html + make_anchor_tags("www.a.org", "b.org")),
        (2, None, html),
    ]
    pages = table(spark, [*rows, (3, "http://10.0.0.1/", "")], PAGES_SCHEMA)
    assert sorted(extract_host_edges(pages).collect()) == [
        ("a.org", "www.a.org"),
        ("www.a.org", "b.org"),
        ("www.a.org", "c.org"),
    ]


def test_scores_match_dense_power_iteration(as_at_scale):
    rng, n_nodes = random.Random(0), 40
    pairs = {(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(60)}
    pairs |= {(0, node) for node in range(1, 30)} | {
        (node, 5) for node in range(10, 40)
    }
    edges = table(
        as_at_scale,
        [(str(a), str(b)) for a, b in pairs],
        "source string, target string",
    )
    seeds = [
        ("0", True),
        ("0", True),
        ("1", True),
        ("1", False),
        ("5", False),
        (None, True),
    ]
    seeds = table(as_at_scale, [*seeds, ("9", None)], "host string, trusted boolean")
    actual = np.zeros((n_nodes, 3))
    for row in propagate(
        edges, seeds, PropagationConfig(steps=7, lane_links=4)
    ).collect():
        actual[int(row.host)] = row.trust, row.distrust, row.exposure

    adjacency = np.zeros((n_nodes, n_nodes))
    adjacency[tuple(zip(*pairs))] = 1
    for column, (graph, seed_nodes) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [1, 5])]
    ):
        scores = restart = 0.15 * np.isin(np.arange(n_nodes), seed_nodes)
        for _ in range(7):
            scores = (
                restart + 0.85 * (scores / np.maximum(graph.sum(axis=1), 1)) @ graph
            )
        assert actual[:, column] == pytest.approx(scores)

    exposure = is_blocked = np.isin(np.arange(n_nodes), [1, 5])
    for _ in range(7):
        exposure = np.where(
            is_blocked,
            1,
            0.85 * adjacency @ exposure / np.maximum(adjacency.sum(axis=1), 1),
        )
    assert actual[:, 2] == pytest.approx(exposure)


def test_hosts_linking_to_blocked_host_are_blocked_unless_trusted(spark):
    sites = {
        "library.edu": make_anchor_tags("watchdog.org"),
        "watchdog.org": make_anchor_tags("feeder.org", "library.edu"),
        "feeder.org": make_anchor_tags("big-casino.org"),
        "big-casino.org": make_anchor_tags("victim.org"),
        "victim.org": "",
        "alphabets.org": None,
    }
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(sites.items())
    ]
    rules = rule_table(spark, [("edu", "/", "allow")])
    results = filter_urls(
        table(spark, rows, PAGES_SCHEMA), rules, propagation=FEW_STEPS
    ).collect()
    blocked = {row.host for row in results if row.verdict == "block"}
    assert blocked == {"feeder.org", "big-casino.org"}
    (watchdog,) = [row for row in results if row.host == "watchdog.org"]
    assert watchdog.trust > watchdog.distrust > 0.1


@pytest.mark.parametrize("count", [2, 1000])
def test_linking_hosts_are_blocked_regardless_of_seed_in_degree(spark, count):
    seed = "www.big-casino.org"
    other_hosts = [f"other{i}.org" for i in range(50)]
    linking_sites = {f"feeder{i}.org": make_anchor_tags(seed) for i in range(count)}
    sites = {
        **linking_sites,
        seed: make_anchor_tags("victim.org"),
        "victim.org": "",
        "disguised.org": make_anchor_tags(seed, *other_hosts[:2]),
        "library.edu": make_anchor_tags("directory.org", "watchdog.org"),
        "directory.org": make_anchor_tags(seed, "feeder0.org", *other_hosts),
        "watchdog.org": make_anchor_tags(seed, *other_hosts[:2]),
    }
    assert get_blocked_hosts(spark, sites) == {*linking_sites, seed, "disguised.org"}


def test_link_farm_with_reciprocal_seed_links_is_blocked(spark):
    link_farm = {f"farm{i}.org": make_anchor_tags("big-casino.org") for i in range(8)}
    sites = {
        **link_farm,
        "big-casino.org": make_anchor_tags(*link_farm),
        "doorway.org": make_anchor_tags("farm0.org"),
    }
    assert get_blocked_hosts(spark, sites) == set(sites)


def test_empty_tables_and_tied_rules(spark):
    empty_df = filter_urls(
        table(spark, [], PAGES_SCHEMA), rule_table(spark, []), propagation=FEW_STEPS
    )
    assert empty_df.collect() == []
    rules = [("A.org", "/", "allow"), ("org", "/xy", "block"), (None, "/", "allow")]
    page = table(spark, [(1, "http://a.org/xyz", None)], PAGES_SCHEMA)
    (row,) = filter_urls(
        page, rule_table(spark, rules), propagation=FEW_STEPS
    ).collect()
    assert (row.rule, row.verdict) == ("org/xy", "block")


def test_sample_page_verdicts_match_reference(spark, sample_dir, sample_rows):
    results = collect_sorted(queries.url_verdicts(spark, sample_dir), "page_id")
    for row, page in zip(results, sample_rows("pages"), strict=True):
        host, path, rule, verdict = reference_rule_match(page["url"])
        keyword_match = re.search("casino|bets|pills|adult|spam|ads-", host)
        assert row[1:5] == (
            host,
            path,
            rule,
            verdict or ("block" if keyword_match else "allow"),
        )
