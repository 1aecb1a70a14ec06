"""All hosts and pages in these tests are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.samples import (
    with_conflicting_columns,
    keeps_clutter,
    read_parquet_rows,
    table,
)
from tests.samples import collect_sorted_rows
from wayline.llm import jobs
from wayline.llm.link_graph import (
    build_domain_links,
    compute_host_scores,
    extract_host_links,
)
from wayline.llm.url_filter import (
    PropagationConfig,
    filter_allowed_pages,
    classify_urls,
)
from wayline.operators import skew

SHORT_PROPAGATION = PropagationConfig(steps=3)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    ).selectExpr("*", "1 host", "2 verdict")


def make_rules_df(spark, rows):
    return table(spark, "host string, path string, verdict string", rows)


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def reference_pagerank(links, seeds, hosts, steps):
    """Compute personalised PageRank using a dense transition matrix."""
    transition_matrix = np.array(
        [[(source, target) in links for target in hosts] for source in hosts], float
    )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    restart = np.array([0.15 * (host in seeds) for host in hosts])
    return sum(
        restart @ np.linalg.matrix_power(0.85 * transition_matrix, step)
        for step in range(steps + 1)
    )


def test_host_scores_match_reference_pagerank_on_skewed_graph(spark, any_group_size):
    rng = random.Random(1)
    hosts = [f"h{i:02}" for i in range(80)]
    links = [tuple(rng.sample(hosts, 2)) for _ in range(120)]
    links += [("h00", host) for host in hosts[10:]] + [
        (host, "h01") for host in hosts[20:]
    ]
    trusted, blocked = {"h00", "h05"}, {"h01", "h07"}
    seeds = [(host, host in trusted) for host in trusted | blocked] * 2 + [
        (None, True),
        ("h09", None),
    ]
    scores_df = compute_host_scores(
        table(
            spark, "source string, target string", links + links[:9] + [(None, "h03")]
        ),
        table(spark, "host string, trusted boolean", seeds),
        steps=5,
    )
    actual = {host: scores for host, *scores in collect_sorted_rows(scores_df)}
    expected = reference_pagerank(set(links), trusted, hosts, 5), reference_pagerank(
        {link[::-1] for link in links}, blocked, hosts, 5
    )
    np.testing.assert_allclose(
        [actual.get(host, [0, 0]) for host in hosts], np.transpose(expected), atol=1e-11
    )


def test_extracts_only_followable_links_to_other_hosts(spark):
    html = """<A class=x HREF = 'HTTP://One.test?q'>1</A> <a href=//two.test>2</a> <a href="/local">3</a>
        <a href="https://own.test/">4</a> <!-- <a href="http://comment.test/"> --> <abbr href="http://abbr.test/">
        <script>'<a href="http://script.test/">'</script> <a href="http://paid.test/" rel="external nofollow">5</a>
        <a data-href="http://data.test/" href="mailto:a@mail.test">6</a> <a href="http://one.test/again">7</a>"""
    rows = [
        (1, "http://own.test/", html + "<a x" * 100_000),
        (2, None, make_links_html("lost.test")),
    ]
    rows.append((3, "http://b.test", None))
    assert collect_sorted_rows(extract_host_links(make_pages_df(spark, rows))) == [
        ("own.test", "one.test"),
        ("own.test", "two.test"),
    ]


def test_links_hosts_and_parent_domains_bidirectionally(spark):
    hosts = [("a.b.c.test",), ("c.test",), ("10.0.0.1",), ("",), ("x." * 200 + "test",)]
    parent_links = [("a.b.c.test", "b.c.test"), ("b.c.test", "c.test")]
    assert collect_sorted_rows(
        build_domain_links(table(spark, "host string", hosts))
    ) == sorted(parent_links + [link[::-1] for link in parent_links])


def test_distrust_propagates_backwards_and_trusted_hosts_stay_allowed(spark):
    outlinks = {
        "library.test": ["news.test"],
        "news.test": ["blog.test", "farm.test"],
        "farm.test": ["pills.test", "casino.test", "victim.test"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
        "blog.test": [],
    }
    pages_df = make_pages_df(
        spark,
        [
            (i, f"http://{host}/", make_links_html(*targets))
            for i, (host, targets) in enumerate(outlinks.items())
        ],
    )
    rules = [
        ("library.test", "", "allow"),
        ("pills.test", "/", "block"),
        ("casino.test", "/", "block"),
    ]
    allowed_rows = filter_allowed_pages(
        pages_df, make_rules_df(spark, rules), SHORT_PROPAGATION
    ).collect()
    assert sorted(row.page_id for row in allowed_rows) == [0, 1, 4, 5]
    assert keeps_clutter(allowed_rows) and {
        (row.host, row.verdict) for row in allowed_rows
    } == {(1, 2)}


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_classify_urls_handles_edge_cases_and_rule_ties(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    long_path = "/" + "x" * 300_000
    cases = {
        None: ("", "", None, "allow"),
        "site.test/ab": ("", "", None, "allow"),
        "http://SITE.test": ("site.test", "", None, "allow"),
        "http://É.site.test/?to=http://other/#x": (
            "É.site.test",
            "/",
            "test/",
            "block",
        ),
        "x://site.test/abc#/d": ("site.test", "/abc", "site.test/ab", "allow"),
        "http://site.test/AB": ("site.test", "/AB", "test/", "block"),
        "http://offsite.test/ab": ("offsite.test", "/ab", "test/", "block"),
        "http://a.site.test/ab": ("a.site.test", "/ab", "a.site.test/", "block"),
        f"http://latest{long_path}": ("latest", long_path, None, "allow"),
    }
    rules = [
        ("TEST", "/", "block"),
        *[("site.test", "/ab", "allow")] * 2,
        ("a.site.test", "/", "block"),
    ]
    rows = [(i or None, url, "") for i, url in enumerate(cases)]
    classified_df = classify_urls(
        make_pages_df(spark, rows * 2),
        make_rules_df(spark, [*rules, (None, "/", "block")]),
        PropagationConfig(steps=0),
    )
    null_id_row, *other_rows = [
        (i or None, *case) for i, case in enumerate(cases.values())
    ]
    assert collect_sorted_rows(classified_df.drop("trust", "distrust")) == [
        row for row in [*other_rows, null_id_row] for _ in range(2)
    ]


def test_empty_input_returns_no_rows_and_unknown_verdict_raises(spark):
    assert (
        collect_sorted_rows(
            classify_urls(
                make_pages_df(spark, []), make_rules_df(spark, []), SHORT_PROPAGATION
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(
            make_pages_df(spark, []), make_rules_df(spark, [("test", "/", "maybe")])
        )


def test_url_verdicts_job_matches_brute_force_rules_and_reference_pagerank(spark, town):
    rule_results = []
    for page_id, url in read_parquet_rows(town, "pages", "page_id", "url"):
        host, slash, path = (
            url.split("://", 1)[1].split("#")[0].split("?")[0].partition("/")
        )
        host, path = host.lower(), slash + path
        matching_rules = [
            (d + p, v)
            for d, p, v in jobs.URL_RULES
            if f".{host}".endswith(f".{d}") and path.startswith(p)
        ]
        rule_results.append(
            (
                page_id,
                host,
                path,
                *max(
                    matching_rules, key=lambda rule: len(rule[0]), default=(None, None)
                ),
            )
        )
    path_verdicts_by_host = {
        host: {row[2]: row[4] for row in rule_results if row[1] == host}
        for _, host, *_ in rule_results
    }
    hosts = sorted(
        {
            host.split(".", level)[-1]
            for host in path_verdicts_by_host
            for level in range(host.count("."))
        }
    )
    domain_links = {
        (a, b)
        for a in hosts
        for b in hosts
        if a.partition(".")[2] == b or b.partition(".")[2] == a
    }

    def propagate_scores(verdict):
        seeds = {
            host
            for host, path_verdicts in path_verdicts_by_host.items()
            if 2 * list(path_verdicts.values()).count(verdict) > len(path_verdicts)
        }
        return dict(zip(hosts, reference_pagerank(domain_links, seeds, hosts, 20)))

    trust = propagate_scores("allow")
    distrust = propagate_scores("block")
    host_verdicts = {
        host: "block" if 0.05 <= distrust[host] > trust[host] else "allow"
        for host in hosts
    }
    actual = collect_sorted_rows(jobs.url_verdicts(spark, town))
    assert [row[:5] for row in actual] == sorted(
        (*row[:4], row[4] or host_verdicts[row[1]]) for row in rule_results
    )
    np.testing.assert_allclose(
        [r[5:] for r in actual],
        [(trust[r[1]], distrust[r[1]]) for r in actual],
        atol=1e-11,
    )
