"""URL filter tests. All URLs are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import values
from tradelake.llm import web
from tradelake.llm.queries import URL_RULES
from tradelake.llm.urls import ALLOW, BLOCK, Rule, fit_reputation, classify_urls


def make_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def make_url_labels_df(spark, counts_by_host):
    rows = [
        (f"http://{host}/{page}", page < bad_count)
        for host, (bad_count, total) in counts_by_host.items()
        for page in range(total)
    ]
    return table(
        spark, [*rows, (None, True), ("http://a.net", None)], "url string, bad boolean"
    )


@pytest.fixture(scope="module")
def no_reputation(spark):
    return fit_reputation(make_url_labels_df(spark, {}).limit(0))


def test_applies_longest_rule_matching_host_or_parent_domain(spark, no_reputation):
    long_text = "a" * 100_000
    expected = {
        "HTTP://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, ALLOW),
        "://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", BLOCK),
        f"http://{long_text}/{long_text}": (long_text, f"/{long_text}", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = [*URL_RULES, Rule(BLOCK, "com", "/fr/")]
    classified_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, list(expected))),
        no_reputation,
        rules,
    )
    assert [
        row[1:]
        for row in values(classified_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(expected.values())


def test_reputation_is_shared_within_domain_and_requires_enough_samples(
    spark, shuffled_joins
):
    counts_by_host = {
        f"s{site}.good{domain}.net": (site, 30)
        for domain in range(8)
        for site in range(3)
    }
    counts_by_host |= {f"s{site}.spam.net": (30 - site % 2, 30) for site in range(8)}
    counts_by_host |= {"once.net": (1, 1), "giant.good0.net": (3000, 3000)}
    expected = {
        "s1.spam.net": BLOCK,
        "me@s1.spam.net.:8080": BLOCK,
        "unseen.spam.net": BLOCK,
        "giant.good0.net": BLOCK,
        "unseen.good0.net": ALLOW,
        "once.net": ALLOW,
        "unseen.example": ALLOW,
    }
    reputation = fit_reputation(
        with_conflicting_columns(make_url_labels_df(spark, counts_by_host))
    )
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in expected])
    classified_df = classify_urls(pages_df.union(pages_df), reputation)
    assert values(classified_df, "host", "verdict") == sorted([*expected.items()] * 2)


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(1)
    counts_by_host = {
        f"s{site}.a.net": (int(rng.binomial(40, rng.beta(3, 9))), 40)
        for site in range(600)
    }
    assert fit_reputation(make_url_labels_df(spark, counts_by_host)).strengths[
        -1
    ] == pytest.approx(12, rel=0.2)


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.co.uk": ("b.co.uk", "co.uk"),
        "x.me.pages.example": ("me.pages.example", "pages.example"),
        "www.a.com": ("a.com", "com"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1": ("192.0.2.1", ""),
    }
    df = make_pages_df(spark, list(expected)).withColumns(
        {
            "domain": web.extract_registered_domain("url", ["pages.example"]),
            "suffix": web.extract_public_suffix("url", ["pages.example"]),
        }
    )
    assert {
        host: (domain, suffix)
        for host, domain, suffix in values(df, "url", "domain", "suffix")
    } == expected


def test_empty_table_has_no_verdicts(spark, no_reputation):
    assert classify_urls(make_pages_df(spark, []), no_reputation).isEmpty()
