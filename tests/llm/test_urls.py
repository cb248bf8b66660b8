"""All hosts in these tests are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from pitchwire.llm.page_labels import label_pages
from pitchwire.llm.queries import URL_RULES
from pitchwire.llm.urls import classify_urls, fit_reputation, with_host_hierarchy
from tests.llm.texts import uses_python_udf, table

OUTCOME_SCHEMA = "url string, bad boolean"


def make_labelled_urls(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"https://{host}/", i < n_bad) for i in range(n_bad + n_good)]


def test_applies_rules_and_handles_malformed_urls_without_labels(spark):
    long_path = "/" + "p" * 100_000
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/a://b/c": ("É.com", "/de/a://b/c", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://a.net" + long_path: ("a.net", long_path, None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(
        spark,
        [(url, "clash", "kept") for url in [*expected] * 2],
        "url string, host string, page string",
    )
    reputation = fit_reputation(table(spark, [], OUTCOME_SCHEMA))
    classified_df = classify_urls(pages_df, reputation, URL_RULES)
    assert not uses_python_udf(classified_df)
    rows = classified_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [row.page for row in rows] == ["kept"] * 2 * len(expected)
    assert classify_urls(pages_df.limit(0), reputation).count() == 0


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    rng = np.random.default_rng(10)
    rows = [(None, True), ("https://x.com/", None)] + make_labelled_urls(
        "unlucky.fine0.com", 1, 0
    )
    for i in range(900):
        n_bad = rng.binomial(30, rng.beta(1.5, 8.5))
        rows += make_labelled_urls(f"h{i}.fine{i % 30}.com", n_bad, 30 - n_bad)
    for i in range(12):
        rows += make_labelled_urls(f"h{i}.spam.com", 19, 1)
    rows += make_labelled_urls("giant.fine1.com", 290, 10)
    reputation = fit_reputation(table(spark, rows, OUTCOME_SCHEMA))
    assert reputation.strengths["site"] == pytest.approx(10, rel=0.5)

    verdicts = {
        "unlucky.fine0.com": "allow",
        "giant.fine1.com": "block",
        "new.fine1.com": "allow",
    }
    verdicts |= {
        "new.spam.com": "block",
        "user@h1.spam.com.:8080": "block",
        "unseen.net": "allow",
    }
    urls = [f"http://{host}/" for host in verdicts] + ["http://h2.spam.com/fr/"]
    classified_rows = classify_urls(
        table(spark, zip(urls), "url string"), reputation, URL_RULES
    ).collect()
    assert {row.host: row.verdict for row in classified_rows} == verdicts | {
        "h2.spam.com": "allow"
    }
    assert all(0 <= row.bad_rate_low < row.bad_rate < 1 for row in classified_rows)


def test_registered_domains(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "shop.example.co.uk": ("example.co.uk", "co.uk"),
        "me.pages.example.io": ("me.pages.example.io", "pages.example.io"),
        "10.0.0.1:80": ("10.0.0.1", ""),
        "localhost": ("localhost", "localhost"),
    }
    rows = with_host_hierarchy(
        table(spark, zip(expected), "host string"), ["pages.example.io"]
    ).collect()
    assert {row.host: (row.domain, row.suffix) for row in rows} == expected


def test_pages_inherit_article_labels(spark):
    html = "<nav>menu</nav><article><h1>Title</h1><p>{}<br>end</p></article><footer>f</footer>"
    rows = [
        ("u1", html.format("a &amp; b")),
        ("u2", html.format("fine")),
        ("u3", html.format("other")),
        ("u4", None),
    ]
    docs_df = table(
        spark,
        enumerate(["a & b\nend", "fine end", "other end", None], 1),
        "doc_id long, text string",
    )
    labels_df = table(
        spark,
        [(1, 1, 1), (2, 1, None), (3, None, None), (4, 0, 0)],
        "doc_id long, quality int, toxic int",
    )
    outcomes_df = label_pages(
        table(spark, rows, "url string, html string"), docs_df, labels_df
    )
    assert dict(outcomes_df.collect()) == {"u1": True, "u2": False}
