"""Tests for URL filter rules and host reputation, using synthetic URLs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm.queries import URL_RULES
from quotemill.llm.url_filter import (
    UrlRule,
    infer_content_label,
    compute_host_reputation,
    classify_urls,
)
from tests.helpers import make_df, collect_dicts, collect_tuples
from tests.llm.samples import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def make_labelled_pages(spark, hosts: dict[str, tuple[int, int]]):
    """Build a pages DataFrame from per-host (bad, good) counts, plus one unlabelled page per host."""
    host_labels = [
        (host, label)
        for host, (n_bad, n_good) in hosts.items()
        for label in [True] * n_bad + [False] * n_good + [None]
    ]
    return make_df(
        spark,
        PAGES_SCHEMA,
        [
            (id_, f"http://{host}/", label)
            for id_, (host, label) in enumerate(host_labels)
        ],
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://example.net?next=/en/", "example.net", "", None, "allow"),
        ("https://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://É.org/fr/://example.com/de/",
            "É.org",
            "/fr/://example.com/de/",
            "org/fr/",
            "allow",
        ),
        ("http://a.io/bc", "a.io", "/bc", "io/bc", "block"),
        (
            "http://example.com/de/" + "x" * 100_000,
            "example.com",
            "/de/" + "x" * 100_000,
            "example.com/de/",
            "block",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(id_, case[0], None) for id_, case in enumerate(cases)]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [*rows, rows[-1], (None, None, True)])
    )
    classified = classify_urls(
        pages,
        F.col("bad"),
        [*URL_RULES, UrlRule("allow", "a.io", "/"), UrlRule("block", "io", "/bc")],
    )
    actual = [
        row[1:]
        for row in collect_tuples(
            classified, "page_id", "host", "path", "rule", "verdict"
        )
    ]
    assert actual == [case[1:] for case in [*cases, cases[-1], cases[-1]]]


def test_host_overrides_domain_prior_only_with_enough_labels(spark, no_broadcasts):
    hosts = {f"h{i}.good.test": (1, 19) for i in range(60)} | {
        f"h{i}.spam.test": (19, 1) for i in range(60)
    }
    hosts |= {
        "unlucky.good.test": (1, 0),
        "hacked.good.test": (28, 2),
        "new.spam.test": (0, 0),
        "new.test": (0, 0),
    }
    verdicts = dict(
        collect_tuples(
            classify_urls(make_labelled_pages(spark, hosts), F.col("bad")),
            "host",
            "verdict",
        )
    )
    expected_blocked = {host for host in hosts if "spam" in host or "hacked" in host}
    assert {
        host for host, verdict in verdicts.items() if verdict == "block"
    } == expected_blocked


def test_reputation_recovers_beta_prior_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(3, 7, 1_500)
    page_counts = rng.integers(1, 30, 1_500)
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = {
        f"h{i:04}.one.test": (bad_counts[i], page_counts[i] - bad_counts[i])
        for i in range(1_500)
    }
    actual = collect_dicts(
        compute_host_reputation(make_labelled_pages(spark, hosts), F.col("bad")), "site"
    )
    assert [row["bad_rate"] for row in actual] == pytest.approx(
        (bad_counts + 3) / (page_counts + 10), abs=0.025
    )
    assert np.mean(
        [row["bad_rate_floor"] for row in actual] <= true_rates
    ) == pytest.approx(0.95, abs=0.03)


def test_maps_sites_to_registered_domains(spark):
    hosts = [
        "me@a.shop.co.uk:8080",
        "a.b.example.com.",
        "x.pages.test",
        "192.0.2.7",
        "[2001:db8::1]:80",
        "localhost",
    ]
    pages = make_labelled_pages(spark, dict.fromkeys(hosts, (0, 1)))
    assert dict(
        collect_tuples(
            compute_host_reputation(pages, F.col("bad"), suffixes=["pages.test"]),
            "site",
            "domain",
        )
    ) == {
        "a.shop.co.uk": "shop.co.uk",
        "a.b.example.com": "example.com",
        "x.pages.test": "x.pages.test",
        "192.0.2.7": "192.0.2.7",
        "[2001:db8::1]": "[2001:db8::1]",
        "localhost": "localhost",
    }


def test_numeric_domain_does_not_duplicate_rows(spark):
    pages = make_labelled_pages(spark, {"3.4": (0, 0), "a.3.4": (0, 0)})
    assert collect_tuples(classify_urls(pages, F.col("bad")), "host", "domain") == [
        ("3.4", "3.4"),
        ("a.3.4", "3.4"),
    ]


def test_content_label_uses_only_visible_text(spark):
    cases = {
        "<p>Plain &amp; simple words</p><script>casino('###')</script><!-- poker -->": False,
        "<p>Best CASINO in town": True,
        "<p>buy### now$$$</p>": True,
        "<html><style>p{}": None,
        None: None,
    }
    pages = make_df(spark, "html string", [(html,) for html in cases]).withColumn(
        "bad", infer_content_label()
    )
    assert dict(collect_tuples(pages, "html", "bad")) == cases
