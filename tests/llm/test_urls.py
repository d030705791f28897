import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lotmill.llm import jobs, jobs_sql, urls
from tests.llm.support import (
    assert_columns_match_sql,
    assert_conflicting_columns_preserved,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import rows

# All hostnames in this module are synthetic test data.
PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def make_url_outcomes(host, n_bad, n_good):
    return [(f"https://{host}/{page}", page < n_bad) for page in range(n_bad + n_good)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://x.net/", "example.net", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://example.com/de/" + "a" * 90_000,
            "example.com",
            "/de/" + "a" * 90_000,
            "example.com/de/",
            "block",
        ),
        ("http://Ü.org/fr/\nx", "Ü.org", "/fr/\nx", "org/fr/", "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(
        spark, PAGES, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    classified_df = urls.classify_urls(
        pages, table(spark, OUTCOMES, []), jobs.URL_RULES
    )
    assert rows(classified_df, "page_id", "url", "host", "path", "rule", "verdict") == [
        (n, *c) for n, c in enumerate(cases)
    ]


def assert_verdicts(spark, extra_outcomes, expected):
    """Assert each host's verdict, given ``extra_outcomes`` plus a baseline of twelve good domains and one bad one."""
    outcomes = [
        row
        for d in range(12)
        for h in range(3)
        for row in make_url_outcomes(f"h{h}.fine{d}.test", h, 30)
    ]
    outcomes += [
        row
        for h in range(8)
        for row in make_url_outcomes(f"h{h}.spam.co.uk", 12, h % 2)
    ]
    pages = table(
        spark,
        PAGES,
        [(page_id, f"http://{host}/") for page_id, host in enumerate(expected)],
    )
    classified_df = urls.classify_urls(
        pages, table(spark, OUTCOMES, outcomes + extra_outcomes)
    )
    assert dict(rows(classified_df, "host", "verdict")) == expected


def test_hosts_with_few_labels_inherit_domain_reputation(spark, tight_limits):
    extra_outcomes = [
        *make_url_outcomes("unlucky.fine0.test", 1, 0),
        (None, True),
        ("https://h0.fine0.test/", None),
    ]
    allowed = ["unlucky.fine0.test", "new.fine1.test", "other.co.uk", "10.1.2.3"]
    blocked = ["h0.spam.co.uk", "me@new.spam.co.uk.:8080"]
    assert_verdicts(
        spark,
        extra_outcomes,
        dict.fromkeys(allowed, "allow") | dict.fromkeys(blocked, "block"),
    )


def test_hosts_with_many_labels_override_domain_reputation(spark):
    extra_outcomes = make_url_outcomes("honest.spam.co.uk", 0, 300) + make_url_outcomes(
        "rogue.fine1.test", 60, 2
    )
    expected = {
        "honest.spam.co.uk": "allow",
        "h0.spam.co.uk": "block",
        "rogue.fine1.test": "block",
        "h0.fine1.test": "allow",
    }
    assert_verdicts(spark, extra_outcomes, expected)


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(5)
    domain_means = rng.beta(2, 5, 40)
    true_rates = {
        f"h{h}.d{d}.test": rng.beta(30 * mean, 30 * (1 - mean))
        for d, mean in enumerate(domain_means)
        for h in range(10)
    }
    outcomes = [
        (f"http://{host}/", bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(5)
    ]
    reputations = collect_by_id(
        urls.host_reputations(
            table(spark, PAGES, []), table(spark, OUTCOMES, outcomes)
        ),
        "site",
    )
    shrinkage_mse = np.mean(
        [
            (reputations[host]["bad_rate"] - rate) ** 2
            for host, rate in true_rates.items()
        ]
    )
    raw_mse = np.mean(
        [
            (reputations[host]["bad"] / 5 - rate) ** 2
            for host, rate in true_rates.items()
        ]
    )
    assert shrinkage_mse < raw_mse / 3
    assert (
        np.mean(
            [
                reputations[host]["bad_rate_bound"] <= rate
                for host, rate in true_rates.items()
            ]
        )
        > 0.88
    )


def test_lower_bound_matches_beta_quantile(spark):
    shape_params = [
        (1.0, 1.0),
        (2.0, 9.0),
        (40.0, 3.0),
        (900.0, 800.0),
        (5.0, 0.6),
        (0.05, 4.0),
    ]
    lower_bound = urls.beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in (
        table(spark, "a double, b double", shape_params)
        .select("*", lower_bound)
        .collect()
    ):
        assert actual == pytest.approx(
            np.quantile(np.random.default_rng(6).beta(a, b, 200_000), 0.05), abs=0.015
        )


def test_handles_edge_case_inputs(spark):
    outcomes_df = table(spark, OUTCOMES, make_url_outcomes("a.test", 0, 3))
    pages = with_conflicting_columns(
        table(spark, PAGES, [(None, "http://a.test/")] * 2)
    ).withColumn("host", lit(1))
    classified_df = urls.classify_urls(pages, outcomes_df)
    assert_conflicting_columns_preserved(classified_df)
    assert rows(classified_df, "host", "verdict") == [("a.test", "allow")] * 2
    assert (
        urls.classify_urls(table(spark, PAGES, []), table(spark, OUTCOMES, [])).count()
        == 0
    )


def test_job_matches_sql(spark, medium_dir):
    assert_columns_match_sql(
        jobs.classify_page_urls(spark, medium_dir),
        medium_dir,
        jobs_sql.MATCHING_URL_RULES,
    )
