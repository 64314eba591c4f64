from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from railpulse.llm import queries
from railpulse.llm.url_filter import SiteRule, TermBlocklist, classify_urls
from tests.llm.corpora import collect_multiset, read_stored_rows

LONG_PATH = "/" + "a" * 100_000
# Each case is (URL, host, path, rule, verdict). All URLs are synthetic.
CASES = [
    ("http://A.Example.COM/de/X?q=/en/#f", "a.example.com", "/de/X", "com/", "allow"),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
    ("http://casino.example.com?/", "casino.example.com", "", None, "block"),
    ("x://net/fr/\n://b", "net", "/fr/\n://b", "net/fr/", "block"),
    ("http://example.net/es", "example.net", "/es", None, "allow"),
    ("http://É.example.net:80/es/", "É.example.net:80", "/es/", None, "allow"),
    (f"http://example.org{LONG_PATH}?xxx", "example.org", LONG_PATH, None, "block"),
    ("example.com/free-bets", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    rows = [(case[0], "own", "own", "own") for case in CASES]
    pages_df = spark.createDataFrame(
        rows, "url string, host string, Verdict string, extra string"
    )
    classified_df = classify_urls(pages_df, queries.SITE_RULES)
    columns = ("url", "host", "path", "rule", "verdict", "extra")
    assert collect_multiset(classified_df, *columns) == Counter(
        (*case, "own") for case in CASES
    )
    assert classify_urls(pages_df.limit(0)).collect() == []


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    pages_df = spark.createDataFrame([("http://example.org/",)], "url string")
    rules = [SiteRule("allow", "org", "/"), SiteRule("block", "org", "/")]
    assert (
        classify_urls(pages_df, rules, TermBlocklist((), {})).first().verdict == "block"
    )


@pytest.mark.parametrize(
    "url, strict_hits, soft_hits, rejected",
    [
        ("example.org/CASINO24/casino", 2, 0, True),
        ("example.org/%63asino", 1, 0, True),
        ("essex.example.org/specialist/alphabets", 0, 0, False),
        ("example.org/poker/poker/poker", 0, 1, False),
        ("example.org/free-hot", 0, 2, False),
        ("free.example.org/poker", 0, 2, True),
        ("example.org/bets", 0, 1, False),
    ],
)
def test_terms_match_only_at_word_boundaries(url, strict_hits, soft_hits, rejected):
    hits = TermBlocklist().weigh(pa.array([url]))[0].as_py()
    assert (hits["strict_hits"], hits["soft_hits"]) == (strict_hits, soft_hits)
    assert hits["rejected"] == rejected


def test_classifies_every_sample_page(spark, samples):
    results = queries.url_filter(spark, str(samples / "sf0.01")).collect()
    urls = {
        page_id: url
        for page_id, url, _ in read_stored_rows(samples / "sf0.01", "pages")
    }
    assert len(results) == len(urls)
    assert all(
        f"://{row.host}{row.path}".lower() in urls[row.page_id].lower()
        for row in results
    )
    assert {row.verdict for row in results if row.rule is None} == {"allow", "block"}
