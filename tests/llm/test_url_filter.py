"""Tests for URL filtering against a brute-force comparison of every URL with every rule."""

import random
import re
from collections import Counter

from tests.llm.corpora import ascii_lower, read_table_rows, table
from wakeline.llm import jobs
from wakeline.llm.url_filter import ALLOW, BLOCK, apply_url_rules

URLS = "page_id LONG, url STRING"
RULES = "verdict STRING, host STRING, path STRING"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    _, _, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, ALLOW))


def test_nested_rules_and_skewed_urls_match_brute_force(spark):
    rng = random.Random(0)

    def random_host() -> str:
        labels = ["a", "ab", "a-b", "é", "\U0001f600"]
        return ".".join(rng.choices(labels, k=rng.randrange(1, 5)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("a/! \uff21\U0001f600", k=rng.randrange(4)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), random_host(), rng.choice([random_path(), ""]))
        for _ in range(400)
    ]
    rules = [rule for rule in rules if rule[1:] not in (("a", ""), ("a", "/"))]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(2000)] + [
        "http://a.ab/a"
    ] * 1000
    urls += [
        None,
        "",
        "a.ab/a",
        "://",
        "x://A.AB",
        "x://a.ab?/a",
        "x://ab:80/",
        "x://a..ab./",
    ]
    urls += ["x://ab/a\n#y://a/", "http://ab/" + "a" * 100_000]
    pages = [*enumerate(urls), (0, urls[0]), (0, "http://ab/"), (None, "http://ab/")]

    actual = apply_url_rules(
        table(spark, pages, URLS), table(spark, rules, RULES)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*page, *reference_verdict(page[1], rules)) for page in pages
    )
    assert len({row.rule for row in actual}) > 50


def test_edge_case_rules_and_empty_tables(spark):
    pages_df = table(
        spark, [(1, "http://Shop.Example.com"), (2, "http://other.net/a#b")], URLS
    )
    rules_with_nulls = [
        (ALLOW, "EXAMPLE.com", None),
        (ALLOW, None, "/"),
        (None, "net", "/"),
    ]
    rules_df = table(spark, [*rules_with_nulls, (ALLOW, "net", "/a#")], RULES)
    verdicts_df = apply_url_rules(pages_df, rules_df, default=BLOCK).select(
        "page_id", "rule", "verdict"
    )
    assert sorted(verdicts_df.collect()) == [
        (1, "example.com", ALLOW),
        (2, None, BLOCK),
    ]
    assert [
        row.verdict for row in apply_url_rules(pages_df, rules_df.limit(0)).collect()
    ] == [ALLOW] * 2
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


def test_job_matches_reference(spark, small_dir):
    pages = read_table_rows(small_dir, "pages", "page_id", "url")
    expected = {
        (page_id, *reference_verdict(url, jobs.URL_RULES)) for page_id, url in pages
    }
    assert set(map(tuple, jobs.url_verdicts(spark, small_dir).collect())) == expected
