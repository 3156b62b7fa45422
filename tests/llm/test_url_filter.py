from ringledger.llm.url_filter import (
    SITE_RULES,
    URL_RULES_SQL,
    filter_urls,
    url_verdicts,
)
from tests.llm.corpora import assert_matches_corpus_sql
from tests.support import assert_same_rows, create_df, collect_rows

PAGES_SCHEMA = "url string, is_bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 100_000
    expected = [
        (
            "HTTP://WWW.Example.COM/en/A?x=/1#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("x://net/es/a://b\n", "net", "/es/a://b\n", "net/es/", "block"),
        ("http://É.com?/en/", "É.com", "", None, "allow"),
        (f"http://a.org{deep_path}", "a.org", deep_path, None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = filter_urls(
        create_df(spark, PAGES_SCHEMA, [(url, None) for url, *_ in expected]),
        SITE_RULES,
    )
    assert_same_rows(
        collect_rows(result.select("url", "host", "path", "rule", "verdict")), expected
    )


def test_unlabelled_pages_inherit_template_verdict(strained):
    bad_counts = {"casino": 39, "pills": 38, "blog": 1, "news": 2}
    rows = [
        (f"http://shop.test/{section}/{i}/{'title' + 'x' * i}", i < n_bad)
        for section, n_bad in bad_counts.items()
        for i in range(40)
    ]
    rows += [(f"http://few.test/ads/{i}", True if i < 2 else None) for i in range(9)]
    expected = [
        ("http://shop.test/pills/999/unseen", "/{casino..pills}/{n}/*", "block"),
        ("http://shop.test/news/999/other", "/{blog..news}/{n}/*", "allow"),
        ("http://shop.test/about", "/*", "allow"),
        ("http://other.test/pills/999/unseen", "/*/*/*", "allow"),
        ("http://few.test/ads/999", "/ads/{n}", "allow"),
    ]
    result = filter_urls(
        create_df(strained, PAGES_SCHEMA, rows + [(url, None) for url, *_ in expected])
    )
    actual_df = result.filter(result.url.isin([url for url, *_ in expected]))
    assert_same_rows(
        collect_rows(actual_df.select("url", "template", "verdict")), expected
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        url_verdicts(spark, sample_dir), sample_dir, URL_RULES_SQL
    )
