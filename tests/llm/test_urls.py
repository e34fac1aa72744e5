"""Test URL rules, URL canonicalization and the block list's Bloom filter pre-check. All URLs are fictitious."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from martwright.llm.bloom import BloomFilter
from martwright.llm.jobs import url_verdicts
from martwright.llm.urls import SITE_RULES, UrlRule, canonical_url, filter_urls
from martwright.specs import build_spec_sql
from tests.llm.corpus import make_documents_df, get_physical_plan, add_extra_columns
from tests.support import assert_matches_sql, keyed, rows


def make_pages_df(spark, urls):
    return make_documents_df(spark, urls).toDF("page_id", "url")


def test_canonical_url_normalizes_url_variants(spark):
    cases = {
        "HTTPS://me:x@WWW.Site.Example.:443/a//./b/../%7Ec%41/": "site.example/a/~cA",
        "http://site.example/a?utm_source=f&z=1&&a=%2f#top": "site.example/a?a=%2f&z=1",
        "http://site.example:8080": "site.example:8080",
        "http://site.example/../A+b%20c%zz%?ref=x&referee=y": "site.example/A+b%20c%zz%?referee=y",
        "http://É.example/é%2541": "É.example/é%2541",
        "site.example/a": None,
        "file:///etc": None,
        None: None,
    }
    assert (
        dict(
            make_pages_df(spark, cases)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == cases
    )


def test_applies_longest_matching_rule_then_falls_back_to_block_list(spark):
    long_path = "/" + "a/" * 20_000
    cases = {
        "http://A.WWW.Example.com/en/x?q=/#f": (
            "a.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://bad.com/x": ("bad.com", "/x", "com/", "allow"),
        "http://bad.com": ("bad.com", "", None, "block"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.net/ES/?u=http://b.net/es/": ("a.net", "/ES/", None, "allow"),
        "https://www.BÄD.org/x/#top": ("www.bÄd.org", "/x/", None, "block"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "block"),
        "bad.com": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    block_list = [
        "http://bad.com/x",
        "http://bad.com/",
        *["http://bÄd.org/x"] * 2,
        f"ftp://a.org{long_path}",
        "",
        None,
    ]
    pages_df = add_extra_columns(
        make_pages_df(spark, cases), "host", "rule", "listed", "_listed_url", "_block"
    )
    result_df = filter_urls(
        pages_df.union(pages_df), make_pages_df(spark, block_list), SITE_RULES
    )
    expected = 2 * [(url, *outcome) for url, outcome in cases.items()]
    assert Counter(
        rows(result_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(expected)
    assert set(rows(filter_urls(pages_df, pages_df.limit(0)), "verdict")) == {
        ("allow",)
    }
    assert filter_urls(pages_df.limit(0), pages_df, SITE_RULES).count() == 0
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "com")


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    pages_df = make_pages_df(spark, ["http://a.org/b/"])
    rules = [UrlRule("block", "org", "/b/"), UrlRule("allow", "a.org")]
    for ordered_rules in (rules, rules[::-1]):
        result_df = filter_urls(pages_df, pages_df.limit(0), ordered_rules)
        assert rows(result_df, "rule", "verdict") == [
            (ordered_rules[0].name, ordered_rules[0].verdict)
        ]


def test_url_verdicts_job_matches_brute_force(spark, tmp_path):
    hosts = [
        "example.com",
        "www.example.com",
        "m.example.com",
        "shop.com",
        "a.net",
        "planet",
        "b.org",
        "www.b.org",
    ]
    url_parts = list(
        product(hosts, ["/en/x", "/es/x", "/fr/x", "/fr", "/~z"], ["", "?a=1&b=2"])
    )
    block_list = random.Random(1).sample(url_parts, 25)
    pages_df = make_pages_df(
        spark,
        (f"https://{host.upper()}{path}{query}#top" for host, path, query in url_parts),
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    lines = [
        f"{host}:80/x/..{path.replace('~', '%7e')}/?{query and 'b=2&a=1&'}ref=x"
        for host, path, query in block_list
    ]
    (tmp_path / "list.txt").write_text("\n".join(["# reported pages", "", *lines]))
    make_pages_df(spark, (f"http://{line}" for line in lines)).write.parquet(
        str(tmp_path / "block_list.parquet")
    )

    policy = {
        "www.example.com/en/": "allow",
        "example.com/en/": "block",
        "net/es/": "block",
        "net/fr/": "block",
    }
    policy["com/"], expected = "allow", []
    for page_id, (host, path, query) in enumerate(url_parts):
        domains = [host.split(".", max_splits)[-1] for max_splits in range(3)]
        rule = next(
            (
                name
                for name in policy
                if any(f"{domain}{path}".startswith(name) for domain in domains)
            ),
            None,
        )
        is_listed = any(
            (prefix + host.removeprefix("www."), path, query) in block_list
            for prefix in ("", "www.")
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                policy.get(rule, "block" if is_listed else "allow"),
                is_listed,
            )
        )
    assert (
        sorted(rows(url_verdicts(spark, str(tmp_path), str(tmp_path / "list.txt"))))
        == expected
    )
    assert_matches_sql(
        url_verdicts(spark, str(tmp_path)),
        str(tmp_path),
        build_spec_sql("url_verdicts"),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(0, 200_000, 10))
    candidates_df, absent_df = bloom.split(
        spark.range(200_000).selectExpr("int(id) AS id"), col("id")
    )
    assert absent_df.where("id % 10 = 0").count() == 0
    assert (
        20_000
        < candidates_df.count()
        == 200_000 - absent_df.count()
        < 20_000 + 0.003 * 180_000
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, as_if_large):
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id", "concat('http://a.example/', id) AS url"
    )
    result_df = filter_urls(
        pages_df, pages_df.where("page_id % 3 = 0"), max_filter_bytes=64
    )
    assert {
        key
        for key, row in keyed(result_df, "page_id").items()
        if row.verdict == "block"
    } == set(range(0, 3000, 3))
    assert "ShuffledHashJoin" in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
