import random
import re

import pytest
from pyspark.sql.functions import lit

from gridmart.llm.queries import URL_RULES, filter_urls
from gridmart.llm.url_rules import evaluate_url_rules, create_rules_df
from tests.llm.samples import make_df, sort_rows

# All URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "http:///es/",
    "http://example.org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/?next=http://a.com/de/",
    "http://myexample.org/es/",
    "http://example.org/ES/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://ÉX.example.org/en/10#/es/",
    "http://a.com?x/de/",
    "http://..com/de/\n😀",
    "http://a.com/fr/" + "x" * 50_000,
]


def reference_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_deeply_nested_rules_across_many_ranges_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, 4)))
        paths = ["/" + "".join(rng.choices("ab/", k=n)) for n in range(6)]
        return host, rng.choice(["", "/", *paths])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ] + list(URL_RULES)
    urls = (
        ["http://{}{}".format(*generate_host_and_path()) for _ in range(2000)]
        + EDGE_CASE_URLS
        + EDGE_CASE_URLS[5:8] * 300
    )
    pages_df = make_df(
        spark,
        [(url, "mine", "old") for url in urls],
        "url string, key string, rule string",
    )
    actual = evaluate_url_rules(pages_df, create_rules_df(spark, rules)).collect()
    assert sort_rows(actual) == sort_rows(
        (url, "mine", *reference_verdict(url, rules)) for url in urls
    )


def test_handles_empty_inputs_and_incomplete_or_invalid_rules(spark):
    pages_df = make_df(spark, [("http://a.org/x",), ("http://b.net",)], "url string")
    assert evaluate_url_rules(
        pages_df.filter(lit(False)), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    unmatched_rows = evaluate_url_rules(
        pages_df, create_rules_df(spark, []), "block"
    ).collect()
    assert {row.verdict for row in unmatched_rows} == {"block"}
    rules_df = create_rules_df(
        spark, [("block", "NET", None), (None, "org", "/"), ("block", None, "/")]
    )
    assert sort_rows(
        row[3:] for row in evaluate_url_rules(pages_df, rules_df).collect()
    ) == sort_rows([("net", "block"), (None, "allow")])
    with pytest.raises(Exception, match="allow or block"):
        evaluate_url_rules(pages_df, create_rules_df(spark, [("deny", "org", "/")]))


def test_filter_urls_matches_brute_force_on_sample(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = [
        (page.page_id, *reference_verdict(page.url, URL_RULES)) for page in pages
    ]
    assert sort_rows(filter_urls(spark, sample_dir).collect()) == sort_rows(expected)
